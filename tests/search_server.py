"""A made-up FHIR search endpoint for the paging tests; it serves numbered resources from memory.

The host name picks the behaviour: ``n<count>`` resources, optionally ``-fail<page>`` (that page always fails)
or ``-flaky<page>`` (that page fails on its first request in each worker process). ``serve_updates`` offers resources that
were updated one a minute from midnight on, by their numbers, and never those of type ``Broken``.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import parse_qs, urlparse

_seen: set[str] = set()


def serve(url: str, timeout: float) -> str:
    parsed = urlparse(url)
    host = parsed.netloc
    total = int(re.search(r"n(\d+)", host).group(1))
    query = parse_qs(parsed.query)
    size, offset = int(query["_count"][0]), int(query["_offset"][0])
    page = offset // size + 1
    fail = re.search(r"fail(\d+)", host)
    if fail and int(fail.group(1)) == page:
        raise OSError("server error")
    flaky = re.search(r"flaky(\d+)", host)
    if flaky and int(flaky.group(1)) == page and url not in _seen:
        _seen.add(url)
        raise OSError("temporary error")
    resource = parsed.path.rstrip("/").split("/")[-1]
    entries = [{"resource": {"resourceType": resource, "id": str(i)}} for i in range(offset, min(offset + size, total))]
    body = {"resourceType": "Bundle", "type": "searchset"}
    if entries:
        body["entry"] = entries
    return json.dumps(body)


START = dt.datetime(2026, 4, 10, tzinfo=dt.timezone.utc)


def serve_updates(url: str, timeout: float) -> str:
    parsed = urlparse(url)
    query = parse_qs(parsed.query)
    resource = parsed.path.rstrip("/").split("/")[-1]
    if resource == "Broken":
        raise OSError("server error")
    bounds = {text[:2]: dt.datetime.fromisoformat(text[2:]) for text in query["_lastUpdated"]}
    times = [(i, START + dt.timedelta(minutes=i)) for i in range(int(re.search(r"n(\d+)", parsed.netloc).group(1)))]
    found = [(i, t) for i, t in times if bounds.get("ge", START) <= t < bounds["lt"]]
    size, offset = int(query["_count"][0]), int(query["_offset"][0])
    entries = [
        {"resource": {"resourceType": resource, "id": str(i), "meta": {"lastUpdated": t.isoformat()}}}
        for i, t in found[offset : offset + size]
    ]
    return json.dumps({"resourceType": "Bundle", "type": "searchset", "entry": entries})
