"""FHIR search paging as a Spark data source: pages are fetched on executors, ``pages_per_task`` (1) in each input partition.

``spark.read.format("fhir_search")`` with options ``base_url``, ``resource_types`` (comma separated),
``page_size`` (50), ``max_pages`` (5), ``attempts`` (3) and ``timeout`` (30 s) requests
``<base_url>/<Resource>?_count=<size>&_offset=<k*size>&_format=json`` for k < max_pages. Each request is retried
inside its task up to ``attempts`` times. Every page comes back with a ``status`` (``ok``, ``empty`` or
``failed``); ``keep_until_first_failure`` then keeps, per resource, the pages before the first failed or empty
one, which is what sequential paging would have kept; a task asks for no page after such a one. Option ``fetch`` names a ``module:function`` taking
``(url, timeout)`` and returning the body text, for other transports (``fetch_path`` is added to the import path
on executors when given).

For incremental loads, ``last_updated_since`` and ``last_updated_before`` add ``_lastUpdated`` bounds (the first is one
instant for all types, or one for each, comma separated and empty for none), ``sort`` an order, and ``first_page`` is the
number of the first page to request. ``fetch_updates`` uses them to fetch what has changed since its last run.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from medlake.plans.session import work_root

SEARCH_SCHEMA = (
    "resource_type string, page_number bigint, api_url string, extraction_timestamp timestamp, "
    "status string, attempts int, entry_count int, body string"
)


def http_get(url: str, timeout: float) -> str:
    """GET a URL and return its body as text (the default transport)."""
    request = urllib.request.Request(url, headers={"Accept": "application/fhir+json"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read().decode("utf-8")


def _load(spec: str | None, search_path: str | None = None) -> Callable[[str, float], str]:
    if not spec:
        return http_get
    if search_path and search_path not in sys.path:
        sys.path.insert(0, search_path)
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class PageRequests(InputPartition):
    """Consecutive pages of one type: the number and URL of each."""

    def __init__(self, resource_type: str, pages: list[tuple[int, str]]):
        super().__init__((resource_type, pages[0][0]))
        self.resource_type = resource_type
        self.pages = pages


class SearchReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base = options.get("base_url", "").rstrip("/")
        self.types = [t.strip() for t in options.get("resource_types", "").split(",") if t.strip()]
        self.size = int(options.get("page_size", "50"))
        self.pages = int(options.get("max_pages", "5"))
        self.attempts = int(options.get("attempts", "3"))
        self.timeout = float(options.get("timeout", "30"))
        self.backoff = float(options.get("backoff_seconds", "0.5"))
        self.fetch_spec = options.get("fetch")
        self.fetch_path = options.get("fetch_path")
        self.first = int(options.get("first_page", "1"))
        self.in_task = int(options.get("pages_per_task", "1"))
        since = options.get("last_updated_since", "").split(",")
        self.since = dict(zip(self.types, since if len(since) > 1 else since * len(self.types), strict=True))
        self.before = options.get("last_updated_before")
        self.sort = options.get("sort")

    def partitions(self) -> list[PageRequests]:
        numbers = range(self.first, self.first + self.pages)
        return [
            PageRequests(t, [(n, self._url(t, n)) for n in numbers[k : k + self.in_task]])
            for t in self.types
            for k in range(0, len(numbers), self.in_task)
        ]

    def _url(self, resource_type: str, number: int) -> str:
        place = f"_count={self.size}&_offset={(number - 1) * self.size}"
        return f"{self.base}/{resource_type}?{place}&_format=json{self._bounds(resource_type)}"

    def _bounds(self, resource_type: str) -> str:
        asked = [("_lastUpdated=ge", self.since[resource_type]), ("_lastUpdated=lt", self.before), ("_sort=", self.sort)]
        return "".join(f"&{name}{value}" for name, value in asked if value)

    def read(self, partition: PageRequests) -> Iterator[tuple]:
        fetch = _load(self.fetch_spec, self.fetch_path)
        for number, url in partition.pages:
            status, attempt, count, body = self._page(fetch, url)
            yield partition.resource_type, number, url, dt.datetime.now(dt.timezone.utc), status, attempt, count, body
            if status != "ok":
                return

    def _page(self, fetch: Callable[[str, float], str], url: str) -> tuple[str, int, int, str | None]:
        """Status, attempts, number of entries and body of one page."""
        for attempt in range(1, self.attempts + 1):
            try:
                body = fetch(url, self.timeout)
                entries = json.loads(body).get("entry") or []
                return "ok" if entries else "empty", attempt, len(entries), body
            except Exception:  # any transport or decoding error counts as a failed attempt
                if attempt < self.attempts:
                    time.sleep(self.backoff * attempt)
        return "failed", self.attempts, 0, None


class FhirSearchSource(DataSource):
    """Offset-paged FHIR search; register with ``spark.dataSource.register(FhirSearchSource)``."""

    @classmethod
    def name(cls) -> str:
        return "fhir_search"

    def schema(self) -> str:
        return SEARCH_SCHEMA

    def reader(self, schema) -> SearchReader:
        return SearchReader(dict(self.options))


def keep_until_first_failure(pages: DataFrame) -> DataFrame:
    """Per resource, the pages numbered below its first failed or empty page (all pages when none)."""
    stop = pages.groupBy("resource_type").agg(
        F.min(F.when(F.col("status") != "ok", F.col("page_number"))).alias("_stop")
    )
    kept = pages.join(F.broadcast(stop), "resource_type").where(F.col("_stop").isNull() | (F.col("page_number") < F.col("_stop")))
    return kept.drop("_stop")


def fetch_status(pages: DataFrame, resource_types: list[str]) -> DataFrame:
    """Per configured resource: pages kept, entries kept and SUCCESS / PARTIAL / FAILED.

    FAILED when the first page failed, PARTIAL when a later page failed, SUCCESS otherwise (an empty page ends
    the search normally).
    """
    seen = pages.groupBy("resource_type").agg(  # one pass, as a second read would fetch the pages again
        F.min(F.when(F.col("status") == "failed", F.col("page_number"))).alias("_fail"),
        F.min(F.when(F.col("status") != "ok", F.col("page_number"))).alias("_stop"),
        F.collect_list(F.struct("page_number", "entry_count")).alias("_pages"),
    )
    kept = F.filter("_pages", lambda page: F.col("_stop").isNull() | (page["page_number"] < F.col("_stop")))
    entries = F.aggregate(kept, F.lit(0).cast("long"), lambda total, page: total + page["entry_count"])
    wanted = pages.sparkSession.createDataFrame([(t,) for t in resource_types], "resource_type string")
    status = (
        F.when(F.col("_fail") == 1, "FAILED")
        .when(F.col("_fail").isNotNull() & (F.col("_fail") == F.col("_stop")), "PARTIAL")
        .otherwise("SUCCESS")
    )
    return wanted.join(seen, "resource_type", "left").select(
        "resource_type",
        F.coalesce(F.array_size(kept), F.lit(0)).cast("long").alias("pages"),
        F.coalesce(entries, F.lit(0)).cast("long").alias("entries"),
        status.alias("status"),
    )


def fetch_search_pages(spark, base_url: str, resource_types: list[str], page_size: int = 50, max_pages: int = 5,
                       attempts: int = 3, fetch: str | None = None, fetch_path: str | None = None,
                       last_updated_since: str | None = None) -> DataFrame:
    """Fetch and keep the search pages of each resource type (see the module notes).

    Fetched pages are stored in the session's checkpoint folder before they are filtered, so each is requested once.
    """
    work_root(spark)
    spark.dataSource.register(FhirSearchSource)
    reader = (
        spark.read.format("fhir_search")
        .option("base_url", base_url)
        .option("resource_types", ",".join(resource_types))
        .option("page_size", page_size)
        .option("max_pages", max_pages)
        .option("attempts", attempts)
    )
    if fetch:
        reader = reader.option("fetch", fetch)
    if fetch_path:
        reader = reader.option("fetch_path", fetch_path)
    if last_updated_since:
        reader = reader.option("last_updated_since", last_updated_since)
    return keep_until_first_failure(reader.load().checkpoint())
