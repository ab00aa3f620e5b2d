"""Offset paging through the search data source with a made-up endpoint (no network)."""

from __future__ import annotations

import datetime as dt

import pytest

from medlake.plans.layers import open_lakehouse
from medlake.sources import raw_zone
from medlake.sources.search import FhirSearchSource, fetch_search_pages, fetch_status
from medlake.sources.updates import fetch_updates
from tests.search_server import START

CASES = [
    ("n300", 5, 250, "SUCCESS"),
    ("n120", 3, 120, "SUCCESS"),
    ("n0", 0, 0, "SUCCESS"),
    ("n300-fail3", 2, 100, "PARTIAL"),
    ("n300-flaky3", 5, 250, "SUCCESS"),
    ("n300-fail1", 0, 0, "FAILED"),
]


def search(spark, host: str, **options):
    spark.dataSource.register(FhirSearchSource)
    reader = (
        spark.read.format("fhir_search")
        .option("base_url", f"http://{host}/r4")
        .option("resource_types", "Patient")
        .option("fetch", "tests.search_server:serve")
        .option("backoff_seconds", "0")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


@pytest.mark.parametrize("host,pages,entries,status", CASES)
def test_paging(spark, host, pages, entries, status):
    got = fetch_status(search(spark, host), ["Patient"]).first()
    assert (got.pages, got.entries, got.status) == (pages, entries, status)


def test_a_task_takes_several_pages_and_ends_with_the_first_empty_one(spark):
    found = search(spark, "n120", pages_per_task="10", max_pages="20")
    assert found.rdd.getNumPartitions() == 2
    assert sorted((r.page_number, r.status) for r in found.collect()) == [(1, "ok"), (2, "ok"), (3, "ok"), (4, "empty"), (11, "empty")]


def test_single_attempt_does_not_retry(spark):
    # A host name of its own, so no earlier test in the same worker has already seen the flaky page.
    got = fetch_status(search(spark, "n300-flaky3-once", attempts="1"), ["Patient"]).first()
    assert (got.pages, got.entries, got.status) == (2, 100, "PARTIAL")


def test_fetched_pages_end_before_the_first_failure(spark):
    pages = fetch_search_pages(spark, "http://n300-fail3/r4", ["Patient", "Condition"], fetch="tests.search_server:serve")
    assert sorted((r.resource_type, r.page_number) for r in pages.collect()) == [
        ("Condition", 1), ("Condition", 2), ("Patient", 1), ("Patient", 2)
    ]


def run_updates(lake, day: int, minutes: int, types=("Patient",)):
    until = START + dt.timedelta(minutes=minutes)
    options = {"fetch": "tests.search_server:serve_updates", "backoff_seconds": "0", "page_size": 50}
    return {r.resource_type: r for r in fetch_updates(lake, "http://n600/r4", f"2026-04-{day}", until, list(types), **options).collect()}


def test_later_runs_fetch_only_what_was_updated_since(spark, scratch_dir):
    lake = open_lakehouse(spark, "updates", scratch_dir)
    first = run_updates(lake, 10, 400)["Patient"]
    assert (first.since, first.fetched) == (None, 400)
    second = run_updates(lake, 11, 520)["Patient"]
    assert (second.since, second.fetched) == (first.position, 121)  # the one at the position is fetched again
    nothing_new = run_updates(lake, 12, 520)["Patient"]
    assert (nothing_new.fetched, nothing_new.position) == (1, second.position)
    assert run_updates(lake, 11, 600)["Patient"] == second  # a finished run is not repeated
    landed = raw_zone.read_pages(spark, lake.path("raw"))
    assert {r.ingestion_date: r["count"] for r in landed.groupBy("ingestion_date").count().collect()} == {
        "2026-04-10": 8, "2026-04-11": 3, "2026-04-12": 1
    }
    assert landed.where("api_url LIKE '%_lastUpdated=ge2026-04-10T06:39:00%'").count() == 3


def test_a_type_that_fails_keeps_its_position_and_the_others_go_on(spark, scratch_dir):
    lake = open_lakehouse(spark, "updates", scratch_dir)
    with pytest.raises(RuntimeError, match="Broken"):
        run_updates(lake, 10, 60, ["Patient", "Broken"])
    assert run_updates(lake, 10, 90)["Patient"].fetched == 60
    with pytest.raises(RuntimeError, match="Broken"):
        run_updates(lake, 10, 60, ["Patient", "Broken"])


def test_an_endpoint_without_results_keeps_no_position(spark, scratch_dir):
    row = run_updates(open_lakehouse(spark, "updates", scratch_dir), 10, 0)["Patient"]
    assert (row.since, row.fetched, row.position) == (None, 0, None)
