"""Fetches from a search endpoint what was updated since the last run, and remembers how far each resource type has come.

A run asks for resources updated from the stored position on and before the run's own time. The upper bound keeps a resource
that changes while pages are being fetched for the next run; without it, a later change elsewhere could move the position past
it. Pages are ordered by id, so that updates don't move resources between pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.functions import parse_clinical_time
from medlake.sources import raw_zone
from medlake.sources.pages import entry_headers
from medlake.sources.search import SEARCH_SCHEMA, FhirSearchSource, keep_until_first_failure
from medlake.sources.tables import Lakehouse, new_run_id

FETCH_LOG = "fetch_positions"
FETCH_SCHEMA = T.StructType(
    [
        T.StructField("ingestion_date", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("since", T.TimestampType()),
        T.StructField("fetched", T.LongType()),
        T.StructField("position", T.TimestampType()),
    ]
)
_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

#: Pages of each type that are requested at first; every further request asks for ``GROWTH`` times as many. Past the end, a
#: task costs a single empty page.
FIRST_PAGES, GROWTH = 8, 8

#: Tasks that share a type's pages, as long as none has more than ``MOST_IN_TASK``.
TASKS, MOST_IN_TASK = 16, 200


def fetch_updates(
    lake: Lakehouse, base_url: str, day: str, until: dt.datetime, resource_types: list[str], **options: str | int
) -> DataFrame:
    """One run: land what was updated since the last one in the raw zone under ``day``, then store the new positions.

    Returns a row per type: its position before the run (``since``, null at first), the number of distinct ids fetched and the
    position after it, the greatest ``meta.lastUpdated`` fetched so far. A type that has a row for ``day`` already is not
    fetched again. If a page can't be had after all attempts, its type keeps its position, the others are stored, and the run
    raises an error; repeating it then goes on with that type alone. ``options`` are those of the ``fhir_search`` source, and
    ``until`` has a time zone. The session's time zone is UTC.
    """
    log = lake.read_log(FETCH_LOG, FETCH_SCHEMA)
    reached = log.groupBy("resource_type").agg(
        F.max("position").alias("since"), F.max(F.col("ingestion_date") == day).alias("done")
    )
    stored = {r.resource_type: r for r in reached.select("*", F.date_format("since", _INSTANT).alias("text")).collect()}
    since = {t: stored[t].text or "" if t in stored else "" for t in resource_types if t not in stored or not stored[t].done}
    if since:
        pages, failed = _requested(lake, base_url, since, until, options)
        _store(lake, pages, day, [t for t in since if t not in failed], reached)
        if failed:
            raise RuntimeError(f"no complete search result for {', '.join(sorted(failed))}")
    return lake.read_log(FETCH_LOG, FETCH_SCHEMA).where((F.col("ingestion_date") == day) & F.col("resource_type").isin(resource_types))


def _requested(
    lake: Lakehouse, base_url: str, since: dict[str, str], until: dt.datetime, options: dict[str, str | int]
) -> tuple[DataFrame, set[str]]:
    """All result pages of each type, stored once so that none is requested again, and the types of which one failed."""
    spark, folder = lake.spark, lake.path("work", "fetched", new_run_id())
    spark.dataSource.register(FhirSearchSource)
    before = until.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    open_types, failed, first, count = list(since), set(), 1, FIRST_PAGES
    while open_types:
        asked = {
            "base_url": base_url, "resource_types": ",".join(open_types), "first_page": first, "max_pages": count,
            "last_updated_since": ",".join(since[t] for t in open_types), "last_updated_before": before, "sort": "_id",
            "pages_per_task": min(max(count // TASKS, 1), MOST_IN_TASK),
        }
        spark.read.format("fhir_search").options(**options, **asked).load().write.parquet(f"{folder}/from_page={first}")
        ended = (
            spark.read.parquet(f"{folder}/from_page={first}")
            .where("status <> 'ok'")
            .groupBy("resource_type")
            .agg(F.min_by("status", "page_number").alias("status"))
            .collect()
        )
        failed |= {row.resource_type for row in ended if row.status == "failed"}
        open_types = [t for t in open_types if t not in {row.resource_type for row in ended}]
        first, count = first + count, GROWTH * count
    return keep_until_first_failure(spark.read.schema(SEARCH_SCHEMA).option("recursiveFileLookup", True).parquet(folder)), failed


def _store(lake: Lakehouse, pages: DataFrame, day: str, complete: list[str], reached: DataFrame) -> None:
    """Land the pages of the ``complete`` types; their positions follow only then."""
    kept = pages.where(F.col("resource_type").isin(complete)).withColumn("ingestion_date", F.lit(day))
    kept = kept.withColumn("file_path", raw_zone.logical_path())
    raw_zone.land_pages(kept, lake.path("raw"), pages_per_file=raw_zone.PAGES_PER_FILE)
    found = entry_headers(kept).where(F.col("entry_type") == F.col("resource_type")).groupBy("resource_type").agg(
        F.count_distinct("resource_id").alias("fetched"), F.max(parse_clinical_time("last_updated_text")).alias("newest")
    )
    types = lake.spark.createDataFrame([(day, t) for t in complete], "ingestion_date string, resource_type string")
    rows = types.join(found, "resource_type", "left").join(reached, "resource_type", "left").select(
        "ingestion_date", "resource_type", "since",
        F.coalesce("fetched", F.lit(0)).cast("long").alias("fetched"),
        F.greatest("newest", "since").alias("position"),
    )
    lake.append(FETCH_LOG, rows.coalesce(1), FETCH_SCHEMA)
