"""Multi-step jobs: landing, run log, per-date replay, gold views, layer tables and the daily refresh.

Steps that must survive a stop record their completion in an append-only log at a fixed path under the
lakehouse root; a rerun with the same root skips what is recorded and resumes with the next step or date.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.operators import timelines
from medlake.operators.runlog import ingest_run_log as run_log_rows
from medlake.plans.layers import (
    MERGE_STATS_SCHEMA,
    SilverResult,
    begin_versions,
    begun_schema,
    drop_day,
    history_of,
    load_bronze,
    merge_into_history,
    open_lakehouse,
    seed_history,
    silver_table,
)
from medlake.plans.views import GOLD_VIEWS, publish_views
from medlake.sources import raw_zone
from medlake.sources.pages import in_folder, json_files
from medlake.sources.tables import Lakehouse, new_run_id, read_input
from medlake.specs import ENTITIES, PATIENT, RUN_LOG_SCHEMA, EntitySpec

EFFECTIVE_DATE = dt.date(2026, 4, 20)
WITHDRAWN_DAY = "2026-04-14"
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)
RUN_LOG = "pipeline_metadata_log"
STORED_LOG_SCHEMA = T.StructType([*RUN_LOG_SCHEMA.fields, T.StructField("run_id", T.StringType())])
DAY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("ingestion_date", T.StringType()),
        T.StructField("entity", T.StringType()),
        *(
            T.StructField(name, T.LongType())
            for name in ("bronze_rows", "new_records", "changed_records", "unchanged_records", "open_versions", "total_versions")
        ),
    ]
)

#: A day's report as it is stored: with the folder of the versions that the day began, and that of the history they belong to.
DAY_LOG_SCHEMA = T.StructType([*DAY_REPORT_SCHEMA.fields, T.StructField("versions", T.StringType()), T.StructField("history", T.StringType())])


def _lake(spark: SparkSession, job: str, root: str | None) -> Lakehouse:
    return open_lakehouse(spark, job, root)


def _done(lake: Lakehouse, log: str) -> dict[str, str]:
    """Completed steps of a progress log, with the location each one recorded (a handful of rows)."""
    return {r.step: r.location for r in lake.read_log(log, PROGRESS_SCHEMA).collect()}


def _merged_at(done: dict[str, str], spec: EntitySpec) -> str:
    """Where the last recorded merge of ``spec`` left the history, if it moved it."""
    own = sorted(step for step, location in done.items() if location and step.endswith(f" {silver_table(spec)}"))
    return done[own[-1]] if own else ""


def _record(lake: Lakehouse, log: str, step: str, location: str = "") -> None:
    row = lake.spark.createDataFrame([(step, location)], "step string, location string")
    lake.append(log, row.withColumn("finished_at", F.current_timestamp()), PROGRESS_SCHEMA)


def land_raw_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every fetched page of ``fhir_pages`` in the raw zone and report what the zone now holds."""
    lake = _lake(spark, "land_raw_pages", root)
    zone = lake.path("raw")
    raw_zone.land_pages(read_input(spark, tables_dir, "fhir_pages"), zone)
    return raw_zone.landing_report(raw_zone.read_pages(spark, zone))


def _log_run(lake: Lakehouse, pages: DataFrame) -> str:
    """Append the rows of one run to the run log; returns the run's own id."""
    run = new_run_id()
    rows = run_log_rows(pages, dt.datetime.now(dt.timezone.utc)).withColumn("run_id", F.lit(run))
    lake.append(RUN_LOG, rows, STORED_LOG_SCHEMA)
    return run


def ingest_run_log(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Append this run's log rows to the run log table and return them."""
    lake = _lake(spark, "ingest_run_log", root)
    run = _log_run(lake, read_input(spark, tables_dir, "fhir_pages"))
    return lake.read_log(RUN_LOG, STORED_LOG_SCHEMA).where(F.col("run_id") == run).drop("run_id")


def replay_daily_merges(
    spark: SparkSession, tables_dir: str, root: str | None = None, spec: EntitySpec = PATIENT
) -> DataFrame:
    """Merge each ingestion date's pages, in date order, as its own batch with that date as effective date.

    Each date's history is written before the next one starts; a restart with the same ``root`` resumes with the first date
    that isn't recorded. Only the list of dates reaches the driver.
    """
    lake = _lake(spark, f"replay_{spec.resource_type.lower()}", root)
    pages = in_folder(json_files(read_input(spark, tables_dir, "fhir_pages")), spec.resource_type)
    done = _done(lake, "replay_progress")
    bronze_rows = (
        lake.read_partitioned(spec.bronze_table, spec.bronze_schema) if "bronze" in done else load_bronze(lake, pages, spec)
    )
    if "bronze" not in done:
        _record(lake, "replay_progress", "bronze")
    dates = sorted(r.ingestion_date for r in pages.select("ingestion_date").distinct().collect())
    seed_history(lake, tables_dir, spec, _merged_at(done, spec))
    for day in dates:
        step = f"{day} {silver_table(spec)}"
        if step in done:
            continue
        batch = bronze_rows.where(F.col("ingestion_date") == day)
        result = merge_into_history(lake, spec, batch, dt.date.fromisoformat(day))
        lake.append("merge_stats", result.stats, MERGE_STATS_SCHEMA)
        _record(lake, "replay_progress", step, result.location)
    return history_of(lake, spec)


def publish_gold_views(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the gold views over the stored histories in the catalog and report each view's row count by its name."""
    lake = _lake(spark, "publish_gold_views", root)
    for spec in ENTITIES:
        seed_history(lake, tables_dir, spec)
    publish_views(lake)
    counts = [f"SELECT '{name}' AS view_name, count(*) AS rows FROM {lake.qualified(name)}" for name in GOLD_VIEWS]
    return spark.sql(" UNION ALL ".join(counts))


def create_layer_tables(
    spark: SparkSession, tables_dir: str, root: str | None = None, drop_history: bool = False
) -> DataFrame:
    """Create the bronze, silver and run log tables with their explicit schemas.

    Existing histories are kept (the stored ones are registered in place) unless ``drop_history`` is set, in
    which case empty histories are created. Returns each table with its layer and row count.
    """
    lake = _lake(spark, "create_layer_tables", root)
    _create_tables(lake, tables_dir, drop_history)
    return _rows_by_name(lake)


def _create_tables(lake: Lakehouse, tables_dir: str, drop_history: bool = False) -> None:
    for spec in ENTITIES:
        lake.create_partitioned(spec.bronze_table, spec.bronze_schema)
        if drop_history:
            lake.replace(silver_table(spec), lake.spark.createDataFrame([], spec.history_schema), spec.history_schema)
        else:
            seed_history(lake, tables_dir, spec)
    lake.create_if_missing(RUN_LOG, STORED_LOG_SCHEMA, lake.path("logs", RUN_LOG))


def _rows_by_name(lake: Lakehouse, gold: tuple[str, ...] = ()) -> DataFrame:
    """Layer, name and number of rows of each table and view, asked for by name."""
    named = [(layer, name) for spec in ENTITIES for layer, name in (("bronze", spec.bronze_table), ("silver", silver_table(spec)))]
    named += [("log", RUN_LOG), *(("gold", name) for name in gold)]
    counts = [f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS rows FROM {lake.qualified(name)}" for layer, name in named]
    return lake.spark.sql(" UNION ALL ".join(counts))


def load_named_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Create the layer tables, load all pages into them once and count what each table and gold view holds."""
    lake = _lake(spark, "load_named_tables", root)
    _create_tables(lake, tables_dir)
    pages = read_input(spark, tables_dir, "fhir_pages")
    _log_run(lake, pages)
    for spec in ENTITIES:
        merge_into_history(lake, spec, load_bronze(lake, pages, spec), EFFECTIVE_DATE)
    publish_views(lake)
    return _rows_by_name(lake, tuple(GOLD_VIEWS))


def daily_refresh(spark: SparkSession, tables_dir: str, root: str | None = None, effective_date: dt.date = EFFECTIVE_DATE) -> DataFrame:
    """The whole day: land pages, log the run, flatten to bronze, merge the four histories, publish gold views.

    Every ``*.json`` file among the pages is landed and merged. Steps are recorded under the day as they finish, so
    rerunning a day with the same ``root`` resumes at its first unfinished step, and the next day builds on the
    histories that the last one left. Only the ingestion dates that ``fhir_pages`` holds are flattened and merged.
    Returns the day's merge statistics of the four entities.
    """
    lake = _lake(spark, "daily_refresh", root)
    log = "refresh_progress"
    done = _done(lake, log)
    zone, day = lake.path("raw"), effective_date.isoformat()
    pages = read_input(spark, tables_dir, "fhir_pages")
    if f"{day} land" not in done:
        raw_zone.land_pages(pages, zone, fetched_only=False, pages_per_file=raw_zone.PAGES_PER_FILE)
        _record(lake, log, f"{day} land", zone)
    dates = [row.ingestion_date for row in pages.select("ingestion_date").distinct().collect()]
    landed = raw_zone.read_pages(spark, zone).where(F.col("ingestion_date").isin(dates))
    if f"{day} run_log" not in done:
        _log_run(lake, landed)
        _record(lake, log, f"{day} run_log")
    for spec in ENTITIES:
        seed_history(lake, tables_dir, spec, _merged_at(done, spec))

    def merge(spec: EntitySpec) -> SilverResult:
        # In the raw zone the folder is the resource_type partition, so this filter prunes whole folders.
        folder = landed.where(F.col("resource_type") == spec.resource_type)
        bronze_rows = load_bronze(lake, folder, spec, dates).where(F.col("ingestion_date").isin(dates))
        return merge_into_history(lake, spec, bronze_rows, effective_date)

    with ThreadPoolExecutor(len(ENTITIES)) as pool:
        runs = {pool.submit(merge, spec): spec for spec in ENTITIES if f"{day} {silver_table(spec)}" not in done}
        for run in as_completed(runs):
            if not run.exception():  # a log takes one writer at a time
                lake.append("merge_stats", run.result().stats, MERGE_STATS_SCHEMA)
                _record(lake, log, f"{day} {silver_table(runs[run])}", run.result().location)
    for run in runs:
        run.result()
    publish_views(lake)
    _record(lake, log, f"{day} publish")
    latest = F.max_by(F.struct(*MERGE_STATS_SCHEMA.fieldNames()), "run_timestamp").alias("last")
    return lake.read_log("merge_stats", MERGE_STATS_SCHEMA).groupBy("entity").agg(latest).select("last.*")


def refresh_all_days(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily job for every landed date in order, each on the histories that the last one left.

    Pages are landed and flattened once; a date's merges take its own partition of bronze and have the date as effective
    date. The four entities go through the dates side by side. A row per date and entity reports each committed merge, and
    a restart with the same ``root`` goes on with the first one that has no row. A date adds the versions that it begins to
    those of the dates before; the silver tables take them in after the last date. Only dates and counts reach the driver.
    """
    lake = _lake(spark, "refresh_all_days", root)
    pages, zone = read_input(spark, tables_dir, "fhir_pages"), lake.path("raw")
    if "land" not in _done(lake, "landing_progress"):
        raw_zone.land_pages(pages, zone, fetched_only=False, pages_per_file=raw_zone.PAGES_PER_FILE)
        _record(lake, "landing_progress", "land", zone)
    landed = raw_zone.read_pages(spark, zone)
    days = sorted(row.ingestion_date for row in pages.select("ingestion_date").distinct().collect())

    def log_runs() -> None:
        done = _done(lake, "run_log_progress")
        for day in days:
            if day not in done:
                _log_run(lake, landed.where(F.col("ingestion_date") == day))
                _record(lake, "run_log_progress", day)

    with ThreadPoolExecutor(len(ENTITIES) + 1) as pool:
        runs = [pool.submit(log_runs)]
        runs += [pool.submit(_merge_days, lake, tables_dir, landed, spec, days) for spec in ENTITIES]
    for run in runs:
        run.result()
    publish_views(lake)
    reports = (lake.read_log(_day_reports(spec), DAY_LOG_SCHEMA) for spec in ENTITIES)
    return reduce(DataFrame.unionByName, reports).select(*DAY_REPORT_SCHEMA.fieldNames())


def _day_reports(spec: EntitySpec) -> str:
    return f"day_reports_{spec.resource_type.lower()}"


def _merge_days(lake: Lakehouse, tables_dir: str, landed: DataFrame, spec: EntitySpec, days: list[str]) -> None:
    """Merge each day's bronze rows into the history of ``spec`` and report it, from the first day without a report on.

    A day writes the versions that it begins, and its report names their folder: both count from then on. After the last day
    they are put into the history, which is written once as a whole.
    """
    name, log = silver_table(spec), _day_reports(spec)
    seed_history(lake, tables_dir, spec, _merged_at(_done(lake, f"{name}_progress"), spec))
    stored, place = history_of(lake, spec), lake.location(name)
    reports = lake.read_log(log, DAY_LOG_SCHEMA).collect()
    waiting = [row for row in reports if row.history == place]  # not in the stored history yet
    folders = [row.versions for row in waiting if row.versions]

    def begun() -> DataFrame:
        schema = begun_schema(spec)
        return lake.spark.read.schema(schema).parquet(*folders) if folders else lake.spark.createDataFrame([], schema)

    left = sorted(set(days) - {row.ingestion_date for row in reports})
    if left:
        bronze_rows = load_bronze(lake, landed.where(F.col("resource_type") == spec.resource_type), spec, days)
        sizes = {row.ingestion_date: row["count"] for row in bronze_rows.groupBy("ingestion_date").count().collect()}
        known = lake.path("work", name, f"open-{new_run_id()}")
        timelines.open_hashes(stored, bronze_rows, spec).write.parquet(known)
        known_versions = lake.spark.read.parquet(known)
        if waiting:
            open_versions, total = max((row.total_versions, row.open_versions) for row in waiting)[::-1]
        else:
            open_versions, total = stored.agg(F.count_if("is_current"), F.count("*")).first()
    for day in left:
        batch = bronze_rows.where(F.col("ingestion_date") == day)
        folder, found = begin_versions(lake, spec, batch, known_versions, begun(), dt.date.fromisoformat(day))
        counts = [found[key] for key in ("new_records", "changed_records", "unchanged_records")]
        added = counts[0] + counts[1]
        open_versions, total = open_versions + added - found["closed"], total + added
        row = (day, spec.resource_type, sizes.get(day, 0), *counts, open_versions, total, folder if added else "", place)
        lake.append(log, lake.spark.createDataFrame([row], DAY_LOG_SCHEMA).coalesce(1), DAY_LOG_SCHEMA)
        folders += [folder] if added else []
    if folders:
        whole = lake.replace(name, timelines.with_begun(stored, begun(), spec), spec.history_schema)
        _record(lake, f"{name}_progress", f"{new_run_id()} {name}", whole)


VERSION_COLUMNS = ["id", "record_hash", "is_current", "valid_from", "valid_to"]


def _versions(lake: Lakehouse) -> DataFrame:
    """The versions of all four histories, without what they hold."""
    frames = [history_of(lake, spec).select(F.lit(spec.resource_type).alias("entity"), *VERSION_COLUMNS) for spec in ENTITIES]
    return reduce(DataFrame.unionByName, frames)


def rebuild_histories(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the four histories from the landed pages alone, with a version for each change from one date to another.

    Equals merging the dates one by one into empty histories, in one plan for each. Pages that can't be read are set aside.
    """
    lake = _lake(spark, "rebuild_histories", root)
    pages = read_input(spark, tables_dir, "fhir_pages")
    for spec in ENTITIES:
        nothing = spark.createDataFrame([], spec.history_schema)
        rebuilt = timelines.merged_by_day(nothing, load_bronze(lake, pages, spec), spec)
        lake.replace(silver_table(spec), rebuilt, spec.history_schema)
    return _versions(lake)


def merge_late_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the landed pages into the four histories by the day of their fetch, those that were landed late included.

    The histories are written anew, so that a late row can split a stored version or go before it.
    """
    lake = _lake(spark, "merge_late_pages", root)
    pages = read_input(spark, tables_dir, "fhir_pages")
    for spec in ENTITIES:
        seed_history(lake, tables_dir, spec)
        placed = timelines.placed_by_day(history_of(lake, spec), load_bronze(lake, pages, spec), spec)
        lake.replace(silver_table(spec), placed, spec.history_schema)
    return _versions(lake)


def withdraw_load(spark: SparkSession, tables_dir: str, root: str | None = None, day: str = WITHDRAWN_DAY) -> DataFrame:
    """Take back what the pages of one ingestion date brought, as if they had never been landed.

    A lake that holds nothing yet is loaded first. The date's bronze rows and rejects go, and the histories are built again
    from the stored ones in ``tables_dir`` and the bronze rows of all other dates. The gold views follow them.
    """
    lake = _lake(spark, "withdraw_load", root)
    pages = read_input(spark, tables_dir, "fhir_pages")
    for spec in ENTITIES:
        stored = read_input(spark, tables_dir, spec.history_table)
        if not lake.exists(silver_table(spec)):
            loaded = timelines.merged_by_day(stored, load_bronze(lake, pages, spec), spec)
            lake.replace(silver_table(spec), loaded, spec.history_schema)
        rows = lake.read_partitioned(spec.bronze_table, spec.bronze_schema)
        others = timelines.merged_by_day(stored, rows.where(F.col("ingestion_date") != day), spec)
        lake.replace(silver_table(spec), others, spec.history_schema)
        drop_day(lake, spec, day)
    publish_views(lake)
    return _versions(lake)


def _landed_zone(spark: SparkSession, tables_dir: str, job: str) -> tuple[Lakehouse, str]:
    lake = _lake(spark, job, None)
    zone = lake.path("raw")
    raw_zone.land_pages(read_input(spark, tables_dir, "fhir_pages"), zone, fetched_only=False, pages_per_file=raw_zone.PAGES_PER_FILE)
    return lake, zone


def stream_bronze_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the pages, then flatten Observation page files as a stream."""
    from medlake.streaming import pages as streams

    lake, zone = _landed_zone(spark, tables_dir, "stream_bronze_observation")
    return streams.stream_bronze(spark, zone, lake.path("streams", "bronze_observation"))


def streaming_observation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from medlake.streaming import pages as streams

    lake, zone = _landed_zone(spark, tables_dir, "streaming_observation_summary")
    return streams.streaming_observation_summary(spark, zone, lake.path("streams", "observation_summary"))


def stream_entry_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from medlake.streaming import pages as streams

    lake, zone = _landed_zone(spark, tables_dir, "stream_entry_counts_hourly")
    return streams.stream_entry_counts_hourly(spark, zone, lake.path("streams", "entry_counts_hourly"))


def stream_silver_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    from medlake.streaming import pages as streams

    lake, zone = _landed_zone(spark, tables_dir, "stream_silver_patient")
    seed_history(lake, tables_dir, PATIENT)
    return streams.stream_silver(spark, zone, lake, PATIENT, EFFECTIVE_DATE)
