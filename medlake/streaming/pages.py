"""Streams over the raw zone: bronze Observation rows, a running measurement summary, hourly entry counts and a
micro-batch Patient merge.

Each stream reads raw-zone files with the file source (``*.json`` only) and keeps its progress in a checkpoint
inside the job's own folder, so a restart resumes without reading a file twice or skipping one. Results are
written by ``foreachBatch`` to a folder named after the batch id with overwrite, so a retried batch replaces
its own output instead of duplicating it.

A page can be landed again, as a new file with the same or new content. Every result row therefore names its page, and
of each page the rows of its latest batch count. Summaries are kept as one partial per page, which can be replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.functions import parse_clinical_time, quantity_value
from medlake.operators.flatten import bronze
from medlake.operators.history import not_older_than_open
from medlake.plans.layers import MERGE_STATS_SCHEMA, history_of, merge_into_history, silver_table
from medlake.sources import raw_zone
from medlake.sources.pages import entry_headers, rejected_pages
from medlake.sources.tables import Lakehouse, read_or_empty
from medlake.specs import OBSERVATION, PATIENT, EntitySpec


#: Size of the files in a micro-batch, unless a job sets their number: what a batch holds stays the same however many arrive.
BYTES_PER_TRIGGER = 1 << 30


def page_stream(
    spark: SparkSession, zone: str, max_files_per_trigger: int | None = None, resource_type: str | None = None
) -> DataFrame:
    """Raw-zone page files as a stream in the page-table layout; partition folders fill resource and date."""
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    path = zone if resource_type is None else f"{zone}/resource_type={resource_type}"
    schema = raw_zone.RAW_SCHEMA if resource_type is None else T.StructType(
        [f for f in raw_zone.RAW_SCHEMA.fields if f.name != "resource_type"]
    )
    raw = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", "*.json")
        .option("timestampFormat", raw_zone.TIME_FORMAT)
        .option(*limit)
        .json(path)
    )
    if resource_type is not None:
        raw = raw.withColumn("resource_type", F.lit(resource_type))
    return raw_zone.with_page_columns(raw)


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _current_rows(
    spark: SparkSession, stream: DataFrame, out: str, rows_of: Callable[[DataFrame], DataFrame], schema: str | T.StructType,
    rejects: bool = False,
) -> DataFrame:
    """Run ``rows_of`` (which keeps ``file_path``) on arriving pages; returns the rows of each page's latest batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.select("file_path").distinct().write.mode("overwrite").parquet(f"{out}/pages/batch={batch_id}")
        rows_of(batch).write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        if rejects:
            rejected_pages(batch).write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
        batch.unpersist()

    _run(stream, f"{out}/_checkpoint", handle)
    batch = T.StructField("batch", T.LongType())
    fields = (schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)).fields
    path = T.StructField("file_path", T.StringType())
    pages = read_or_empty(spark, f"{out}/pages", T.StructType([path, batch]))
    rows = read_or_empty(spark, f"{out}/rows", T.StructType([path, *fields, batch]))
    again = pages.groupBy("file_path").agg(F.max("batch").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n")
    if not again.isEmpty():  # rows are shuffled only if some were replaced
        rows = rows.join(again, "file_path", "left").where("latest IS NULL OR batch = latest")
    return rows.select(*(field.name for field in fields))


def stream_bronze(spark: SparkSession, zone: str, out: str, spec: EntitySpec = OBSERVATION, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten arriving page files of one resource folder into bronze rows (rejects set aside); returns the table."""
    rows_of = lambda pages: bronze(pages, spec, source_file=True).withColumnRenamed("source_file", "file_path")
    stream = page_stream(spark, zone, max_files_per_trigger, spec.resource_type)
    return _current_rows(spark, stream, out, rows_of, spec.bronze_schema, rejects=True)


def streaming_observation_summary(spark: SparkSession, zone: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per code and unit summary of every Observation row (all versions and repeats) with a value.

    Partials are kept by subject, which makes distinct patients exact.
    """
    v = quantity_value("value_quantity")
    keys = ["code_code", "value_unit", "subject_reference"]

    def partials_of(pages: DataFrame) -> DataFrame:
        rows = bronze(pages, OBSERVATION, source_file=True).where(F.col("value_quantity").isNotNull())
        return rows.groupBy(F.col("source_file").alias("file_path"), *keys).agg(
            F.count(F.lit(1)).alias("n"), F.count(v).alias("nv"), F.sum(v).alias("sv"), F.min(v).alias("lo"), F.max(v).alias("hi")
        )

    stream = page_stream(spark, zone, max_files_per_trigger, "Observation")
    schema = "code_code string, value_unit string, subject_reference string, n long, nv long, sv double, lo double, hi double"
    partials = _current_rows(spark, stream, out, partials_of, schema)
    by_subject = partials.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("n", "nv", "sv")), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return by_subject.groupBy("code_code", "value_unit").agg(
        F.sum("n").cast("long").alias("observation_count"),
        F.count("subject_reference").cast("long").alias("unique_patients"),
        (F.sum("sv") / F.sum("nv")).alias("avg_value"),
        F.min("lo").alias("min_value"),
        F.max("hi").alias("max_value"),
    )


def stream_entry_counts_hourly(spark: SparkSession, zone: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Entries per resource type and UTC hour of ``meta.lastUpdated``, counted as page files arrive, however late."""
    hour = F.date_trunc("hour", parse_clinical_time("last_updated_text")).alias("hour_start")

    def counts_of(pages: DataFrame) -> DataFrame:
        entries = entry_headers(pages).where(F.col("resource_json").isNotNull())
        return entries.groupBy("file_path", "entry_type", hour).agg(F.count(F.lit(1)).alias("entries"))

    stream = page_stream(spark, zone, max_files_per_trigger)
    counts = _current_rows(spark, stream, out, counts_of, "entry_type string, hour_start timestamp, entries long")
    return counts.groupBy("entry_type", "hour_start").agg(F.sum("entries").alias("entries"))


def stream_silver(
    spark: SparkSession, zone: str, lake: Lakehouse, spec: EntitySpec = PATIENT, effective_date: dt.date | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge each micro-batch of arriving page files into the history, one new history version per batch.

    Merging a retried batch again changes nothing. Files may arrive in any order, so batch rows older than an id's open
    version (by ingestion date, then fetch time) are dropped instead of replacing it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = bronze(batch, spec)
        if lake.exists(silver_table(spec)):
            rows = not_older_than_open(rows, history_of(lake, spec))
        day = effective_date or dt.datetime.now(dt.timezone.utc).date()
        result = merge_into_history(lake, spec, rows, day)
        lake.append("merge_stats", result.stats, MERGE_STATS_SCHEMA)

    _run(page_stream(spark, zone, max_files_per_trigger, spec.resource_type), lake.path("streams", spec.history_table, "_checkpoint"), handle)
    return history_of(lake, spec)
