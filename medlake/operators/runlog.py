"""Ingestion run log: one row per configured resource and ingestion date, with entry count and status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.sources.pages import page_manifest
from medlake.specs import RUN_LOG_SCHEMA

RESOURCES = ["Patient", "Encounter", "Observation", "Condition"]


def ingest_run_log(pages: DataFrame, run_time: dt.datetime, resources: list[str] = RESOURCES) -> DataFrame:
    """Log rows for every configured resource and every ingestion date present in ``pages``.

    ``record_count`` sums the entries of the parseable ``*.json`` pages of that folder and date (0 when none);
    ``status`` is SUCCESS when every such page parses (or there are none), FAILED when none does, else PARTIAL.
    ``log_id`` is ``raw_<resource>_`` + the ingestion date's yyyyMMdd + the run's HHmmss, unique per row.
    """
    manifest = page_manifest(pages)
    per_group = manifest.groupBy(F.col("resource_type").alias("resource"), F.col("partition_date").alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("_pages"),
        F.count("entry_count").alias("_parsed"),
        F.sum("entry_count").alias("_entries"),
        F.max("extraction_timestamp").alias("timestamp"),
    )
    grid = pages.select("ingestion_date").distinct().select(
        "ingestion_date", F.explode(F.array(*[F.lit(r) for r in resources])).alias("resource")
    )
    status = (
        F.when(F.coalesce("_pages", F.lit(0)) == F.coalesce("_parsed", F.lit(0)), "SUCCESS")
        .when(F.col("_parsed") == 0, "FAILED")
        .otherwise("PARTIAL")
    )
    stamp = F.concat(F.regexp_replace("ingestion_date", "-", ""), F.lit(run_time.strftime("%H%M%S")))
    return grid.join(per_group, ["resource", "ingestion_date"], "left").select(
        F.concat(F.lit("raw_"), F.col("resource"), F.lit("_"), stamp).alias("log_id"),
        F.lit("raw_ingestion").alias("pipeline"),
        "resource",
        "ingestion_date",
        F.lit("raw").alias("layer"),
        "timestamp",
        status.alias("status"),
        F.coalesce("_entries", F.lit(0)).cast(T.IntegerType()).alias("record_count"),
    ).select(*RUN_LOG_SCHEMA.fieldNames())
