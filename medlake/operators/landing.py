"""What each load received: entry counts, repeated resources, update times and clinical time texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.functions import parse_clinical_time
from medlake.sources.pages import entry_headers, page_entries, parsed_once


def entries_by_type(pages: DataFrame) -> DataFrame:
    """Entries per resource folder, ingestion date and entry resource type, with distinct resource ids."""
    return (
        entry_headers(pages)
        .groupBy(F.col("resource_type").alias("folder_type"), "ingestion_date", "entry_type")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("resource_id").alias("distinct_ids"))
    )


def duplicate_entries_across_pages(pages: DataFrame) -> DataFrame:
    """Resources carried by more than one entry, with how many page files and date folders carry them.

    Entries are first counted per (resource, page file); a file lies in one date folder, so pages are those rows
    and only the date count needs a distinct aggregate, over far fewer rows than the entries.
    """
    per_file = (
        entry_headers(pages)
        .where(F.col("resource_json").isNotNull() & F.col("resource_id").isNotNull())
        .groupBy("entry_type", "resource_id", "file_path", "ingestion_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_file.groupBy("entry_type", "resource_id")
        .agg(
            F.sum("n").alias("entries"),
            F.count(F.lit(1)).alias("pages"),
            F.count_distinct("ingestion_date").alias("dates"),
        )
        .where(F.col("entries") > 1)
    )


def changed_since(pages: DataFrame, since: dt.datetime) -> DataFrame:
    """Resources whose latest ``meta.lastUpdated`` over all their entries is at or after ``since``."""
    return (
        entry_headers(pages)
        .where(F.col("resource_json").isNotNull() & F.col("resource_id").isNotNull())
        .groupBy("entry_type", "resource_id")
        .agg(F.max(parse_clinical_time("last_updated_text")).alias("last_updated"))
        .where(F.col("last_updated") >= F.lit(since).cast(T.TimestampType()))
    )


_TIME_FIELDS = "resourceType string, period struct<start:string,end:string>, effectiveDateTime string, onsetDateTime string"


def parse_clinical_times(pages: DataFrame) -> DataFrame:
    """Every distinct clinical date-time text in landed resources, its UTC reading and how many entries carry it.

    Texts are Encounter ``period.start``/``period.end``, Observation ``effectiveDateTime`` and Condition
    ``onsetDateTime``, in any folder. An entry carrying the same text twice counts once.
    """
    r = F.col("_r")
    kind = r["resourceType"]
    texts = (
        F.when(kind == "Encounter", F.array(r["period"]["start"], r["period"]["end"]))
        .when(kind == "Observation", F.array(r["effectiveDateTime"]))
        .when(kind == "Condition", F.array(r["onsetDateTime"]))
    )
    per_entry = (
        page_entries(pages)
        .where(F.col("resource_json").isNotNull())
        .transform(lambda d: parsed_once(d, "_r", F.from_json("resource_json", _TIME_FIELDS)))
        .select(F.explode(F.array_distinct(F.filter(texts, lambda x: x.isNotNull()))).alias("raw_text"))
    )
    return (
        per_entry.groupBy("raw_text")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("raw_text", parse_clinical_time("raw_text").alias("parsed"), "occurrences")
    )


def entry_counts_per_resource(pages: DataFrame) -> DataFrame:
    """Entries per folder resource type and date, used by the run log."""
    return page_entries(pages).groupBy("resource_type", "ingestion_date").count()
