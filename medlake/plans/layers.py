"""Bronze and silver steps that write layers: flatten to a partitioned bronze table with rejects, then merge."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.operators.flatten import bronze
from medlake.operators.history import classify_changes, initial_load, latest_batch, latest_hashes, scd2_merge
from medlake.operators.timelines import label_changes
from medlake.plans.session import use_utc, work_root
from medlake.sources.pages import in_folder, rejected_pages
from medlake.sources.tables import Lakehouse, new_run_id
from medlake.specs import EntitySpec

REJECTS_TABLE = "rejected_pages"
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("resource_type", T.StringType()),
        T.StructField("body_chars", T.IntegerType()),
        T.StructField("ingestion_date", T.StringType()),
    ]
)
MERGE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("new_records", T.LongType()),
        T.StructField("changed_records", T.LongType()),
        T.StructField("unchanged_records", T.LongType()),
        T.StructField("run_timestamp", T.TimestampType()),
    ]
)


def load_bronze(lake: Lakehouse, pages: DataFrame, spec: EntitySpec, days: list[str] | None = None) -> DataFrame:
    """Flatten one resource folder into its bronze table and set rejected pages aside next to it.

    The bronze table is partitioned by ``ingestion_date``; a rerun replaces the dates that ``pages`` has, those without any
    bronze row or reject included. ``days`` names those dates where they are known, which saves reading all pages for them.
    Returns the stored bronze rows, read back with the explicit schema.
    """
    folder = in_folder(pages, spec.resource_type)
    if days is None:
        days = [row.ingestion_date for row in folder.select("ingestion_date").distinct().collect()]
    lake.overwrite_partitions(spec.bronze_table, bronze(pages, spec), spec.bronze_schema, days)
    lake.overwrite_partitions(f"{REJECTS_TABLE}_{spec.resource_type.lower()}", rejected_pages(folder), REJECTS_SCHEMA, days)
    return lake.read_partitioned(spec.bronze_table, spec.bronze_schema)


def drop_day(lake: Lakehouse, spec: EntitySpec, day: str) -> None:
    """Remove a date's bronze rows and rejects."""
    for name, schema in ((spec.bronze_table, spec.bronze_schema), (f"{REJECTS_TABLE}_{spec.resource_type.lower()}", REJECTS_SCHEMA)):
        lake.overwrite_partitions(name, lake.spark.createDataFrame([], schema), schema, [day])


@dataclass
class SilverResult:
    """A merged history, where it is stored, and the merge's counts as one row."""

    history: DataFrame
    location: str
    stats: DataFrame


def silver_table(spec: EntitySpec) -> str:
    return f"silver_{spec.resource_type.lower()}"


def first_history(lake: Lakehouse, spec: EntitySpec, bronze_rows: DataFrame, effective_date: dt.date) -> SilverResult:
    """Make the latest batch of ``bronze_rows`` the first history; refuses where one exists."""
    name, counts = silver_table(spec), Observation(f"first_{uuid.uuid4().hex}")
    if lake.exists(name):
        raise ValueError(f"{name} exists already")
    rows = initial_load(latest_batch(bronze_rows, spec), spec, effective_date)
    location = lake.replace(name, rows.observe(counts, F.count(F.lit(1)).alias("new_records")), spec.history_schema)
    return SilverResult(lake.table(name), location, _stats(lake, spec, counts.get))


def merge_into_history(lake: Lakehouse, spec: EntitySpec, bronze_rows: DataFrame, effective_date: dt.date) -> SilverResult:
    """Merge the latest batch of ``bronze_rows`` into the entity's silver table, or make it the first history.

    The classification is written first (one narrow row per batch key), which cuts the lineage; its counts are observed
    metrics of that same write. Whole rows are gathered for new and changed keys only, and closed versions are copied
    without a shuffle. The table points to the new history once that is written as a whole; without new or changed keys it
    stays where it is. A batch from before the version that it would close is refused: see ``timelines.placed_by_day``.
    """
    name = silver_table(spec)
    if not lake.exists(name):
        return first_history(lake, spec, bronze_rows, effective_date)
    history = lake.table(name)
    classified_path = lake.path("work", name, f"classified-{new_run_id()}")
    counts, ct = Observation(f"merge_{uuid.uuid4().hex}"), F.col("change_type")
    late = (ct == "changed") & (F.col("open_since") > F.lit(effective_date))
    classify_changes(latest_hashes(bronze_rows, spec), history, spec).observe(
        counts,
        F.count_if(ct == "new").alias("new_records"),
        F.count_if(ct == "changed").alias("changed_records"),
        F.count_if(ct == "unchanged").alias("unchanged_records"),
        F.count_if(late).alias("late"),
    ).write.parquet(classified_path)
    found = counts.get
    if found["late"]:
        raise ValueError(f"{found['late']} ids of {name} have versions from after {effective_date}")
    location = ""
    if found["new_records"] or found["changed_records"]:
        moved = lake.spark.read.parquet(classified_path).where(ct != "unchanged")
        batch = latest_batch(bronze_rows.join(moved.select("id"), "id", "left_semi"), spec)
        merged = scd2_merge(history, batch, spec, effective_date, classified=moved)
        location = lake.replace(name, merged.history, spec.history_schema)
    return SilverResult(lake.table(name), location, _stats(lake, spec, found))


def begin_versions(
    lake: Lakehouse, spec: EntitySpec, bronze_rows: DataFrame, stored: DataFrame, begun: DataFrame, effective_date: dt.date
) -> tuple[str, dict[str, int]]:
    """Merge the latest batch of ``bronze_rows`` by writing only the versions that it begins; returns their folder and counts.

    ``stored`` and ``begun`` are as in ``timelines.label_changes``, and ``timelines.with_begun`` gives the whole history. As in
    ``merge_into_history``, a batch from before the version that it would close is refused.
    """
    name, ct = silver_table(spec), F.col("change_type")
    counts, location = Observation(f"begun_{uuid.uuid4().hex}"), lake.path("tables", f"{name}_begun", new_run_id())
    label_changes(latest_batch(bronze_rows, spec), stored, begun).observe(
        counts,
        *(F.count_if(ct == kind).alias(f"{kind}_records") for kind in ("new", "changed", "unchanged")),
        F.sum(F.when(ct == "changed", F.col("open_versions")).otherwise(0)).alias("closed"),
        F.count_if((ct == "changed") & (F.col("open_since") > F.lit(effective_date))).alias("late"),
    ).where(ct != "unchanged").withColumn("valid_from", F.lit(effective_date)).select(*begun_schema(spec).fieldNames()).write.parquet(location)
    found = {key: counts.get.get(key) or 0 for key in ("new_records", "changed_records", "unchanged_records", "closed", "late")}
    if found["late"]:
        raise ValueError(f"{found['late']} ids of {name} have versions from after {effective_date}")
    return location, found


def begun_schema(spec: EntitySpec) -> T.StructType:
    return T.StructType([field for field in spec.history_schema.fields if field.name not in ("is_current", "valid_to")])


def _stats(lake: Lakehouse, spec: EntitySpec, counts: dict[str, int]) -> DataFrame:
    numbers = [counts.get(name, 0) for name in ("new_records", "changed_records", "unchanged_records")]
    return lake.spark.createDataFrame([(spec.resource_type, *numbers, dt.datetime.now(dt.timezone.utc))], MERGE_STATS_SCHEMA)


def open_lakehouse(spark, job: str, root: str | None = None) -> Lakehouse:
    """The lakehouse of one job: ``root`` when given (reruns resume there), else a fresh run folder under the
    session's shared work folder."""
    use_utc(spark)
    if root is None:
        run_id = new_run_id()
        return Lakehouse(spark, f"{work_root(spark)}/medlake/{job}/{run_id}", f"medlake_{job}_{run_id}")
    digest = hashlib.md5(root.rstrip("/").encode()).hexdigest()  # tells roots with the same ending apart
    return Lakehouse(spark, root, "medlake_" + "".join(ch if ch.isalnum() else "_" for ch in root)[-60:] + f"_{digest}")


def seed_history(lake: Lakehouse, tables_dir: str, spec: EntitySpec, location: str = "") -> None:
    """Let the silver table begin with the history stored in ``tables_dir``, read in place, unless it exists.

    ``location`` is that of a newer history, for a catalog that has forgotten the table.
    """
    if not lake.exists(silver_table(spec)):
        stored = f"{tables_dir.rstrip('/')}/{spec.history_table}.parquet"
        lake.point(silver_table(spec), location or stored, spec.history_schema)


def history_of(lake: Lakehouse, spec: EntitySpec) -> DataFrame:
    """The lake's whole history of ``spec``."""
    return lake.table(silver_table(spec))
