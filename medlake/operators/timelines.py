"""Histories from dated rows in one plan, however many days they cover.

``merged_by_day`` gives what merging one day after another gives, without writing a history for each. ``label_changes`` and
``with_begun`` do the same for a day at a time, keeping only the versions that each has begun. ``placed_by_day`` puts
rows that arrive late among the stored versions, by the day on which they were fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.operators.history import current, effective_hash, with_record_hash
from medlake.specs import EntitySpec


def daily_batches(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """For each id and ingestion date the row that ``history.latest_batch`` would choose among the date's rows.

    Rows are dealt out by id alone, so that what follows for each id needs no further shuffle of whole rows.
    """
    hashed = with_record_hash(bronze.where("id IS NOT NULL").repartition("id"), spec)
    keys = ["id", "ingestion_date"]
    rest = [c for c in spec.bronze_columns if c not in (*keys, "extraction_timestamp")]
    best = F.max(F.struct("extraction_timestamp", "record_hash", *rest)).alias("best")
    return hashed.groupBy(*keys).agg(best).select(*keys, "best.*")


def merged_by_day(history: DataFrame, bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """The history after merging the rows of each ingestion date in turn, effective on that date.

    An id keeps its stored open versions while its batches carry the hash of one of them. The first batch with another hash
    ends them all and begins a version, and so does from then on every batch that differs from the one before it.
    """
    stored = history.withColumn("record_hash", effective_hash(spec))
    known = current(stored).groupBy("id").agg(F.collect_set("record_hash").alias("known"))
    other = ~F.coalesce(F.array_contains("known", F.col("record_hash")), F.lit(False))
    days = daily_batches(bronze, spec).join(known, "id", "left").withColumn("other", other)
    by_day = Window.partitionBy("id").orderBy("ingestion_date")
    begun = F.max("other").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(begun, F.col("record_hash") != F.lag("record_hash").over(by_day)).otherwise(F.col("other"))
    return with_begun(history, days.withColumn("begins", begins).where("begins").withColumn("valid_from", F.to_date("ingestion_date")), spec)


def with_begun(history: DataFrame, begun: DataFrame, spec: EntitySpec) -> DataFrame:
    """The history with the versions that merges have begun since: bronze rows with ``record_hash`` and ``valid_from``.

    The first one of an id ends all its open versions in ``history``, and each one after it the one before.
    """
    by_day = Window.partitionBy("id").orderBy("valid_from")
    opened = begun.withColumn("valid_to", F.lead("valid_from").over(by_day)).withColumn("is_current", F.col("valid_to").isNull())
    ends = begun.groupBy("id").agg(F.min("valid_from").alias("end"))
    before = current(history).join(ends, "id", "left").withColumns(
        {"valid_to": F.coalesce("end", "valid_to"), "is_current": F.col("end").isNull()}
    )
    parts = [part.select(*spec.history_columns) for part in (history.where("NOT is_current"), before, opened)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def open_hashes(history: DataFrame, ids: DataFrame, spec: EntitySpec) -> DataFrame:
    """``id``, ``record_hash`` and ``valid_from`` of the open versions whose id is among ``ids``, repeats included."""
    return current(history).select("id", effective_hash(spec).alias("record_hash"), "valid_from").join(ids.select("id"), "id", "left_semi")


def label_changes(batch: DataFrame, stored: DataFrame, begun: DataFrame) -> DataFrame:
    """A latest batch with ``change_type``, ``open_versions`` and ``open_since``, as ``history.classify_keys`` has them.

    ``stored`` are the open versions of a history (see ``open_hashes``). Where an id has a version in ``begun``, which merges
    have begun since, the last of those is its only open one.
    """
    columns = ["id", "record_hash", "valid_from"]
    versions = stored.select(*columns, F.lit(False).alias("fresh")).union(begun.select(*columns, F.lit(True)))
    known = versions.groupBy("id").agg(
        F.max(F.struct("fresh", "valid_from", F.col("record_hash").alias("hash"))).alias("last"),
        F.collect_set("record_hash").alias("hashes"),
        F.count("*").alias("n"),
    )
    value, fresh = F.col("record_hash"), F.col("last.fresh")
    same = F.when(fresh, F.col("last.hash") == value).otherwise(F.array_contains("hashes", value))
    return batch.join(known, "id", "left").select(
        *batch.columns,
        F.when(F.col("n").isNull(), "new").when(same, "unchanged").otherwise("changed").alias("change_type"),
        F.when(fresh, 1).otherwise(F.coalesce("n", F.lit(0))).alias("open_versions"),
        F.col("last.valid_from").alias("open_since"),
    )


def placed_by_day(history: DataFrame, bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """One version for each stretch of days on which an id has the same tracked values, stored and landed rows together.

    A stored row counts from its ``valid_from``, a landed one from the UTC day of its fetch, or its ingestion date where that
    is missing. Where several rows of an id begin on a day, landed ones go before stored ones, then the latest fetched. A
    stored end counts unless another stored row of the id is valid then or a landed one begins. Rows without an id and
    stored rows of no length are left out. The order in which pages are landed makes no difference.
    """
    rest = [c for c in spec.bronze_columns if c not in ("id", "extraction_timestamp")]
    stored = history.where("id IS NOT NULL AND valid_from < coalesce(valid_to, DATE'9999-12-31')")
    stored = stored.withColumn("record_hash", effective_hash(spec))
    landed = with_record_hash(bronze.where("id IS NOT NULL"), spec)

    def row(is_landed: bool):
        return F.struct(F.lit(is_landed).alias("landed"), "extraction_timestamp", "record_hash", *rest).alias("row")

    fetched = F.coalesce(F.to_date("extraction_timestamp"), F.to_date("ingestion_date")).alias("day")
    begins = stored.select("id", F.col("valid_from").alias("day"), row(False), F.lit(1).alias("valid"))
    ends = stored.where("valid_to IS NOT NULL").select("id", "valid_to", F.lit(None), F.lit(-1))
    days = (
        begins.union(ends)
        .union(landed.select("id", fetched, row(True), F.lit(0)))
        .groupBy("id", "day")
        .agg(F.max("row").alias("row"), F.sum("valid").alias("valid"))
    )
    by_day = Window.partitionBy("id").orderBy("day")
    counted = days.withColumn("valid", F.sum("valid").over(by_day)).where("row IS NOT NULL OR valid = 0")
    value = F.col("row.record_hash")
    changes = counted.withColumn("same", value.eqNullSafe(F.lag(value).over(by_day))).where("row IS NULL OR NOT same")
    spans = changes.withColumn("valid_to", F.lead("day").over(by_day)).where("row IS NOT NULL")
    versions = spans.select("id", "row.*", F.col("day").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    return versions.select(*spec.history_columns)
