"""Silver: type-2 slowly changing dimension histories.

A history holds one row per stored version with ``record_hash``, ``is_current``, ``valid_from`` and ``valid_to``
(exclusive end, NULL while open). The merge derives both the closing of old versions and the new versions from
one snapshot of the open rows, so a changed key always gets its replacement row. Closed rows never enter a join:
they are unioned back untouched, which keeps the shuffle to the open rows and the batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.functions import record_hash
from medlake.specs import EntitySpec

ORDER_COLUMNS = ("ingestion_date", "extraction_timestamp", "record_hash")


def computed_hash(spec: EntitySpec, null_safe: bool = False) -> Column:
    """The change-detection hash of a row's tracked columns."""
    return record_hash([(F.col(c), t) for c, t in spec.tracked_typed()], null_safe=null_safe)


def effective_hash(spec: EntitySpec) -> Column:
    """Stored ``record_hash``, or the computed one where it is NULL."""
    return F.coalesce(F.col("record_hash"), computed_hash(spec))


def table_hash(rows: DataFrame, tracked: Sequence[str]) -> Column:
    """The hash of any table's ``tracked`` columns; a stored ``record_hash`` comes first where there is one."""
    own = record_hash([(F.col(c), rows.schema[c].dataType) for c in tracked])
    return F.coalesce(F.col("record_hash"), own) if "record_hash" in rows.columns else own


def with_record_hash(rows: DataFrame, spec: EntitySpec, null_safe: bool = False) -> DataFrame:
    return rows.withColumn("record_hash", computed_hash(spec, null_safe))


def latest_hashes(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """``id`` and ``record_hash`` of the rows that ``latest_batch`` chooses; no other column crosses the shuffle."""
    hashed = with_record_hash(bronze.where(F.col("id").isNotNull()), spec)
    best = hashed.groupBy("id").agg(F.max(F.struct(*ORDER_COLUMNS)).alias("_b"))
    return best.select("id", F.col("_b.record_hash").alias("record_hash"))


def latest_batch(bronze: DataFrame, spec: EntitySpec, null_safe: bool = False) -> DataFrame:
    """One row per non-NULL id: latest ``ingestion_date``, then ``extraction_timestamp``, then greatest hash.

    Implemented as ``max(struct(order keys, other columns))`` per id rather than a window: the aggregate combines
    map-side, so an id repeated across many pages is reduced before the shuffle instead of landing in one task.
    """
    hashed = with_record_hash(bronze.where(F.col("id").isNotNull()), spec, null_safe)
    out_cols = [*spec.bronze_columns, "record_hash"]
    rest = [c for c in out_cols if c not in ORDER_COLUMNS and c != "id"]
    best = hashed.groupBy("id").agg(F.max(F.struct(*ORDER_COLUMNS, *rest)).alias("_b"))
    return best.select(*[F.col("id") if c == "id" else F.col(f"_b.{c}").alias(c) for c in out_cols])


def not_older_than_open(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows whose (ingestion_date, extraction_timestamp) is not older than their id's open versions.

    Streams deliver files in any order; this keeps a late, older page from replacing a newer open version.
    Open versions are reduced to one (id, latest lineage) row with a map-side-combined max before the join.
    """
    seen = current(history).groupBy("id").agg(F.max(F.struct("ingestion_date", "extraction_timestamp")).alias("_seen"))
    lineage = F.struct(rows["ingestion_date"], rows["extraction_timestamp"])
    kept = rows.join(seen, "id", "left").where(F.col("_seen").isNull() | (lineage >= F.col("_seen")))
    return kept.drop("_seen")


def stamp_versions(rows: DataFrame, valid_from: dt.date, is_current: bool = True) -> DataFrame:
    """Add the version columns to hashed rows: open from ``valid_from``."""
    return rows.withColumns(
        {
            "is_current": F.lit(is_current),
            "valid_from": F.lit(valid_from).cast(T.DateType()),
            "valid_to": F.lit(None).cast(T.DateType()),
        }
    )


def initial_load(batch: DataFrame, spec: EntitySpec, effective_date: dt.date) -> DataFrame:
    """A first history from a latest batch: every key is new and open from ``effective_date``."""
    return stamp_versions(batch, effective_date).select(*spec.history_columns)


def classify_changes(batch: DataFrame, history: DataFrame, spec: EntitySpec) -> DataFrame:
    """Label each batch id against the open stored versions (see ``classify_keys``)."""
    return classify_keys(batch, history, ["id"], spec.tracked)


def classify_keys(batch: DataFrame, history: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Label each key of ``batch`` (one row per key, with ``record_hash``) against the open stored versions.

    ``new``: no open version (even with closed ones); ``unchanged``: some open version has the batch hash;
    ``changed``: otherwise. ``open_versions`` counts the key's open rows, repeats included, and ``open_since`` is the day on
    which the last of them began. Open rows are first reduced to (key, hash, count) with a map-side combine, so repeated or
    skewed keys shrink before the join.
    """
    open_hashes = (
        current(history)
        .select(*keys, table_hash(history, tracked).alias("open_hash"), "valid_from")
        .groupBy(*keys, "open_hash")
        .agg(F.count(F.lit(1)).alias("n"), F.max("valid_from").alias("since"))
    )
    flags = (
        batch.select(*keys, F.col("record_hash").alias("batch_hash"))
        .join(open_hashes, [*keys], "left")
        .groupBy(*keys, "batch_hash")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast(T.LongType()).alias("open_versions"),
            F.max(F.col("open_hash") == F.col("batch_hash")).alias("_match"),
            F.max("since").alias("open_since"),
        )
    )
    change = (
        F.when(F.col("open_versions") == 0, "new").when(F.col("_match"), "unchanged").otherwise("changed")
    )
    return flags.select(*keys, change.alias("change_type"), "batch_hash", "open_versions", "open_since")


def merge_counts(classified: DataFrame) -> DataFrame:
    """new, changed and unchanged key counts of a classification, as one row."""
    ct = F.col("change_type")
    return classified.agg(
        F.count_if(ct == "new").alias("new_records"),
        F.count_if(ct == "changed").alias("changed_records"),
        F.count_if(ct == "unchanged").alias("unchanged_records"),
    )


@dataclass
class MergeResult:
    """The new history, the per-key classification, and the two parts a split store writes: the open versions
    closed by this merge and the open versions after it (kept and inserted)."""

    history: DataFrame
    classified: DataFrame
    newly_closed: DataFrame
    still_open: DataFrame


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    spec: EntitySpec,
    effective_date: dt.date,
    classified: DataFrame | None = None,
) -> MergeResult:
    """Merge a latest batch (one row per id, with ``record_hash``) into an entity's history (see ``merge_versions``)."""
    stored = history.select(*spec.history_columns)
    return merge_versions(stored, batch, ["id"], spec.tracked, effective_date, classified)


def merge_versions(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    effective_date: dt.date,
    classified: DataFrame | None = None,
) -> MergeResult:
    """Merge ``batch`` into a history of any table, on the columns ``keys``.

    ``history`` has the table's columns with ``is_current``, ``valid_from`` and ``valid_to``; where it has no
    ``record_hash``, one is computed from the ``tracked`` columns. ``batch`` has one row per key and no NULL in a key.

    New keys get an open row; changed keys have every open version closed at ``effective_date`` and get an open
    row carrying the batch; unchanged keys, keys absent from the batch and closed rows are returned as they are.
    Merging the same batch again changes nothing. A ``classified`` frame computed (and stored) earlier by
    ``classify_keys`` on the same inputs may be passed in to avoid recomputing it. Only open rows take part
    in the join; ``history`` may also be just the open rows, in which case ``history`` of the result is the
    new open and newly closed rows.
    """
    if "record_hash" not in history.columns:
        history = history.withColumn("record_hash", table_hash(history, tracked))
    batch = batch.withColumn("record_hash", table_hash(batch, tracked))
    cols = history.columns
    if classified is None:
        classified = classify_keys(batch, history, keys, tracked)
    closing = classified.where(F.col("change_type") == "changed").select(*keys, F.lit(True).alias("_close"))
    closed_before = history.where(~F.col("is_current"))
    open_now = current(history).join(closing, [*keys], "left")
    close = F.coalesce(F.col("_close"), F.lit(False))
    ended = {"is_current": F.lit(False), "valid_to": F.lit(effective_date).cast(T.DateType())}
    newly_closed = open_now.where(close).withColumns(ended).select(*cols)
    kept = open_now.where(~close).select(*cols)
    inserted = batch.join(classified.where(F.col("change_type") != "unchanged").select(*keys), [*keys], "left_semi")
    still_open = kept.unionByName(stamp_versions(inserted, effective_date).select(*cols))
    return MergeResult(
        closed_before.unionByName(newly_closed).unionByName(still_open), classified, newly_closed, still_open
    )


def backfill_record_hash(history: DataFrame, spec: EntitySpec) -> DataFrame:
    """Fill NULL hashes from the tracked columns; ``backfilled`` marks the rows that were filled."""
    return history.select(
        F.lit(spec.resource_type).alias("entity"),
        "id",
        "is_current",
        "valid_from",
        "valid_to",
        effective_hash(spec).alias("record_hash"),
        F.col("record_hash").isNull().alias("backfilled"),
    )


def repair_versions(history: DataFrame, spec: EntitySpec) -> DataFrame:
    """The history with each repeated row once and at most one open version per id.

    Of an id's open versions the last by ``valid_from``, fetch time and hash stays open; each other one ends where the
    next begins. Adds ``closed_now`` for those, and ``copies``, the equal rows that were there. Missing hashes are
    computed first. Closed versions and ids without an open one stay as they are.
    """
    hashed = history.withColumn("record_hash", effective_hash(spec)).select(*spec.history_columns)
    rows = hashed.groupBy(*spec.history_columns).agg(F.count(F.lit(1)).alias("copies"))
    order = Window.partitionBy("id").orderBy("valid_from", "extraction_timestamp", "record_hash")
    following = current(rows).withColumn("_next", F.lead("valid_from").over(order))
    closed_now = F.col("_next").isNotNull()
    repaired = following.withColumns(
        {
            "is_current": ~closed_now,
            "valid_to": F.coalesce("_next", "valid_to"),
            "closed_now": closed_now,
        }
    ).drop("_next")
    return repaired.unionByName(rows.where(~F.col("is_current")).withColumn("closed_now", F.lit(False)))


def current(history: DataFrame) -> DataFrame:
    """Open versions (``is_current`` true), repeats included."""
    return history.where(F.col("is_current"))


def valid_on(history: DataFrame, day: dt.date) -> DataFrame:
    """Rows valid on ``day``: ``valid_from <= day < valid_to`` (NULL ``valid_to`` is open), whatever is_current says."""
    d = F.lit(day).cast(T.DateType())
    return history.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))


def snapshot_diff(history: DataFrame, spec: EntitySpec, day_a: dt.date, day_b: dt.date) -> DataFrame:
    """Ids whose set of valid hashes differs between two days: added, removed or changed (one scan)."""
    def valid(day: dt.date):
        d = F.lit(day).cast(T.DateType())
        return ((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))).cast("int")

    per_hash = (
        history.select("id", effective_hash(spec).alias("h"), valid(day_a).alias("a"), valid(day_b).alias("b"))
        .where((F.col("a") == 1) | (F.col("b") == 1))
        .groupBy("id", "h")
        .agg(F.max("a").alias("a"), F.max("b").alias("b"))
    )
    per_id = per_hash.groupBy("id").agg(
        F.sum("a").alias("na"), F.sum("b").alias("nb"), F.count_if(F.col("a") != F.col("b")).alias("differ")
    )
    change = (
        F.when((F.col("na") == 0) & (F.col("nb") > 0), "added")
        .when((F.col("na") > 0) & (F.col("nb") == 0), "removed")
        .otherwise("changed")
    )
    return per_id.where(F.col("differ") > 0).select("id", change.alias("change"))


def version_audit(history: DataFrame, entity: str) -> DataFrame:
    """Distinct ids, rows, current and historical versions of one history."""
    return history.agg(
        F.lit(entity).alias("entity"),
        F.count_distinct("id").alias("unique_ids"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_current")).alias("current_versions"),
        F.count_if(~F.col("is_current")).alias("historical_versions"),
    )


def multi_version_keys(history: DataFrame, entity: str) -> DataFrame:
    """Ids stored in more than one row, with their row count and open rows."""
    return (
        history.groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"), F.count_if(F.col("is_current")).alias("open_versions"))
        .where(F.col("versions") > 1)
        .select(F.lit(entity).alias("entity"), "id", "versions", "open_versions")
    )


def lookup_versions(history: DataFrame, ids: DataFrame | list[str]) -> DataFrame:
    """All stored versions of some ids: a short list becomes an ``IN`` filter, a table of ids a semi join."""
    if isinstance(ids, list):
        return history.where(F.col("id").isin(ids))
    return history.join(ids.select("id").distinct(), "id", "left_semi")


def version_history(history: DataFrame, spec: EntitySpec, ids: list[str]) -> DataFrame:
    """All stored versions of the chosen ids, ordered by id and validity, marked current or historical."""
    kind = F.when(F.col("is_current"), "CURRENT VERSION").otherwise("HISTORICAL VERSION")
    return (
        lookup_versions(history, ids)
        .select("id", *spec.tracked, "is_current", "valid_from", "valid_to", kind.alias("version_type"))
        .orderBy("id", "valid_from", F.col("valid_to").asc_nulls_last())
    )


_FAR = dt.date(9999, 12, 31)


def row_fingerprint(rows: DataFrame) -> Column:
    """SHA-256 of the whole row as JSON (timestamps to the microsecond), so equal rows can be found by shuffling
    a 64-character digest instead of every column."""
    return F.sha2(
        F.to_json(F.struct(*rows.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}),
        256,
    )


def history_integrity(history: DataFrame, entity: str) -> DataFrame:
    """Type-2 rule breaks per id: multiple_open, no_open, zero_length, open_with_end, overlap, repeated_row.

    One scan and one shuffle of compact rows: the history is first counted per (id, validity, is_current, row
    fingerprint), which collapses repeated rows map-side; every check is then derived from those counts. Overlaps
    are found without pairing rows: each distinct validity range is compared with the running maximum end of the
    ranges starting before it and the minimum start of the non-empty ranges after it.
    """
    classes = (
        history.select("id", "valid_from", "valid_to", "is_current", row_fingerprint(history).alias("_fp"))
        .groupBy("id", "valid_from", "valid_to", "is_current", "_fp")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    n = F.col("n")
    per_id = classes.groupBy("id").agg(
        F.sum(n).alias("all_rows"),
        F.sum(F.when(F.col("is_current"), n).otherwise(0)).alias("open_rows"),
        F.sum(F.when(F.col("valid_to") == F.col("valid_from"), n).otherwise(0)).alias("zero_rows"),
        F.sum(F.when(F.col("is_current") & F.col("valid_to").isNotNull(), n).otherwise(0)).alias("open_end_rows"),
        F.sum(F.when(n > 1, n - 1).otherwise(0)).alias("repeat_rows"),
    )

    def issue(name: str, cond, rows):
        return F.when(cond, F.struct(F.lit(name).alias("issue"), rows.alias("rows")))

    simple = per_id.select(
        "id",
        F.array(
            issue("multiple_open", F.col("open_rows") > 1, F.col("open_rows")),
            issue("no_open", F.col("open_rows") == 0, F.col("all_rows")),
            issue("zero_length", F.col("zero_rows") > 0, F.col("zero_rows")),
            issue("open_with_end", F.col("open_end_rows") > 0, F.col("open_end_rows")),
            issue("repeated_row", F.col("repeat_rows") > 0, F.col("repeat_rows")),
        ).alias("_i"),
    ).select("id", F.explode(F.filter("_i", lambda x: x.isNotNull())).alias("_x")).select("id", "_x.issue", "_x.rows")

    end = F.coalesce(F.col("valid_to"), F.lit(_FAR).cast(T.DateType()))
    ranges = classes.groupBy("id", "valid_from", "valid_to").agg(F.sum("n").alias("n")).withColumn("_end", end)
    w = Window.partitionBy("id").orderBy("valid_from", "_end")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    nonempty = F.col("_end") > F.col("valid_from")
    flagged = (
        ranges.withColumn("_prev_end", F.max("_end").over(before))
        .withColumn("_next_start", F.min(F.when(nonempty, F.col("valid_from"))).over(after))
        .where(
            nonempty
            & (
                (F.col("n") > 1)
                | (F.col("_prev_end") > F.col("valid_from"))
                | (F.col("_next_start") < F.col("_end"))
            )
        )
    )
    overlap = flagged.groupBy("id").agg(F.sum("n").alias("rows")).select("id", F.lit("overlap").alias("issue"), "rows")
    return simple.unionByName(overlap).select(
        F.lit(entity).alias("entity"), "id", "issue", F.col("rows").cast(T.LongType())
    )


def attribute_change_counts(history: DataFrame, attributes: list[str]) -> DataFrame:
    """How often each attribute changed across transitions r -> s (same id, ``s.valid_from = r.valid_to``).

    Pairs are never materialised. With R and S the rows ending and starting on a day, the transitions of an id
    and day are |R| x |S| minus the pairs of identical (zero-length) rows, and the changes of attribute a are
    |R| x |S| minus the pairs that agree on a; each term is a join of pre-aggregated counts.
    """
    keyed = history.where(F.col("valid_to").isNotNull())
    ends = keyed.groupBy("id", F.col("valid_to").alias("day")).agg(F.count(F.lit(1)).alias("r"))
    starts = history.groupBy("id", F.col("valid_from").alias("day")).agg(F.count(F.lit(1)).alias("s"))
    pairs = ends.join(starts, ["id", "day"]).agg(F.sum(F.col("r") * F.col("s")).alias("p")).select(
        F.coalesce("p", F.lit(0)).alias("total_pairs")
    )
    identical = (
        history.where(F.col("valid_to") == F.col("valid_from"))
        .groupBy(*history.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.col("n") * F.col("n")).alias("q"))
        .select(F.coalesce("q", F.lit(0)).alias("identical_pairs"))
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("v")) for a in attributes]))
    r_side = keyed.select("id", F.col("valid_to").alias("day"), stacked.alias("_a")).groupBy(
        "id", "day", "_a.attribute", "_a.v"
    ).agg(F.count(F.lit(1)).alias("r"))
    s_side = history.select("id", F.col("valid_from").alias("day"), stacked.alias("_a")).groupBy(
        "id", "day", "_a.attribute", "_a.v"
    ).agg(F.count(F.lit(1)).alias("s"))
    cond = (
        (r_side["id"] == s_side["id"])
        & (r_side["day"] == s_side["day"])
        & (r_side["attribute"] == s_side["attribute"])
        & r_side["v"].eqNullSafe(s_side["v"])
    )
    agree = (
        r_side.join(s_side, cond)
        .groupBy(r_side["attribute"].alias("attribute"))
        .agg(F.sum(F.col("r") * F.col("s")).alias("agree"))
    )
    every = F.explode(F.array(*[F.lit(a) for a in attributes])).alias("attribute")
    zero = F.lit(0).cast(T.LongType())
    parts = (
        agree.select("attribute", zero.alias("t"), F.col("agree").alias("a"), zero.alias("i"))
        .unionByName(pairs.select(every, F.col("total_pairs").alias("t"), zero.alias("a"), zero.alias("i")))
        .unionByName(identical.select(every, zero.alias("t"), zero.alias("a"), F.col("identical_pairs").alias("i")))
    )
    return parts.groupBy("attribute").agg(
        (F.sum("t") - F.sum("a")).cast(T.LongType()).alias("changes"),
        (F.sum("t") - F.sum("i")).cast(T.LongType()).alias("transitions"),
    )


def history_growth(history: DataFrame, entity: str) -> DataFrame:
    """Versions opened and closed per day."""
    opened = history.select(F.col("valid_from").alias("day"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    closed = history.where(F.col("valid_to").isNotNull()).select(
        F.col("valid_to").alias("day"), F.lit(0).alias("o"), F.lit(1).alias("c")
    )
    return (
        opened.unionByName(closed)
        .groupBy("day")
        .agg(F.sum("o").cast(T.LongType()).alias("opened"), F.sum("c").cast(T.LongType()).alias("closed"))
        .select(F.lit(entity).alias("entity"), "day", "opened", "closed")
    )


def stale_current_keys(history: DataFrame, page_ids: DataFrame, as_of: dt.date) -> DataFrame:
    """Open versions whose id no landed page mentions, with the days they have been open at ``as_of``."""
    ids = page_ids.select("id").where(F.col("id").isNotNull()).distinct()
    return (
        current(history)
        .join(ids, "id", "left_anti")
        .select("id", "valid_from", F.datediff(F.lit(as_of).cast(T.DateType()), "valid_from").alias("days_open"))
    )
