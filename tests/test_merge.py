"""Type-2 merge: the documented scenarios and properties that must hold for any sequence of batches."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medlake.operators.history import (
    classify_changes,
    initial_load,
    latest_batch,
    merge_counts,
    merge_versions,
    scd2_merge,
    version_audit,
)
from medlake.specs import PATIENT
from tests.fixtures import BOSTON, EMPTY, LIMA, patient_rows

DAY1, DAY2 = dt.date(2026, 4, 18), dt.date(2026, 4, 19)


def first_history(spark):
    return initial_load(latest_batch(patient_rows(spark, [BOSTON, LIMA, EMPTY], "2026-04-18"), PATIENT), PATIENT, DAY1)


def merge(spark, history, rows, day=DAY2, null_safe=False):
    batch = latest_batch(patient_rows(spark, rows), PATIENT, null_safe=null_safe)
    result = scd2_merge(history, batch, PATIENT, day)
    stats = merge_counts(result.classified).first()
    out = spark.createDataFrame(result.history.collect(), PATIENT.history_schema)
    return out, (stats.new_records, stats.changed_records, stats.unchanged_records)


def versions(history, pid):
    rows = history.where(F.col("id") == pid).orderBy("valid_from", F.col("valid_to").asc_nulls_last()).collect()
    return [(r.address_city, r.gender, r.is_current, r.valid_from, r.valid_to) for r in rows]


def test_move_closes_old_version_and_opens_new(spark):
    h, stats = merge(spark, first_history(spark), [{**BOSTON, "address_city": "New York"}, LIMA, EMPTY])
    assert stats == (0, 1, 2)
    assert versions(h, "p1") == [
        ("Boston", "female", False, DAY1, DAY2),
        ("New York", "female", True, DAY2, None),
    ]


def test_three_changes_audit(spark):
    rows = [{**BOSTON, "address_city": "Paris"}, {**LIMA, "address_city": "Quito"}, {**EMPTY, "gender": "other"}]
    h, stats = merge(spark, first_history(spark), rows)
    assert stats == (0, 3, 0)
    audit = version_audit(h, "Patient").first()
    assert (audit.unique_ids, audit.total_records, audit.current_versions, audit.historical_versions) == (3, 6, 3, 3)


def test_same_batch_again_changes_nothing(spark):
    h0 = first_history(spark)
    h, stats = merge(spark, h0, [BOSTON, LIMA, EMPTY])
    assert stats == (0, 0, 3)
    assert sorted(map(tuple, h.collect())) == sorted(map(tuple, h0.collect()))


def test_untracked_change_and_absent_keys(spark):
    h, stats = merge(spark, first_history(spark), [{**BOSTON, "address_country": "CA"}, LIMA, EMPTY])
    assert stats == (0, 0, 3)
    assert [r.address_country for r in h.where("id = 'p1'").collect()] == ["US"]
    h, stats = merge(spark, first_history(spark), [{"id": "p4", "name_family": "New"}])
    assert stats == (1, 0, 0)
    assert h.where("is_current").count() == 4


def test_duplicate_and_null_keys_in_batch(spark):
    later = dt.datetime(2026, 4, 19, 9, 0)
    rows = patient_rows(spark, [BOSTON, LIMA, EMPTY]).unionByName(
        patient_rows(spark, [{**BOSTON, "address_city": "New York"}, {"id": None, "name_family": "Ghost"}], ts=later)
    )
    result = scd2_merge(first_history(spark), latest_batch(rows, PATIENT), PATIENT, DAY2)
    stats = merge_counts(result.classified).first()
    assert (stats.new_records, stats.changed_records, stats.unchanged_records) == (0, 1, 2)
    current = result.history.where("is_current AND id = 'p1'").collect()
    assert [r.address_city for r in current] == ["New York"]
    assert result.history.where(F.col("id").isNull()).count() == 0


def test_hash_collision_unless_null_safe(spark):
    moved = {**LIMA, "address_city": None, "address_state": "Lima"}
    _, stats = merge(spark, first_history(spark), [BOSTON, moved, EMPTY])
    assert stats == (0, 0, 3)
    safe_first = initial_load(latest_batch(patient_rows(spark, [BOSTON, LIMA, EMPTY], "2026-04-18"), PATIENT, null_safe=True), PATIENT, DAY1)
    _, stats = merge(spark, safe_first, [BOSTON, moved, EMPTY], null_safe=True)
    assert stats == (0, 1, 2)


def test_move_and_back_same_day(spark):
    h, _ = merge(spark, first_history(spark), [{**BOSTON, "address_city": "New York"}, LIMA, EMPTY])
    h, stats = merge(spark, h, [BOSTON, LIMA, EMPTY])
    assert stats == (0, 1, 2)
    assert versions(h, "p1") == [
        ("Boston", "female", False, DAY1, DAY2),
        ("New York", "female", False, DAY2, DAY2),
        ("Boston", "female", True, DAY2, None),
    ]


def test_missing_stored_hash_is_recomputed(spark):
    h0 = first_history(spark).withColumn("record_hash", F.lit(None).cast("string"))
    h, stats = merge(spark, h0, [BOSTON, LIMA, EMPTY])
    assert stats == (0, 0, 3)
    assert h.count() == 3


def test_classify_counts_open_versions(spark):
    h0 = first_history(spark)
    twice = h0.unionByName(h0.where("id = 'p2'"))
    got = {r.id: (r.change_type, r.open_versions) for r in classify_changes(latest_batch(patient_rows(spark, [BOSTON, LIMA, {"id": "p9"}]), PATIENT), twice, PATIENT).collect()}
    assert got == {"p1": ("unchanged", 1), "p2": ("unchanged", 2), "p9": ("new", 0)}


CITIES = st.sampled_from(["A", "B", "C", None])
BATCH = st.dictionaries(st.sampled_from(["k1", "k2", "k3", "k4"]), CITIES, min_size=0, max_size=4)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(BATCH, min_size=1, max_size=3))
def test_merge_properties(spark, batches):
    history = spark.createDataFrame([], PATIENT.history_schema)
    for i, batch in enumerate(batches):
        day = DAY1 + dt.timedelta(days=i)
        before = {str(r) for r in history.where("NOT is_current").collect()}
        rows = [{"id": k, "address_city": c} for k, c in batch.items()]
        history, stats = merge(spark, history, rows, day)
        assert sum(stats) == len(batch)
        assert before <= {str(r) for r in history.where("NOT is_current").collect()}
        current = history.where("is_current").collect()
        assert len(current) == len({r.id for r in current})
        for k, c in batch.items():
            assert [r.address_city for r in current if r.id == k] == [c]
        again, stats = merge(spark, history, rows, day)
        assert stats[0] == 0 and stats[1] == 0
        assert sorted(map(str, again.collect())) == sorted(map(str, history.collect()))
    everything = history.collect()
    for r in everything:
        if not r.is_current:
            assert any(s.id == r.id and s.valid_from == r.valid_to for s in everything)


def test_any_table_merges_on_two_columns_without_stored_hashes(spark):
    stored = spark.createDataFrame(
        [("a", 1, "x", True, DAY1, None), ("a", 2, "x", True, DAY1, None), ("b", 1, "x", True, DAY1, None)],
        "who string, what int, value string, is_current boolean, valid_from date, valid_to date",
    )
    batch = spark.createDataFrame([("a", 1, "y"), ("a", 2, "x"), ("c", 1, "z")], "who string, what int, value string")
    merged = merge_versions(stored, batch, ["who", "what"], ["value"], DAY2).history
    assert merged.where("record_hash is null").count() == 0
    got = sorted((r.who, r.what, r.value, r.is_current, r.valid_from) for r in merged.collect())
    assert got == [
        ("a", 1, "x", False, DAY1), ("a", 1, "y", True, DAY2), ("a", 2, "x", True, DAY1), ("b", 1, "x", True, DAY1),
        ("c", 1, "z", True, DAY2),
    ]
    again = merge_versions(merged, batch, ["who", "what"], ["value"], DAY2).history
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))
