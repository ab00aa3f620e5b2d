"""Jobs without reference SQL, checked against plain-Python versions, exact counts or round trips."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from collections import defaultdict

from pyspark.sql import functions as F

from medlake.operators.flatten import bronze
from medlake.plans import jobs, workflows
from medlake.plans.layers import history_of, open_lakehouse
from medlake.sources.tables import read_input
from medlake.specs import ENTITIES, PATIENT
from tests.compare import rows_of

COLS = PATIENT.history_columns


def py_hash(row: dict) -> str:
    text = "||".join(str(row[c]) for c in PATIENT.tracked if row[c] is not None)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def py_latest(rows: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows:
        if r["id"] is None:
            continue
        r = {**r, "record_hash": py_hash(r)}
        key = (r["ingestion_date"], r["extraction_timestamp"] or dt.datetime.min, r["record_hash"])
        cur = best.get(r["id"])
        if cur is None or key > (cur["ingestion_date"], cur["extraction_timestamp"] or dt.datetime.min, cur["record_hash"]):
            best[r["id"]] = r
    return best


def py_merge(history: list[dict], batch: dict[str, dict], day: dt.date) -> list[dict]:
    open_hashes = defaultdict(set)
    for r in history:
        if r["is_current"]:
            open_hashes[r["id"]].add(r["record_hash"] or py_hash(r))
    kind = {}
    for pid, b in batch.items():
        if pid not in open_hashes:
            kind[pid] = "new"
        elif b["record_hash"] in open_hashes[pid]:
            kind[pid] = "unchanged"
        else:
            kind[pid] = "changed"
    out = []
    for r in history:
        if r["is_current"] and kind.get(r["id"]) == "changed":
            r = {**r, "is_current": False, "valid_to": day}
        out.append(r)
    for pid, b in batch.items():
        if kind[pid] != "unchanged":
            out.append({**b, "is_current": True, "valid_from": day, "valid_to": None})
    return out


def as_rows(dicts):
    return [tuple(d[c] for c in COLS) for d in dicts]


def test_replay_daily_merges_matches_python(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = workflows.replay_daily_merges(spark, tables)
    history = [r.asDict() for r in read_input(spark, tables, "patient_history").collect()]
    rows = [r.asDict() for r in bronze(read_input(spark, tables, "fhir_pages"), PATIENT).collect()]
    for day in sorted({r["ingestion_date"] for r in rows}):
        batch = py_latest([r for r in rows if r["ingestion_date"] == day])
        history = py_merge(history, batch, dt.date.fromisoformat(day))
    json_cols = [COLS.index("raw_json")]
    assert rows_of(got.collect(), json_cols) == rows_of(as_rows(history), json_cols)


def test_replay_resumes_after_last_written_date(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    first = workflows.replay_daily_merges(spark, tables, root=f"{scratch_dir}/lake")
    snapshot = first.collect()
    again = workflows.replay_daily_merges(spark, tables, root=f"{scratch_dir}/lake")
    assert rows_of(again.collect()) == rows_of(snapshot)


def test_daily_refresh_equals_single_silver_jobs(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    root = f"{scratch_dir}/daily"
    stats = workflows.daily_refresh(spark, tables, root=root)
    assert sorted(r.entity for r in stats.collect()) == sorted(s.resource_type for s in ENTITIES)
    for view in workflows.GOLD_VIEWS:
        assert open_lakehouse(spark, "daily_refresh", root).table(view).count() >= 0
    resumed = workflows.daily_refresh(spark, tables, root=root)
    assert resumed.count() == 4
    merged = history_of(open_lakehouse(spark, "daily_refresh", root), PATIENT)
    direct = jobs.silver_patient(spark, tables)
    json_cols = [COLS.index("raw_json")]
    assert rows_of(merged.collect(), json_cols) == rows_of(direct.collect(), json_cols)


def test_approx_unique_patients_within_bound(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    est = {r.code_code: (r.rows, r.est_patients) for r in jobs.approx_unique_patients_by_code(spark, tables).collect()}
    cur = read_input(spark, tables, "observation_history").where("is_current")
    exact = cur.groupBy("code_code").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("subject_reference").alias("d"))
    for r in exact.collect():
        rows, guess = est[r.code_code]
        assert rows == r.n
        assert abs(guess - r.d) <= max(2, 0.05 * r.d)


def test_approx_quantiles_rank_bound(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = jobs.approx_value_quantiles(spark, tables).collect()
    cur = read_input(spark, tables, "observation_history").where("is_current")
    values = defaultdict(list)
    for r in cur.select("code_code", "value_unit", F.col("value_quantity").try_cast("double").alias("v")).collect():
        if r.v is not None:
            values[(r.code_code, r.value_unit)].append(r.v)
    assert {(r.code_code, r.value_unit) for r in got} == set(values)
    for r in got:
        xs = sorted(values[(r.code_code, r.value_unit)])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_land_raw_pages_reports_every_fetched_page(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = workflows.land_raw_pages(spark, tables)
    pages = read_input(spark, tables, "fhir_pages").where(F.col("page_number").isNotNull())
    want = pages.select(
        F.concat(F.lit("raw/"), "resource_type", F.lit("/"), "ingestion_date", F.lit("/page_"), F.col("page_number").cast("string"), F.lit(".json")),
        "resource_type", "ingestion_date", "page_number", "api_url", "extraction_timestamp", F.length("body"),
    )
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_gold_views_and_layer_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    counts = {r.view_name: r.rows for r in workflows.publish_gold_views(spark, tables).collect()}
    assert counts["gold_condition_analysis"] == jobs.condition_analysis(spark, tables).count()
    assert counts["gold_patient_demographics"] == jobs.patient_demographics(spark, tables).count()
    layers = {r.table_name: r.rows for r in workflows.create_layer_tables(spark, tables).collect()}
    assert layers["silver_patient"] == read_input(spark, tables, "patient_history").count()
    assert layers["bronze_patient"] == 0 and layers["pipeline_metadata_log"] == 0


def test_tables_hold_by_name_what_was_loaded(spark, data_dir):
    tables = f"{data_dir}/odd"
    rows = {r.table_name: r.rows for r in workflows.load_named_tables(spark, tables).collect()}
    pages = read_input(spark, tables, "fhir_pages")
    assert all(rows[s.bronze_table] == bronze(pages, s).count() for s in ENTITIES)
    assert rows["silver_patient"] == jobs.silver_patient(spark, tables).count()
    assert rows["pipeline_metadata_log"] == 4 * pages.select("ingestion_date").distinct().count()
    assert len(rows) == 14
