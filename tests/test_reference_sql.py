"""Every job with reference SQL returns the same rows as that SQL, on sf0.01 and on the odd-row tables."""

from __future__ import annotations

import duckdb
import pytest

from medlake.plans import jobs, oracles, workflows
from tests.compare import diff, rows_of

TABLES = ["fhir_pages", "patient_history", "encounter_history", "observation_history", "condition_history"]
CASES = sorted(oracles.reference_sql())



def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables_dir = f"{data_dir}/{folder}"
    job = getattr(jobs, name, None) or getattr(workflows, name)
    got = job(spark, tables_dir)
    sql = oracles.reference_sql()[name]
    con = duck(tables_dir)
    cur = con.execute(sql)
    ref_cols = [d[0] for d in cur.description]
    ref = cur.fetchall()
    assert got.columns == ref_cols
    json_cols = [i for i, c in enumerate(ref_cols) if c in ("raw_json", "resource_json")]
    spark_rows, ref_rows = [list(r) for r in got.collect()], [list(r) for r in ref]
    for i, c in enumerate(ref_cols):
        for row in spark_rows + ref_rows:
            if c == "run_timestamp":
                row[i] = None
            elif c == "log_id" and row[i] is not None:
                row[i] = row[i][:-6]
    left, right = rows_of(spark_rows, json_cols), rows_of(ref_rows, json_cols)
    assert left == right, diff(left, right)
