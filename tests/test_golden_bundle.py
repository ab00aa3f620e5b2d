"""The mixed golden page through bronze, a first history and the gold reports."""

from __future__ import annotations

import datetime as dt

import pytest

from medlake.operators import reports
from medlake.operators.flatten import bronze
from medlake.operators.history import initial_load, latest_batch
from medlake.sources.pages import page_manifest, rejected_pages
from medlake.specs import CONDITION, ENCOUNTER, OBSERVATION, PATIENT
from tests.fixtures import golden_pages, page_row, pages_df

LOADED = dt.date(2026, 4, 18)


@pytest.fixture(scope="module")
def histories(spark):
    pages = golden_pages(spark)
    return {
        s.resource_type: initial_load(latest_batch(bronze(pages, s), s), s, LOADED)
        for s in (PATIENT, ENCOUNTER, OBSERVATION, CONDITION)
    }


def by_id(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_bronze_patient(spark):
    got = by_id(bronze(golden_pages(spark), PATIENT), "id", "name_given")
    assert got == [("p1", ["Ada", "B"]), ("p2", []), ("p3", [])]


def test_bronze_observation_keeps_zero(spark):
    got = by_id(bronze(golden_pages(spark), OBSERVATION), "id", "value_quantity")
    assert got == [("o1", "6"), ("o2", "1.5"), ("o3", "0"), ("o4", None)]


def test_bronze_condition_times(spark):
    got = by_id(bronze(golden_pages(spark), CONDITION), "id", "onset_datetime")
    assert got == [("c1", dt.datetime(2020, 2, 29)), ("c2", None), ("c3", None)]


def test_patient_demographics_and_cohort(histories):
    demo = reports.patient_demographics(histories["Patient"], LOADED)
    assert by_id(demo, "patient_id", "first_name", "age") == [("p1", "Ada", 46), ("p2", None, 51), ("p3", None, None)]
    assert by_id(reports.age_cohort(demo, 50), "patient_id") == [("p2",)]


def test_encounter_summary(histories):
    got = by_id(reports.encounter_summary(histories["Encounter"]), "encounter_id", "patient_id", "period_start", "duration_days")
    assert got == [
        ("e1", "p1", dt.datetime(2024, 1, 1, 23, 59), 1),
        ("e2", "p1", dt.datetime(2024, 3, 6, 4, 30), None),
        ("e3", None, None, None),
    ]


def test_patient_encounter_facts(histories):
    got = by_id(
        reports.patient_encounter_facts(histories["Patient"], histories["Encounter"]),
        "patient_id", "total_encounters", "first_encounter", "last_encounter",
    )
    assert got == [
        ("p1", 2, dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 3, 6, 4, 30)),
        ("p2", 0, None, None),
        ("p3", 0, None, None),
    ]


def test_observation_summary(histories):
    cols = ("code_code", "observation_count", "unique_patients", "avg_value", "min_value", "max_value")
    assert by_id(reports.observation_summary(histories["Observation"]), *cols) == [("pain", 3, 2, 2.5, 0.0, 6.0)]
    legacy = reports.observation_summary(histories["Observation"], zero_as_null=True)
    assert by_id(legacy, *cols) == [("pain", 2, 1, 3.75, 1.5, 6.0)]


def test_condition_analysis(histories):
    rows = reports.condition_analysis(histories["Condition"]).collect()
    got = sorted(((r.code_code, r.clinical_status, r.condition_count, r.unique_patients) for r in rows), key=str)
    assert got == sorted([("J45", "active", 2, 1), (None, None, 1, 0)], key=str)


def test_dirty_pages(spark):
    rows = [
        page_row("Patient", "2026-04-18", 1, '{"resourceType": "Bundle"}'),
        page_row("Patient", "2026-04-18", 2, '{"resourceType": "Bundle", "entry": []}'),
        page_row("Patient", "2026-04-18", 3, '{"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Pat'),
        page_row("Encounter", "2026-04-18", 1, '{"entry": [{"resource": {"resourceType": "Encounter", "id": "e9", "period": null}}]}'),
        page_row("Patient", "2026-04-18", None, '{"entry": [{"resource": {"resourceType": "Patient", "id": "zz"}}]}', name="raw/Patient/2026-04-18/page_4.json.tmp"),
        page_row("Patient", "2026-04-18", 5, '{"entry": []} trailing'),
    ]
    pages = pages_df(spark, rows)
    manifest = {r.file_path: r.entry_count for r in page_manifest(pages).collect()}
    assert manifest == {
        "raw/Patient/2026-04-18/page_1.json": 0,
        "raw/Patient/2026-04-18/page_2.json": 0,
        "raw/Patient/2026-04-18/page_3.json": None,
        "raw/Encounter/2026-04-18/page_1.json": 1,
        "raw/Patient/2026-04-18/page_5.json": None,
    }
    assert sorted(r.file_path for r in rejected_pages(pages).collect()) == [
        "raw/Patient/2026-04-18/page_3.json",
        "raw/Patient/2026-04-18/page_5.json",
    ]
    assert bronze(pages, PATIENT).count() == 0
    enc = bronze(pages, ENCOUNTER).collect()
    assert [(r.id, r.period_start, r.period_end) for r in enc] == [("e9", None, None)]


EDGE_BODIES = [
    '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}', ' {"entry": [{"resource":{"id":1}}]} \n', '{"a":',
    "", "null", "[]", '[{"a":1}]', '{"entry":{"resource":{"id":"z"}}}', '{"entry":[1, {"fullUrl":"x"}, null]}',
    '{"entry":null}', '{"x": NaN}', '{"a":1,}', '{"a" 1}', "123", '"s"',
]


def test_validity_scan_agrees_with_decoding(spark):
    from medlake.sources.pages import decode_pages, is_json_object

    pages = pages_df(spark, [page_row("Patient", "2026-04-18", i + 1, b) for i, b in enumerate(EDGE_BODIES)])
    decoded = {r.file_path: r.is_valid for r in decode_pages(pages).collect()}
    scanned = {r.file_path: r.ok for r in pages.select("file_path", is_json_object().alias("ok")).collect()}
    assert decoded == scanned
    assert [decoded[f"raw/Patient/2026-04-18/page_{i + 1}.json"] for i in range(len(EDGE_BODIES))] == [
        False, False, False, True, True, False, False, False, False, False, True, True, True, False, False, False,
        False, False,
    ]


def test_bronze_source_file_and_written_count(spark, scratch_dir):
    from medlake.sources.tables import Lakehouse

    rows = bronze(golden_pages(spark), PATIENT, source_file=True).collect()
    assert {r.source_file for r in rows} == {"raw/Patient/2026-04-18/page_1.json"}
    lake = Lakehouse(spark, scratch_dir, "medlake_count_test")
    assert lake.overwrite_partitions("bronze_patient", bronze(golden_pages(spark), PATIENT), PATIENT.bronze_schema) == 3
    assert lake.overwrite_partitions("bronze_patient", bronze(golden_pages(spark), PATIENT).where("false"), PATIENT.bronze_schema) == 0
    assert lake.read_partitioned("bronze_patient", PATIENT.bronze_schema).count() == 3
