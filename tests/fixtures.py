"""Hand-made inputs: a mixed search page and helpers to build page and bronze rows.

The patients, encounters, observations and conditions below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from medlake.sources.pages import PAGE_COLUMNS
from medlake.specs import PATIENT

GOLDEN_ENTRIES = [
    {"resource": {"resourceType": "Patient", "id": "p1", "name": [{"family": "Doe", "given": ["Ada", "B"]}, {"family": "Other"}], "gender": "female", "birthDate": "1980-07-01", "address": [{"city": "Boston", "state": "MA", "country": "US"}]}},
    {"resource": {"resourceType": "Patient", "id": "p2", "name": [{"family": "Roe"}], "gender": "male", "birthDate": "1975", "address": [{"city": "Lima"}]}},
    {"resource": {"resourceType": "Patient", "id": "p3", "name": []}},
    {"resource": {"resourceType": "Encounter", "id": "e1", "status": "finished", "class": {"code": "AMB", "display": "ambulatory"}, "subject": {"reference": "Patient/p1"}, "period": {"start": "2024-01-01T23:59:00Z", "end": "2024-01-02T00:01:00Z"}}},
    {"resource": {"resourceType": "Encounter", "id": "e2", "status": "in-progress", "subject": {"reference": "Patient/p1"}, "period": {"start": "2024-03-05T23:30:00-05:00"}}},
    {"resource": {"resourceType": "Encounter", "id": "e3", "status": "planned", "subject": {"reference": "urn:uuid:1"}, "period": {"start": "2024-03"}}},
    {"resource": {"resourceType": "Observation", "id": "o1", "status": "final", "code": {"coding": [{"code": "pain", "display": "Pain"}]}, "subject": {"reference": "Patient/p1"}, "effectiveDateTime": "2024-03-05", "valueQuantity": {"value": 6, "unit": "score"}}},
    {"resource": {"resourceType": "Observation", "id": "o2", "status": "final", "code": {"coding": [{"code": "pain", "display": "Pain"}]}, "subject": {"reference": "Patient/p1"}, "valueQuantity": {"value": 1.50, "unit": "score"}}},
    {"resource": {"resourceType": "Observation", "id": "o3", "status": "final", "code": {"coding": [{"code": "pain", "display": "Pain"}]}, "subject": {"reference": "Patient/p2"}, "valueQuantity": {"value": 0, "unit": "score"}}},
    {"resource": {"resourceType": "Observation", "id": "o4", "status": "final", "code": {"coding": []}, "valueString": "n/a"}},
    {"resource": {"resourceType": "Condition", "id": "c1", "clinicalStatus": {"coding": [{"code": "active"}]}, "code": {"coding": [{"code": "J45", "display": "Asthma"}]}, "subject": {"reference": "Patient/p1"}, "onsetDateTime": "2020-02-29"}},
    {"resource": {"resourceType": "Condition", "id": "c2", "clinicalStatus": {"coding": [{"code": "active"}]}, "code": {"coding": [{"code": "J45", "display": "Asthma"}]}, "subject": {"reference": "Patient/p1"}, "onsetDateTime": "2024-02-30"}},
    {"resource": {"resourceType": "Condition", "id": "c3"}},
    {"resource": {"resourceType": "OperationOutcome", "id": "x1"}},
    {"fullUrl": "urn:uuid:2"},
]
FETCHED = dt.datetime(2026, 4, 18, 6, 0, 0)


def golden_body() -> str:
    return json.dumps({"resourceType": "Bundle", "entry": GOLDEN_ENTRIES}, indent=2)


def page_row(resource: str, day: str, n: int | None, body: str, name: str | None = None) -> tuple:
    path = name or f"raw/{resource}/{day}/page_{n}.json"
    url = None if n is None else f"https://fhir.test/r4/{resource}?_count=50&_offset={(n - 1) * 50}&_format=json"
    return (path, resource, day, n, url, None if n is None else FETCHED, body)


def pages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = "file_path string, resource_type string, ingestion_date string, page_number bigint, api_url string, extraction_timestamp timestamp, body string"
    return spark.createDataFrame(rows, schema).select(*PAGE_COLUMNS)


def golden_pages(spark: SparkSession, day: str = "2026-04-18") -> DataFrame:
    """The mixed golden page landed in each of the four resource folders."""
    body = golden_body()
    return pages_df(spark, [page_row(r, day, 1, body) for r in ("Patient", "Encounter", "Observation", "Condition")])


def patient_rows(spark: SparkSession, rows: list[dict], day: str = "2026-04-19", ts: dt.datetime = FETCHED) -> DataFrame:
    """Bronze Patient rows from partial dicts (missing fields are NULL; name_given defaults to [])."""
    cols = PATIENT.bronze_columns
    full = []
    for r in rows:
        base = {"resource_type": "Patient", "name_given": [], "raw_json": "{}", "extraction_timestamp": ts, "api_url": "u", "ingestion_date": day}
        base.update(r)
        full.append(tuple(base.get(c) for c in cols))
    return spark.createDataFrame(full, PATIENT.bronze_schema)


BOSTON = {"id": "p1", "name_family": "Doe", "gender": "female", "birth_date": "1980-07-01", "address_city": "Boston", "address_state": "MA", "address_country": "US"}
LIMA = {"id": "p2", "name_family": "Roe", "gender": "male", "birth_date": "1975", "address_city": "Lima"}
EMPTY = {"id": "p3"}
