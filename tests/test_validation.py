"""FHIR checks of landed resources, with made-up resources and the issues worked out by hand."""

from __future__ import annotations

import json

from medlake.operators.validation import with_issues
from medlake.plans import jobs
from medlake.sources.pages import entry_headers
from tests.fixtures import page_row, pages_df

CODE = {"coding": [{"code": "pain"}]}
CASES = [
    ({"resourceType": "Patient", "id": "p1", "gender": "male", "birthDate": "1980"}, []),
    ({"resourceType": "Patient", "id": "p2", "gender": "", "birthDate": "1980-12"}, []),
    ({"resourceType": "Patient", "id": "", "gender": "Male", "birthDate": "1980-13"}, ["missing_id", "invalid_code", "invalid_date"]),
    ({"resourceType": "Patient"}, ["missing_id"]),
    ({"resourceType": "Encounter", "id": "e1", "status": "finished", "class": {"code": "AMB"}, "period": None}, []),
    ({"resourceType": "Encounter", "id": "e2", "status": "done", "period": {"start": "2024-02-30", "end": "x"}},
     ["missing_field", "invalid_code", "invalid_date"]),
    ({"resourceType": "Encounter", "id": "e3", "status": "finished", "class": {"code": "AMB"},
      "period": {"start": "2024-01-02T00:00:00Z", "end": "2024-01-02T00:30:00+01:00"}}, ["reversed_period"]),
    ({"resourceType": "Observation", "id": "o1", "status": "final", "code": CODE, "valueQuantity": {"value": 1.5e2}}, []),
    ({"resourceType": "Observation", "id": "o2", "status": "final", "code": {"text": "Pain"}, "valueQuantity": {"value": 0}}, []),
    ({"resourceType": "Observation", "id": "o3", "status": "final", "code": CODE, "valueQuantity": {"value": "<5"}}, ["invalid_number"]),
    ({"resourceType": "Observation", "id": "o4", "status": "final", "code": CODE, "valueQuantity": {"value": "5"}}, ["invalid_number"]),
    ({"resourceType": "Observation", "id": "o5", "status": "final", "code": CODE, "valueQuantity": {"value": "NaN"}}, ["invalid_number"]),
    ({"resourceType": "Observation", "id": "o6", "status": "final", "code": CODE, "valueQuantity": {"value": None, "unit": "kg"}}, []),
    ({"resourceType": "Observation", "id": "o7", "code": {"coding": []}}, ["missing_field"]),
    ({"resourceType": "Condition", "id": "c1", "subject": {"reference": "Patient/p1"}, "onsetDateTime": "2024-3-5",
      "clinicalStatus": {"coding": [{"code": "active"}, {"code": "odd"}]}}, []),
    ({"resourceType": "Condition", "id": "c2", "clinicalStatus": {"coding": [{"code": "odd"}]}}, ["missing_field", "invalid_code"]),
    ({"resourceType": "OperationOutcome", "id": "x"}, None),
]


def test_each_issue_is_named_once_and_missing_values_are_not_invalid(spark):
    body = json.dumps({"entry": [{"resource": resource} for resource, _ in CASES]})
    pages = pages_df(spark, [page_row("Patient", "2026-04-18", 1, body), page_row("Patient", "2026-04-18", 2, body[:-5])])
    found = {row.entry_index: row.issues for row in with_issues(entry_headers(pages)).collect()}
    assert found == {i: issues for i, (_, issues) in enumerate(CASES) if issues is not None}


def test_resources_are_accepted_or_set_aside(spark, scratch_dir):
    body = json.dumps({"entry": [{"resource": resource} for resource, _ in CASES]})
    good = json.dumps({"entry": [{"resource": CASES[0][0]}]})
    for name, text, issues in (("mixed", body, sum(len(issues or []) for _, issues in CASES)), ("good", good, 0)):
        pages_df(spark, [page_row("Patient", "2026-04-18", 1, text)]).write.parquet(f"{scratch_dir}/{name}/fhir_pages.parquet")
        assert jobs.quarantine_invalid_resources(spark, f"{scratch_dir}/{name}").count() == issues
