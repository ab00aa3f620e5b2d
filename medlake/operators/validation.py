"""FHIR R4 checks of landed resources, made before they reach the histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.functions import first_element, parse_clinical_time
from medlake.operators.quality import CODE_SETS
from medlake.sources.pages import parsed_once

CHECKED_TYPES = ["Patient", "Encounter", "Observation", "Condition"]
_FIELDS_DDL = (
    "gender string, birthDate string, status string, class string, subject string, code struct<coding:array<string>,text:string>,"
    " clinicalStatus struct<coding:array<struct<code:string>>>, period struct<start:string,`end`:string>,"
    " effectiveDateTime string, onsetDateTime string, valueQuantity string"
)
# A year, or a year and a real month; FHIR allows both where a full date is not known.
_PARTIAL_DATE = r"^\d{4}(-(0[1-9]|1[0-2]))?\z"


def _given(text: Column) -> Column:
    """True when a field has a value: absent, null and empty text are all missing."""
    return F.coalesce(text != "", F.lit(False))


def _bad_date(text: Column) -> Column:
    return _given(text) & ~text.rlike(_PARTIAL_DATE) & parse_clinical_time(text).isNull()


def _bad_number(quantity: Column) -> Column:
    """True when a quantity's JSON holds a value that isn't a JSON number; numbers in quotes are text."""
    text = F.from_json(quantity, "value string")["value"]
    number = F.from_json(quantity, "value double", {"allowNonNumericNumbers": "false"})["value"]
    return _given(text) & number.isNull()


def with_issues(entries: DataFrame) -> DataFrame:
    """Patient, Encounter, Observation and Condition entries with ``issues``, an array that names each fault once.

    ``entries`` has ``entry_type``, ``resource_id`` and ``resource_json``; its columns are kept and other types left out.
    """
    r = F.col("_fields")
    kind = F.col("entry_type")
    coded = {
        "Patient": r["gender"], "Encounter": r["status"], "Observation": r["status"],
        "Condition": first_element(r["clinicalStatus"]["coding"])["code"],
    }
    has_code = (F.coalesce(F.size(F.array_compact(r["code"]["coding"])), F.lit(0)) > 0) | _given(r["code"]["text"])
    start, end = r["period"]["start"], r["period"]["end"]
    any_of = lambda *tests: F.coalesce(F.greatest(*tests, F.lit(False)), F.lit(False))
    issues = {
        "missing_id": ~_given(F.col("resource_id")),
        "missing_field": any_of(
            kind.isin("Encounter", "Observation") & ~_given(r["status"]),
            (kind == "Encounter") & ~_given(r["class"]),
            (kind == "Observation") & ~has_code,
            (kind == "Condition") & ~_given(r["subject"]),
        ),
        "invalid_code": any_of(
            *((kind == entity) & _given(coded[entity]) & ~coded[entity].isin(allowed) for entity, _, allowed in CODE_SETS)
        ),
        "invalid_date": any_of(
            (kind == "Patient") & _bad_date(r["birthDate"]),
            (kind == "Encounter") & (_bad_date(start) | _bad_date(end)),
            (kind == "Observation") & _bad_date(r["effectiveDateTime"]),
            (kind == "Condition") & _bad_date(r["onsetDateTime"]),
        ),
        "invalid_number": (kind == "Observation") & _bad_number(r["valueQuantity"]),
        "reversed_period": any_of((kind == "Encounter") & (parse_clinical_time(end) < parse_clinical_time(start))),
    }
    named = F.array_compact(F.array(*(F.when(found, F.lit(name)) for name, found in issues.items())))
    checked = entries.where(kind.isin(CHECKED_TYPES))
    return parsed_once(checked, "_fields", F.from_json("resource_json", _FIELDS_DDL)).withColumn("issues", named).drop("_fields")
