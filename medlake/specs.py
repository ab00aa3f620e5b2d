"""One spec per FHIR resource type: its JSON fields, flattened columns, key and tracked columns.

The spec replaces four hand-written copies of the same flatten/merge code. ``columns`` builds the typed entity
columns from the parsed resource struct ``r``; the lineage and version columns are shared by all entities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.functions import first_element, parse_clinical_time

LINEAGE_FIELDS = [
    T.StructField("raw_json", T.StringType()),
    T.StructField("extraction_timestamp", T.TimestampType()),
    T.StructField("api_url", T.StringType()),
    T.StructField("ingestion_date", T.StringType()),
]
VERSION_FIELDS = [
    T.StructField("record_hash", T.StringType()),
    T.StructField("is_current", T.BooleanType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
]
S = T.StringType()
TS = T.TimestampType()


@dataclass(frozen=True)
class EntitySpec:
    """What a resource type contributes to bronze and silver."""

    resource_type: str
    history_table: str
    bronze_table: str
    resource_ddl: str
    entity_fields: tuple[T.StructField, ...]
    tracked: tuple[str, ...]
    extract: Callable[[Column], list[Column]]

    @property
    def bronze_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("id", S), T.StructField("resource_type", S), *self.entity_fields, *LINEAGE_FIELDS]
        )

    @property
    def history_schema(self) -> T.StructType:
        return T.StructType([*self.bronze_schema.fields, *VERSION_FIELDS])

    @property
    def bronze_columns(self) -> list[str]:
        return self.bronze_schema.fieldNames()

    @property
    def history_columns(self) -> list[str]:
        return self.history_schema.fieldNames()

    def tracked_typed(self) -> list[tuple[str, T.DataType]]:
        types = {f.name: f.dataType for f in self.entity_fields}
        return [(c, types[c]) for c in self.tracked]

    @property
    def folder_prefix(self) -> str:
        return f"raw/{self.resource_type}/"


def _patient(r: Column) -> list[Column]:
    name = first_element(r["name"])
    address = first_element(r["address"])
    return [
        name["family"].alias("name_family"),
        F.coalesce(name["given"], F.array().cast(T.ArrayType(S))).alias("name_given"),
        r["gender"].alias("gender"),
        r["birthDate"].alias("birth_date"),
        address["city"].alias("address_city"),
        address["state"].alias("address_state"),
        address["country"].alias("address_country"),
    ]


def _encounter(r: Column) -> list[Column]:
    return [
        r["status"].alias("status"),
        r["class"]["code"].alias("class_code"),
        r["class"]["display"].alias("class_display"),
        r["subject"]["reference"].alias("subject_reference"),
        parse_clinical_time(r["period"]["start"]).alias("period_start"),
        parse_clinical_time(r["period"]["end"]).alias("period_end"),
    ]


def _observation(r: Column) -> list[Column]:
    coding = first_element(r["code"]["coding"])
    return [
        r["status"].alias("status"),
        coding["code"].alias("code_code"),
        coding["display"].alias("code_display"),
        r["subject"]["reference"].alias("subject_reference"),
        parse_clinical_time(r["effectiveDateTime"]).alias("effective_datetime"),
        r["valueQuantity"]["value"].alias("value_quantity"),
        r["valueQuantity"]["unit"].alias("value_unit"),
    ]


def _condition(r: Column) -> list[Column]:
    coding = first_element(r["code"]["coding"])
    return [
        first_element(r["clinicalStatus"]["coding"])["code"].alias("clinical_status"),
        coding["code"].alias("code_code"),
        coding["display"].alias("code_display"),
        r["subject"]["reference"].alias("subject_reference"),
        parse_clinical_time(r["onsetDateTime"]).alias("onset_datetime"),
    ]


_HEAD = "resourceType string, id string, "
_CODING = "coding array<struct<code:string,display:string>>"

PATIENT = EntitySpec(
    resource_type="Patient",
    history_table="patient_history",
    bronze_table="bronze_patient",
    resource_ddl=_HEAD
    + "name array<struct<family:string,given:array<string>>>, gender string, birthDate string, "
    "address array<struct<city:string,state:string,country:string>>",
    entity_fields=(
        T.StructField("name_family", S),
        T.StructField("name_given", T.ArrayType(S)),
        T.StructField("gender", S),
        T.StructField("birth_date", S),
        T.StructField("address_city", S),
        T.StructField("address_state", S),
        T.StructField("address_country", S),
    ),
    tracked=("name_family", "gender", "birth_date", "address_city", "address_state"),
    extract=_patient,
)

ENCOUNTER = EntitySpec(
    resource_type="Encounter",
    history_table="encounter_history",
    bronze_table="bronze_encounter",
    resource_ddl=_HEAD
    + "status string, class struct<code:string,display:string>, subject struct<reference:string>, "
    "period struct<start:string,end:string>",
    entity_fields=(
        T.StructField("status", S),
        T.StructField("class_code", S),
        T.StructField("class_display", S),
        T.StructField("subject_reference", S),
        T.StructField("period_start", TS),
        T.StructField("period_end", TS),
    ),
    tracked=("status", "class_code", "subject_reference", "period_start", "period_end"),
    extract=_encounter,
)

OBSERVATION = EntitySpec(
    resource_type="Observation",
    history_table="observation_history",
    bronze_table="bronze_observation",
    resource_ddl=_HEAD
    + f"status string, code struct<{_CODING}>, subject struct<reference:string>, effectiveDateTime string, "
    "valueQuantity struct<value:string,unit:string>",
    entity_fields=(
        T.StructField("status", S),
        T.StructField("code_code", S),
        T.StructField("code_display", S),
        T.StructField("subject_reference", S),
        T.StructField("effective_datetime", TS),
        T.StructField("value_quantity", S),
        T.StructField("value_unit", S),
    ),
    tracked=("status", "code_code", "subject_reference", "value_quantity", "value_unit"),
    extract=_observation,
)

CONDITION = EntitySpec(
    resource_type="Condition",
    history_table="condition_history",
    bronze_table="bronze_condition",
    resource_ddl=_HEAD
    + f"clinicalStatus struct<coding:array<struct<code:string>>>, code struct<{_CODING}>, "
    "subject struct<reference:string>, onsetDateTime string",
    entity_fields=(
        T.StructField("clinical_status", S),
        T.StructField("code_code", S),
        T.StructField("code_display", S),
        T.StructField("subject_reference", S),
        T.StructField("onset_datetime", TS),
    ),
    tracked=("clinical_status", "code_code", "subject_reference", "onset_datetime"),
    extract=_condition,
)

ENTITIES: tuple[EntitySpec, ...] = (PATIENT, ENCOUNTER, OBSERVATION, CONDITION)
BY_TYPE = {s.resource_type: s for s in ENTITIES}
CLINICAL: tuple[EntitySpec, ...] = (ENCOUNTER, OBSERVATION, CONDITION)

# Page manifest and run log layouts.
PAGE_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("resource_type", S),
        T.StructField("file_path", S),
        T.StructField("partition_date", S),
        T.StructField("page_number", T.LongType()),
        T.StructField("api_url", S),
        T.StructField("extraction_timestamp", TS),
        T.StructField("entry_count", T.LongType()),
    ]
)
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", S),
        T.StructField("pipeline", S),
        T.StructField("resource", S),
        T.StructField("ingestion_date", S),
        T.StructField("layer", S),
        T.StructField("timestamp", TS),
        T.StructField("status", S),
        T.StructField("record_count", T.IntegerType()),
    ]
)
