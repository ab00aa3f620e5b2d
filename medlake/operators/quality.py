"""Data-quality checks over the stored histories: NULL profile, code sets, reference forms and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.functions import is_patient_reference, parse_clinical_time, reference_form
from medlake.operators.history import current

# FHIR R4 required code sets checked by invalid_code_values: (entity, column, allowed codes).
CODE_SETS = [
    ("Patient", "gender", ["male", "female", "other", "unknown"]),
    (
        "Encounter",
        "status",
        ["planned", "arrived", "triaged", "in-progress", "onleave", "finished", "cancelled", "entered-in-error", "unknown"],
    ),
    (
        "Observation",
        "status",
        ["registered", "preliminary", "final", "amended", "corrected", "cancelled", "entered-in-error", "unknown"],
    ),
    ("Condition", "clinical_status", ["active", "recurrence", "relapse", "inactive", "remission", "resolved"]),
]


def column_null_profile(table: DataFrame, table_name: str) -> DataFrame:
    """Row count and NULL count of every column, in one scan; an empty list is not NULL."""
    cols = table.columns
    agg = table.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])
    return agg.select(F.col("_rows").alias("rows"), F.explode(pairs).alias("_p")).select(
        F.lit(table_name).alias("table_name"), "_p.column_name", "rows", "_p.nulls"
    )


def invalid_code_values(history: DataFrame, entity: str, column: str, allowed: list[str]) -> DataFrame:
    """Current non-NULL values of ``column`` outside ``allowed`` (exact, case-sensitive), with their counts."""
    return (
        current(history)
        .where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(entity).alias("entity"), F.lit(column).alias("column_name"), "value", "rows")
    )


def reference_forms(history: DataFrame, entity: str) -> DataFrame:
    """Counts of subject-reference forms among current rows."""
    return (
        current(history)
        .groupBy(reference_form("subject_reference").alias("form"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(entity).alias("entity"), "form", "rows")
    )


def orphan_references(history: DataFrame, patients: DataFrame, entity: str) -> DataFrame:
    """Current rows referencing 'Patient/<x>' where no current patient has id x.

    The anti join is against the distinct current patient ids; Spark picks broadcast or a shuffled join from
    their measured size, and adaptive execution splits a skewed subject partition.
    """
    ids = current(patients).select(F.concat(F.lit("Patient/"), F.col("id")).alias("subject_reference")).distinct()
    rows = current(history).where(is_patient_reference("subject_reference"))
    return rows.join(ids, "subject_reference", "left_anti").select(F.lit(entity).alias("entity"), "id", "subject_reference")


def resource_last_updated(history: DataFrame, entity: str) -> DataFrame:
    """Range of ``meta.lastUpdated`` in the stored JSON of current versions."""
    lu = parse_clinical_time(F.get_json_object("raw_json", "$.meta.lastUpdated"))
    return (
        current(history)
        .select(lu.alias("lu"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("lu").alias("with_last_updated"),
            F.min("lu").alias("earliest"),
            F.max("lu").alias("latest"),
        )
        .select(F.lit(entity).alias("entity"), "rows", "with_last_updated", "earliest", "latest")
    )



__all__ = [
    "CODE_SETS",
    "column_null_profile",
    "invalid_code_values",
    "orphan_references",
    "reference_forms",
    "resource_last_updated",
]
