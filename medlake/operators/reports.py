"""Gold reports over the current versions of the histories.

Each report is a ``DataFrame -> DataFrame`` function; ``medlake.plans.views`` publishes them under stable names
for ad hoc SQL. Rankings never sort all rows in one task: ranks come from a histogram of the distinct counts,
whose size is bounded by the square root of twice the row count, and top-k uses Spark's distributed
``TakeOrderedAndProject``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.functions import age_years, first_element, patient_reference, quantity_value, reference_id
from medlake.operators.history import current

DEMOGRAPHICS_COLUMNS = [
    "patient_id",
    "name_family",
    "first_name",
    "gender",
    "birth_date",
    "age",
    "address_city",
    "address_state",
    "address_country",
]


def patient_demographics(patients: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Current patients with first given name and calendar-year age, today or on another day."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    return current(patients).select(
        F.col("id").alias("patient_id"),
        "name_family",
        first_element("name_given").alias("first_name"),
        "gender",
        "birth_date",
        age_years("birth_date", as_of).alias("age"),
        "address_city",
        "address_state",
        "address_country",
    )


def age_cohort(demographics: DataFrame, older_than: int = 50) -> DataFrame:
    """Demographics rows with age above ``older_than``; NULL ages are excluded."""
    return demographics.where(F.col("age") > older_than)


def encounter_summary(encounters: DataFrame) -> DataFrame:
    """Current encounters with the referenced patient id and calendar-day length."""
    return current(encounters).select(
        F.col("id").alias("encounter_id"),
        "status",
        "class_code",
        "class_display",
        "subject_reference",
        reference_id("subject_reference").alias("patient_id"),
        "period_start",
        "period_end",
        F.datediff(F.to_date("period_end"), F.to_date("period_start")).alias("duration_days"),
    )


def patient_encounter_facts(patients: DataFrame, encounters: DataFrame, current_only: bool = False) -> DataFrame:
    """Per distinct current patient: distinct encounters and first/last encounter start.

    Encounters are aggregated per subject before the join, so a patient referenced by a large share of all
    encounters costs one pre-combined row, not a skewed join partition. By default every stored encounter
    version counts; ``current_only=True`` keeps open versions only.
    """
    enc = current(encounters) if current_only else encounters
    per_subject = enc.groupBy("subject_reference").agg(
        F.count_distinct("id").alias("total_encounters"),
        F.min("period_start").alias("first_encounter"),
        F.max("period_start").alias("last_encounter"),
    )
    people = current(patients).select(F.col("id").alias("patient_id"), "name_family", "gender", "birth_date").distinct()
    joined = people.join(per_subject, patient_reference("patient_id") == per_subject["subject_reference"], "left")
    return joined.select(
        "patient_id",
        "name_family",
        "gender",
        "birth_date",
        F.coalesce("total_encounters", F.lit(0)).cast(T.LongType()).alias("total_encounters"),
        "first_encounter",
        "last_encounter",
    )


def observation_summary(observations: DataFrame, zero_as_null: bool = False) -> DataFrame:
    """Current observations with a value, per code, display and unit: count, patients and value statistics.

    Non-numeric text (such as '<5') counts as an observation but not in the statistics. ``zero_as_null=True``
    drops zero values the way a falsy-value check would.
    """
    obs = current(observations).where(F.col("value_quantity").isNotNull())
    v = quantity_value("value_quantity")
    if zero_as_null:
        obs = obs.where(v.isNull() | (v != 0.0))
    return (
        obs.groupBy("code_code", "code_display", "value_unit")
        .agg(
            F.count(F.lit(1)).alias("observation_count"),
            F.count_distinct("subject_reference").alias("unique_patients"),
            F.avg(v).alias("avg_value"),
            F.min(v).alias("min_value"),
            F.max(v).alias("max_value"),
        )
        .select(
            "code_code",
            "code_display",
            "observation_count",
            "unique_patients",
            "avg_value",
            "min_value",
            "max_value",
            "value_unit",
        )
    )


def condition_analysis(conditions: DataFrame) -> DataFrame:
    """Current conditions and distinct patients per code, display and clinical status (NULL is a group)."""
    return (
        current(conditions)
        .groupBy("code_code", "code_display", "clinical_status")
        .agg(
            F.count(F.lit(1)).alias("condition_count"),
            F.count_distinct("subject_reference").alias("unique_patients"),
        )
    )


def dense_count_rank(rows: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a strictly greater ``count_col`` (ties share a rank).

    Ranks are computed on the histogram of distinct counts, not on the rows: that histogram has at most
    sqrt(2 * total) entries, so its single ordered window stays small while the rows join back in parallel.
    """
    hist = rows.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    above = F.sum("_n").over(Window.orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(count_col, (F.coalesce(above, F.lit(0)) + 1).cast(T.IntegerType()).alias("rank"))
    return rows.join(ranks, count_col)


def ranked(rows: DataFrame, count_col: str, columns: list[str]) -> DataFrame:
    """Rows with their count rank, returned in ascending rank."""
    return dense_count_rank(rows, count_col).select("rank", *columns).orderBy("rank")


def top_k(rows: DataFrame, order: list[Column], k: int, columns: list[str], position: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position`` column (distributed top-k, then a k-row window)."""
    head = rows.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType())
    return head.select(pos.alias(position), *columns).orderBy(position)


CONDITION_COLUMNS = ["code_code", "code_display", "clinical_status", "condition_count", "unique_patients"]
OBSERVATION_COLUMNS = [
    "code_code",
    "code_display",
    "observation_count",
    "unique_patients",
    "avg_value",
    "min_value",
    "max_value",
    "value_unit",
]


def top_conditions(analysis: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common conditions: count descending, then code, display, status ascending, NULLs first."""
    order = [
        F.col("condition_count").desc(),
        F.col("code_code").asc_nulls_first(),
        F.col("code_display").asc_nulls_first(),
        F.col("clinical_status").asc_nulls_first(),
    ]
    return top_k(analysis, order, k, CONDITION_COLUMNS)


def preview_demographics(demographics: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` demographics rows in a fixed order, with positions 1..n."""
    order = [
        F.col(c).asc_nulls_first()
        for c in ["patient_id", "name_family", "address_city", "address_state", "gender", "birth_date"]
    ]
    return top_k(demographics, order, n, DEMOGRAPHICS_COLUMNS, position="position")
