"""The gold reports as catalog views over the silver tables, for SQL from any session.

They say what the functions of ``medlake.operators.reports`` compute, with ages as of the day of the query.
"""

from __future__ import annotations

from medlake.functions.columns import NUMBER
from medlake.sources.tables import Lakehouse

_BIRTH_YEAR = (
    r"CASE WHEN birth_date RLIKE r'^\d{4}(-\d{2}(-\d{2})?)?\z' THEN year(try_cast(birth_date AS DATE)) END"
)
_VALUE = f"CASE WHEN value_quantity RLIKE r'{NUMBER}' THEN try_cast(value_quantity AS DOUBLE) END"

GOLD_VIEWS = {
    "gold_patient_demographics": f"""
        SELECT id AS patient_id, name_family, get(name_given, 0) AS first_name, gender, birth_date,
               year(current_date()) - ({_BIRTH_YEAR}) AS age, address_city, address_state, address_country
        FROM {{silver}}_patient WHERE is_current""",
    "gold_encounter_summary": """
        SELECT id AS encounter_id, status, class_code, class_display, subject_reference,
               get(split(subject_reference, '/'), 1) AS patient_id, period_start, period_end,
               datediff(to_date(period_end), to_date(period_start)) AS duration_days
        FROM {silver}_encounter WHERE is_current""",
    "gold_patient_encounter_facts": """
        WITH people AS (
            SELECT DISTINCT id AS patient_id, name_family, gender, birth_date FROM {silver}_patient WHERE is_current
        ), visits AS (
            SELECT subject_reference, count(DISTINCT id) AS n, min(period_start) AS first, max(period_start) AS last
            FROM {silver}_encounter GROUP BY subject_reference
        )
        SELECT patient_id, name_family, gender, birth_date, coalesce(n, 0) AS total_encounters,
               first AS first_encounter, last AS last_encounter
        FROM people LEFT JOIN visits ON concat('Patient/', patient_id) = subject_reference""",
    "gold_observation_summary": f"""
        SELECT code_code, code_display, count(*) AS observation_count, count(DISTINCT subject_reference) AS unique_patients,
               avg({_VALUE}) AS avg_value, min({_VALUE}) AS min_value, max({_VALUE}) AS max_value, value_unit
        FROM {{silver}}_observation WHERE is_current AND value_quantity IS NOT NULL
        GROUP BY code_code, code_display, value_unit""",
    "gold_condition_analysis": """
        SELECT code_code, code_display, clinical_status, count(*) AS condition_count,
               count(DISTINCT subject_reference) AS unique_patients
        FROM {silver}_condition WHERE is_current
        GROUP BY code_code, code_display, clinical_status""",
}


def publish_views(lake: Lakehouse) -> None:
    """Create the gold views, or define them anew, in the lake's database. They follow the silver tables."""
    for name, query in GOLD_VIEWS.items():
        silver = f"`{lake.database}`.silver"
        lake.spark.sql(f"CREATE OR REPLACE VIEW {lake.qualified(name)} AS {query.replace('{silver}', silver)}")
