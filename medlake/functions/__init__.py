"""Column expressions shared by the operators: time parsing, hashing and FHIR field helpers."""

from medlake.functions.columns import (
    age_years,
    birth_year,
    first_element,
    is_patient_reference,
    parse_clinical_time,
    patient_reference,
    quantity_value,
    record_hash,
    reference_form,
    reference_id,
    hash_text,
)

__all__ = [
    "age_years",
    "birth_year",
    "first_element",
    "hash_text",
    "is_patient_reference",
    "parse_clinical_time",
    "patient_reference",
    "quantity_value",
    "record_hash",
    "reference_form",
    "reference_id",
]
