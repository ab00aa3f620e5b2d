"""Native Column expressions (no Python UDFs) used across the pipeline.

All timestamp rendering assumes the session time zone is UTC; ``medlake.plans.session.use_utc`` sets it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A calendar date with one- or two-digit month and day.
_DATE_ONLY = r"^\d{4}-\d{1,2}-\d{1,2}\z"
# An ISO 8601 date-time: minutes required, optional seconds and fraction, optional Z or +hh:mm / -hh:mm offset.
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_SECONDS = r"T\d{2}:\d{2}:\d{2}"
# A decimal number with optional sign, fraction and exponent; a cast alone also takes "5d", "0x1p3" and "NaN".
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_clinical_time(text: Column | str) -> Column:
    """FHIR date or instant text to a UTC timestamp; NULL for partial, impossible or malformed text.

    ``YYYY-M-D`` becomes midnight UTC. ``YYYY-MM-DDThh:mm[:ss[.f]]`` with ``Z`` or an offset becomes that instant;
    without a zone it is read as UTC. A plain ``try_cast`` would accept ``2024``, ``2024-03`` or a bare time, so the
    text is matched against the two accepted shapes first.
    """
    c = _col(text)
    with_seconds = F.when(c.rlike(_HAS_SECONDS), c).otherwise(
        F.regexp_replace(c, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})", "$1:00")
    )
    zoned = F.when(with_seconds.rlike(_HAS_ZONE), with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    return (
        F.when(c.rlike(_DATE_ONLY), F.concat(c, F.lit("T00:00:00Z")).try_cast(T.TimestampType()))
        .when(c.rlike(_INSTANT), zoned.try_cast(T.TimestampType()))
        .otherwise(F.lit(None).cast(T.TimestampType()))
    )


def hash_text(c: Column, data_type: T.DataType) -> Column:
    """Text form of a tracked value for hashing: timestamps as 'yyyy-MM-dd HH:mm:ss', the rest cast to string."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast(T.StringType())


def record_hash(columns: list[tuple[Column, T.DataType]], null_safe: bool = False) -> Column:
    """Change-detection digest: lowercase MD5 hex of the tracked values joined by '||', NULLs skipped.

    Skipping NULLs means ``(a, NULL, b)`` and ``(a, b, NULL)`` collide; ``null_safe=True`` hashes a JSON array of
    the values instead, which keeps positions.
    """
    if not columns:
        raise ValueError("record_hash needs at least one tracked column")
    texts = [hash_text(c, t) for c, t in columns]
    if null_safe:
        return F.md5(F.to_json(F.array(*texts)))
    return F.md5(F.concat_ws("||", *texts))


def first_element(arr: Column | str) -> Column:
    """First array element, NULL for an empty or NULL array (never throws under ANSI mode)."""
    return F.get(_col(arr), 0)


def reference_id(ref: Column | str) -> Column:
    """Second '/'-separated piece of a reference: 'Patient/5' gives '5', 'Group/7' gives '7', a URL gives ''."""
    return F.get(F.split(_col(ref), "/"), 1)


def patient_reference(patient_id: Column | str) -> Column:
    """The exact subject reference text that points at a patient id."""
    return F.concat(F.lit("Patient/"), _col(patient_id))


def is_patient_reference(ref: Column | str) -> Column:
    """True for 'Patient/' followed by at least one character (exact case)."""
    return _col(ref).startswith("Patient/") & (F.length(_col(ref)) > 8)


def reference_form(ref: Column | str) -> Column:
    """Classify a subject reference: missing, absolute_url, urn, patient, other_type or other."""
    c = _col(ref)
    return (
        F.when(c.isNull(), "missing")
        .when(c.startswith("http://") | c.startswith("https://"), "absolute_url")
        .when(c.startswith("urn:"), "urn")
        .when(c.rlike(r"^Patient/[^/]+\z"), "patient")
        .when(c.rlike(r"^[A-Za-z]+/[^/]+\z"), "other_type")
        .otherwise("other")
    )


def birth_year(birth_date: Column | str) -> Column:
    """Year of a birth date written YYYY, YYYY-MM or YYYY-MM-DD that is a valid date (missing parts taken as 1);
    NULL otherwise."""
    c = _col(birth_date)
    parsed = c.try_cast(T.DateType())
    return F.when(c.rlike(r"^\d{4}(-\d{2}(-\d{2})?)?\z") & parsed.isNotNull(), F.year(parsed))


def age_years(birth_date: Column | str, as_of: dt.date) -> Column:
    """Calendar-year age at ``as_of``, ignoring the birthday; NULL unless the birth date is valid (see birth_year)."""
    return (F.lit(as_of.year) - birth_year(birth_date)).cast(T.IntegerType())


def quantity_value(text: Column | str) -> Column:
    """Quantity text as a double; NULL when it is not a number (such as '<5')."""
    return F.when(_col(text).rlike(NUMBER), _col(text).try_cast(T.DoubleType()))
