"""Cleansing of current records: white space, letter case of codes and units, and the form of patient references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.operators.history import computed_hash, current
from medlake.operators.quality import CODE_SETS
from medlake.specs import EntitySpec

CHANGES = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("column_name", "old_value", "new_value")]))


def _clean(column: str, codes: list[str] | None) -> Column:
    """A trimmed text, null if empty; a code or a patient reference in its usual form."""
    trimmed = F.btrim(column, F.lit(" \t\r\n"))
    text = F.when(trimmed != "", trimmed)
    if codes:
        for code in codes:
            text = F.when(F.lower(trimmed) == code, code).otherwise(text)
    if column == "subject_reference":
        patient = F.regexp_extract(trimmed, r"(?i)(?:^|/)patient/([^/]+)\z", 1)
        text = F.when(patient != "", F.concat(F.lit("Patient/"), patient)).otherwise(text)
    return text


def _one_spelling(rows: DataFrame) -> DataFrame:
    """Units of one code that differ only in case, in the spelling that most rows have (ties: the first in order).

    Only units with several spellings are joined back, a table as small as the vocabulary.
    """
    spellings = rows.where("value_unit IS NOT NULL").groupBy("code_code", F.lower("value_unit").alias("_unit"), "value_unit").count()
    usual = (
        spellings.groupBy(F.col("code_code").alias("_code"), "_unit")
        .agg(F.min(F.struct(-F.col("count"), "value_unit"))["value_unit"].alias("_usual"), F.count("*").alias("_spellings"))
        .where("_spellings > 1")
    )
    same = F.col("code_code").eqNullSafe(F.col("_code")) & (F.lower("value_unit") == F.col("_unit"))
    joined = rows.join(usual, same, "left").withColumn("value_unit", F.coalesce("_usual", "value_unit"))
    return joined.drop("_code", "_unit", "_usual", "_spellings")


def cleansed(history: DataFrame, spec: EntitySpec) -> DataFrame:
    """The current rows of ``history`` with clean texts, a new ``record_hash``, and ``changes``: what was replaced in each.

    Cleansing the result again changes nothing.
    """
    texts = [f.name for f in spec.entity_fields if isinstance(f.dataType, T.StringType)]
    codes = {column: allowed for entity, column, allowed in CODE_SETS if entity == spec.resource_type}
    rows = current(history).select(*spec.history_columns, F.struct(*texts).alias("_stored"))
    rows = rows.withColumns({c: _clean(c, codes.get(c)) for c in texts})
    if "value_unit" in texts:
        rows = _one_spelling(rows)
    both = [F.struct(F.lit(c).alias("column_name"), F.col(f"_stored.{c}").alias("old_value"), F.col(c).alias("new_value")) for c in texts]
    changes = F.filter(F.array(*both), lambda x: ~x["old_value"].eqNullSafe(x["new_value"])).cast(CHANGES)
    return rows.withColumn("record_hash", computed_hash(spec)).select(*spec.history_columns, changes.alias("changes"))
