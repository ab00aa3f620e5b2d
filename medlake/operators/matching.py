"""Patients that may be one person: the same birth date, and family names that differ by one character at most."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.operators.history import current


def _decomposed(text: Column) -> Column:
    """Lower case, with accents as characters of their own; Spark has no function for that."""

    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.lower().str.normalize("NFD")

    return decompose(text)


def _bare(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\p{M}+", ""), r"(?U)^\s+|\s+\z", "")


def possible_duplicates(patients: DataFrame) -> DataFrame:
    """Pairs of current ids (``id_a`` < ``id_b``) with matching rows, and what else is the same in one of these.

    Two names within one insertion, deletion or replacement share a form with at most one character left out. Distinct names
    meet by birth date and such a form, so only near ones are ever compared; ids are joined to the names that match.
    """
    valid = F.col("birth_date").rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.col("birth_date").try_cast("date").isNotNull()
    people = (
        current(patients)
        .where(valid & F.col("id").isNotNull() & F.col("name_family").isNotNull())
        .select("id", "birth_date", "gender", _decomposed(F.col("name_family")).alias("family"),
                F.split(_decomposed(F.array_join("name_given", "\0")), "\0").alias("given"))
        .select("id", "birth_date", "gender", _bare(F.col("family")).alias("family"),
                F.filter(F.transform("given", _bare), lambda name: name != "").alias("given"))
        .where("family <> ''")
        .distinct()
    )
    without = F.transform(  # the last form leaves out nothing
        F.sequence(F.lit(0), F.length("family")),
        lambda i: F.xxhash64(F.concat(F.substring("family", F.lit(1), i), F.substring("family", i + 2, F.length("family")))),
    )
    names = people.select("birth_date", "family").distinct()
    forms = names.select("birth_date", "family", F.explode(F.array_distinct(without)).alias("form"))
    near = (
        forms.withColumnRenamed("family", "family_a")
        .join(forms.withColumnRenamed("family", "family_b"), ["birth_date", "form"])
        .where((F.col("family_a") < F.col("family_b")) & (F.levenshtein("family_a", "family_b") <= 1))
        .select("birth_date", "family_a", "family_b")
        .distinct()
        .union(names.select("birth_date", "family", "family"))
    )
    side = lambda end: people.select("birth_date", *(F.col(c).alias(f"{c}_{end}") for c in ("id", "family", "gender", "given")))
    same_family = F.col("family_a") == F.col("family_b")
    pairs = near.join(side("a"), ["birth_date", "family_a"]).join(side("b"), ["birth_date", "family_b"])
    return (
        pairs.where((F.col("id_a") < F.col("id_b")) | (~same_family & (F.col("id_a") > F.col("id_b"))))
        .groupBy(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"))
        .agg(
            F.max(same_family).alias("same_family"),
            F.max(F.coalesce(F.col("gender_a") == F.col("gender_b"), F.lit(False))).alias("same_gender"),
            F.max(F.coalesce(F.arrays_overlap("given_a", "given_b"), F.lit(False))).alias("shared_given"),
        )
    )
