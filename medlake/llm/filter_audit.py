"""What five document filters remove, alone and after one another, in every order.

Word counts and distinct words come from the sums and entries of a document-term matrix. Which filters a document fails fits
in five bits, so documents are counted once for each part, failure pattern and label, and all orders follow from the counts.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.llm import term_matrix

#: The filters: too few words, too few distinct words, too many capitals, symbols, a copy of an earlier document.
FILTERS = "ABCDE"


def _failures() -> Column:
    """A bit for each filter that a document fails, A lowest."""
    fails = [
        F.col("total") < 100,
        100 * F.col("distinct") < 80 * F.col("total"),
        100 * F.col("row.capitals") > 10 * F.col("row.chars"),
        F.col("row.symbols"),
        F.col("first").isNull(),
    ]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)), F.lit(0))


def document_failures(docs: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``part`` and ``failures`` of every row of ``docs``.

    A null text is empty, and a null part the empty string. A document fails filter E if one with a smaller id has the same
    text; rows without an id come after all others, and rows with the same id and text count as one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    facts = F.struct(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.length(text).alias("chars"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    rows = term_matrix.row_totals(term_matrix.csr_shards(docs.select(facts.alias("row"), text.alias("text")), "row"))
    rows = term_matrix.stored(rows)
    first = rows.groupBy("row.digest").agg(F.min("row.id").alias("first_id")).select("digest", "first_id", F.lit(True).alias("first"))
    own = F.col("row.id").eqNullSafe(F.col("first_id")) & (F.col("row.digest") == first["digest"])
    return rows.join(first, own, "left").select("row.id", "row.part", _failures().alias("failures"))


def audit(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of all 120 orders, for each part.

    ``failures`` is the result of ``document_failures``; ``labels`` has ``id`` and the booleans ``good`` and ``toxic``, and an
    id that occurs in several rows is good or toxic if one of them says so. Unlabelled documents are neither. An empty table
    has no parts and gives no rows.

    Of the documents in a part, ``kept`` counts those that pass this step and all before it, ``removed`` those it takes away,
    ``redundant`` those it would have taken had they still been there, ``unique_fails`` those that fail this filter alone,
    ``good_lost`` and ``toxic_lost`` the labelled among the removed. ``shapley`` is the sum of what the filter removes over
    all orders: each of the k filters that a document fails comes first in 120 / k of them.
    """
    known = labels.where("id IS NOT NULL").groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    counts = failures.join(known, "id", "left").groupBy("part", "failures").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    steps = [
        {"filter_order": "".join(order), "step": at + 1, "own": _bits(name), "before": _bits(*order[:at])}
        for order in permutations(FILTERS)
        for at, name in enumerate(order)
    ]
    every_step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    fails = F.col("failures").bitwiseAND(F.col("own")) != 0
    gone = F.col("failures").bitwiseAND(F.col("before")) != 0
    share = F.col("n") * F.expr(f"{factorial(len(FILTERS))} div greatest(1, bit_count(failures))")
    measures = {
        "kept": (~fails & ~gone, F.col("n")),
        "removed": (fails & ~gone, F.col("n")),
        "redundant": (fails & gone, F.col("n")),
        "unique_fails": (F.col("failures") == F.col("own"), F.col("n")),
        "good_lost": (fails & ~gone, F.col("good")),
        "toxic_lost": (fails & ~gone, F.col("toxic")),
        "shapley": (fails, share),
    }
    sums = [F.sum(F.when(counted, n).otherwise(0)).cast("long").alias(name) for name, (counted, n) in measures.items()]
    return counts.select("*", F.inline(every_step)).groupBy("part", "filter_order", "step").agg(*sums)


def _bits(*names: str) -> int:
    return sum(1 << FILTERS.index(name) for name in names)
