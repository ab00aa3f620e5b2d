"""Quality rules in a short-circuit cascade, with Spark SQL functions only.

Base counts are taken from every whole text. The rules that follow them decide as a conjunction, so their order changes
only the work: each rule's time and share of rejected rows are measured on a random sample of what the base keeps, and the
rules run by rejections per time until one rejects the document.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.llm.common import WHITE, checkpointed

#: About as many random rows are counted for a sample; rules are measured on those that the base keeps.
SAMPLE_ROWS = 1000

#: Characters over which a rule is timed.
TIMED_CHARS = 4_000_000

#: A document is rejected when a rule holds. Rules read the text and the base counts. They count by what a replacement leaves:
#: ``regexp_count`` copies the whole text for each match, which takes quadratic time on long texts.
RULES: dict[str, str] = {
    "symbols": "n_symbols > 0.25 * n_words",
    "repeated_lines": "n_dup_lines > 0.6 * size(split(text, '\\n'))",
    "word_length": "word_chars > 20 * n_words OR word_chars < 2 * n_words",
    "capitals": "2 * length(regexp_replace(text, '\\\\P{Lu}+', '')) > word_chars",
    "exclamations": "2 * (length(regexp_replace(text, '[!?]+', '!')) - length(regexp_replace(text, '[!?]+', ''))) > n_words",
    "few_letters": "2 * length(regexp_replace(text, '\\\\P{L}+', '')) < word_chars",
}


def base_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text`` and per text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``.

    Words are runs without ASCII white space. Repeated words lie in three-word windows that occur twice or more, the
    first included; windows are compared by 64-bit hash. A null text counts as empty.
    """
    white = "[\\x20\\x09-\\x0D]+"
    at = lambda array, i: F.get(F.col(array), i)
    trimmed = F.btrim("text", F.lit(WHITE))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    sorted_windows = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = F.filter(
        "sorted", lambda x, i: (x["h"] == at("sorted", i + 1)["h"]) | ((i > 0) & (x["h"] == at("sorted", i - 1)["h"]))
    )
    # Three words from each repeated window, less those that the window before has covered.
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda sum_, i: F.struct((i + 3).alias("end"), (sum_["n"] + i + 3 - F.greatest(i, sum_["end"])).alias("n")),
        lambda sum_: sum_["n"],
    )
    return (
        docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
        .select(
            id_col, "text",
            F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, white)).alias("words"),
            lines.alias("lines"),
        )
        .select(
            id_col, "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.when(
                F.size("words") > 2,
                F.transform(
                    F.sequence(F.lit(0), F.size("words") - 3),
                    lambda i: F.xxhash64(at("words", i), at("words", i + 1), at("words", i + 2)),
                ),
            ).alias("windows"),
        )
        .withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), sorted_windows))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("windows", "sorted")
    )


def order_rules(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of ``rules`` by rejected rows per time, highest first, as measured on ``sample``.

    Every rule is timed in one task over the same rows, repeated until they make up ``TIMED_CHARS`` characters. Times count
    in steps of four, so that chance differences between runs don't change the order; rules with the same rate keep theirs.
    """
    rows = checkpointed(sample.coalesce(1))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    times = max(1, min(TIMED_CHARS // max(chars, 1), 1000))
    repeated = rows.withColumn("time", F.explode(F.sequence(F.lit(1), F.lit(times))))

    def measure(rule: str) -> tuple[float, int]:
        runs = []
        for _ in range(3):  # the first run also compiles
            began = time.perf_counter()
            rejected = repeated.agg(F.count_if(F.expr(rule))).first()[0]
            runs.append(time.perf_counter() - began)
        return min(runs), rejected // times

    idle, _ = measure("n_words < 0")
    measured = {name: measure(rule) for name, rule in rules.items()}
    seconds = {name: max(took - idle, 0.0) for name, (took, _) in measured.items()}
    least = max(max(seconds.values(), default=0.0) / 64, 0.01)
    steps = {name: round(math.log(max(took, least) / least, 4)) for name, took in seconds.items()}
    return sorted(rules, key=lambda name: -measured[name][1] / 4 ** steps[name])


def first_rejection(order: list[str], rules: dict[str, str]) -> Column:
    """Name of the first rule in ``order`` that rejects the row; null if none does. Later rules aren't evaluated."""
    chain = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in order:
        chain = chain.when(F.expr(rules[name]), F.lit(name))
    return chain


def judge(
    docs: DataFrame, rules: dict[str, str] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Base counts of every document, ``base_failed``, ``rejected_by`` (the first rule that rejected it) and ``kept``.

    The base fails texts of under 50 words and those with over half of their words in repeated windows. Columns other
    than the id and the text take no part, repeated rows stay, and an empty table gives an empty result.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    some = docs.sample(min(1.0, SAMPLE_ROWS / max(docs.count(), 1)), seed=1)
    sample = checkpointed(base_counts(some, id_col, text_col))  # else the filter would count everything again
    order = order_rules(sample.where(~failed), rules)
    counted = base_counts(docs, id_col, text_col)
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("rejected_by", F.when(~F.col("base_failed"), first_rejection(order, rules)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
        .drop("text")
    )
