"""Language of a text by Bayesian evidence fusion.

Four kinds of evidence multiply: the likelihood of the text's byte trigrams in each language, the language that its
markup or record declares, the suffix of its address, and what its host usually publishes. Host priors are counts over
all rows; a host with few texts leans on its domain, and a domain on the whole collection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.llm.common import checkpointed

#: Texts of each language that its trigram table is fitted on, about; a language with fewer has all of its own in it.
TRAINING_ROWS = 2_000
#: Codes of two or three letters, which also bounds how many languages there can be.
CODE = "^[a-z]{2,3}$"

TABLE_SIZE = 1 << 14
#: Chance that a declaration, or an address suffix, names the language the text is in.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
#: Rows that a parent's shares are worth in the counts of its children.
PARENT_ROWS = 10.0
#: Host tables up to this many rows are sent to every executor; larger ones are joined by key.
BROADCAST_HOSTS = 100_000

#: Country suffixes of addresses and the language they suggest.
SUFFIXES = {
    "at": "de", "au": "en", "ar": "es", "de": "de", "es": "es", "fr": "fr", "ie": "en", "it": "it", "mx": "es", "nl": "nl",
    "nz": "en", "pl": "pl", "pt": "pt", "uk": "en", "us": "en",
}


_WORDLIKE = np.array([byte == ord(" ") or ord("a") <= byte <= ord("z") or byte >= 128 for byte in range(256)])


@dataclass
class TrigramModel:
    """``weights[trigram, language]`` are log likelihoods; the last language, "und", spreads evenly over all trigrams."""

    languages: list[str]
    weights: np.ndarray

    def likelihoods(self, text: Column) -> Column:
        """Log likelihood of the whole text in each language. Trigrams overlap, so each counts for a third."""

        @F.arrow_udf("array<double>")
        def score(texts: pa.Array) -> pa.Array:
            sums = [self.weights[trigrams(text.as_py() or "")].sum(axis=0, dtype=float) / 3 for text in texts]
            ends = np.arange(len(sums) + 1, dtype=np.int32) * len(self.languages)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0), *sums])))

        return score(text)


def trigrams(text: str) -> np.ndarray:
    """Table rows of a lower-cased text's byte trigrams of letters and spaces; numbers, keys and signs say nothing."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    codes = data[_WORDLIKE[data]].astype(np.int32)
    return ((codes[:-2] << 10) ^ (codes[1:-1] << 5) ^ codes[2:]) & (TABLE_SIZE - 1)


def train(docs: DataFrame, declared_col: str, id_col: str, text_col: str, most: int = TRAINING_ROWS) -> TrigramModel:
    """Fit each declared language to about ``most`` of its texts, drawn by a hash of id and text.

    Regional codes count for their language. Every well-formed code takes part, however rare.
    """
    named = docs.select(
        F.trim(F.substring_index(F.lower(declared_col), "-", 1)).alias("lang"),
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
    ).where(F.col("lang").rlike(CODE) & (F.col("lang") != "und"))
    sizes = named.groupBy("lang").agg(F.count("*").alias("size"))  # a row for each code
    place = F.shiftrightunsigned(F.xxhash64("id", "text"), 11) / float(1 << 53)  # even over 0 to 1
    drawn = named.join(F.broadcast(sizes), "lang").where(place * F.col("size") < most).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts = sums.setdefault(lang, np.zeros(TABLE_SIZE, np.int64))
                counts += np.bincount(trigrams(text or ""), minlength=TABLE_SIZE)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "counts": [x.tolist() for x in sums.values()]})

    tables: dict[str, np.ndarray] = {}
    for row in drawn.repartition("lang").mapInArrow(count, "lang string, counts array<long>").toLocalIterator():
        tables[row.lang] = np.array(row.counts, float)
    languages = sorted(tables)
    shares = [(tables[lang] + 0.1) / (tables[lang].sum() + 0.1 * TABLE_SIZE) for lang in languages]
    weights = np.log(np.stack([*shares, np.full(TABLE_SIZE, 1 / TABLE_SIZE)], axis=1))
    return TrigramModel([*languages, "und"], weights.astype(np.float32))


def _said(right: float, languages: list[str], said: Column) -> list[Column]:
    """Log chance of each language given one that is said to be right; nothing or an unknown one says nothing."""
    wrong = math.log((1 - right) / max(1, len(languages) - 1))
    known = F.coalesce(said.isin(*languages[:-1]), F.lit(False))
    return [F.when(known, F.when(said == x, math.log(right)).otherwise(wrong)).otherwise(0.0) for x in languages]


def host_priors(docs: DataFrame, model: TrigramModel, text: Column, host: Column) -> DataFrame:
    """``host`` and ``prior`` (log share of each language there), smoothed towards the domain and the collection.

    The domain is the host without its first label, where at least two labels remain.
    """
    places = range(len(model.languages))
    likely = model.likelihoods(text)
    best = docs.select(F.coalesce(host, F.lit("")).alias("host"), likely.alias("likely")).select(
        "host", F.array_position("likely", F.array_max("likely")).alias("best")
    )
    hosts = checkpointed(
        best.groupBy("host").agg(F.array(*(F.count_if(F.col("best") == i + 1) for i in places)).alias("n"))
    )
    total = hosts.agg(*(F.sum(F.col("n")[i]) for i in places)).first()
    overall = [((n or 0) + 1) / (sum(x or 0 for x in total) + len(places)) for n in total]
    domain = F.when(F.col("host").rlike(r"^[^.]+\.[^.]+\."), F.regexp_replace("host", r"^[^.]+\.", "")).otherwise(
        F.col("host")
    )
    named = hosts.withColumn("domain", domain)
    domains = named.groupBy("domain").agg(F.array(*(F.sum(F.col("n")[i]) for i in places)).alias("of_domain"))
    size = lambda column: F.aggregate(column, F.lit(0).cast("long"), lambda a, b: a + b)
    shares = []
    for i in places:
        above = (F.col("of_domain")[i] + PARENT_ROWS * overall[i]) / (size("of_domain") + PARENT_ROWS)
        shares.append(F.log((F.col("n")[i] + PARENT_ROWS * above) / (size("n") + PARENT_ROWS)))
    return named.join(domains, "domain").select("host", F.array(*shares).alias("prior"))


def identify(
    docs: DataFrame, model: TrigramModel, text: Column, declared: Column, host: Column, suffix: Column | None = None
) -> DataFrame:
    """Add ``language`` and ``confidence`` (its posterior probability) to every row; such columns are replaced.

    A missing declaration, host or suffix says nothing. Without three letters the other evidence decides alone.
    "und" means that the text fits no known language.
    """
    priors = checkpointed(host_priors(docs, model, text, host)).toDF("__host", "__prior")
    priors = F.broadcast(priors) if priors.count() <= BROADCAST_HOSTS else priors
    suggested = F.lit(None).cast("string")
    if suffix is not None:
        for ending, language in SUFFIXES.items():
            suggested = F.when(suffix == ending, language).otherwise(suggested)
    by_declared = _said(DECLARED_RIGHT, model.languages, F.substring_index(F.lower(declared), "-", 1))
    by_suffix = _said(SUFFIX_RIGHT, model.languages, suggested)
    kept = [c for c in docs.columns if c not in ("language", "confidence")]
    scored = docs.select(
        *(F.col(f"`{c}`") for c in kept),
        F.coalesce(host, F.lit("")).alias("__key"),
        model.likelihoods(text).alias("__likely"),
        F.array(*(a + b for a, b in zip(by_declared, by_suffix, strict=True))).alias("__said"),
    ).join(priors, F.col("__key") == F.col("__host"))
    sums = [F.col("__likely")[i] + F.col("__said")[i] + F.col("__prior")[i] for i in range(len(model.languages))]
    best = F.greatest(*(F.struct(x.alias("odds"), F.lit(lang).alias("lang")) for x, lang in zip(sums, model.languages, strict=True)))
    posterior = 1 / sum((F.exp(x - F.col("__best.odds")) for x in sums), F.lit(0.0))
    return scored.withColumn("__best", best).select(
        *(F.col(f"`{c}`") for c in kept), F.col("__best.lang").alias("language"), posterior.alias("confidence")
    )
