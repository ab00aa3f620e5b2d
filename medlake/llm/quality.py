"""Text quality by a generalised additive model with pairwise interactions.

Boosting goes round the features again and again; each turn fits a tree of few leaves to what is left of one feature and
adds it to that feature's lookup table. Then the pairs that explain most of the rest get tables of their own. A score is
the sum of one entry from each table, looked up for whole columns at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.llm.common import WHITE

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000

BINS, ROUNDS, PAIRS, PAIR_ROUNDS, RATE = 32, 150, 3, 50, 0.1


def features(text: Column) -> Column:
    """Shares of characters and words in a whole text, as an array; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.split(F.btrim(text, F.lit(WHITE)), "[\\x20\\x09-\\x0D]+")
    lines = F.split(text, "\n")
    chars, n_words = F.length(text) + F.lit(1.0), F.size(words).cast("double")
    count = lambda pattern: chars - F.length(F.regexp_replace(text, pattern, "")) - 1
    return F.array(
        F.log(n_words),
        chars / n_words,
        F.size(F.array_distinct(words)) / n_words,
        F.size(F.array_distinct(lines)) / F.size(lines).cast("double"),
        count("\\p{Lu}+") / chars,
        count("[#*$%&|<>]+") / n_words,
        count("[!?]+") / n_words,
        count("[0-9]+") / chars,
    )


@dataclass
class AdditiveModel:
    """``edges`` part each feature into bins; ``tables`` and ``pairs`` hold what a bin, or two, add to the log odds."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(edges, values[:, i], side="right") for i, edges in enumerate(self.edges)]
        return np.stack(columns, axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            out += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            out += table[bins[:, i], bins[:, j]]
        return out

    def score(self, features: Column) -> Column:
        """Probability of label 1 from an array of features."""

        @F.arrow_udf("double")
        def probability(rows: pa.Array) -> pa.Array:
            values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            return pa.array(1 / (1 + np.exp(-self.log_odds(self.bins(values)))))

        return probability(features)


def _leaf_values(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4) -> np.ndarray:
    """A tree over the bins of one feature: split where it gains most, until there are ``leaves``; value of each bin."""
    g, h = np.concatenate(([0.0], np.cumsum(gradient))), np.concatenate(([0.0], np.cumsum(weight)))
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1)
    cuts = [0, len(gradient)]
    while len(cuts) <= leaves:
        options = []
        for a, b in pairwise(cuts):
            if b - a > 1:
                inner = np.arange(a + 1, b)
                gains = worth(a, inner) + worth(inner, b) - worth(a, b)
                options.append((gains.max(), int(inner[gains.argmax()])))
        if not options or max(options)[0] <= 1e-9:
            break
        cuts = sorted([*cuts, max(options)[1]])
    out = np.empty(len(gradient))
    for a, b in pairwise(cuts):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return out


def _grid_values(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over two features: one cut in each, four leaves; value of each pair of bins, and the gain."""
    corner = lambda x: np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1)
    g, h = corner(gradient), corner(weight)
    parts = []
    for total in (g, h):
        top, left = total[1:-1, -1:], total[-1:, 1:-1]
        inner, whole = total[1:-1, 1:-1], total[-1, -1]
        parts.append((inner, top - inner, left - inner, whole - top - left + inner))
    gains = sum(a * a / (b + 1) for a, b in zip(*parts, strict=True))
    if not gains.size:
        return np.zeros_like(gradient), 0.0
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    out = np.empty_like(gradient)
    places = ((slice(i + 1), slice(j + 1)), (slice(i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(j + 1)),
              (slice(i + 1, None), slice(j + 1, None)))
    for place, a, b in zip(places, *parts, strict=True):
        out[place] = a[i, j] / (b[i, j] + 1)
    return out, float(gains[i, j])


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit to rows of feature values with labels 0 and 1. Without rows, every score is one half."""
    n_features = values.shape[1]
    if not len(values):
        return AdditiveModel([np.zeros(0)] * n_features, 0.0, [np.zeros(1)] * n_features, {})
    edges = [np.unique(np.quantile(values[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) for i in range(n_features)]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    bins = model.bins(values)
    odds = model.log_odds(bins)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            sums = [np.bincount(bins[:, i], weights=x, minlength=len(table)) for x in rest()]
            step = RATE * _leaf_values(*sums)
            table += step
            odds += step[bins[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell = bins[:, i] * shape[1] + bins[:, j]
        sums = [np.bincount(cell, weights=x, minlength=shape[0] * shape[1]).reshape(shape) for x in rest()]
        return _grid_values(*sums)

    chosen = sorted(combinations(range(n_features), 2), key=lambda pair: -grid(*pair)[1])[:PAIRS]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            step = RATE * grid(i, j)[0]
            table += step
            odds += step[bins[:, i], bins[:, j]]
    return model


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          most: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most ``most`` labelled documents, drawn by a hash of their ids; rows without a label take no part."""
    drawn = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull())
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (
        texts.join(F.broadcast(drawn), "id")  # ``most`` rows of two numbers
        .select(F.concat(F.array("label"), features(F.col("text"))).alias("row"))
        .toPandas()
    )
    values = np.array(sorted(rows["row"].map(tuple)), float).reshape(len(rows), -1) if len(rows) else np.zeros((0, 9))
    return fit(values[:, 1:], values[:, 0])
