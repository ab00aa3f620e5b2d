"""Packs token sequences: documents become pieces of bounded length, and pieces share sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared lengths). What a piece needs
of each follows from its length alone, so pieces of one length are interchangeable: the plan is made over the histogram
of lengths, which has at most as many rows as a sequence has tokens, however many pieces there are. Spark then numbers
the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.llm.byte_bpe import WIDE_WHITE, PieceEncoder
from medlake.llm.common import checkpointed, vocabulary_path

#: Pieces numbered together; a length that many pieces share is dealt over so many groups as it needs.
ROWS_PER_GROUP, LEAST_GROUPS = 100_000, 64


@lru_cache(2)
def _word_encoder(tokenizer_file: str) -> PieceEncoder:
    """Encodes words with the space before them, which the tokenizer never merges with their neighbours.

    The file describes a byte-level BPE whose ids follow its merge order, so they serve as ranks.
    """
    with open(vocabulary_path(tokenizer_file), encoding="utf-8") as file:
        described = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"] for token in described["added_tokens"]}
    vocabulary = described["model"]["vocab"]
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    white = " \t\n\v\f\r" + "".join(map(chr, WIDE_WHITE))
    words = re.compile(f" ?[^{white}]+|[{white}]+(?![^{white}])|[{white}]+")
    return PieceEncoder(words.findall, encoding.encode_ordinary)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``max_tokens``; only a first piece is shorter.

    Returns ``id_col``, ``piece`` (from 0), ``start`` and ``length`` in tokens, and ``ids_crc32`` over the ids as
    little-endian 32-bit numbers. A null text counts as empty and is one piece that holds the end id.
    """
    ending = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_encoder(tokenizer_file)
        for batch in batches:
            rows, places = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.ids(text or "") + ending
                first = (len(ids) // 4 - 1) % max_tokens + 1
                start, end, piece = 0, first, 0
                while start * 4 < len(ids):
                    rows.append(row)
                    places.append((piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
                    start, end, piece = end, end + max_tokens, piece + 1
            columns = zip(*places, strict=True) if places else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32()))]
                + [pa.array(x, kind) for x, kind in zip(columns, [pa.int32(), *[pa.int64()] * 3], strict=True)],
                names=[id_col, "piece", "start", "length", "ids_crc32"],
            )

    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def plan_sequences(
    counts: dict[int, int],
    max_tokens: int,
    max_docs: int,
    max_cost: int,
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6),
    rule: str = "norm",
) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first.

    Among the sequences with room under every capacity, ``rule`` "norm" takes those left with the smallest weighted
    residual, and "dot" those whose residual has the largest weighted dot product with the piece; ties go to the
    sequences opened first. Sequences filled alike are handled as one range. Each row of the plan says that the pieces
    of ``length`` numbered ``first`` to ``last`` (exclusive) go to sequences from ``sequence`` on, ``each`` to a
    sequence, from token ``offset`` on.
    """
    capacity = np.array([max_tokens, max_docs, max_cost], np.int64)
    weight = np.array(weights)
    left = np.zeros((0, 3), np.int64)  # what the sequences of each range have left
    ranges = np.zeros((0, 2), np.int64)  # their first number, and how many they are
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > capacity).any() or length < 1:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        placed, total = 0, counts[length]
        while placed < total:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if not len(fits):
                each = int((capacity // need).min())
                new = -(-(total - placed) // each)
                left, ranges = np.vstack((left, capacity)), np.vstack((ranges, (opened, new)))
                opened += new
                fits = np.array([len(left) - 1])
            if rule == "norm":
                score = -((((left[fits] - need) / capacity) ** 2) @ weight)
            else:
                score = (left[fits] / capacity) @ (weight * need / capacity)
            best = fits[np.argmax(score)]
            (first, many), room = ranges[best].tolist(), left[best].copy()
            each = min(int((room // need).min()), total - placed)
            whole = min(many, (total - placed) // each)  # a last sequence may get fewer; the next turn fills it
            plan.append((length, placed, placed + whole * each, first, each, max_tokens - int(room[0])))
            placed += whole * each
            left[best], ranges[best] = room - each * need, (first, whole)
            if whole < many:
                left, ranges = np.vstack((left, room)), np.vstack((ranges, (first + whole, many - whole)))
        open_still = left[:, :2].min(axis=1) > 0
        left, ranges = left[open_still], ranges[open_still]
    return plan


def pack(
    pieces: DataFrame,
    keys: list[str],
    max_tokens: int,
    max_docs: int | None = None,
    max_cost: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6),
    rule: str = "norm",
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the piece's place there, without gaps) to pieces with a ``length``.

    ``keys`` tell pieces apart; pieces that agree in all of them are still placed apart, in any order. Without a limit
    on documents or cost, only tokens count. An empty table gives an empty result.
    """
    stored = checkpointed(pieces)
    groups = LEAST_GROUPS + stored.count() // ROWS_PER_GROUP
    dealt = stored.withColumn("__group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    sizes = dealt.groupBy("length", "__group").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    counts = {row.length: row.n for row in stored.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(
        counts, max_tokens, max_docs or max_tokens, max_cost or max_tokens * max_tokens, weights, rule
    )
    places = stored.sparkSession.createDataFrame(
        plan, "length long, __first long, __last long, __sequence long, __each long, __offset long"
    )
    within = Window.partitionBy("length", "__group").orderBy(*keys)
    numbered = (
        dealt.withColumn("__row", F.row_number().over(within))
        .join(firsts, ["length", "__group"])
        .withColumn("__number", F.col("__row") + F.col("__before") - 1)
    )
    nth = F.col("__number") - F.col("__first")
    return (
        numbered.join(F.broadcast(places), "length")  # bounded by the lengths that fit a sequence, not by the data
        .where((F.col("__number") >= F.col("__first")) & (F.col("__number") < F.col("__last")))
        .select(
            *(F.col(f"`{c}`") for c in pieces.columns),
            (F.col("__sequence") + F.floor(nth / F.col("__each"))).alias("sequence_id"),
            (F.col("__offset") + nth % F.col("__each") * F.col("length")).alias("offset"),
        )
    )
