"""Stupid-backoff scores of whole documents from n-gram counts over the whole corpus.

An n-gram that is frequent enough has a score of its own; every other backs off to its last words. Documents are kept in
shards, and a shard asks once for the corpus counts of the n-grams in it. N-grams travel as sorted hashes, packed into blocks,
which takes a fraction of the room that a row for each would need.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.byte_bpe import slices_by_size
from medlake.llm.common import shared_folder

#: Score of an n-gram that the tables don't hold: this times the score of its last words.
BACKOFF = 0.4

#: Bytes of text in a shard, unless one text has more.
SHARD_BYTES = 16_000_000
#: N-grams that are counted together in one group, about.
GROUP_GRAMS = 4_000_000


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hashes of its first words and of its last."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ right
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, the first bytes of all before the second ones."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).reshape(size)


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many words each text has, the place of each word in a list of distinct ones, and the hashes of that list."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = split.flatten().dictionary_encode()
    places, lengths = words.indices.to_numpy(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
    if (blank := words.dictionary.index("").as_py()) >= 0:  # the one piece of a text without words
        lengths = np.where(np.add.reduceat(places == blank, np.cumsum(lengths) - lengths), 0, lengths)
        places = places[places != blank]
    return lengths, places, np.frombuffer(b"".join(map(xxhash.xxh64_digest, words.dictionary.to_pylist())), "<u8")


def last_words(lengths: np.ndarray, n: int) -> np.ndarray:
    """Places of the words at which an n-gram of their document ends, in documents that follow each other."""
    document = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return np.flatnonzero(document[n - 1 :] == document[: max(0, len(document) - n + 1)]) + n - 1


def ngrams(lengths: np.ndarray, words: np.ndarray, order: int) -> np.ndarray:
    """Hashes of the documents' n-grams: those of one word, then those of two, up to ``order``."""
    sizes = [np.maximum(lengths - n, 0).sum() for n in range(order)]
    ends, grams = np.cumsum(sizes), words
    found = np.empty(ends[-1], np.uint64)
    found[: len(words)] = words
    for n in range(2, order + 1):
        grams = _mix(grams[:-1], words[n - 1 :])
        np.take(grams, last_words(lengths, n) - n + 1, out=found[ends[n - 2] : ends[n - 1]], mode="clip")
    return found


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal numbers begin, and how long they are."""
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1])))
    return first, np.diff(first, append=len(ordered))


def _edges(keys: np.ndarray, groups: int) -> np.ndarray:
    """Where in the sorted ``keys`` each group begins; groups are equal ranges of hashes."""
    bounds = np.array([(group << 64) // groups for group in range(1, groups)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, bounds), [len(keys)]))


def even_slices(texts: pa.Array, most: int = SHARD_BYTES) -> Iterator[slice]:
    """As few slices of consecutive rows as ``most`` bytes in each allow, all of about the same size."""
    sizes = pc.binary_length(texts)
    total, longest = pc.sum(sizes).as_py() or 0, pc.max(sizes).as_py() or 0
    return slices_by_size(texts, total // max(1, math.ceil(total / most)) + longest)


def _shards(texts: DataFrame) -> DataFrame:
    """The words of all ``texts`` (``id``, ``text``), stored by shard so that counts can join them where they lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            own = pc.fill_null(batch.column(1), "")
            for part in even_slices(own):
                lengths, places, hashes = read_words(own[part])
                ids = batch.column(0)[part]
                rows = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                columns = [[number], rows, [lengths.tolist()], [len(places)], [pack(places.astype("<i4"))], [hashes.tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x) for x in columns],
                    names=["shard", "ids", "lengths", "size", "places", "hashes"],
                )
                number += 1

    spark, name = texts.sparkSession, f"shards_{uuid.uuid4().hex}"
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"shard long, ids array<{kind}>, lengths array<long>, size long, places binary, hashes binary"
    (
        texts.mapInArrow(run, schema)
        .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
        .option("compression", "zstd")
        .option("path", f"{shared_folder(spark)}/{name}")
        .saveAsTable(name)
    )
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name alone; its files stay
    return stored


def _words(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of a shard's documents and the hash of each of their words."""
    lengths, size, places, hashes = (batch.column(name)[row] for name in ("lengths", "size", "places", "hashes"))
    at = unpack(places.as_buffer(), size.as_py(), "<i4")
    return lengths.values.to_numpy(), np.frombuffer(hashes.as_buffer(), "<u8")[at]


def _corpus_counts(shards: DataFrame, order: int, groups: int) -> DataFrame:
    """For each shard and group of hashes how often the shard's n-grams there occur in the corpus, in order of their hashes."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shard in enumerate(batch.column("shard").to_pylist()):
                keys = ngrams(*_words(batch, row), order)
                keys.sort()
                first, counts = _runs(keys)
                keys = keys[first]
                edges = _edges(keys, groups)
                for group in np.flatnonzero(np.diff(edges)):
                    own = slice(edges[group], edges[group + 1])
                    steps = pack(np.diff(keys[own], prepend=np.uint64(0)))
                    block = [shard, int(group), len(keys[own]), steps, pack(counts[own])]
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in block], names=["shard", "group", "size", "steps", "counts"])

    def count(blocks: pa.Table) -> pa.Table:
        sizes = blocks["size"].to_pylist()
        keys = np.concatenate([np.cumsum(unpack(x.as_py(), n, "<u8"), dtype="<u8") for x, n in zip(blocks["steps"], sizes, strict=True)])
        counts = np.concatenate([unpack(x.as_py(), n, "<i8") for x, n in zip(blocks["counts"], sizes, strict=True)])
        places = np.argsort(keys)
        first, runs = _runs(keys[places])
        counts[places] = np.repeat(np.add.reduceat(counts[places], first), runs)
        answers = [pack(x) for x in np.split(counts, np.cumsum(sizes)[:-1])]
        return pa.table({"shard": blocks["shard"], "group": blocks["group"], "size": blocks["size"], "counts": answers})

    asked = shards.drop("ids").mapInArrow(ask, "shard long, group long, size long, steps binary, counts binary")
    return asked.groupBy("group").applyInArrow(count, "shard long, group long, size long, counts binary")


def _spread(grams: np.ndarray, blocks: list[dict]) -> np.ndarray:
    """The corpus count of each of a shard's ``grams`` from the ``blocks`` that hold one for each distinct hash.

    The counts take the place of the hashes, so that a large shard needs no second array of that size.
    """
    known, end = np.empty(sum(x["size"] for x in blocks), np.int64), 0
    for x in blocks:
        known[end : end + x["size"]] = unpack(x["counts"], x["size"], "<i8")
        end += x["size"]
    counts, ranges = grams.view(np.int64), grams.astype("<u8", copy=False).view(np.uint8)[7::8] >> 4
    for one in range(16):  # a range of hashes at a time, which needs little memory
        places = np.flatnonzero(ranges == one)
        places = places[np.argsort(grams[places])]
        runs = _runs(grams[places])[1]
        counts[places] = np.repeat(known[: len(runs)], runs)
        known = known[len(runs) :]
    return counts


def backoff_scores(
    docs: DataFrame, order: int = 3, least_count: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_words`` and ``log_score`` (the sum of natural logs over all words) of every document.

    Words are runs without ASCII white space, compared by 64-bit hash. Tables of two words and more hold what occurs
    ``least_count`` times or more in the corpus; other n-grams back off to one word less. A null, empty or blank text has
    no words and scores 0. Repeated rows stay, and other columns are left out.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shards = _shards(texts)
    total = shards.agg(F.sum("size")).first()[0] or 0
    counts = _corpus_counts(shards, order, groups=1 + total * order // GROUP_GRAMS)
    answers = counts.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("group", "size", "counts"))).alias("answers"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, blocks in enumerate(batch.column("answers")):
                lengths, words = _words(batch, row)
                counts = _spread(ngrams(lengths, words, order), blocks.as_py() or [])
                scores, before = np.zeros(len(words)), np.full(len(words) + 1, total)
                for n in range(1, order + 1):
                    ends = last_words(lengths, n)
                    own, counts = counts[: len(ends)], counts[len(ends) :]
                    held = own >= (least_count if n > 1 else 1)
                    scores[ends] += math.log(BACKOFF) if n > 1 else 0
                    scores[ends[held]] = np.log(own[held] / before[ends[held]])
                    before[ends + 1] = own
                document = np.repeat(np.arange(len(lengths)), lengths)
                sums = np.bincount(document, scores, len(lengths))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, pa.array(lengths, pa.int64()), pa.array(sums, pa.float64())],
                    names=[id_col, "n_words", "log_score"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return shards.join(answers, "shard", "left").mapInArrow(score, f"`{id_col}` {kind}, n_words long, log_score double")
