"""A sparse document-term matrix over a whole corpus, in shards of compressed sparse rows (CSR).

Texts are read once. Each block of documents becomes a shard whose columns are numbered in its own word list. Then only the
word lists are dealt out by word, get numbers that hold everywhere, and go back to their shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medlake.llm.byte_bpe import slices_by_size
from medlake.llm.common import stored

#: Bytes of text in a shard, unless one text has more.
SHARD_BYTES = 16_000_000


def count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Where each text's entries start, the column and count of each entry, and the word of each column.

    Words are runs without ASCII white space. Texts must not be null.
    """
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    coded = split.flatten().dictionary_encode()
    places = np.repeat(np.arange(len(texts)), lengths) * len(coded.dictionary) + coded.indices.to_numpy()
    if (blank := coded.dictionary.index("").as_py()) >= 0:  # the one piece of a text without words
        places = places[coded.indices.to_numpy() != blank]
    entries, counts = np.unique(places, return_counts=True)
    rows, columns = np.divmod(entries, max(1, len(coded.dictionary)))
    return np.searchsorted(rows, np.arange(len(texts) + 1)), columns, counts, coded.dictionary


def csr_shards(docs: DataFrame, row_col: str, text_col: str = "text") -> DataFrame:
    """Shards of the matrix that counts each word (column) in each document (row).

    ``rows`` holds what ``row_col`` has for each document of the shard; entries ``starts[i]`` to ``starts[i + 1]`` of
    ``columns`` and ``counts`` (little-endian 32-bit numbers) are those of document i. ``words`` has the number of each
    column's word, which is the same in every shard. Words are told apart exactly, letter case included. A null, empty or
    blank text is a row without entries.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for part in slices_by_size(texts, SHARD_BYTES):
                starts, columns, counts, words = count_words(texts[part])
                lists = [batch.column(0)[part], pa.array(starts, pa.int32()), words]
                rows, starts, words = (pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists)
                entries = [pa.array([x.astype("<i4").tobytes()]) for x in (columns, counts)]
                names = ["shard", "rows", "starts", "columns", "counts", "list"]
                yield pa.RecordBatch.from_arrays([pa.array([number]), rows, starts, *entries, words], names=names)
                number += 1

    chosen = docs.select(F.col(row_col).alias("row"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["row"].dataType.simpleString()
    schema = f"shard long, rows array<{kind}>, starts array<int>, columns binary, counts binary, list array<string>"
    shards = stored(chosen.mapInArrow(run, schema))
    return shards.drop("list").join(_numbered(shards.select("shard", "list")), "shard", "left")


def _numbered(lists: DataFrame) -> DataFrame:
    """The numbers of the ``words`` in each shard's list.

    Words are dealt out to as many groups as there are shards, so that a group stays as large as a shard's list, and each
    group numbers its words in order. A word has one row per shard, however often it occurs.
    """
    groups = max(1, lists.count())
    words = lists.select("shard", F.posexplode("list").alias("place", "word"))
    words = words.withColumn("group", F.pmod(F.xxhash64("word"), F.lit(groups)))
    in_group = F.dense_rank().over(Window.partitionBy("group").orderBy("word")) - 1
    numbered = words.select("shard", F.struct("place", (in_group * groups + F.col("group")).cast("long").alias("number")).alias("entry"))
    return numbered.groupBy("shard").agg(F.sort_array(F.collect_list("entry"))["number"].alias("words"))


def row_totals(shards: DataFrame) -> DataFrame:
    """For each row of the matrix, what identifies it (``row``), its sum (``total``) and its number of entries (``distinct``)."""

    @F.arrow_udf("array<struct<total: bigint, distinct: bigint>>")
    def totals(starts: pa.Array, columns: pa.Array, counts: pa.Array, words: pa.Array) -> pa.Array:
        sums, sizes = [], []
        for own, places, values, numbers in zip(starts, columns, counts, words, strict=True):
            places, values = (np.frombuffer(x.as_buffer(), "<i4") for x in (places, values))
            known = numbers.values.to_numpy()[places] >= 0 if len(places) else places
            for out, entries in ((sums, values), (sizes, known)):
                out.append(np.diff(np.concatenate(([0], np.cumsum(entries, dtype=np.int64)))[own.values.to_numpy()]))
        both = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (sums, sizes)], names=["total", "distinct"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sums)]), pa.int32()), both)

    zipped = F.arrays_zip("rows", totals("starts", "columns", "counts", "words").alias("size"))
    return shards.select(F.explode(zipped).alias("of")).select(F.col("of.rows").alias("row"), "of.size.total", "of.size.distinct")
