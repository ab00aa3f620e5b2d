"""Lines that several documents share stay in one of them.

The key of every line becomes a 128-bit hash. Hashes are dealt out by range and sorted by hash, document and position, so a
line's first occurrence comes before its others and one pass over each range finds what repeats. A range may end among the
occurrences of one line, however many documents share it; the line that a range begins in the middle of comes from a table
with one row per range. What stays in a document is a compressed bitmap of its lines, so that texts aren't moved for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medlake.llm.common import WHITE, checkpointed

#: Line keys that leave a Python worker at once, unless one text has more.
BATCH_LINES = 100_000


def _line_keys(docs: DataFrame, least_chars: int) -> DataFrame:
    """``high`` and ``low`` half of each key's hash, with ``id``, ``text_hash`` and the line's ``place`` in its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, digests = [], [], []
            for row, text in enumerate(batch.column(2)):
                for place, line in enumerate((text.as_py() or "").split("\n")):
                    key = line.strip(WHITE)
                    if len(key) >= least_chars:
                        rows.append(row)
                        places.append(place)
                        digests.append(xxhash.xxh3_128_digest(key.encode().lower()))  # in bytes, A to Z alone change
                if len(rows) >= BATCH_LINES or row == batch.num_rows - 1:
                    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                    of = pa.array(rows, pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(high), pa.array(low), batch.column(0).take(of), batch.column(1).take(of), pa.array(places, pa.int32())],
                        names=["high", "low", "id", "text_hash", "place"],
                    )
                    rows, places, digests = [], [], []

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text_hash", "text").mapInArrow(run, f"high long, low long, id {kind}, text_hash long, place int")


def _first_rows(table: pa.Table) -> np.ndarray:
    """For each row of a sorted table, the place of the first row with its hash."""
    high, low = table["high"].to_numpy(), table["low"].to_numpy()
    begins = np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
    return np.maximum.accumulate(np.where(begins, np.arange(len(high)), 0))


def _range_starts(ordered: DataFrame) -> dict[int, pa.Table]:
    """For each range, the first occurrence of the last line before it."""

    def last_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = owner = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch] if owner is None else [*owner.to_batches(), batch])
                first = first or (batch["high"][0], batch["low"][0])
                owner = table.slice(_first_rows(table)[-1], 1)
        if owner is not None:
            columns = [*(column.combine_chunks() for column in owner.columns), *(pa.array([x.as_py()]) for x in first)]
            yield pa.RecordBatch.from_arrays(columns, names=[*owner.column_names, "first_high", "first_low"])

    schema = T.StructType([*ordered.schema, *(T.StructField(name, T.LongType()) for name in ("first_high", "first_low"))])
    ranges = ordered.mapInArrow(last_line, schema).toArrow().sort_by("range")
    starts, before = {}, None
    for i, row in enumerate(ranges.select(["range", "first_high", "first_low", "high", "low"]).to_pylist()):
        starts[row["range"]] = before
        last = (row["high"], row["low"])
        goes_on = before is not None and (before["high"][0].as_py(), before["low"][0].as_py()) == last == (row["first_high"], row["first_low"])
        before = before if goes_on else ranges.slice(i, 1).select(ordered.columns)
    return starts


def _repeats(ordered: DataFrame) -> DataFrame:
    """``id``, ``text_hash`` and ``place`` of every line that a document with a smaller id has too."""
    starts = _range_starts(ordered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner = None
        for batch in batches:
            if not batch.num_rows:
                continue
            owner = owner or starts[batch["range"][0].as_py()]
            carried = 0 if owner is None else 1
            table = pa.Table.from_batches([*(owner.to_batches() if carried else []), batch])
            first = _first_rows(table)
            ids = table["id"].combine_chunks()
            owners = ids.take(pa.array(first))
            same = pc.or_(pc.fill_null(pc.equal(ids, owners), False), pc.and_(ids.is_null(), owners.is_null()))
            owner = table.slice(first[-1], 1)
            yield batch.select(["id", "text_hash", "place"]).filter(pc.invert(same)[carried:])

    kind = ordered.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"id {kind}, text_hash long, place int")


def _bitmap(n_lines: Column, dropped: Column) -> Column:
    @F.arrow_udf("binary")
    def of(sizes: pa.Array, dropped: pa.Array) -> pa.Array:
        out = []
        for size, places in zip(sizes.to_pylist(), dropped, strict=True):
            keep = np.ones(size, bool)
            keep[places.values.to_numpy()] = False
            out.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(out, pa.binary())

    return of(n_lines, dropped)


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that its bitmap keeps, joined by line breaks; a null text is empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out = []
        for text, bitmap in zip(texts, bitmaps, strict=True):
            lines = (text.as_py() or "").split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8), count=len(lines))
            out.append("\n".join([line for line, stays in zip(lines, keep.tolist(), strict=True) if stays]))
        return pa.array(out, pa.string())

    return of(text, keep)


def keep_bitmaps(docs: DataFrame, least_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines of each document stay when lines that several documents share stay in that of smallest id alone.

    Lines are compared without the ASCII white space at their ends and with A to Z in lower case; those of fewer than
    ``least_chars`` characters always stay. All occurrences in the document of smallest id stay too. Rows of the same id
    count as one document, and so do rows without an id, which come last. A null or empty text is one empty line.

    Returns ``id_col``, ``text_hash`` (XXH64 of the text, which tells rows of one id apart), ``n_lines``, ``n_dropped`` and
    ``keep`` (a bit per line, packed and compressed by zlib) once for each id and text; other columns are left out.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    order = ["high", "low", F.col("id").asc_nulls_last(), "text_hash", "place"]
    lines = checkpointed(_line_keys(texts, least_chars))
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = checkpointed(ranges.withColumn("range", F.spark_partition_id()))
    n_lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1, F.lit(1))
    every = texts.select("id", "text_hash", n_lines.alias("n_lines"), F.lit(None).cast("int").alias("place"))
    repeats = _repeats(ordered).select("id", "text_hash", F.lit(0).alias("n_lines"), "place")
    found = every.union(repeats).groupBy("id", "text_hash").agg(F.max("n_lines").alias("n_lines"), F.collect_set("place").alias("dropped"))
    return found.select(
        F.col("id").alias(id_col),
        "text_hash",
        F.col("n_lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        _bitmap(F.col("n_lines"), F.col("dropped")).alias("keep"),
    )


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_lines``, ``n_dropped`` and the ``kept`` text of every row of ``docs`` (see ``keep_bitmaps``)."""
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("own_hash"), text.alias("text"))
    bitmaps = keep_bitmaps(docs, least_chars, id_col, text_col).withColumnRenamed(id_col, "own_id")
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("own_hash") == F.col("text_hash"))
    return texts.join(bitmaps, same).select(
        F.col("id").alias(id_col), "n_lines", "n_dropped", kept_text(F.col("text"), F.col("keep")).alias("kept")
    )
