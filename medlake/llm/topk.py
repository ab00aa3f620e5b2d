"""Exact top-k inner products without random access.

Every block of vectors keeps one sorted list per component. A query reads the lists from the end that its own sign
favours. What it has read bounds every score from both sides: an unread component lies between the last value read and
the list's other end, and all unread components of a vector together are no longer than the longest vector less what was
read. Reading goes on until no outsider's upper bound reaches the k-th best lower bound; then the scores of those that are
left are resolved in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlake.llm.common import checkpointed

#: Vectors in a block, and queries that meet it at once.
BLOCK_ROWS, QUERY_ROWS = 4096, 256


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place of the query, vector id and score of each query's ``k`` best among ``vectors``, all integers; not its own id.

    Last comes how many entries of each list every query has read.
    """
    lists = np.sort(vectors, axis=0)[::-1].astype(np.float64)
    values, own = vectors.astype(np.float64), queries.astype(np.float64)
    up, down = np.maximum(own, 0), np.minimum(own, 0)
    squares, longest = values * values, (values * values).sum(axis=1).max()
    slack = 1e-12 * (np.abs(own) @ np.abs(values).max(axis=0) + np.sqrt((own * own).sum(axis=1) * longest))[:, None]
    itself = query_ids[:, None] == ids
    waiting, read = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    depth = (len(ids) + 1) // 2
    while len(waiting):
        last, plus, minus = depth >= len(ids), up[waiting], down[waiting]
        seen_up, seen_down = values >= lists[depth - 1], values <= lists[-depth]
        known = plus @ np.where(seen_up, values, 0).T + minus @ np.where(seen_down, values, 0).T
        if last:
            upper = lower = known
        else:
            most = plus @ np.where(seen_up, 0, lists[depth - 1]).T + minus @ np.where(seen_down, 0, lists[-depth]).T
            least = plus @ np.where(seen_up, 0, lists[-1]).T + minus @ np.where(seen_down, 0, lists[0]).T
            unread = (plus * plus) @ ~seen_up.T + (minus * minus) @ ~seen_down.T
            length = longest - (plus > 0) @ np.where(seen_up, squares, 0).T - (minus < 0) @ np.where(seen_down, squares, 0).T
            apart = np.sqrt(unread * np.maximum(length, 0) * (1 + 1e-9))
            upper, lower = known + np.minimum(most, apart), known + np.maximum(least, -apart)
        upper, lower = (np.where(itself[waiting], -np.inf, bound) for bound in (upper, lower))
        kth = np.partition(lower, -k, axis=1)[:, -k, None] if k < len(ids) else np.full((len(waiting), 1), -np.inf)
        left = (upper >= kth - 2 * slack[waiting]) & (upper > -np.inf)
        ready = np.full(len(waiting), last) | (left.sum(axis=1) <= 4 * k)
        rows, columns = np.nonzero(left & ready[:, None])
        asked = waiting[rows]
        scores = np.einsum("ij,ij->i", queries[asked], vectors[columns])
        order = np.lexsort((ids[columns], -scores, asked))
        asked, columns, scores = asked[order], columns[order], scores[order]
        place = np.arange(len(asked)) - np.searchsorted(asked, asked)
        best = place < k
        found.append((asked[best], ids[columns[best]], scores[best]))
        read[waiting] = depth
        waiting, depth = waiting[~ready], depth + max(1, (len(ids) - depth + 1) // 2)
    return (*(np.concatenate(x) for x in zip(*found, strict=True)), read) if found else (np.zeros(0, np.int64),) * 4


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str, vector_col: str) -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows with the highest inner product.

    Vectors are arrays of whole numbers whose products fit 64 bits. Null and empty vectors and those with a null
    component take no part, and vectors of different lengths don't meet. Equal scores go to the smaller id. An id in several
    rows is a candidate in each, asks once for each, and is never its own neighbour. Returns ``query_id``, ``rank`` (from
    1), ``id_col`` and ``score``.
    """
    usable = checkpointed(
        vectors.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"), F.monotonically_increasing_id().alias("row"),
        ).where((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    )
    rows, asking = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-rows // BLOCK_ROWS) or 1, -(-asking // BLOCK_ROWS) or 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of_row = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    size = F.size("vector").alias("size")
    queries = usable.where("asks").select("id", "row", "vector", size, of_row(groups).alias("g"), numbers(blocks).alias("b"))
    stored = usable.select("id", "vector", size, numbers(groups).alias("g"), of_row(blocks).alias("b"))

    def meet(asked: pa.Table, block: pa.Table) -> pa.Table:
        parts = []
        if asked.num_rows and block.num_rows:
            ids, matrix = _matrix(block)
            query_ids, queries = _matrix(asked)
            numbers = asked["row"].to_numpy()
            for at in range(0, len(query_ids), QUERY_ROWS):
                chunk = slice(at, at + QUERY_ROWS)
                places, found, scores, _ = best_in_block(query_ids[chunk], queries[chunk], ids, matrix, k)
                parts.append((numbers[chunk][places], query_ids[chunk][places], found, scores))
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("row", "query_id", "id", "score"), columns, strict=True)))

    keys = ["g", "b", "size"]
    best = queries.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(meet, "row long, query_id long, id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.combine_chunks()
    vectors = rows["vector"].combine_chunks()
    return rows["id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)
