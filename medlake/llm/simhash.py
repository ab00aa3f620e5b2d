"""Near-duplicate groups by SimHash, found through a hierarchical index in Gray order.

Two fingerprints that differ in at most d bits agree in all but d of their eight bytes. The upper nodes of the index are
the bit patterns that remain after masking d bytes; each holds the fingerprints that share its pattern, which bounds its
size by the values of the masked bits. Below, the members are sorted by Gray rank, which brings similar patterns
together; runs of them form nodes with the bits they share, and two runs whose shared bits already differ too much are
left out as a whole. Equal fingerprints are one entry, so copies add no work.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.llm.common import checkpointed
from medlake.llm.components import connected_components

#: Entries below a node of the index.
FAN_OUT = 16
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """A bit is 1 if it is set in over half the XXH64 hashes of the shingles, as a signed number; no words: 0."""
    words = text.encode().lower().split()  # in bytes, both know ASCII alone
    if not words:
        return 0
    if len(words) <= shingle_words:
        digests = xxhash.xxh64_digest(b" ".join(words), seed)
    else:
        joined = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words])
        starts = [0, *ends[:-shingle_words].tolist()]
        hashed = xxhash.xxh64_digest
        digests = b"".join(
            [hashed(joined[a:b], seed) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist(), strict=True)]
        )
    by_byte = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(by_byte)).view(">i8")[0])


def fingerprint(text: Column) -> Column:
    """The SimHash of three-word shingles; a null text has no words."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text or "") for text in texts.to_pylist()], pa.int64())

    return of(text)


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit pattern in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def close_pairs(codes: np.ndarray, most: int) -> np.ndarray:
    """Pairs of positions in ``codes`` (sorted by Gray rank) whose codes differ in at most ``most`` bits."""
    shared, masks = [codes], [np.full(len(codes), ~np.uint64(0))]
    while len(shared[-1]) > FAN_OUT:
        starts = np.arange(0, len(shared[-1]), FAN_OUT)
        ones = np.bitwise_and.reduceat(shared[-1], starts)
        alike = np.bitwise_and.reduceat(masks[-1], starts) & ~(np.bitwise_or.reduceat(shared[-1], starts) ^ ones)
        shared.append(ones)
        masks.append(alike)
    left, right = np.triu_indices(len(shared[-1]))
    for level in range(len(shared) - 1, -1, -1):
        pattern, mask = shared[level], masks[level]
        differ = np.bitwise_count((pattern[left] ^ pattern[right]) & mask[left] & mask[right])
        left, right = left[differ <= most], right[differ <= most]
        if level:
            below = np.arange(FAN_OUT)
            shape = (len(left), FAN_OUT, FAN_OUT)
            lower = np.broadcast_to((left[:, None] * FAN_OUT + below)[:, :, None], shape).ravel()
            upper = np.broadcast_to((right[:, None] * FAN_OUT + below)[:, None, :], shape).ravel()
            there = (lower <= upper) & (upper < len(shared[level - 1]))
            left, right = lower[there], upper[there]
    return np.stack((left, right), axis=1)[left < right]


def spanning_links(nodes: np.ndarray, pairs: np.ndarray) -> list[tuple[int, int]]:
    """As few links between ``nodes`` as join what ``pairs`` of positions join."""
    root = list(range(len(nodes)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    out = []
    for i, j in pairs.tolist():
        if (a := find(i)) != (b := find(j)):
            root[b] = a
            out.append((int(nodes[i]), int(nodes[j])))
    return out


def near_duplicates(docs: DataFrame, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; the component is named by the smallest
    id that such links reach. Null, empty and blank texts have fingerprint zero. Ids must be integers; repeated rows
    stay, and other columns are left out.
    """

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def links(codes: pa.Array, nodes: pa.Array) -> pa.Array:
        out = []
        for own, ids in zip(codes, nodes, strict=True):
            pairs = close_pairs(own.values.to_numpy().view(np.uint64), max_bits)
            out.append([{"a": a, "b": b} for a, b in spanning_links(ids.values.to_numpy(), pairs)])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    prints = checkpointed(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("code")))
    entries = checkpointed(prints.groupBy("code").agg(F.min("id").alias("node")))
    masks = [
        sum(0 if byte in masked else 0xFF << 8 * byte for byte in range(8))
        for masked in combinations(range(8), max_bits)
    ]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    patterns = F.array(
        *(F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed))
    )
    upper = (
        entries.select(gray_rank(F.col("code")).alias("rank"), "code", "node", F.explode(patterns).alias("pattern"))
        .groupBy("pattern")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "code", "node"))).alias("members"))
        .where(F.size("members") > 1)
    )
    found = upper.select(F.explode(links(F.col("members.code"), F.col("members.node"))).alias("link")).select("link.*")
    groups = connected_components(found)
    named = entries.join(groups, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "code").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )
