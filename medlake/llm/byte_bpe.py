"""Byte-level BPE encoding and decoding.

Texts are split into pieces without a regular expression. Every code point maps to a symbol class, every class to a
transition function of a small automaton, and because composing functions is associative, the state at every position
comes from a parallel scan over whole arrays. A boundary then depends only on neighbouring states. Pieces repeat a lot,
so their merged ids are cached; the byte offset where each token ends is kept beside its id.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.llm.common import vocabulary_path

#: White space beyond ASCII in the Unicode White_Space property.
WIDE_WHITE = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Symbol classes. Some letters have their own, as they can continue a contraction ('s 't 'm 'd 're 've 'll).
LETTER, ENDS, R_OR_V, E, L, NUMBER, APOSTROPHE, OTHER, SPACE, WHITE = range(10)

# Automaton states after a character: start of text, runs of letters, numbers and others, an apostrophe that begins a
# piece, a finished contraction, a contraction that waits for e or for l, a space, other white space.
BEGIN, IN_LETTERS, IN_NUMBERS, IN_OTHERS, QUOTE, CONTRACTION, WAIT_E, WAIT_L, ON_SPACE, ON_WHITE = range(10)

#: Bytes that a generation of pieces may take, with about ``PIECE_BYTES`` for each beside its text and ids. A Python worker
#: remembers at most two generations, so that only pieces long unseen are forgotten.
CACHE_BYTES = 48_000_000
PIECE_BYTES = 180


def _next_state(state: int, symbol: int) -> int:
    contraction = {
        (QUOTE, ENDS): CONTRACTION,
        (QUOTE, R_OR_V): WAIT_E,
        (QUOTE, L): WAIT_L,
        (WAIT_E, E): CONTRACTION,
        (WAIT_L, L): CONTRACTION,
    }
    if (state, symbol) in contraction:
        return contraction[state, symbol]
    if symbol == APOSTROPHE:
        return IN_OTHERS if state in (IN_OTHERS, QUOTE, ON_SPACE) else QUOTE
    return {NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: ON_SPACE, WHITE: ON_WHITE}.get(symbol, IN_LETTERS)


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of each code point; function of each class; products of functions; which are constant; result from BEGIN."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            classes[code] = LETTER
        elif kind == "N":
            classes[code] = NUMBER
    for letters, symbol in (("stmd", ENDS), ("rv", R_OR_V), ("e", E), ("l", L), ("'", APOSTROPHE), ("\t\n\v\f\r", WHITE)):
        classes[[ord(x) for x in letters]] = symbol
    classes[WIDE_WHITE] = WHITE
    classes[ord(" ")] = SPACE

    functions = [tuple(_next_state(state, symbol) for state in range(10)) for symbol in range(10)]
    known = list(dict.fromkeys(functions))
    for left in known:  # grows until it holds every product
        for right in list(dict.fromkeys(functions)):
            product = tuple(right[x] for x in left)
            if product not in known:
                known.append(product)
    number = {function: i for i, function in enumerate(known)}
    products = np.array([[number[tuple(b[x] for x in a)] for b in known] for a in known], np.uint8)
    constant = np.array([len(set(function)) == 1 for function in known])
    from_begin = np.array([function[BEGIN] for function in known], np.uint8)
    return classes, np.array([number[f] for f in functions], np.uint8), products, constant, from_begin


def piece_starts(text: str) -> np.ndarray:
    """Where the pieces of ``text`` begin, in code points; they cover the text without gaps."""
    classes, of_class, products, constant, from_begin = _automaton()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64)
    scanned, reach = of_class[classes[codes]], 1
    while reach < len(codes) and not constant[scanned[reach - 1 :]].all():
        joined = products[scanned[:-reach], scanned[reach:]]
        scanned = np.concatenate((scanned[:reach], joined))
        reach *= 2
    state = from_begin[scanned]
    before = np.concatenate(([np.uint8(BEGIN)], state[:-1]))
    after = np.concatenate((state[1:], [np.uint8(BEGIN)]))
    return np.flatnonzero(_starts()[before, state, after])


@lru_cache(1)
def _starts() -> np.ndarray:
    """Whether a piece begins at a character, by the states before, at and after it (BEGIN after: end of text)."""
    white = (ON_SPACE, ON_WHITE)
    out = np.zeros((10, 10, 10), bool)
    for before, state, after in np.ndindex(out.shape):
        if state in white:  # the last white character before a word stands apart from the run it ends
            begins = before not in white or after not in (*white, BEGIN)
        elif state in (WAIT_E, WAIT_L):  # a contraction that did not come about: the letter begins a word
            begins = after != CONTRACTION
        elif state == IN_LETTERS:
            begins = before not in (IN_LETTERS, WAIT_E, WAIT_L, ON_SPACE)
        elif state == IN_NUMBERS:
            begins = before not in (IN_NUMBERS, ON_SPACE)
        elif state == IN_OTHERS:
            begins = before not in (IN_OTHERS, QUOTE, ON_SPACE)
        else:
            begins = state == QUOTE
        out[before, state, after] = begins
    return out


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the neighbours of lowest rank, leftmost first, until no pair is in the vocabulary."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i : i + 1] for i in range(len(piece))]
    if len(parts) <= 32:  # for few parts, looking at every pair again is cheaper than keeping a heap
        known, none = ranks.get, len(ranks)
        pairs = [known(a + b, none) for a, b in pairwise(parts)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = known(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = known(parts[i] + parts[i + 1], none)
        return [ranks[part] for part in parts]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    waiting = [(ranks[pair], i, pair) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, i, pair = heapq.heappop(waiting)
        j = after[i]
        if not parts[i] or j >= len(parts) or parts[i] + parts[j] != pair:
            continue  # one side has been merged since
        parts[i], parts[j] = pair, b""
        after[i] = after[j]
        if after[i] < len(parts):
            before[after[i]] = i
            if (new := pair + parts[after[i]]) in ranks:
                heapq.heappush(waiting, (ranks[new], i, new))
        if (k := before[i]) >= 0 and (new := parts[k] + pair) in ranks:
            heapq.heappush(waiting, (ranks[new], k, new))
    return [ranks[part] for part in parts if part]


class PieceEncoder(dict[str, bytes]):
    """Encodes texts piece by piece and remembers the ids of each piece; ``encode_piece`` gives those of a new one."""

    def __init__(self, split: Callable[[str], list[str]], encode_piece: Callable[[str], list[int]]):
        self.split, self.encode_piece = split, encode_piece
        self.older: dict[str, bytes] = {}
        self.room = CACHE_BYTES

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or array("I", self.encode_piece(piece)).tobytes()
        self.room -= PIECE_BYTES + len(piece) + len(ids)
        if self.room < 0:
            self.older = dict(self)
            self.clear()
            self.room = CACHE_BYTES
        if len(piece) < CACHE_BYTES // 100:
            self[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        return b"".join(map(self.__getitem__, self.split(text)))


def pieces(text: str) -> list[str]:
    starts = piece_starts(text).tolist()
    return [text[a:b] for a, b in pairwise([*starts, len(text)])]


@lru_cache(2)
def _ranks(file: str) -> dict[bytes, int]:
    with open(vocabulary_path(file), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(2)
def _encoder(file: str) -> PieceEncoder:
    ranks = _ranks(file)
    return PieceEncoder(pieces, lambda piece: merge_pairs(piece.encode(), ranks))


@lru_cache(2)
def _tokens(file: str) -> list[bytes]:
    ranks = _ranks(file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``id_col``, ``ids`` and ``ends`` (the byte offset where each token ends) of every whole text.

    With ``decoded``, also the bytes that the ids stand for, from the same Python worker, which needs one vocabulary for
    both. ``ranks_file`` lists base64 tokens with their ranks. A null or empty text has no tokens; repeated rows stay; other
    columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = _encoder(ranks_file), _tokens(ranks_file)
        sizes = np.array([len(token) for token in tokens], np.int32)
        for batch in batches:
            texts = batch.column(1)
            for rows in slices_by_size(texts):
                ids = [np.frombuffer(encoder.ids(x.as_py() or ""), "<u4") for x in texts[rows]]
                ends = [np.cumsum(sizes[x], dtype=np.int32) for x in ids]
                at = pa.array([0, *accumulate(map(len, ids))], pa.int32())
                columns = [
                    batch.column(0)[rows],
                    pa.ListArray.from_arrays(at, pa.array(np.concatenate(ids).astype(np.int32))),
                    pa.ListArray.from_arrays(at, pa.array(np.concatenate(ends))),
                ]
                if decoded:
                    columns.append(pa.array([_joined(tokens, own, last) for own, last in zip(ids, ends, strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema[0].dataType.simpleString()
    names = [id_col, "ids", "ends", *(["decoded"] if decoded else [])]
    return chosen.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, ends array<int>" + (", decoded binary" if decoded else ""))


def _joined(tokens: list[bytes], ids: np.ndarray, ends: np.ndarray) -> bytes:
    data = b"".join(map(tokens.__getitem__, ids.tolist()))
    if len(data) != (ends[-1] if len(ends) else 0):
        raise ValueError("the offsets do not belong to these ids")
    return data


def slices_by_size(texts: pa.Array, most: int = 4_000_000) -> Iterator[slice]:
    """Consecutive rows with about ``most`` bytes of text together, so that a batch of long texts stays small."""
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1])
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def decode(ids: Column, ends: Column, ranks_file: str) -> Column:
    """The bytes that ``ids`` stand for; each token is written where its offset in ``ends`` says."""

    @F.arrow_udf("binary")
    def join(ids: pa.Array, ends: pa.Array) -> pa.Array:
        tokens, rows = _tokens(ranks_file), zip(ids, ends, strict=True)
        out = [_joined(tokens, own.values.to_numpy(), last.values.to_numpy()) if own.is_valid else None for own, last in rows]
        return pa.array(out, pa.binary())

    return join(ids, ends)
