"""Main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a flat list of blocks. Each has its word count, the share of its words inside links (link density), those
of the blocks before and after it, and whether an enclosing element declares itself main text or page furniture. A tree
that is trained on the small labelled table below decides which blocks stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quoted value may hold "<", but only a short one, and a tag has a limited number of values: what a malformed page can
# make the pattern look at again stays small.
_VALUE = "|".join(rf"{quote}(?:[^{quote}<]*+|[^{quote}]{{0,500}}+){quote}" for quote in "\"'")
TOKENS = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/><]*+)((?:[^'\"<>]++|{_VALUE}){{0,200}}+)>|<[!?/][^<>]*>", re.S | re.I)
#: Elements without readable text, up to the end of the page where they aren't closed.
RAW = frozenset("iframe noscript script style template textarea title".split())
#: Controls and drawings; one that isn't closed hides nothing.
CONTROLS = frozenset("button select svg".split())
_CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])[^<>]*>?", re.I) for tag in RAW | CONTROLS}
#: Elements that don't end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
#: Elements that can hold others and say what part of a page they are.
CONTAINERS = frozenset(
    "article aside blockquote body details dialog div dl fieldset figure footer form header main menu nav ol section table"
    " td tr ul".split()
)
FURNITURE_TAGS = frozenset("aside dialog footer menu nav".split())
FURNITURE_NAMES = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer"
    r"|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|repl(?:y|ies)|share|sidebar|social"
    r"|sponsored|subscribe)(?![a-z])",
    re.I,
)

#: Labelled blocks: what the enclosing element declares (1 main text, 0 nothing, -1 a form, -2 page furniture), words and
#: link density of the block, of the one before and of the one after, and whether it is main text. A form may wrap a page.
LABELLED = [
    (1, 40, 0.0, 35, 0.0, 50, 0.0, 1),
    (1, 8, 0.0, 6, 1.0, 60, 0.0, 1),
    (1, 2, 0.0, 45, 0.0, 30, 0.0, 1),
    (1, 1, 0.0, 12, 0.0, 9, 0.0, 1),
    (1, 12, 1.0, 25, 0.0, 31, 0.0, 1),
    (1, 5, 1.0, 3, 1.0, 4, 1.0, 1),
    (1, 2, 1.0, 2, 1.0, 2, 1.0, 1),
    (1, 8, 1.0, 7, 1.0, 9, 0.9, 1),
    (1, 2, 1.0, 70, 0.0, 2, 1.0, 1),
    (1, 1, 1.0, 40, 0.0, 55, 0.0, 1),
    (1, 14, 1.0, 12, 1.0, 11, 1.0, 1),
    (1, 3, 1.0, 5, 1.0, 0, 0.0, 1),
    (1, 4, 1.0, 0, 0.0, 45, 0.0, 1),
    (1, 3, 0.0, 0, 0.0, 0, 0.0, 1),
    (1, 70, 0.1, 0, 0.0, 0, 0.0, 1),
    (1, 22, 0.6, 18, 0.7, 20, 0.5, 1),
    (1, 1, 0.0, 1, 1.0, 1, 1.0, 1),
    (1, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (1, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (0, 55, 0.0, 40, 0.0, 62, 0.0, 1),
    (0, 33, 0.1, 8, 0.0, 41, 0.0, 1),
    (0, 24, 0.2, 5, 1.0, 38, 0.1, 1),
    (0, 7, 0.0, 2, 1.0, 48, 0.0, 1),
    (0, 4, 0.0, 52, 0.0, 47, 0.0, 1),
    (0, 11, 0.0, 36, 0.1, 3, 1.0, 1),
    (0, 90, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 20, 0.0, 0, 0.0, 2, 1.0, 1),
    (0, 2, 1.0, 2, 1.0, 3, 1.0, 0),
    (0, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (0, 3, 1.0, 57, 0.0, 2, 1.0, 0),
    (0, 18, 0.9, 4, 1.0, 16, 0.8, 0),
    (0, 30, 0.7, 25, 0.0, 22, 0.6, 0),
    (0, 4, 0.0, 2, 1.0, 2, 1.0, 0),
    (0, 5, 0.0, 1, 1.0, 0, 0.0, 0),
    (0, 6, 0.0, 3, 0.0, 2, 0.0, 0),
    (-1, 2, 1.0, 1, 1.0, 1, 1.0, 0),
    (-1, 1, 1.0, 0, 0.0, 3, 1.0, 0),
    (-1, 14, 0.0, 1, 1.0, 9, 0.0, 0),
    (-1, 9, 0.2, 60, 0.0, 0, 0.0, 0),
    (-1, 45, 0.0, 30, 0.0, 52, 0.0, 0),
    (-1, 80, 0.0, 75, 0.0, 4, 0.0, 0),
    (-1, 25, 0.5, 44, 0.0, 20, 0.5, 0),
    (-1, 6, 0.0, 0, 0.0, 0, 0.0, 0),
    (-1, 90, 0.1, 0, 0.0, 0, 0.0, 0),
    (-1, 34, 0.0, 5, 0.0, 41, 0.0, 0),
    (-1, 21, 0.0, 7, 1.0, 66, 0.0, 0),
    (-1, 17, 0.2, 48, 0.0, 3, 0.0, 0),
    (-1, 60, 0.0, 44, 0.1, 58, 0.0, 0),
    (-1, 28, 0.0, 0, 0.0, 12, 0.0, 0),
    (-1, 12, 0.0, 55, 0.0, 37, 0.0, 0),
    (-1, 3, 0.0, 29, 0.0, 80, 0.0, 0),
    (-1, 130, 0.0, 115, 0.0, 140, 0.0, 1),
    (-1, 160, 0.1, 120, 0.0, 105, 0.1, 1),
    (-1, 115, 0.0, 150, 0.1, 125, 0.0, 1),
    (-1, 115, 0.8, 130, 0.0, 120, 0.0, 0),
    (-1, 900, 0.7, 130, 0.0, 120, 0.0, 0),
    (-1, 900, 0.0, 130, 0.0, 120, 0.0, 1),
    (-1, 115, 0.0, 3, 1.0, 2, 1.0, 0),
    (-1, 900, 0.0, 3, 1.0, 2, 1.0, 0),
    (-1, 120, 0.0, 0, 0.0, 130, 0.0, 1),
    (-1, 125, 0.0, 4, 1.0, 110, 0.0, 1),
    (-1, 135, 0.0, 5, 0.0, 118, 0.0, 1),
    (-1, 128, 0.0, 122, 0.0, 3, 1.0, 1),
    (-1, 118, 0.1, 135, 0.0, 0, 0.0, 1),
    (-1, 12, 0.0, 140, 0.0, 0, 0.0, 0),
    (-1, 9, 0.0, 900, 0.0, 3, 0.0, 0),
    (-1, 3, 0.0, 160, 0.0, 14, 0.0, 0),
    (-1, 16, 0.0, 110, 0.0, 125, 0.0, 0),
    (-1, 7, 0.0, 2, 1.0, 150, 0.0, 0),
    (-1, 1, 1.0, 145, 0.1, 1, 1.0, 0),
    (-1, 60, 0.0, 130, 0.0, 115, 0.0, 0),
    (-2, 2, 1.0, 1, 1.0, 1, 1.0, 0),
    (-2, 14, 0.0, 1, 1.0, 9, 0.0, 0),
    (-2, 45, 0.0, 30, 0.0, 52, 0.0, 0),
    (-2, 80, 0.0, 75, 0.0, 4, 0.0, 0),
    (-2, 130, 0.0, 115, 0.0, 140, 0.0, 0),
    (-2, 160, 0.1, 120, 0.0, 105, 0.1, 0),
    (-2, 115, 0.0, 150, 0.1, 125, 0.0, 0),
    (-2, 900, 0.0, 130, 0.0, 120, 0.0, 0),
    (-2, 900, 0.0, 800, 0.0, 700, 0.0, 0),
    (-2, 300, 0.0, 0, 0.0, 0, 0.0, 0),
    (-2, 120, 0.0, 3, 1.0, 130, 0.0, 0),
    (-2, 40, 0.0, 0, 0.0, 0, 0.0, 0),
    (-2, 25, 0.1, 45, 0.0, 60, 0.0, 0),
    (-2, 7, 0.0, 2, 1.0, 48, 0.0, 0),
    (-2, 20, 0.0, 0, 0.0, 2, 1.0, 0),
    (-2, 4, 0.0, 52, 0.0, 47, 0.0, 0),
    (-2, 60, 0.0, 35, 0.0, 3, 1.0, 0),
    (-2, 1, 0.0, 12, 0.0, 9, 0.0, 0),
    (-2, 12, 1.0, 25, 0.0, 31, 0.0, 0),
    (-2, 200, 0.2, 5, 0.0, 6, 0.0, 0),
]


def train_tree(rows: np.ndarray, labels: np.ndarray) -> tuple:
    """A binary tree of (feature, threshold, low, high), split by Gini impurity until its leaves are pure."""
    share = labels.mean()
    best = (share * (1 - share) * len(labels) - 1e-9, None)
    for feature in range(rows.shape[1]):
        for threshold in np.unique(rows[:, feature])[:-1]:
            low = rows[:, feature] <= threshold
            mixed = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if mixed < best[0]:
                best = (mixed, (feature, threshold, low))
    if best[1] is None:
        return (bool(share >= 0.5),)
    feature, threshold, low = best[1]
    return feature, threshold, train_tree(rows[low], labels[low]), train_tree(rows[~low], labels[~low])


def classify(tree: tuple, rows: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(rows), tree[0])
    feature, threshold, low, high = tree
    return np.where(rows[:, feature] <= threshold, classify(low, rows), classify(high, rows))


def text_blocks(html: str) -> list[tuple[str, int, float, int]]:
    """Text, words, link density and declared part (as in ``LABELLED``) of each block with text, in page order."""
    blocks: list[tuple[str, int, float, int]] = []
    parts: list[str] = []
    open_elements: list[tuple[str, int, bool]] = [("", 0, False)]  # name, declared part, whether in an article
    open_names: Counter[str] = Counter()
    never_closed: set[str] = set()
    links = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            words = unescape("".join(parts)).split()
            if words:
                blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), open_elements[-1][1]))
            parts.clear()
        linked = 0

    while token := TOKENS.search(html, at):
        if token.start() > at:
            parts.append(html[at : token.start()])
            if links:
                linked += len(parts[-1].split())
        at = token.end()
        closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _CLOSING and not closing and tag not in never_closed and not (tag == "svg" and attributes.endswith("/")):
            end = _CLOSING[tag].search(html, at)
            if end:
                at = end.end()
            elif tag in RAW:
                at = len(html)
            else:
                never_closed.add(tag)
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            continue
        end_block()
        if tag not in CONTAINERS:
            continue
        if not closing:
            _, declared, in_main = open_elements[-1]
            open_elements.append((tag, _declares(tag, attributes, declared, in_main), in_main or tag in ("article", "main")))
            open_names[tag] += 1
        elif open_names[tag]:
            name = ""
            while name != tag:
                name = open_elements.pop()[0]
                open_names[name] -= 1
    parts.append(html[at:])
    end_block()
    return blocks


def _declares(tag: str, attributes: str, outside: int, in_main: bool) -> int:
    """What an element says about its text.

    Furniture stays furniture down to an article or main element, which may lie in a wrapper that is named for what is in
    it besides. One inside another article is a comment or teaser there and doesn't end it.
    """
    if tag in FURNITURE_TAGS or (tag == "header" and outside == 0):
        return -2
    if tag not in ("body", "main") and attributes and FURNITURE_NAMES.search(attributes):
        return -2
    if tag == "form":
        return min(outside, -1)
    if tag in ("article", "main") and not in_main:
        return 1
    return outside


#: Pages whose blocks a task holds at a time.
PAGES_AT_ONCE = 100


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``PAGES_AT_ONCE`` at most."""
    for batch in batches:
        yield from (batch.slice(at, PAGES_AT_ONCE) for at in range(0, len(batch), PAGES_AT_ONCE))


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and ``text``: the main blocks of each page in order, one to a line.

    Character references are decoded and white space in a block becomes one space. A null or empty page, and one without
    main text, gives an empty text. Repeated rows stay; other columns are left out.
    """
    table = np.array(LABELLED, float)
    tree = train_tree(table[:, :-1], table[:, -1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            pages = [text_blocks(html or "") for html in batch.column(1).to_pylist()]
            rows = []
            for blocks in pages:
                sizes = [(0, 0.0), *((words, density) for _, words, density, _ in blocks), (0, 0.0)]
                rows += [(b[3], *sizes[i + 1], *sizes[i], *sizes[i + 2]) for i, b in enumerate(blocks)]
            keep = iter(classify(tree, np.array(rows, float).reshape(-1, 7)).tolist())
            texts = ["\n".join([block[0] for block in blocks if next(keep)]) for blocks in pages]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    chosen = pages.select(F.col(id_col), F.col(html_col).cast("string").alias("html"))
    return chosen.mapInArrow(run, f"`{id_col}` {chosen.schema[0].dataType.simpleString()}, text string")
