"""Line deduplication, whitening and the filter audit against brute-force versions, on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from medlake.llm import filter_audit, line_dedup, queries, term_matrix, whitening

SHARED = "this line is in very many documents"
TEXTS = [
    None, "", "\n\n", "short\nshort", f"{SHARED}\nown line of the first", f"  {SHARED.upper()}\t\n{SHARED}\nanother line here",
    "ÄÖÜ äöü ÄÖÜ\nTen chars!", "äöü ÄÖÜ äöü\nten CHARS!\r\nten chars", "own line of the first\x0b", "\x1cTen chars!", "x" * 50_000 + "\nTen chars!",
    *[f"{SHARED}\nnumber {i} has a line of its own" for i in range(60)],
]


@pytest.fixture(scope="module")
def docs(spark):
    """With a repeated row, another text for a known id, two rows without id, and columns named as results are."""
    rows = [*enumerate(TEXTS), (4, TEXTS[4]), (4, f"a second text\n{SHARED}"), (None, SHARED), (None, f"{SHARED}\nnew at last")]
    made = [(i, text, -1, "x", "en" if (i or 0) % 3 else None) for i, text in rows]
    return spark.createDataFrame(made, "doc_id long, text string, n_lines int, keep string, lang string").repartition(5)


def kept_lines(rows):
    """Brute force: (id, lines, dropped, kept text) of each row."""
    far = float("inf")
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    first = collections.defaultdict(lambda: far)
    for row in rows:
        for line in (row.text or "").split("\n"):
            first[key(line)] = min(first[key(line)], far if row.doc_id is None else row.doc_id)
    out = []
    for row in rows:
        lines = (row.text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or first[key(x)] == (far if row.doc_id is None else row.doc_id)]
        out.append((row.doc_id, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=str)


@pytest.mark.parametrize("ranges", ["1", "4", "50"])
def test_repeated_lines_stay_in_the_first_document(spark, docs, ranges):
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sorted((tuple(row) for row in line_dedup.drop_repeated_lines(docs).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == kept_lines(docs.collect())


def test_bitmaps_have_a_bit_for_each_line(docs):
    rows = {(row.doc_id, row.n_lines): row for row in line_dedup.keep_bitmaps(docs).collect()}
    bits = np.unpackbits(np.frombuffer(zlib.decompress(rows[5, 3].keep), np.uint8), count=3)
    assert bits.tolist() == [0, 0, 1] and rows[5, 3].n_dropped == 2
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 7) for i, v in enumerate(rows)], "vec_id long, vector array<bigint>, n int").repartition(3)


def test_whitening_equals_an_eigendecomposition(spark):
    chance = np.random.default_rng(3)
    mixed = np.floor(chance.normal(size=(300, 9)) @ chance.normal(size=(9, 9)) * 40).astype(int) + 1_000_000
    rows = [*mixed.tolist(), *[mixed[0].tolist()] * 50, None, [1, 2], []]
    found = whitening.whitened(vectors(spark, rows), most=4).collect()
    centred = mixed - mixed.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(mixed))
    expected = centred @ directions[:, ::-1] / np.sqrt(values[::-1])
    got = np.zeros((350, 4))
    for row in found:
        got[row.vec_id, row.component - 1] = row.whitened
    signs = np.sign((got[:300] * expected[:, :4]).sum(0))
    assert len(found) == 350 * 4
    assert np.allclose(got[:300] * signs, expected[:, :4], atol=1e-9) and np.allclose(got[300:], got[0])
    assert {row.n for row in found} == {300} and max(row.identity_error for row in found) < 1e-9
    assert np.allclose([row.explained for row in found if row.vec_id == 1], values[::-1][:4] / values.sum())
    exact = [sum((300 * x - s) ** 2 for x, s in zip(v, mixed.sum(0).tolist())) for v in mixed.tolist()]
    assert {row.vec_id: int(row.deviation) for row in found if row.vec_id < 300} == dict(enumerate(exact))


def test_whitening_of_few_equal_or_huge_vectors(spark):
    assert whitening.whitened(vectors(spark, [[5, 5]] * 4)).count() == 0
    assert whitening.whitened(vectors(spark, [None, []])).count() == 0
    huge = whitening.whitened(vectors(spark, [[2**52, 0, 3], [-(2**52), 0, 3], [0, 0, 3]])).collect()
    assert {row.component for row in huge} == {1} and {int(row.deviation) for row in huge} == {0, 9 * 2**104}
    assert sorted(round(row.whitened, 9) for row in huge) == [-1.224744871, 0.0, 1.224744871]


def test_steps_of_vectors_with_gaps_are_null(spark):
    frame = spark.createDataFrame([([0.5, -0.01],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,)], "v array<float>")
    assert [row[0] for row in frame.select(queries._steps(F.col("v"), 64)).collect()] == [[32, -1], None, None, None, None]


def test_words_have_one_number_in_all_shards(spark, docs):
    rows = docs.select(F.struct("doc_id", "text").alias("row"), "text")
    shards = term_matrix.csr_shards(rows, "row").collect()
    assert len(shards) > 1
    counted = []
    for shard in shards:
        columns, counts = (np.frombuffer(x, "<i4") for x in (shard["columns"], shard.counts))
        numbers = np.array(shard.words or [], int)[columns]
        for i, doc in enumerate(shard.rows):
            span = slice(shard.starts[i], shard.starts[i + 1])
            words = collections.Counter(re.findall(r"[^\x20\x09-\x0D]+", doc.text or ""))
            assert sorted(counts[span]) == sorted(words.values())
            counted.append((set(words), set(numbers[span])))
    assert len(counted) == docs.count()
    for (words, numbers), (others, other_numbers) in itertools.combinations(counted, 2):
        assert len(words & others) == len(numbers & other_numbers)
    totals = term_matrix.row_totals(term_matrix.csr_shards(rows, "row")).collect()
    split = [re.findall(r"[^\x20\x09-\x0D]+", row.row.text or "") for row in totals]
    assert [(row.total, row.distinct) for row in totals] == [(len(words), len(set(words))) for words in split]


def test_audit_equals_applying_the_filters_in_every_order(spark):
    long_text = " ".join(f"w{i}" for i in range(120))
    texts = [
        long_text, long_text, long_text + " #", "few words", "few words", "FEW", "a " * 150, "A " * 150, "", None, long_text.upper(), "# A", "# A",
    ]
    rows = [(i, text, None if i % 4 == 0 else "en", "clash") for i, text in enumerate(texts)]
    rows += [(None, long_text, "en", "clash"), (3, "few words", "en", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failures string").repartition(3)
    labels = [(i, i % 2 == 0, i % 3 == 0) for i in range(10)] + [(1, True, None), (None, True, True)]
    known = spark.createDataFrame(labels, "id long, good boolean, toxic boolean")
    found = filter_audit.audit(filter_audit.document_failures(docs), known).collect()

    good = {i for i, g, _ in labels if g and i is not None}
    toxic = {i for i, _, t in labels if t and i is not None}
    facts = []
    for i, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = [j for j, other, *_ in rows if (other or "") == text and j is not None and (i is None or j < i)]
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": bool(earlier),
        }
        facts.append((i, lang or "", {name for name, failed in fails.items() if failed}))
    expected = {}
    for part in ("", "en"):
        own, removed_by = [(i, fails) for i, p, fails in facts if p == part], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if name in fails]
                failing = sum(name in fails for _, fails in own)
                left = [(i, fails) for i, fails in left if name not in fails]
                removed_by[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(fails == {name} for _, fails in own),
                    sum(i in good for i in gone), sum(i in toxic for i in gone),
                ]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    assert {tuple(row)[:3]: list(row)[3:] for row in found} == expected
    assert filter_audit.audit(filter_audit.document_failures(docs.limit(0)), known).count() == 0

