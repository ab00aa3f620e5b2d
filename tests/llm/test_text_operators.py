"""Each text operator against a brute-force version, on small rows with nulls, copies, odd characters and extra columns."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medlake.llm import byte_bpe, language, ngram_scores, packing, quality, queries, rules, simhash

RANKS = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ODD_TEXTS = [
    None, "", " \t\n", "One", "one two", "It's  we'll ''s 'rex\n\n\tdon't", "naïve Ünï 語言 🎉 ½ \x1c 　x",
    "the cat sat " * 40, "the cat sat " * 40, "A line\nA line\n\nother | # $ line\n", "ab" * 3000, "x " * 5000,
    "###### User </turn> <|endoftext|> ok",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named as the operators' own results must do no harm."""
    rows = [(i, text, -1, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, ids string").repartition(3)


def by_id(frame):
    return {row[0]: row for row in frame.collect()}


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe._ranks(RANKS), special_tokens={})
    encoded = byte_bpe.encode(docs, RANKS)
    got = by_id(encoded.select("doc_id", "ids", byte_bpe.decode(encoded["ids"], encoded["ends"], RANKS).alias("data")))
    for i, text in enumerate(ODD_TEXTS):
        assert got[i].ids == encoding.encode_ordinary(text or "")
        assert bytes(got[i].data) == (text or "").encode()
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0


def test_pieces_equal_the_pattern_on_random_texts():
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe._ranks(RANKS), special_tokens={})
    chars, encoder, chance = "''sllrevx  \n\t7½é!  語\x1c", byte_bpe._encoder(RANKS), random.Random(5)
    for _ in range(3000):
        text = "".join(chance.choices(chars, k=chance.randint(0, 14)))
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == encoding.encode_ordinary(text)


def test_pieces_for_packing_have_the_tokenizers_ids(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.token_pieces(docs, "byte_bpe_50k.json", end_id=2, max_tokens=50)
    lengths = collections.defaultdict(list)
    for row in pieces.orderBy("doc_id", "piece").collect():
        assert row.start == sum(lengths[row.doc_id])
        lengths[row.doc_id].append(row.length)
    for i, text in enumerate(ODD_TEXTS):
        assert sum(lengths[i]) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert all(length == 50 for length in lengths[i][1:])


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_capacity(spark, rule):
    chance = random.Random(3)
    rows = [(i, 0, chance.choice([1, 7, 7, 7, 30, 64])) for i in range(500)]
    pieces = spark.createDataFrame([*rows, *rows[:20]], "doc_id long, piece int, length long")
    packed = packing.pack(pieces, ["doc_id", "piece"], max_tokens=64, max_docs=5, max_cost=4096, rule=rule).collect()
    assert len(packed) == 520
    sequences = collections.defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(x[1] for x in places[:i]) for i in range(len(places))]
        assert sum(x[1] for x in places) <= 64 and len(places) <= 5 and sum(x[1] ** 2 for x in places) <= 4096
    assert packing.pack(pieces.limit(0), ["doc_id", "piece"], 64).count() == 0


def test_base_counts_equal_a_plain_count(docs):
    got = by_id(rules.judge(docs))
    for i, text in enumerate(ODD_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {j + k for j, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated),
        )
        assert not (row.base_failed and row.kept)
    assert rules.judge(docs.limit(0)).count() == 0


def test_rule_order_changes_no_verdict(docs):
    counted = rules.base_counts(docs)
    names = list(rules.RULES)
    verdicts = [
        {r[0]: r[1] is None for r in counted.select("doc_id", rules.first_rejection(order, rules.RULES)).collect()}
        for order in (names, names[::-1])
    ]
    assert verdicts[0] == verdicts[1] and len(set(verdicts[0].values())) == 2


def test_near_duplicates_equal_all_pairs(spark, docs):
    chance = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    base = chance.choices(words, k=400)
    changed = []
    for _ in range(60):  # near copies that differ in a word or two
        base[chance.randrange(400)] = chance.choice(words)
        changed.append(" ".join(base))
    texts = [*ODD_TEXTS, *changed, *changed[:5]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(simhash.near_duplicates(frame))
    codes = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 3]), 42) for i in range(max(1, len(own) - 2))] if own else []
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(codes):
            component[i] = min(component[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 2)
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{code:016x}" for code in codes]
    assert [got[i].component_id for i in range(len(texts))] == component
    assert len({*component}) < len({*codes})
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_gray_order_index_finds_every_close_pair():
    chance = np.random.default_rng(2)
    codes = np.unique(chance.integers(0, 1 << 12, 700).astype(np.uint64))
    codes = codes[np.argsort([int(c) ^ int(c) >> 1 for c in codes])]
    found = {tuple(pair) for pair in simhash.close_pairs(codes, 2).tolist()}
    every = {(i, j) for i in range(len(codes)) for j in range(i + 1, len(codes)) if int(codes[i] ^ codes[j]).bit_count() <= 2}
    assert found == every


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_equal_counts_in_a_dictionary(docs, order):
    words = {i: (text or "").encode().split() for i, text in enumerate(ODD_TEXTS)}
    counts = collections.Counter(
        tuple(own[i : i + n]) for own in words.values() for n in range(1, order + 1) for i in range(len(own) - n + 1)
    )
    total = sum(map(len, words.values()))

    def score(gram):
        if len(gram) == 1:
            return counts[gram] / total
        return counts[gram] / counts[gram[:-1]] if counts[gram] >= 2 else 0.4 * score(gram[1:])

    got = by_id(ngram_scores.backoff_scores(docs, order=order))
    for i, own in words.items():
        expected = sum(math.log(score(tuple(own[max(0, j - order + 1) : j + 1]))) for j in range(len(own)))
        assert got[i].n_words == len(own) and got[i].log_score == pytest.approx(expected)
    assert ngram_scores.backoff_scores(docs.limit(0)).count() == 0


def test_document_scores_see_two_words_back(spark, scratch_dir):
    """Both last words follow "b" equally often, but only one of them follows "a b"."""
    texts = ["a b c", "a b c", "x b d", "x b d", "a b d", "a b c"]
    rows = [(i, text) for i, text in enumerate([*texts, "x b d"])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = by_id(queries.document_scores(spark, scratch_dir))
    start = math.log(4 / 21) + math.log(4 / 4)
    assert got[0].log_score == pytest.approx(start + math.log(3 / 4))
    assert got[4].log_score == pytest.approx(start + math.log(0.4 * 4 / 7))


def test_repeated_documents_keep_their_rows_and_scores(spark):
    rows = [(1, "a b a b"), (1, "a b a b"), (1, "b a"), (None, "a b"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_scores.backoff_scores(frame).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in got) == [(0, 0), (0, 2), (1, 2), (1, 4), (1, 4)]
    assert len({r.log_score for r in got if r.n_words == 4}) == 1


def test_counts_of_ngrams_travel_in_little_room(spark):
    """A shard asks for each of its n-grams once, in a block for each range of hashes."""
    chance = random.Random(8)
    rows = [(i, " ".join(f"w{chance.randrange(3000)}" for _ in range(300))) for i in range(200)]
    shards = ngram_scores._shards(spark.createDataFrame(rows, "id long, text string").coalesce(1))
    answers = ngram_scores._corpus_counts(shards, 3, groups=9).collect()
    words = [text.split() for _, text in rows]
    distinct = {tuple(own[i : i + n]) for own in words for n in (1, 2, 3) for i in range(len(own) - n + 1)}
    assert len(answers) == 9 and sum(r["size"] for r in answers) == len(distinct)
    keys = np.sort(np.random.default_rng(3).integers(0, 1 << 63, 100_000).astype(np.uint64))
    packed = ngram_scores.pack(np.diff(keys, prepend=np.uint64(0)))
    assert len(packed) < 7 * len(keys)
    assert (np.cumsum(ngram_scores.unpack(packed, len(keys), "<u8"), dtype="<u8") == keys).all()


def test_quality_model_learns_a_pair_that_no_single_feature_shows():
    chance = np.random.default_rng(4)
    values = chance.random((4000, 3))
    labels = ((values[:, 0] > 0.5) == (values[:, 1] > 0.4)).astype(float)
    model = quality.fit(values[:3000], labels[:3000])
    odds = model.log_odds(model.bins(values[3000:]))
    assert ((odds > 0) == labels[3000:]).mean() > 0.9


def test_quality_model_separates_held_out_texts(spark, docs):
    chance = random.Random(6)
    word = lambda: "".join(chance.choices("abcdefgh", k=chance.randint(2, 8)))
    texts = [" ".join(word() + ("$#" if i % 3 == 0 else "") for _ in range(60)) for i in range(240)]
    frame = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (5000, None)], "doc_id long, q int")
    model = quality.train(frame, labels, "q")
    scores = by_id(frame.select("doc_id", model.score(quality.features(frame["text"])).alias("score")))
    assert all((scores[i].score >= 0.7) == (i % 3 > 0) for i in range(120, 240))
    odd = docs.select("doc_id", model.score(quality.features(docs["text"])).alias("score")).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= row.score <= 1 for row in odd)
    assert quality.train(frame, labels.limit(0), "q").base == 0


def test_language_weighs_text_declaration_and_host(spark):
    samples = {"en": "the quick brown fox jumps over that lazy dog with them", "de": "der schnelle braune fuchs springt über den faulen hund"}
    rows = [(i, " ".join(random.Random(i).sample(samples[lang].split(), 8)), lang, f"{lang}.example.org", "old")
            for i, lang in enumerate(["en", "de"] * 60)]
    odd = [
        (900, samples["de"], "en", "en.example.org", None),  # the text outweighs what is declared
        (901, None, "de", None, None),
        (902, "", None, "en.example.org", None),  # only the host speaks
        (903, "12345 67890", None, None, None),
    ]
    frame = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, host string, language string")
    model = language.train(frame, "lang", "doc_id", "text")
    got = {r.doc_id: r for r in language.identify(frame, model, frame["text"], frame["lang"], frame["host"]).collect()}
    assert len(got) == 124 and all(got[i].language == lang for i, _, lang, *_ in rows)
    assert [got[i].language for i in (900, 901, 902)] == ["de", "de", "en"]
    assert got[903].confidence < 0.7
    assert language.identify(frame.limit(0), model, frame["text"], frame["lang"], frame["host"]).count() == 0


def test_a_rare_language_is_told_from_a_common_one(spark):
    samples = {"en-GB": "the quick brown fox jumps over that lazy dog with them", "it": "quella volpe veloce salta sopra il cane pigro della vicina"}
    langs = ["it" if i % 300 == 0 else "en-GB" for i in range(3000)]
    rows = [(i, " ".join(random.Random(i).sample(samples[lang].split(), 9)), lang) for i, lang in enumerate(langs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame, "lang", "doc_id", "text")
    assert model.languages == ["en", "it", "und"]
    got = by_id(language.identify(frame, model, frame["text"], frame["lang"], F.lit("example.org")).select("doc_id", "language"))
    assert all(got[i].language == lang[:2] for i, lang in enumerate(langs))


def test_a_language_of_three_texts_is_recognised(spark):
    samples = {"en": "the quick brown fox jumps over that lazy dog with them", "it": "quella volpe veloce salta sopra il cane pigro della vicina"}
    langs = ["it"] * 3 + ["en"] * 300 + ["not a code", "e n", "x-y", ""]
    rows = [(i, " ".join(random.Random(i).sample(samples.get(lang, samples["en"]).split(), 9)), lang) for i, lang in enumerate(langs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame, "lang", "doc_id", "text")
    assert model.languages == ["en", "it", "und"]
    got = by_id(language.identify(frame, model, frame["text"], frame["lang"], F.lit("example.org")).select("doc_id", "language"))
    assert [got[i].language for i in range(len(langs))] == ["it"] * 3 + ["en"] * 304


def test_one_row_of_each_group_of_copies_stays(spark):
    texts = [" ".join(random.Random(seed).choices("abcdefghijklmnop", k=80)) for seed in range(4)]
    rows = [(7, texts[0]), (7, texts[0]), (9, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[2]), (7, texts[3])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = queries.keep_one_of_each_group(spark, frame, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, texts[0]), (None, texts[1]), (5, texts[2]), (7, texts[3])], key=str)


def test_rules_run_by_rejections_per_time(spark):
    """Rules of known cost and selectivity on made-up texts; the slow one reads each text twenty times over."""
    texts = spark.range(400).select(F.repeat(F.lit("some words "), 50).alias("text"), "id", F.lit(100).alias("n_words"))
    given = {
        "never": "id < 0",
        "slow": "id < 300 AND regexp_count(repeat(text, 20), '[a-m]+') > 0",
        "quick_but_few": "id < 40",
        "quick": "id < 200",
    }
    for _ in range(3):
        assert rules.order_rules(texts, given) == ["quick", "quick_but_few", "slow", "never"]
    assert rules.order_rules(texts.limit(0), given) == list(given)


def test_shards_are_of_even_size_and_counts_take_the_place_of_hashes():
    texts = pa.array(["a b c d e"] * 110)
    parts = [len(texts[part]) for part in ngram_scores.even_slices(texts, 900)]
    assert sum(parts) == 110 and len(parts) == 2 and max(parts) - min(parts) <= 2  # not 100 and 10
    grams = ngram_scores.ngrams(np.array([3, 0, 2]), np.array([7, 7, 9, 7, 9], np.uint64), 2)
    counts = np.unique(grams, return_counts=True)[1]
    expected = [3, 3, 2, 3, 2, 1, 2, 2]
    found = ngram_scores._spread(grams, [{"counts": ngram_scores.pack(counts), "size": len(counts)}])
    assert found.tolist() == expected and np.shares_memory(found, grams)
