"""Jobs over the corpus tables in one folder; each applies an operator to a whole table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medlake.llm import (
    byte_bpe,
    filter_audit,
    language,
    line_dedup,
    ngram_scores,
    packing,
    page_text,
    quality,
    rules,
    simhash,
    topk,
    whitening,
)
from medlake.llm.common import stored, table

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few training sequences of 1,024 tokens as best fit finds."""
    return pack_documents(table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, TOKENIZER, end_id=2, max_tokens=1024)
    return packing.pack(pieces, ["doc_id", "piece"], max_tokens=1024)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the bytes they decode to."""
    encoded = byte_bpe.encode(table(spark, tables_dir, "documents"), RANKS, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def _steps(vector: Column, in_one: int) -> Column:
    """A vector in whole steps, ``in_one`` to a unit; null if an entry is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * in_one)))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours, by inner product in steps of 1/256, of every fiftieth embedding."""
    vectors = table(spark, tables_dir, "embeddings")
    whole = vectors.select("vec_id", _steps(F.col("embedding"), 256).alias("steps"))
    return topk.top_k(whole, F.col("vec_id") % 50 == 0, k=5, id_col="vec_id", vector_col="steps")


def ruled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts of every document, and whether the quality rules keep it."""
    return rules.judge(table(spark, tables_dir, "documents"))


#: Score from which a document counts as good.
GOOD = 0.7


def _held_out() -> Column:
    """A quarter of all documents, by their ids, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.AdditiveModel:
    labels = table(spark, tables_dir, "labels").where(~_held_out())
    return quality.train(docs, labels, "quality")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of good quality."""
    docs = table(spark, tables_dir, "documents")
    score = quality_model(spark, docs, tables_dir).score(quality.features(F.col("text")))
    return docs.select("doc_id", _held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, tables_dir, "pages")
    texts = page_text.main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


#: Posterior from which a document's language counts as established.
SURE = 0.5


def _with_language(docs: DataFrame) -> DataFrame:
    """Documents with their ``language`` and ``confidence``; the source they come from stands for a host."""
    model = language.train(docs, "lang", "doc_id", "text")
    return language.identify(docs, model, F.col("text"), declared=F.col("lang"), host=F.col("source"))


def _established() -> Column:
    return (F.col("language") != "und") & (F.col("confidence") >= SURE)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, and whether it is sure enough to keep the document."""
    found = _with_language(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "language", "confidence", _established().alias("kept"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page's language from its main text, declared markup language, address suffix and host."""
    pages = table(spark, tables_dir, "pages")
    address = F.struct("page_id", "url", F.regexp_extract("html", "(?i)<html[^>]*\\slang=[\"']?([a-z-]+)", 1).alias("lang"))
    texts = page_text.main_text(pages.select(address.alias("page"), "html"), "page").select("page.*", "text")
    host = F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/:?#]+)", 1))
    model = language.train(texts.where("lang <> ''"), "lang", "page_id", "text")
    found = language.identify(texts, model, F.col("text"), F.col("lang"), host, F.substring_index(host, ".", -1))
    return found.select("page_id", "url", "language", "confidence")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    score = quality_model(spark, docs, tables_dir).score(quality.features(F.col("text")))
    return docs.where(score >= GOOD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is established."""
    return _with_language(docs).where(_established()).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document from each group of near copies: that of smallest id, and of rows that share it one.

    Ids may be null or repeated, so rows are numbered. The numbered rows are stored once: numbers depend on how a table is
    split, which can change between two reads of it.
    """
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(numbered, id_col="__row").select("__row", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    ids = numbered.select("__row", "doc_id")
    first = groups.join(ids, "__row").groupBy("component_id").agg(F.min(order)["__row"].alias("__row"))
    return numbered.join(first, "__row", "left_semi").select(*docs.columns)


def pack_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's words are, each after the two before it, by counts over all documents."""
    return ngram_scores.backoff_scores(table(spark, tables_dir, "documents"), order=3)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document before and after those go that a document of smaller id has too, with a digest of the rest."""
    found = line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


#: Added to the steps of every vector entry that is whitened.
OFFSET = 1_000_000


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding, in steps of 1/64, along the 16 directions of greatest variance.

    ``deviation`` is null where it doesn't fit 64 bits.
    """
    vectors = table(spark, tables_dir, "embeddings")
    steps = F.transform(_steps(F.col("embedding"), 64), lambda x: x + OFFSET)
    found = whitening.whitened(vectors.select("vec_id", steps.alias("vector")), most=16)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each language in each of their orders."""
    labels = table(spark, tables_dir, "labels")
    known = labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit(filter_audit.document_failures(table(spark, tables_dir, "documents")), known)
