"""The stages that prepare a corpus, one by one and together."""

from __future__ import annotations

import random

import corpus_pipeline
from medlake.llm import queries, simhash


def test_stages_keep_good_documents_and_pack_all_of_them(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    packed = corpus_pipeline.run(spark, tables)
    docs = queries.table(spark, tables, "documents")
    good = queries.keep_good(spark, docs, tables)
    known = queries.keep_known_languages(spark, good, tables)
    single = queries.keep_one_of_each_group(spark, known, tables)
    assert good.columns == known.columns == single.columns == docs.columns
    sizes = [frame.count() for frame in (docs, good, known, single)]
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] > 0
    assert packed.select("doc_id").distinct().count() == sizes[3]
    labels = queries.table(spark, tables, "labels")
    assert good.join(labels.where("quality = 1"), "doc_id").count() > 0.95 * docs.join(labels.where("quality = 1"), "doc_id").count()


def test_the_same_documents_stay_when_files_are_split_in_another_way(spark, scratch_dir, monkeypatch):
    rows = [(i // 2, " ".join(random.Random(i % 300).choices("abcdefghijklmnop", k=60))) for i in range(900)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(7, "text").write.parquet(scratch_dir + "/docs")
    read = lambda: spark.read.parquet(scratch_dir + "/docs")
    whole = sorted(map(tuple, queries.keep_one_of_each_group(spark, read(), "").collect()))
    groups = simhash.near_duplicates

    def split_anew(*args, **named):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
        spark.conf.set("spark.sql.files.openCostInBytes", "100")
        return groups(*args, **named)

    monkeypatch.setattr(simhash, "near_duplicates", split_anew)
    try:
        assert sorted(map(tuple, queries.keep_one_of_each_group(spark, read(), "").collect())) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(whole) == len({text for _, text in rows}) == 300
