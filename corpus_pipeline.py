"""Prepares the documents of a corpus for training: each stage reads what the one before it has written.

    from corpus_pipeline import run
    run(spark, "s3://bucket/tables")
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from medlake.llm import queries
from medlake.llm.common import shared_folder

STAGES = [
    ("quality", queries.keep_good),
    ("language", queries.keep_known_languages),
    ("near_duplicates", queries.keep_one_of_each_group),
    ("packing", queries.pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; results go to a new folder under the shared one."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
