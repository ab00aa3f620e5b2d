"""Helpers shared by the corpus operators: vocabulary files, checkpoints and word rules."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: White space that separates words; every other character belongs to a word.
WHITE = " \t\n\x0b\f\r"


def vocabulary_path(name: str) -> str:
    """An absolute path as it is; a bare file name is looked up in the machine's TOKENIZER_DIR."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that ``spark.checkpoint.dir`` names; only a local session without one gets its own."""
    context = spark.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        configured = context.getConf().get("spark.checkpoint.dir")
        if not configured and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can reach")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="corpus-"))
    return context._jsc.sc().getCheckpointDir().get()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there, which survives lost executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """As ``checkpointed``, in a compressed table, for rows with large arrays."""
    folder = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
