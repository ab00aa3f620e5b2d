"""Session settings the jobs rely on and the shared work folder they write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_local_roots: dict[int, str] = {}


def use_utc(spark: SparkSession) -> None:
    """All clinical times, hashes and calendar days are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs write their layers and checkpoints under it.

    On a local master with the setting absent (tests, notebooks), a private folder is created once per session
    and set as the checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _local_roots:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can reach")
        _local_roots[key] = tempfile.mkdtemp(prefix="medlake-")
        spark.sparkContext.setCheckpointDir(_local_roots[key])
    return _local_roots[key]
