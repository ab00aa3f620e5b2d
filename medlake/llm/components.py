"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) of every node in ``links`` (columns ``a``, ``b``).

    Each turn takes the smallest label among neighbours and then the label of that label, so that the number of turns
    grows with the logarithm of the longest path. Both joins read stored tables, which lets Spark split hot keys.
    """
    links = links.where("a <> b")
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    total = None
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "label")
        nearest = checkpointed(near.union(labels).groupBy("node").agg(F.min("label").alias("label")))
        further = nearest.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = checkpointed(
            nearest.join(further, "label", "left").select("node", F.least("label", "further").alias("label"))
        )
        before, total = total, labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels.withColumnRenamed("label", "component")
