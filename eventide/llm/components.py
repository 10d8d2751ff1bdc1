"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import staged


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns ``a``, ``b``), the smallest node it is connected with.

    Every node starts as its own label.  A step takes the smallest label among
    a node and its neighbours and then the label of that label, so distances
    at least double; it ends when no label changes.  Only the labels are
    joined, in Spark, and each step is written to the shared folder.  Returns
    ``node`` and ``label``.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.first("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        hop = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        beyond = labels.select(F.col("node").alias("_via"), F.col("label").alias("_far"))
        step = staged(hop.join(beyond, F.col("label") == F.col("_via")).select(
            "node", "old", F.least("label", "_far").alias("label")), "labels")
        labels = step.select("node", "label")
        if not step.where("label <> old").take(1):
            return labels
