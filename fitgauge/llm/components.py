"""Connected components over an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitgauge.sources.scratch import Scratch


def component_roots(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` has two node columns. In each iteration, a node attaches to the parent of its
    smallest neighbor and moves its other edges to that neighbor, halving every path (Liu and
    Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). The edge count
    never grows. Both sides of each join are materialized so that Spark can split the skewed
    partitions of a giant component.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = scratch.store(edges.where("node != parent").distinct())
    while True:
        min_parents = scratch.store(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        is_min = F.col("parent") == F.col("lowest")
        endpoints = F.when(is_min, F.col("node")).otherwise(F.col("lowest")), F.nvl(
            "above", "parent"
        )
        next_edges = joined.groupBy(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        ).agg(F.bool_and(is_min & F.isnull("above")).alias("settled"))
        edges = scratch.store(next_edges.where("node != parent"))
        if edges.where("not settled").isEmpty():
            return edges.select("node", F.col("parent").alias("root"))
