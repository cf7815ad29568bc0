"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.tables import stored


def _stars(pairs: DataFrame) -> bool:
    """Whether every node hangs on one other, on which only such nodes hang."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(pairs.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count("*").alias("n")).where("ups > 1 or (ups = 1 and n > 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of each node in ``edges`` (a, b).

    Every round hangs each node's neighbours on its smallest neighbour, first
    the larger ones, then the smaller ones, until all components are stars. No
    step needs a node's neighbours in one place.
    """
    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    while not _stars(pairs):
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.join(lowest, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        up = stored(up, "component-edges")
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(down.union(least.select("a", F.col("low").alias("b"))).distinct(), "component-edges")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
