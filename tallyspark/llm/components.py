"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stage


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` holds two columns a and b of integers; direction, repeats and loops
    don't matter. Each round hangs every node's larger neighbours, then its smaller
    ones, under the smallest node next to it, which turns every component into a
    star in a number of rounds that grows with the logarithm of its size. Only the
    number of links and a checksum reach the driver. A node with very many links is
    reduced by partial minima, and its rows stay spread over tasks.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = _state(edges)
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("low"))
        large = both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        small = large.join(lowest, F.col("a") == F.col("node")).select("a", "b", "low")
        kept = small.select("a", F.col("low").alias("b"))
        moved = small.select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stage(kept.unionByName(moved).where("a <> b").distinct(), "links")
        now = _state(edges)
        if now == before:
            tops = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
