"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidekit.llm.storage import stored


def _hang_on_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Links every node's larger neighbours (``upward``), or itself and its smaller ones, to the least of
    the neighbourhood."""
    around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        if upward else edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if upward:
        linked = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), "m")
    else:
        linked = around.join(least, "a").select(F.col("b").alias("a"), "m").union(
            least.select("a", "m"))
    return linked.filter("a <> m").select("a", F.col("m").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that can be reached, for every node with an edge.

    ``edges`` has node columns ``a`` and ``b``; direction, repeats and loops do not matter.  Each round
    hangs nodes on the least neighbour they know, so that chains shrink to stars in a logarithmic number
    of rounds, and no task holds a node's whole neighbourhood.
    """
    now = stored(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        sign = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sign == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = sign
        now = stored(_hang_on_least(_hang_on_least(now, upward=True), upward=False), "edges")
