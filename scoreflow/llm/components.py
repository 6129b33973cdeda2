"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreflow.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of the undirected ``edges`` ``(a, b)``; a component is named by its
    smallest node.

    Alternates two steps until nothing changes: every node first passes its smallest neighbour on to its
    larger neighbours, then to its smaller ones. Each round aggregates and joins, so a node with very many
    neighbours needs no task of its own, and is written to the shared work folder, so a lost executor costs
    no earlier round. The number of rounds grows with the logarithm of the longest path.
    """
    def star(links: DataFrame) -> DataFrame:
        lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        return links.join(lowest, "a")

    def pairs(df: DataFrame, *columns) -> DataFrame:
        return df.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in columns))))

    now, before = stage(edges.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before:
            break
        before = seen
        large = star(pairs(now, ("a", "b"), ("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        now = stage(pairs(star(down), ("b", "low"), ("a", "low")).where("a <> b").distinct(), "links")
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
