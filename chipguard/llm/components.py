"""Connected components of an undirected graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chipguard.llm.texts import checkpointed


def _to_least(edges: DataFrame, smaller: bool) -> DataFrame:
    """Hangs neighbours of each node under the least of them and itself: the larger ones, or the smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if smaller:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    hung = both.join(least, "a")
    if smaller:
        moved = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    else:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with a link in `edges` (a, b); a component is named by its least node.

    Edges may repeat, point either way or join a node to itself. Each turn hangs
    nodes under ever smaller ones, which needs about as many turns as the logarithm
    of the longest chain, and is checkpointed. No node's neighbours are gathered.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    stars = checkpointed(edges.select("a", "b").where("a != b").distinct())
    before, now = None, stars.agg(state).first()[0]
    while now != before:
        stars = checkpointed(_to_least(_to_least(stars, smaller=False), smaller=True))
        before, now = now, stars.agg(state).first()[0]
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
