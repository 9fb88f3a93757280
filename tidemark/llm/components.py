"""Connected components of links between documents, as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialized


def _toward_minimum(edges: DataFrame, upward: bool) -> DataFrame:
    """Link each node's neighbours to the least id among the node and them.

    ``upward`` relinks the neighbours above the node (large-star); otherwise the
    node and its neighbours below it (small-star). Edges are (a, b) with a > b.
    """
    if upward:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the least node it can reach.

    ``links`` has long columns a and b; direction, repeats and self-links don't
    matter. Returns (node, component) for every node that isn't its component's
    least one. Alternating large-star and small-star steps takes a number of
    rounds that grows with the logarithm of the longest path; each round's edges
    are checkpointed.
    """
    edges = materialized(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = seen
        edges = materialized(_toward_minimum(_toward_minimum(edges, upward=True), upward=False))
