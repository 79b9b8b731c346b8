"""Connected components of a graph given as edges, each named by its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import Scratch


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """Ties each node's larger (or smaller) neighbours to the smallest node around it."""
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = both.join(least, "a")
    if larger:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b).

    Alternates two steps that each replace a node's edges by edges to its smallest neighbour,
    until every component is a star around its smallest node. Rounds grow with the logarithm
    of the graph, edges never grow in number, and each round starts from stored edges.
    """
    scratch = Scratch(edges.sparkSession, "components")
    now = scratch.stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        after = scratch.stored(_starred(_starred(now, True), False))
        scratch.remove(now)
        now = after
