"""Tightly knit groups among the parties of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import stored


def cores(links: DataFrame) -> DataFrame:
    """(party, partners, core) of an undirected graph given as pairs ``a``, ``b``; loops and repeats count for nothing.

    ``core`` is the largest k for which a group around the party gives each member k partners inside it. Each
    party starts at its number of partners and is lowered to the largest k that k partners still reach, until
    nothing changes. Partners are counted by their value before they meet, so a party with very many of them is
    no larger than the values they take. Values are joined by sorting: handed to every task, each round would
    pass them all through the driver.
    """
    named = links.where("a <> b").select("a", "b")
    partners = stored(named.union(named.select("b", "a")).distinct(), "cores/partners")
    state = stored(partners.groupBy("a").agg(F.count(F.lit(1)).alias("partners")).withColumn("core", F.col("partners")), "cores/round")
    total = None
    while (left := state.agg(F.sum("core")).first()[0]) != total:
        total = left
        reached = partners.join(state.select(F.col("a").alias("b"), F.col("core").alias("theirs")).hint("merge"), "b").join(state.hint("merge"), "a")
        counts = reached.groupBy("a", "partners", F.least("core", "theirs").alias("k")).agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.col("k").desc()))
        state = stored(counts.withColumn("n", at_least).groupBy("a", "partners").agg(F.max(F.least("k", "n")).alias("core")), "cores/round")
    return state.select(F.col("a").alias("party"), "partners", F.col("core").cast("int").alias("core"))
