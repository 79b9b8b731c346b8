"""What is bought or viewed together: items that share baskets such as sessions or orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ITEMS = 128


def _blocks(items: DataFrame, basket: list[str], item: str, block_items: int) -> DataFrame:
    """Each basket's items in arrays of about ``block_items``: (basket, _block, _blocks, _items)."""
    sizes = items.groupBy(*basket).agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("_blocks"))
    placed = items.join(sizes, basket).withColumn(
        "_block", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
    return placed.groupBy(*basket, "_blocks", "_block").agg(F.collect_list(item).alias("_items"))


def shared_baskets(items: DataFrame, basket: list[str], item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(first, second, shared): how many baskets hold both items, for items with first < second.

    ``items`` has one row per basket and item, neither null. The items of a basket are cut into
    blocks by hash, and every pair of blocks is a row of its own, so the pairs of a basket with
    very many items are spread over tasks. Pairs are counted before they are shuffled.
    """
    blocks = _blocks(items, basket, item, block_items)
    # Block i is sent to every pair (i, j) of its basket; the two rows of a pair meet on it.
    large = blocks.where("_blocks > 1").withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))) \
        .where("_other <> _block")
    pair = [*basket, F.least("_block", "_other").alias("_i"), F.greatest("_block", "_other").alias("_j")]
    lower = large.where("_block < _other").select(*pair, F.col("_items").alias("_a"))
    upper = large.where("_block > _other").select(*pair, F.col("_items").alias("_b"))
    across = lower.join(upper, [*basket, "_i", "_j"]).select("_a", "_b")
    inside = blocks.select(F.explode("_items").alias("x"), F.col("_items").alias("_b")).select("x", F.explode("_b").alias("y")).where("x < y")
    between = across.select(F.explode("_a").alias("x"), "_b").select("x", F.explode("_b").alias("y"))
    pairs = inside.unionByName(between.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")))
    return pairs.groupBy(F.col("x").alias("first"), F.col("y").alias("second")).agg(F.count(F.lit(1)).alias("shared"))


def often_together(items: DataFrame, basket: list[str], item: Column, n: int = 10,
                   block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``n`` items that share most baskets with each item: (item, rank, other, shared, share).

    Ties go to the smaller other item. ``share`` is the part of the item's baskets that hold the
    other one too. Repeated rows change nothing; rows with a null basket or item take no part.
    """
    known = items.select(*basket, item.alias("item")).dropna().distinct()
    shared = shared_baskets(known, basket, "item", block_items)
    both = shared.select(F.col("first").alias("item"), F.col("second").alias("other"), "shared").unionByName(
        shared.select(F.col("second").alias("item"), F.col("first").alias("other"), "shared"))
    best = Window.partitionBy("item").orderBy(F.desc("shared"), "other")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    held = known.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    return top.join(held, "item").select("item", "rank", "other", "shared", (F.col("shared") / F.col("baskets")).alias("share"))


def for_each_visitor(seen: DataFrame, together: DataFrame, most: int = 10) -> DataFrame:
    """New items for each visitor, by how many of the items already seen go with them.

    ``seen``: distinct (visitor, item). ``together``: (item, other, shared) as ``often_together`` gives them.
    Columns: visitor, rank, item, votes, shared (summed over the votes).
    """
    votes = (seen.join(together.select("item", "other", "shared"), "item").groupBy("visitor", F.col("other").alias("item"))
             .agg(F.count(F.lit(1)).alias("votes"), F.sum("shared").alias("shared")))
    best = Window.partitionBy("visitor").orderBy(F.desc("votes"), F.desc("shared"), "item")
    return (votes.join(seen, ["visitor", "item"], "left_anti").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= most).select("visitor", "rank", "item", "votes", "shared"))
