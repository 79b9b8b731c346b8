"""Product events, sliding-window item counts and top-N hot items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_events(access_events: DataFrame) -> DataFrame:
    props = F.col("properties")
    return (access_events.filter(F.startswith(F.col("eventId"), F.lit("product"))
                                 & props["product_id"].isNotNull() & props["category_id"].isNotNull())
            .select("gid", "deviceId", "eventId", "timestamp",
                    props["product_id"].alias("product_id"), props["category_id"].alias("category_id")))


def window_counts(products: DataFrame, size_s: int = 20, slide_s: int = 5) -> DataFrame:
    """Events per (eventId, category, product) in epoch-aligned [start, start+size) windows."""
    ts = F.timestamp_millis("timestamp")
    w = F.window(ts, f"{size_s} seconds", f"{slide_s} seconds")
    return (products.groupBy("eventId", "category_id", "product_id", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("eventId", "category_id", "product_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n"))


def top_items(counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` products per (eventId, category, window) by count, ties by product id."""
    w = Window.partitionBy("eventId", "category_id", "window_start").orderBy(F.col("n").desc(), F.col("product_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("eventId", "category_id", "window_start", "window_end",
                    F.col("rank").cast("int"), "product_id", "n"))
