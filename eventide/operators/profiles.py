"""Device profiles brought up to date from the behaviour log, and the devices won on each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def behaviour_tags(events: DataFrame, day: Column, purchase: str, amount: Column, category: Column) -> DataFrame:
    """(deviceId, computed): tags as text for every device with events.

    active_days, last_seen, orders, spend (two places) and fav_category, which is left out for devices without any
    category. Events are counted by day and by category first, so a busy device is no larger than its days.
    """
    bought = F.col("eventId") == purchase
    rows = events.select("deviceId", day.alias("day"), category.alias("category"), bought.cast("long").alias("order"),
                         F.when(bought, amount).alias("amount"))
    days = rows.groupBy("deviceId", "day").agg(F.sum("order").alias("orders"), F.sum("amount").alias("spend"))
    totals = days.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("active_days"), F.max("day").alias("last_seen"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)").alias("spend"))
    categories = rows.where("category is not null").groupBy("deviceId", "category").agg(F.count(F.lit(1)).alias("n"))
    favourite = categories.groupBy("deviceId").agg(F.min_by("category", F.struct(-F.col("n"), "category")).alias("fav_category"))
    names = ["active_days", "last_seen", "orders", "spend", "fav_category"]
    tags = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*[F.col(n).cast("string") for n in names]))
    return totals.join(favourite, "deviceId", "left").select(
        "deviceId", F.map_filter(tags, lambda _, value: value.isNotNull()).alias("computed"))


def refreshed(profiles: DataFrame, computed: DataFrame) -> DataFrame:
    """Stored tags with the computed ones in place of those of the same name; one row per known device."""
    nothing = F.create_map().cast("map<string,string>")
    both = profiles.select("deviceId", "tags").join(computed, "deviceId", "full")
    new = F.coalesce("computed", nothing)
    kept = F.map_filter(F.coalesce("tags", nothing), lambda name, _: ~F.map_contains_key(new, name))
    return both.select("deviceId", F.map_concat(kept, new).alias("tags"))


def retention(events: DataFrame, day: Column, channel: Column) -> DataFrame:
    """How many devices of each first day and channel have an event so many days later.

    One row per device and day is enough, so redelivered copies need no removal. A window holds one device's days.
    """
    days = events.groupBy("deviceId", day.alias("date")).agg(
        F.min(F.struct("timeStamp", "recordId", channel.alias("channel"), day.alias("date"))).alias("first"))
    won = days.withColumn("first", F.min("first").over(Window.partitionBy("deviceId")))
    counted = won.groupBy(F.col("first.date").alias("first_date"), F.col("first.channel").alias("channel"),
                          F.date_diff("date", "first.date").alias("days_later")).agg(F.count(F.lit(1)).alias("returned"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("returned"))).over(Window.partitionBy("first_date", "channel"))
    return counted.withColumn("cohort_size", size).withColumn("rate", F.col("returned") / F.col("cohort_size"))
