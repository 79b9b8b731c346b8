"""Page views and unique visitors: exact, mergeable bitmaps and bounded-memory sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import global_rank

ACTIVITY_TYPES = ("activityView", "activityJoin")


def activity_events(access_events: DataFrame) -> DataFrame:
    act = F.col("properties")["activity_id"]
    return (access_events.filter(F.col("eventId").isin(*ACTIVITY_TYPES) & act.isNotNull())
            .select("gid", "deviceId", "eventId", "timestamp", act.alias("activity_id")))


def pv_uv(events: DataFrame, keys: list[str], user: str = "deviceId") -> DataFrame:
    """Rows and exact distinct users per key."""
    return events.groupBy(*keys).agg(F.count_distinct(user).alias("uv"), F.count(F.lit(1)).alias("pv"))


def dense_ids(events: DataFrame, user: str = "deviceId") -> DataFrame:
    """Dictionary (user, uid) with uid dense from 0, built by a distributed global rank."""
    users = events.select(user).distinct()
    return global_rank(users, [F.col(user).asc()], "_r").select(user, (F.col("_r") - 1).cast("long").alias("uid"))


def pv_uv_bitmap(events: DataFrame, keys: list[str], span_keys: list[str], user: str = "deviceId") -> DataFrame:
    """Exact UV per ``keys`` from bitmaps of dense user ids, plus exact UV per ``span_keys``
    from OR-merged bitmaps (extra key columns null), never from adding counts."""
    ids = dense_ids(events, user)
    e = events.join(ids, user, "inner").withColumn("_bucket", F.bitmap_bucket_number("uid")).withColumn(
        "_bit", F.bitmap_bit_position("uid"))
    per = e.groupBy(*keys, "_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bm"), F.count(F.lit(1)).alias("_pv"))
    days = per.groupBy(*keys).agg(F.sum(F.bitmap_count("_bm")).cast("long").alias("uv"),
                                  F.sum("_pv").cast("long").alias("pv"))
    span = (per.groupBy(*span_keys, "_bucket").agg(F.bitmap_or_agg("_bm").alias("_bm"), F.sum("_pv").alias("_pv"))
            .groupBy(*span_keys).agg(F.sum(F.bitmap_count("_bm")).cast("long").alias("uv"),
                                     F.sum("_pv").cast("long").alias("pv")))
    extra = [k for k in keys if k not in span_keys]
    for k in extra:
        span = span.withColumn(k, F.lit(None).cast(days.schema[k].dataType))
    return days.unionByName(span.select(*days.columns))


def pv_uv_sketch(events: DataFrame, keys: list[str], user: str = "deviceId", lg_k: int = 14) -> DataFrame:
    """(keys..., sketch, pv): HLL sketches are mergeable with ``hll_union_agg``."""
    return events.groupBy(*keys).agg(F.hll_sketch_agg(user, lg_k).alias("sketch"), F.count(F.lit(1)).alias("pv"))


def pv_uv_approx(events: DataFrame, keys: list[str], user: str = "deviceId", lg_k: int = 14) -> DataFrame:
    s = pv_uv_sketch(events, keys, user, lg_k)
    return s.select(*keys, F.hll_sketch_estimate("sketch").cast("double").alias("uv"), "pv")
