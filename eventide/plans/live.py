"""Jobs over the access log: ingestion, item windows, PV/UV, live rooms and gifts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.localtime import local_date, local_hour, utc_ms
from eventide.operators import activity, gifts, items, live
from eventide.plans.common import LOCAL_ZONE
from eventide.session import stored
from eventide.sources import access_log
from eventide.sources.tables import read_table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_records")


def access_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log.parse_access_events(_records(spark, base_dir))


def _events(spark: SparkSession, base_dir: str, select: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return access_log.event_family(_records(spark, base_dir), select)


def log_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record of the three topics with its replay-stable gid."""
    return access_log.log_ingest(_records(spark, base_dir),
                                 (*access_log.ACCESS_TOPICS, access_log.PAYMENT_TOPIC))


def parse_access_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_events(spark, base_dir)


def access_dead_letters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log.access_dead_letters(_records(spark, base_dir))


def parse_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_log.parse_transactions(_records(spark, base_dir))


def select_event_family_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product events with product_id and category_id as columns."""
    return _events(spark, base_dir, items.product_events).select(
        "gid", "deviceId", "eventId", "timestamp", "product_id", "category_id")


def item_window_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return items.window_counts(_events(spark, base_dir, items.product_events), 20, 5)


def hot_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = items.window_counts(_events(spark, base_dir, items.product_events), 20, 5)
    return items.top_items(counts, 3)


def pv_uv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _events(spark, base_dir, activity.activity_events)
    return activity.pv_uv(ev, ["activity_id", "eventId"]).select("activity_id", "eventId", "uv", "pv")


def pv_uv_bitmap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _events(spark, base_dir, activity.activity_events).withColumn(
        "date", local_date("timestamp", LOCAL_ZONE))
    out = activity.pv_uv_bitmap(ev, ["activity_id", "eventId", "date"], ["activity_id", "eventId"])
    return out.select("activity_id", "eventId", "date", "uv", "pv")


def pv_uv_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _events(spark, base_dir, activity.activity_events)
    return activity.pv_uv_approx(ev, ["activity_id", "eventId"]).select("activity_id", "eventId", "uv", "pv")


def audience_running_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = live.audience_running(_events(spark, base_dir, live.live_events))
    return out.select("anchor_id", "gid", "timestamp", "online", "uv", "pv")


def audience_visits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return live.audience_visits(_events(spark, base_dir, live.live_events)).select(
        "anchor_id", "visits", "uv", "online")


def anchor_audience_peak_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak simultaneous online viewers per anchor and local (UTC+8) hour."""
    run = live.audience_running(_events(spark, base_dir, live.live_events))
    return (run.withColumn("date", local_date("timestamp", LOCAL_ZONE))
            .withColumn("hour", local_hour("timestamp", LOCAL_ZONE))
            .groupBy("anchor_id", "date", "hour")
            .agg(F.max("online").alias("peak_online"), F.count(F.lit(1)).alias("events")))


def _rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    return _events(spark, base_dir, gifts.rewards)


def _versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gift_versions")


def gift_dimension_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gift dimension as of 10 March 00:00 UTC."""
    return gifts.gift_snapshot(_versions(spark, base_dir), utc_ms("2025-03-10 00:00:00"))


def gift_enrich_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.price_rewards_current(_rewards(spark, base_dir), _versions(spark, base_dir))


def gift_enrich_asof_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.price_rewards_asof(_rewards(spark, base_dir), _versions(spark, base_dir))


def anchor_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.anchor_points(gift_enrich_asof_job(spark, base_dir))


def gift_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.gift_counts(gift_enrich_asof_job(spark, base_dir))


def anchor_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.anchor_leaderboard(anchor_points_job(spark, base_dir))


def gift_leaderboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gifts.gift_leaderboard(gift_counts_job(spark, base_dir))


def gift_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    priced = gift_enrich_asof_job(spark, base_dir).withColumn("date", local_date("timestamp", LOCAL_ZONE))
    return gifts.gift_cube(priced)


def anchor_daily_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers, time watched and gifts per anchor and local day; the log is parsed once and kept."""
    rooms = stored(_events(spark, base_dir, live.room_events), "anchor_daily_report")
    return live.daily_report(rooms, _versions(spark, base_dir), local_date("timestamp", LOCAL_ZONE))
