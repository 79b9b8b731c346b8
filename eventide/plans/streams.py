"""Streaming jobs run over a table folder: each streams the tables with an
``availableNow`` trigger into a fresh folder below the checkpoint root and returns
the final result read back from its sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import gifts
from eventide.plans.geo import EVENT_COLUMNS
from eventide.session import run_folder
from eventide.sources import access_log
from eventide.sources.tables import read_table, table_path
from eventide.streaming import jobs
from eventide.streaming.io import CommittedBatches, table_stream


def _records(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, base_dir, "access_records", max_files)


def log_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record of the three topics with its replay-stable gid."""
    f = run_folder(spark, "log_ingest")
    topics = (*access_log.ACCESS_TOPICS, access_log.PAYMENT_TOPIC)
    jobs.ingest_records(_records(spark, base_dir), topics, f"{f}/records", f"{f}/checkpoint").awaitTermination()
    return CommittedBatches(f"{f}/records").read(spark).select("gid", *jobs.RECORD_IDENTITY, "line")


def stream_item_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "stream_item_counts")
    jobs.stream_item_counts(_records(spark, base_dir), f"{f}/out", f"{f}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{f}/out")


def hot_items_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "hot_items_stream")
    jobs.stream_hot_items(_records(spark, base_dir), f"{f}/out", f"{f}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{f}/out")


def alert_latency_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "alert_latency_stream")
    pay = table_stream(spark, base_dir, "payments")
    jobs.stream_latency(pay, f"{f}/out", f"{f}/checkpoint").awaitTermination()
    return jobs.latest_updates(CommittedBatches(f"{f}/out").read(spark), ["window_start", "window_end"])


def pv_uv_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "pv_uv_stream")
    jobs.stream_pv(_records(spark, base_dir), f"{f}/pv", f"{f}/checkpoint_pv").awaitTermination()
    jobs.stream_uv(_records(spark, base_dir), f"{f}/uv", f"{f}/checkpoint_uv").awaitTermination()
    keys = ["activity_id", "eventId"]
    pv = jobs.latest_updates(CommittedBatches(f"{f}/pv").read(spark), keys)
    uv = jobs.latest_updates(CommittedBatches(f"{f}/uv").read(spark), keys)
    return pv.join(uv, keys, "left").select(*keys, F.coalesce("uv", F.lit(0)).cast("long").alias("uv"), "pv")


def pv_uv_approx_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "pv_uv_approx_stream")
    jobs.stream_pv_uv_approx(_records(spark, base_dir), f"{f}/out", f"{f}/checkpoint").awaitTermination()
    return jobs.latest_updates(CommittedBatches(f"{f}/out").read(spark), ["activity_id", "eventId"]).select(
        "activity_id", "eventId", "uv", "pv")


def _audience(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    f = run_folder(spark, job)
    jobs.stream_audience(_records(spark, base_dir), f"{f}/audience", f"{f}/checkpoint").awaitTermination()
    totals = CommittedBatches(f"{f}/audience").read(spark, "totals")
    return jobs.latest_updates(totals, ["anchor_id"])


def live_audience_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audience(spark, base_dir, "live_audience_stream").select("anchor_id", "online", "uv", "pv")


def live_audience_visits_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _audience(spark, base_dir, "live_audience_visits_stream").select("anchor_id", "visits", "uv", "online")


def gift_leaderboard_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "gift_leaderboard_stream")
    jobs.gift_leaderboard_stream(_records(spark, base_dir), table_path(base_dir, "gift_versions"),
                                 f"{f}/priced", f"{f}/boards", f"{f}/checkpoint").awaitTermination()
    return gifts.anchor_leaderboard(gifts.anchor_points(CommittedBatches(f"{f}/priced").read(spark)))


def event_history_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "event_history_load")
    ev = table_stream(spark, base_dir, "device_events")
    jobs.event_history_load(ev, f"{f}/history", f"{f}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{f}/history").select(*EVENT_COLUMNS, "date")


def exactly_once_event_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "exactly_once_event_sink")
    ev = table_stream(spark, base_dir, "device_events")
    jobs.exactly_once_sink(ev, f"{f}/target", f"{f}/checkpoint").awaitTermination()
    return CommittedBatches(f"{f}/target").read(spark).select(*EVENT_COLUMNS)


def access_log_pre_etl_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "access_log_pre_etl")
    jobs.access_pre_etl(_records(spark, base_dir), f"{f}/events", f"{f}/dead", f"{f}/checkpoint").awaitTermination()
    return CommittedBatches(f"{f}/events").read(spark).select(
        "gid", "deviceId", "eventId", "timestamp", "latitude", "longitude", "geoHashCode")


def access_log_to_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "access_log_to_warehouse")
    replies = read_table(spark, base_dir, "geocode_replies")
    jobs.access_to_warehouse(_records(spark, base_dir), replies, f"{f}/warehouse", f"{f}/staging", f"{f}/dead",
                             f"{f}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{f}/warehouse").select(*jobs.WAREHOUSE_COLUMNS)


def behaviour_rule_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    f = run_folder(spark, "behaviour_rule_stream")
    ev = table_stream(spark, base_dir, "device_events")
    jobs.behaviour_rule_stream(ev, table_path(base_dir, "device_profiles"), table_path(base_dir, "rule_changes"),
                               f"{f}/store", f"{f}/checkpoint").awaitTermination()
    return CommittedBatches(f"{f}/store").read(spark, "matches").select("rule_name", "deviceId", "recordId", "timeStamp")


def stream_threshold_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts (ruleId, transactionId, value JSON) from the payment stream with the rule feed re-read per batch."""
    f = run_folder(spark, "stream_threshold_alerts")
    pay = table_stream(spark, base_dir, "payments")
    jobs.stream_threshold_alerts(pay, table_path(base_dir, "alert_rule_feed"), f"{f}/store",
                                 f"{f}/checkpoint").awaitTermination()
    return CommittedBatches(f"{f}/store").read(spark, "alerts").select("ruleId", "transactionId", "value")
