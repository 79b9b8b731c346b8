"""Pattern jobs over the behaviour log: absences, contiguous steps, streaks, habits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.conditions import Condition
from eventide.operators.geo import geohash_tag
from eventide.functions.localtime import local_hour, utc_ms
from eventide.operators import patterns as P
from eventide.plans.common import LOCAL_ZONE, device_events

HOUR_MS = 3_600_000


def not_preceded_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments with no add-to-cart by the same device in the 24 hours before."""
    ev = device_events(spark, base_dir, where=F.col("eventId").isin("payOrder", "addCart"), prop_keys=[])
    return P.not_preceded_by(ev, Condition.of("payOrder"), Condition.of("addCart"), 24 * HOUR_MS)


def not_followed_by_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add-to-cart events with no order submitted within the next hour (as of 17 March)."""
    ev = device_events(spark, base_dir, where=F.col("eventId").isin("addCart", "submitOrder"), prop_keys=[])
    return P.not_followed_by(ev, Condition.of("addCart"), Condition.of("submitOrder"), HOUR_MS,
                             utc_ms("2025-03-17 00:00:00"))


def sequence_contiguity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """View, cart, order on three consecutive events of a device."""
    steps = [Condition.of("productView"), Condition.of("addCart"), Condition.of("submitOrder")]
    return P.contiguous_sequences(device_events(spark, base_dir, prop_keys=[]), steps)


def action_streaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of three or more consecutive product clicks."""
    return P.streaks(device_events(spark, base_dir, prop_keys=[]), Condition.of("productClick"), 3)


def trailing_distinct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product view, distinct products the device viewed in the last 10 minutes."""
    ev = device_events(spark, base_dir, where=F.col("eventId") == "productView", prop_keys=["product_id"])
    out = P.trailing_distinct(ev, F.col("properties")["product_id"], 10 * 60_000, "n_products")
    return out.select("recordId", "deviceId", "timeStamp", "n_products")


def history_signals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment: a record amount for the device?  Time since its previous event."""
    ev = device_events(spark, base_dir, prop_keys=["amount"])
    amount = F.col("properties")["amount"].try_cast("decimal(18,2)")
    return P.record_signals(ev, Condition.of("payOrder"), amount)


def habit_deviation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usual local hour and place per device, and events that depart from them."""
    ev = device_events(spark, base_dir, ["recordId", "deviceId", "timeStamp", "latitude", "longitude"])
    return P.habits(geohash_tag(ev), local_hour("timeStamp", LOCAL_ZONE), "geoHashCode")


def sequence_modes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each search followed to a click and a cart within a day: next match, all matches, negated steps."""
    steps = [Condition.of(e) for e in ("search", "productClick", "addCart", "submitOrder")]
    found = P.followed_within(device_events(spark, base_dir, prop_keys=[]), *steps, within_ms=24 * HOUR_MS)
    return found.select("recordId", "deviceId", F.col("first_id").alias("click_id"), F.col("second_id").alias("cart_id"),
                        "any_matches", F.col("no_barrier").alias("no_order"), "not_repeated")


def ad_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, clicks, credited orders and revenue per ad; an order goes to the last ad clicked in the day before."""
    events = device_events(spark, base_dir, event_types=["adShow", "adClick", "payOrder"], prop_keys=["ad_id", "amount"])
    ad = F.col("properties")["ad_id"]
    orders = P.last_touch(events, Condition.of("adClick"), Condition.of("payOrder"), ad, 24 * HOUR_MS)
    amount = F.col("properties")["amount"].try_cast("decimal(18,2)")
    credited = orders.where("touched is not null").groupBy(F.col("touched").alias("ad_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(amount).alias("revenue"))
    shown = events.where(F.col("eventId").isin("adShow", "adClick") & ad.isNotNull()).groupBy(ad.alias("ad_id")).agg(
        F.count_if(F.col("eventId") == "adShow").alias("shows"), F.count_if(F.col("eventId") == "adClick").alias("clicks"))
    return shown.join(credited, "ad_id", "left").select(
        "ad_id", "shows", "clicks", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))
