"""Jobs that help to sell: products viewed together and devices likely to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.localtime import utc_ms
from eventide.operators.propensity import Propensity, propensity
from eventide.operators.recommendations import for_each_visitor, often_together
from eventide.plans.common import device_events
from eventide.sources.tables import read_table

# Few signals: counts of single event types follow the total closely, and more of them only fit noise.
BUYING = Propensity("payOrder", ("payOrder",))


def product_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product the ten others most often viewed in the same session of a device."""
    views = read_table(spark, base_dir, "device_events").where(F.col("eventId") == "productView")
    found = often_together(views, ["deviceId", "sessionId"], F.col("properties")["product_id"], 10)
    return found.select(F.col("item").alias("product_id"), "rank", F.col("other").alias("recommended_id"),
                        F.col("shared").alias("sessions"), "share")


def personal_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products for each device that it hasn't seen, by what is viewed together with those it has."""
    product = F.col("properties")["product_id"]
    seen = (read_table(spark, base_dir, "device_events").where((F.col("eventId") == "productView") & product.isNotNull())
            .select(F.col("deviceId").alias("visitor"), product.alias("item")).distinct())
    together = product_recommendations_job(spark, base_dir).select(
        F.col("product_id").alias("item"), F.col("recommended_id").alias("other"), F.col("sessions").alias("shared"))
    return for_each_visitor(seen, together).select(
        F.col("visitor").alias("deviceId"), "rank", F.col("item").alias("product_id"), "votes", F.col("shared").alias("sessions"))


def purchase_propensity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each device is to pay for an order in the week from 10 March on."""
    cut = utc_ms("2025-03-10 00:00:00")
    events = device_events(spark, base_dir, ["recordId", "deviceId", "eventId", "timeStamp"], where=F.col("timeStamp") < cut)
    return propensity(events, BUYING, cut)
