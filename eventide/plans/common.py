"""Shared parameters and loaders for the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.localtime import utc_ms
from eventide.operators.events import distinct_events
from eventide.sources.tables import read_table

LOCAL_ZONE = "+08:00"
DATA_START_MS = utc_ms("2025-03-03 00:00:00")

BEHAVIOUR_COLUMNS = ["recordId", "deviceId", "eventId", "timeStamp", "properties"]


# Columns the behaviour log never leaves null. Stating it up front gives every branch of a
# plan the same filter, so their scans and de-duplication shuffles are one reused exchange
# instead of one per branch (join-inferred null filters would otherwise differ).
EVENT_KEYS = ["recordId", "deviceId", "eventId", "timeStamp"]


def device_events(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                  where: Column | None = None, prop_keys: list[str] | None = None,
                  event_types: list[str] | None = None) -> DataFrame:
    """Distinct behaviour events (one row per recordId), filtered and pruned before the shuffle.

    ``prop_keys`` keeps only those keys of the property map (the widest column) and
    ``event_types`` keeps only those event types; both are applied before copies are
    removed, so the shuffle carries only what the job reads. Without any key the map is
    not read at all: every event has an empty one.
    """
    cols = columns or BEHAVIOUR_COLUMNS
    present = F.lit(True)
    for c in EVENT_KEYS:
        if c in cols:
            present = present & F.col(c).isNotNull()
    cond = present if where is None else (present & where)
    if event_types is not None:
        cond = cond & F.col("eventId").isin(sorted(set(event_types)))
    raw = read_table(spark, base_dir, "device_events")
    if prop_keys is None or "properties" not in cols:
        return distinct_events(raw, cols, cond)
    if not prop_keys:
        events = distinct_events(raw, [c for c in cols if c != "properties"], cond)
        return events.withColumn("properties", F.create_map().cast("map<string,string>")).select(*cols)
    keys = sorted(set(prop_keys))
    return distinct_events(raw.withColumn("properties", F.map_filter("properties", lambda k, v: k.isin(keys))), cols, cond)


def all_devices(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """Every device present in the behaviour log (a narrow distinct on deviceId)."""
    df = read_table(spark, base_dir, "device_events").filter(F.col("deviceId").isNotNull())
    if where is not None:
        df = df.filter(where)
    return df.select("deviceId").distinct()
