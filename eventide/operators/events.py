"""Behaviour-event basics: de-duplication, condition filters and profile filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.conditions import Condition, matches

EVENT_COLUMNS = [
    "recordId", "account", "appId", "appVersion", "carrier", "deviceId", "deviceType",
    "eventId", "ip", "latitude", "longitude", "netType", "osName", "osVersion",
    "properties", "releaseChannel", "resolution", "sessionId", "timeStamp",
]


def drop_copies(df: DataFrame) -> DataFrame:
    """Removes redelivered copies, which are identical rows.

    A whole-row ``distinct`` plans as a hash aggregate with map-side combining (a
    key-only ``dropDuplicates`` would need ``first()`` buffers and a sort aggregate).
    Map columns are not groupable, so they pass through as entry arrays.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.distinct()
    flat = df.select(*[F.map_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns]).distinct()
    return flat.select(*[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])


def distinct_events(events: DataFrame, columns: list[str] | None = None,
                    where: Column | None = None) -> DataFrame:
    """One row per event: redelivered copies (same recordId) are identical rows.

    The filter and projection are applied before the shuffle so only the needed
    slice of the log is exchanged; both commute with dropping identical copies.
    """
    df = events
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*columns)
    return drop_copies(df)


def position(ts: str = "timeStamp", tiebreak: str = "recordId") -> Column:
    """Total order of a device's events: (event time, record id)."""
    return F.struct(F.col(ts).alias("ts"), F.col(tiebreak).alias("id"))


def match_events(events: DataFrame, cond: Condition) -> DataFrame:
    return events.filter(matches(cond))


def profile_filter(events: DataFrame, profiles: DataFrame, required: dict[str, str],
                   entity: str = "deviceId") -> DataFrame:
    """Events of entities whose profile tags hold every required value (exact).

    A missing tag or profile fails; with no required tags every event passes.
    """
    if not required:
        return events
    ok = F.lit(True)
    for tag, value in sorted(required.items()):
        ok = ok & F.coalesce(F.element_at("tags", F.lit(tag)) == F.lit(value), F.lit(False))
    passing = profiles.filter(ok).select(entity).distinct()
    return events.join(passing, entity, "left_semi")
