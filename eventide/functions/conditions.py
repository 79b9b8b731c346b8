"""Atomic behaviour conditions: an event type, property equalities and a time range."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """One atomic condition.

    ``properties`` must all be present and equal (exact text); an empty mapping passes
    any map, even a null one. ``range_start``/``range_end`` bound the event time in
    epoch ms, both ends included; ``None`` leaves that end open.
    """

    event_id: str
    properties: tuple[tuple[str, str], ...] = ()
    range_start: int | None = None
    range_end: int | None = None
    min_count: int = 1
    name: str | None = None

    @staticmethod
    def of(event_id: str, properties: dict[str, str] | None = None, range_start=None,
           range_end=None, min_count: int = 1, name: str | None = None) -> "Condition":
        props = tuple(sorted((properties or {}).items()))
        return Condition(event_id, props, range_start, range_end, min_count, name)


def properties_match(props: Column, required: tuple[tuple[str, str], ...]) -> Column:
    out = F.lit(True)
    for key, value in required:
        out = out & F.coalesce(F.element_at(props, F.lit(key)) == F.lit(value), F.lit(False))
    return out


def in_range(ts: Column, start: int | None, end: int | None) -> Column:
    out = F.lit(True)
    if start is not None:
        out = out & (ts >= F.lit(start))
    if end is not None:
        out = out & (ts <= F.lit(end))
    return out


def matches(cond: Condition, event_col: str = "eventId", props_col: str = "properties",
            ts_col: str = "timeStamp") -> Column:
    """Boolean column: the event satisfies ``cond`` (never null)."""
    return F.coalesce(
        (F.col(event_col) == F.lit(cond.event_id))
        & properties_match(F.col(props_col), cond.properties)
        & in_range(F.col(ts_col), cond.range_start, cond.range_end),
        F.lit(False),
    )


def predicate(cond: Condition, event_col: str = "eventId", props_col: str = "properties",
              ts_col: str = "timeStamp") -> Column:
    """The same test as a plain conjunction for ``filter``: the type and time parts are
    simple comparisons that reach the Parquet scan (row-group and dictionary pruning)."""
    out = F.col(event_col) == F.lit(cond.event_id)
    if cond.range_start is not None:
        out = out & (F.col(ts_col) >= F.lit(cond.range_start))
    if cond.range_end is not None:
        out = out & (F.col(ts_col) <= F.lit(cond.range_end))
    for key, value in cond.properties:
        out = out & (F.element_at(F.col(props_col), F.lit(key)) == F.lit(value))
    return out


def matches_dynamic(event_id: Column, cond_props: Column, range_start: Column, range_end: Column,
                    ev_event: Column, ev_props: Column, ev_ts: Column) -> Column:
    """The same test when the condition itself is a row (rules stored as data).

    ``range_start``/``range_end`` of -1 or null mean an open end.
    """
    props_ok = F.forall(
        F.map_entries(F.coalesce(cond_props, F.create_map().cast("map<string,string>"))),
        lambda e: F.coalesce(F.element_at(ev_props, e["key"]) == e["value"], F.lit(False)),
    )
    start_ok = range_start.isNull() | (range_start == -1) | (ev_ts >= range_start)
    end_ok = range_end.isNull() | (range_end == -1) | (ev_ts <= range_end)
    return F.coalesce((ev_event == event_id) & props_ok & start_ok & end_ok, F.lit(False))
