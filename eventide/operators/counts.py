"""Per-entity counts of events matching atomic conditions, in one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.conditions import Condition, matches


def condition_counts(events: DataFrame, conds: dict[str, Condition],
                     entity: list[str] | None = None) -> DataFrame:
    """(entity..., <name>...) with the number of events matching each condition.

    One grouped aggregate with a ``count_if`` per condition; partial aggregation
    before the shuffle keeps a hot entity cheap.
    """
    entity = entity or ["deviceId"]
    return events.groupBy(*entity).agg(
        *[F.count_if(matches(c)).cast("long").alias(name) for name, c in conds.items()]
    )


def counts_long(wide: DataFrame, names: list[str], entity: list[str] | None = None,
                label: str = "condition", value: str = "n") -> DataFrame:
    """One row per entity and condition from the wide form."""
    entity = entity or ["deviceId"]
    return wide.unpivot(entity, names, label, value)


def counts_meet(wide: DataFrame, conds: dict[str, Condition]) -> Column:
    """True when every count reaches its condition's minimum."""
    ok = F.lit(True)
    for name, c in conds.items():
        ok = ok & (F.coalesce(F.col(name), F.lit(0)) >= F.lit(c.min_count))
    return ok


def merge_counts(summary: DataFrame, fresh: DataFrame, keys: list[str], value: str = "n") -> DataFrame:
    """Adds counts of newer events to stored counts (full outer merge)."""
    return (summary.select(*keys, F.col(value).alias("_old"))
            .join(fresh.select(*keys, F.col(value).alias("_new")), keys, "full_outer")
            .select(*keys, (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("long").alias(value)))
