"""Running aggregates over an entity's ordered events that tolerate hot entities.

A plain ``Window.partitionBy(entity)`` sends all events of one entity to one task; a
device or anchor holding a third of the data would then run alone. Here events are
cut into (entity, time-chunk) partitions. Each chunk's total is computed by a partial
aggregate, the totals of earlier chunks are summed over the small chunk table, and the
running value inside a chunk is added. The answer is exact and no partition holds more
than one chunk of one entity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_MS = 60_000


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``kind`` is sum, max or min; ``inclusive`` counts the row itself."""

    name: str
    value: Column
    kind: str = "sum"
    inclusive: bool = True


def _agg(kind: str, c: Column | str) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](c)


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind == "sum":
        return F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "max":
        return F.greatest(before, within)
    return F.least(before, within)


def running_aggregates(df: DataFrame, entity: list[str], ts: str, tiebreak: str,
                       specs: list[Running], chunk_ms: int = DEFAULT_CHUNK_MS,
                       reverse: bool = False) -> DataFrame:
    """Adds one column per spec: its aggregate over the entity's rows up to this one.

    Order is (ts, tiebreak) ascending, or descending when ``reverse``; ``ts`` is numeric
    and the pair unique within an entity. Entity columns must be non-null.
    """
    base = df.withColumn("_chunk", F.floor(F.col(ts) / F.lit(chunk_ms)))
    for s in specs:
        base = base.withColumn(f"_v_{s.name}", s.value)
    keys = [*entity, "_chunk"]
    chunk_tot = base.groupBy(*keys).agg(*[_agg(s.kind, f"_v_{s.name}").alias(f"_c_{s.name}") for s in specs])
    chunk_order = F.col("_chunk").desc() if reverse else F.col("_chunk").asc()
    earlier = Window.partitionBy(*entity).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_tot.select(
        *keys, *[_agg(s.kind, f"_c_{s.name}").over(earlier).alias(f"_p_{s.name}") for s in specs]
    )
    joined = base.join(offsets, keys, "inner")
    row_order = [F.col(ts).desc(), F.col(tiebreak).desc()] if reverse else [F.col(ts).asc(), F.col(tiebreak).asc()]
    inside = Window.partitionBy(*keys).orderBy(*row_order)
    out = joined
    for s in specs:
        frame = inside.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        out = out.withColumn(s.name, _combine(s.kind, F.col(f"_p_{s.name}"), _agg(s.kind, f"_v_{s.name}").over(frame)))
    helper = ["_chunk"] + [f"_v_{s.name}" for s in specs] + [f"_p_{s.name}" for s in specs]
    return out.drop(*helper)


def with_rank(df: DataFrame, entity: list[str], ts: str, tiebreak: str, name: str = "rank",
              chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """1-based position of each row in its entity's order."""
    return running_aggregates(df, entity, ts, tiebreak, [Running(name, F.lit(1).cast("long"))], chunk_ms)


def with_previous(df: DataFrame, entity: list[str], ts: str, tiebreak: str, columns: list[str],
                  prefix: str = "prev_", chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Adds ``prev_<c>`` from the entity's previous row (null for the first).

    The lag is an equi-join on (entity, rank - 1), so no window spans a whole entity.
    """
    ranked = with_rank(df, entity, ts, tiebreak, "_rank", chunk_ms)
    prev = ranked.select(*entity, (F.col("_rank") + 1).alias("_rank"),
                         *[F.col(c).alias(prefix + c) for c in columns])
    return ranked.join(prev, [*entity, "_rank"], "left").drop("_rank")


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Distinct 1-based ranks over the whole DataFrame in ``order`` without one-task windows.

    Rows are range-partitioned on the order, each partition's row count is summed into an
    offset over the (tiny) partition table, and ranks inside a partition are added.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    inside = Window.partitionBy("_part").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.row_number().over(inside)).cast("int"))
            .drop("_part", "_off"))
