"""Trailing time windows per key in linear time, parallel on hot keys.

A frame holds the key's rows with time in ``[t - W, t]`` that come at or before the
current row in (ts, tiebreak) order. Time is cut into sub-blocks of ``S = W / 16`` (or
``W`` when 16 does not divide it). A frame then consists of

* the head of the row's own sub-block: a running aggregate up to the row itself;
* the tail of the sub-block holding ``t - W``: each row is also copied into the sub-block
  that lies ``W`` later, at the time when it leaves the window, and a running aggregate in
  descending time order takes the copies that have not left yet;
* the whole sub-blocks in between: a range window over the small per-sub-block summary,
  whose result stands as one more row before the head.

All three are running or bounded frames over a partition of one key's rows in ``S`` of
time, so SUM, COUNT, MIN and MAX cost O(n) whatever the window, a key that holds a third
of the data is still spread over many tasks, and ``W`` may differ per row (a column), so
many rules run in one pass. Rows are moved once and never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUB_BLOCKS = 16

_AGGS = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
# How per-sub-block summaries combine across sub-blocks.
_ROLL = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}

# Rows of a sub-block: its own, those that leave the window in it, and the sum of the whole sub-blocks before.
_OWN, _LEAVING, _BETWEEN = 0, 1, 2


def _merge(kind: str, parts: list[Column]) -> Column:
    if kind in ("sum", "count"):
        out = F.lit(0)
        for p in parts:
            out = out + F.coalesce(p, F.lit(0))
        return out
    return (F.least if kind == "min" else F.greatest)(*parts)


def trailing_values(df: DataFrame, keys: list[str], ts: str, tiebreak: str, value: Column,
                    window_ms: Column | int, kinds: tuple[str, ...] = ("sum", "count", "min", "max"),
                    prefix: str = "w_", sub_blocks: int = SUB_BLOCKS, columns: list[str] | None = None) -> DataFrame:
    """Adds ``w_sum``, ``w_count`` (non-null values), ``w_min``, ``w_max`` per row.

    (keys, tiebreak) must identify a row; key columns may be null (null is a key).
    ``w_sum`` is null when the frame has no non-null value. Of ``df``, only ``columns`` are kept if given.
    """
    m = sub_blocks
    columns = columns or df.columns
    w = window_ms if isinstance(window_ms, Column) else F.lit(window_ms)
    base = (df.withColumn("_v", value)
            .withColumn("_W", F.greatest(w.cast("long"), F.lit(1)))
            .withColumn("_M", F.when(F.col("_W") % F.lit(m) == 0, F.lit(m)).otherwise(F.lit(1)).cast("long"))
            .withColumn("_blk", F.floor(F.col(ts) / (F.col("_W") / F.col("_M"))).cast("long")))
    key_cols = [*keys, "_W"]
    # Keys, tiebreak and time travel beside the row already.
    beside = {**{k: k for k in keys}, ts: "_t", tiebreak: "_id"}
    row = F.struct(*[F.col(c) for c in columns if c not in beside])
    row_type = base.select(row.alias("r")).schema["r"].dataType
    own_row = F.struct(F.col("_blk").alias("_blk"), F.col(ts).cast("long").alias("_t"), F.lit(_OWN).alias("_q"),
                       F.col(tiebreak).alias("_id"), F.col("_v").alias("_v"), row.alias("_row"))
    leaving = F.struct((F.col("_blk") + F.col("_M")).alias("_blk"), (F.col(ts) + F.col("_W")).cast("long").alias("_t"), F.lit(_LEAVING).alias("_q"),
                       F.lit(None).cast(base.schema[tiebreak].dataType).alias("_id"), F.col("_v").alias("_v"),
                       F.lit(None).cast(row_type).alias("_row"))
    both = base.select(*key_cols, F.explode(F.array(own_row, leaving)).alias("_e")).select(*key_cols, "_e.*")
    summary = (base.filter(F.col("_M") > 1).groupBy(*key_cols, "_blk")
               .agg(*[_AGGS[k]("_v").alias(f"_s_{k}") for k in kinds]))
    between = Window.partitionBy(*key_cols).orderBy("_blk").rangeBetween(-(m - 1), -1)
    middle = (summary.select(*key_cols, "_blk", F.count(F.lit(1)).over(between).alias("_n"),
                             *[_ROLL[k](f"_s_{k}").over(between).alias(f"_m_{k}") for k in kinds])
              .where("_n > 0").drop("_n").withColumn("_q", F.lit(_BETWEEN)))
    part = [*key_cols, "_blk"]
    head = Window.partitionBy(*part).orderBy(F.col("_t").asc_nulls_first(), F.col("_id").asc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    tail = Window.partitionBy(*part).orderBy(F.col("_t").desc(), F.col("_q").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)

    def first_part(k: str) -> Column:
        own = F.when(F.col("_q") == _OWN, F.col("_v"))
        if k == "count":
            return F.sum(F.coalesce(f"_m_{k}", own.isNotNull().cast("long"))).over(head)
        return _AGGS[k](F.coalesce(f"_m_{k}", own)).over(head)

    merged = both.unionByName(middle, allowMissingColumns=True).select(*keys, "_q", "_t", "_id", "_row", *[
        _merge(k, [first_part(k), _AGGS[k](F.when(F.col("_q") == _LEAVING, F.col("_v"))).over(tail)]).alias(prefix + k)
        for k in kinds]).where(F.col("_q") == _OWN)
    merged = merged.select(
        *[(F.col(beside[c]).cast(df.schema[c].dataType) if c in beside else F.col("_row")[c]).alias(c) for c in columns],
        *[prefix + k for k in kinds])
    if "sum" in kinds and "count" in kinds:
        merged = merged.withColumn(prefix + "sum", F.when(F.col(prefix + "count") > 0, F.col(prefix + "sum")))
    return merged


def trailing_aggregates(df: DataFrame, keys: list[str], ts: str, tiebreak: str, value: str,
                        window_ms: int) -> DataFrame:
    """Adds sum, avg (half-up, 6 places), min, max and count of ``value`` per row's frame."""
    out = trailing_values(df, keys, ts, tiebreak, F.col(value), window_ms)
    src = df.schema[value].dataType.simpleString()
    sum_type = "decimal(28,2)" if src == "decimal(18,2)" else None
    return out.select(
        "*",
        (F.col("w_sum").cast(sum_type) if sum_type else F.col("w_sum")).alias("sum"),
        F.when(F.col("w_count") > 0, (F.col("w_sum") / F.col("w_count")).cast("decimal(22,6)")).alias("avg"),
        F.col("w_min").alias("min"), F.col("w_max").alias("max"), F.col("w_count").alias("count"),
    ).drop("w_sum", "w_count", "w_min", "w_max")


def trailing_count(df: DataFrame, keys: list[str], ts: str, tiebreak: str, window_ms: int,
                   name: str = "n") -> DataFrame:
    out = trailing_values(df, keys, ts, tiebreak, F.lit(1), window_ms, kinds=("count",))
    return out.withColumnRenamed("w_count", name).withColumn(name, F.col(name).cast("long"))
