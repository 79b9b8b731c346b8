"""How likely a device is to do something soon, learned from what devices did before earlier cuts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import stored

DAY_MS = 86_400_000


@dataclass(frozen=True)
class Propensity:
    """``outcome``: the event type to foresee. ``signals``: event types whose numbers describe a device.

    A device is described by its last ``lookback_days``. The model learns from the days before each
    of ``training_cuts`` cuts, one day apart, and from who had the outcome in the ``outcome_days``
    after it; the last of these days ends at the cut that is scored. Scores are stretched from
    ``outcome_days`` to ``horizon_days``.
    """

    outcome: str
    signals: tuple[str, ...]
    lookback_days: int = 4
    outcome_days: int = 3
    training_cuts: int = 2
    horizon_days: int = 7


def _described(events: DataFrame, spec: Propensity, cuts: list[int]) -> DataFrame:
    """One row per device and cut with an earlier event: its features and whether the outcome followed.

    All cuts are answered by one aggregation, which combines before the shuffle.
    """
    ts, kind = F.col("timeStamp"), F.col("eventId")
    columns = []
    for i, cut in enumerate(cuts):
        recent = (ts < cut) & (ts >= cut - spec.lookback_days * DAY_MS)
        day = F.floor((F.lit(cut) - 1 - ts) / DAY_MS).cast("int")
        columns += [
            F.max(F.when(ts < cut, ts)).alias(f"last_{i}"),
            F.count_if(recent).alias(f"all_{i}"),
            F.bit_or(F.when(recent, F.call_function("shiftleft", F.lit(1).cast("long"), day))).alias(f"days_{i}"),
            *[F.count_if(recent & (kind == s)).alias(f"s{j}_{i}") for j, s in enumerate(spec.signals)],
            F.max(((kind == spec.outcome) & (ts >= cut) & (ts < cut + spec.outcome_days * DAY_MS)).cast("double")).alias(f"label_{i}"),
        ]
    device = events.groupBy("deviceId").agg(*columns)
    rows = F.array(*[F.struct(
        F.lit(cut).alias("cut"), F.col(f"last_{i}").alias("last"), F.coalesce(F.col(f"label_{i}"), F.lit(0.0)).alias("label"),
        F.log1p((F.lit(cut) - F.col(f"last_{i}")) / 3_600_000).alias("hours_idle"),
        F.coalesce(F.bit_count(f"days_{i}"), F.lit(0)).cast("double").alias("active_days"),
        F.log1p(F.col(f"all_{i}").cast("double")).alias("events"),
        *[F.log1p(F.col(f"s{j}_{i}").cast("double")).alias(f"signal_{j}") for j in range(len(spec.signals))],
    ) for i, cut in enumerate(cuts)])
    return device.select("deviceId", F.inline(rows)).where("last is not null").drop("last")


def propensity(events: DataFrame, spec: Propensity, cut_ms: int) -> DataFrame:
    """(deviceId, score) for every device with an event before ``cut_ms``; a higher score means likelier.

    ``events`` holds distinct events (deviceId, eventId, timeStamp). Only those before the cut are
    read, for features and outcomes alike. Without any device before the earlier cuts there is
    nothing to learn from, and every score is 0.5.
    """
    cuts = [cut_ms - (spec.outcome_days + k) * DAY_MS for k in range(spec.training_cuts)]
    rows = stored(_described(events.where(F.col("timeStamp") < cut_ms), spec, [cut_ms, *cuts]), "propensity")
    features = [c for c in rows.columns if c not in ("deviceId", "cut", "label")]
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    examples, asked = vectors.where(F.col("cut") < cut_ms), vectors.where(F.col("cut") == cut_ms)
    if examples.isEmpty():
        return asked.select("deviceId", F.lit(0.5).alias("score"))
    model = LogisticRegression(maxIter=100, regParam=0.01).fit(examples)
    soon = vector_to_array("probability")[1]
    return model.transform(asked).select(
        "deviceId", (1 - F.pow(1 - soon, F.lit(spec.horizon_days / spec.outcome_days))).alias("score"))
