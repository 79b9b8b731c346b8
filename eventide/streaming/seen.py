"""Dropping redelivered rows of numbered feeds by the ranges of numbers already seen.

A feed numbers its rows without end (offsets of a topic's partition, ingest numbers). What was seen
is kept as merged ranges, so the state grows with the gaps of a feed and not with its age, and a row
that arrives late by any time is still taken once.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANES = 16
LANE_BLOCK = 4096


def merged(ranges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Sorted disjoint ranges [start, end) of ``ranges`` with ``numbers`` (sorted, distinct, not in them) added."""
    both = np.concatenate([ranges, np.stack([numbers, numbers + 1], axis=1)])
    both = both[np.argsort(both[:, 0], kind="stable")]
    opens = np.concatenate([[True], both[1:, 0] != both[:-1, 1]])
    closes = np.concatenate([opens[1:], [True]])
    return np.stack([both[opens, 0], both[closes, 1]], axis=1)


def unseen(ranges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Positions of the first row of each number that lies in no range."""
    distinct, first = np.unique(numbers, return_index=True)
    at = np.searchsorted(ranges[:, 0], distinct, side="right") - 1
    known = (at >= 0) & (distinct < ranges[np.maximum(at, 0), 1]) if len(ranges) else np.zeros(len(distinct), bool)
    return first[~known]


def _take_new(key, batches, state):
    ranges = np.frombuffer(bytes(state.get[0]), dtype="<i8").reshape(-1, 2) if state.exists else np.empty((0, 2), "<i8")
    for rows in batches:
        numbers = rows["_number"].to_numpy(dtype="<i8")
        new = unseen(ranges, numbers)
        if len(new):
            ranges = merged(ranges, np.sort(numbers[new]))
            yield rows.iloc[np.sort(new)]
    state.update((ranges.astype("<i8").tobytes(),))


def first_deliveries(rows: DataFrame, feed: list[str], number: str) -> DataFrame:
    """Each row of a stream once: the first with its ``number`` in its feed, named by the columns ``feed``.

    Blocks of numbers are dealt out to a fixed number of lanes, so one feed is spread over tasks. Numbers
    are counted on within their lane, which keeps the ranges of a lane whole. Rows without a number count
    as one row of their feed.
    """
    n, width = F.coalesce(F.col(number), F.lit(-1)), LANES * LANE_BLOCK
    stamps = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.TimestampType)]
    # Times travel as numbers: Python would read them in the session's zone, where an hour can occur twice.
    plain = rows.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in rows.columns],
                        F.pmod(F.floor(n / LANE_BLOCK), F.lit(LANES)).cast("int").alias("_lane"),
                        (F.floor(n / width) * LANE_BLOCK + F.pmod(n, F.lit(LANE_BLOCK))).cast("long").alias("_number"))
    new = plain.groupBy(*feed, "_lane").applyInPandasWithState(
        _take_new, plain.schema, "ranges binary", "append", GroupStateTimeout.NoTimeout)
    return new.select(*[F.timestamp_micros(c).alias(c) if c in stamps else F.col(c) for c in rows.columns])
