"""Counting sketches made per partition, merged by Spark, and handed out as one bitmap.

A partition counts hash cells and emits them packed by range of cells, so that merging is a
grouped sum in which each group holds one range. The merged result keeps one bit a cell:
"counted at least so often". Its size is fixed by the number of cells, never by the data,
which is what makes handing it to every task safe. Sharing a cell can only raise a count:
a clear bit is certain, a set one is an estimate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 18
#: Parts of a range in which the lower 16 bits name a cell.
_PARTS = 1 << (RANGE_BITS - 16)
#: At most 2^31 cells: a bitmap of 256 MB.
MAX_BITS = 31
SCHEMA = "span int, cells binary, counts binary"


def bits_for(keys: float) -> int:
    """Cells (as a power of two) that leave at least seven of eight free for so many distinct keys."""
    return int(min(MAX_BITS, max(RANGE_BITS, np.ceil(np.log2(max(1.0, keys) * 8)))))


def input_bytes(texts: DataFrame, column: str) -> int:
    return texts.agg(F.sum(F.octet_length(column))).first()[0] or 0


def packed(cells: Iterable[np.ndarray], bits: int, once_each: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Counts the cells of a partition; what is counted is sent on whenever enough has gathered."""
    def out(held: list[np.ndarray]) -> pa.RecordBatch:
        cell, count = np.unique(np.concatenate(held), return_counts=True)
        count = np.minimum(count, 255).astype(np.uint8)
        span = cell >> RANGE_BITS
        # Two bytes a cell: the upper bits are told by how many cells lie in each quarter of the range.
        low = cell.astype(np.uint16)
        sizes = np.bincount(cell >> 16, minlength=1 << (bits - 16)).astype(np.uint32).reshape(-1, _PARTS)
        cut = np.concatenate((np.flatnonzero(np.diff(span, prepend=-1)), [len(cell)]))
        rows = list(zip(cut[:-1], cut[1:]))
        return pa.RecordBatch.from_arrays(
            [pa.array([int(span[a]) for a, _ in rows], pa.int32()), pa.array([sizes[span[a]].tobytes() + low[a:b].tobytes() for a, b in rows], pa.binary()),
             pa.array([count[a:b].tobytes() for a, b in rows], pa.binary())], ["span", "cells", "counts"])

    held: list[np.ndarray] = []
    size = 0
    for some in cells:
        if len(some):
            held.append((some & np.uint64((1 << bits) - 1)).astype(np.int64))
            size += len(some)
        if size >= once_each:
            yield out(held)
            held, size = [], 0
    if held:
        yield out(held)


def _merge(levels: tuple[int, ...]) -> Callable[[pa.Table], pa.Table]:
    def merge(part: pa.Table) -> pa.Table:
        total = np.zeros(1 << RANGE_BITS, np.int64)
        for cells, counts in zip(part.column("cells"), part.column("counts")):
            data = cells.as_py()
            upper = np.repeat(np.arange(_PARTS) << 16, np.frombuffer(data, np.uint32, _PARTS))
            total[upper + np.frombuffer(data, np.uint16, offset=4 * _PARTS)] += np.frombuffer(counts.as_py(), np.uint8)
        return pa.table({"span": pa.array([part.column("span")[0].as_py()], pa.int32())}
                        | {f"level{i}": pa.array([np.packbits(total >= level, bitorder="little").tobytes()], pa.binary())
                           for i, level in enumerate(levels)})
    return merge


class Bitmaps:
    """For each level, the cells counted at least so often; shared by all tasks."""

    def __init__(self, counted: DataFrame, bits: int, levels: tuple[int, ...] = (2,)):
        self.bits = bits
        maps = [np.zeros(1 << (bits - 3), np.uint8) for _ in levels]
        wide = 1 << (RANGE_BITS - 3)
        merged = counted.groupBy("span").applyInArrow(
            _merge(levels), "span int, " + ", ".join(f"level{i} binary" for i in range(len(levels))))
        for row in merged.toLocalIterator():
            for i, to in enumerate(maps):
                to[row["span"] * wide:(row["span"] + 1) * wide] = np.frombuffer(row[f"level{i}"], np.uint8)
        self.shared = counted.sparkSession.sparkContext.broadcast(maps)

    def __getstate__(self) -> dict:
        return {"bits": self.bits, "shared": self.shared}

    def has(self, keys: np.ndarray, level: int = 0) -> np.ndarray:
        cell = keys & np.uint64((1 << self.bits) - 1)
        return (self.shared.value[level][cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0
