"""Windows of text that occur again elsewhere, found in two passes around a count-min sketch.

A text is a row of units (words or bytes) and a window is a fixed number of them. Each
partition sketches how often it sees short runs of units, picked by their own hash so that every
occurrence of a run is picked or none is; the sketches are merged, and their counts are never too
low. A window that holds a run counted once cannot repeat. The second pass groups the
remaining windows exactly, by 128-bit hash, so none is lost and none is taken on an estimate.

Neighbouring windows mostly repeat together. Those that share the next landmark (a rarer picked
run) form a bundle, compared as one stretch of text; single windows are compared only in
bundles whose landmark also stands in a different stretch, as at the ends of a match.

Copies of whole texts are settled by their digest; one of each group takes part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.hashing import Words, blocks, byte_values, runs, spans
from eventide.llm.sketch import SCHEMA, Bitmaps, bits_for, input_bytes, packed
from eventide.llm.tables import Scratch


@dataclass(frozen=True)
class Unit:
    """What texts are made of, and which runs of it are sketched."""

    words: bool
    #: Units in a sketched run, and one in how many runs is picked (a power of two).
    run: int
    every: int
    #: One in how many runs is a landmark (a power of two).
    landmark: int
    #: About how many bytes a unit takes.
    width: float

    def read(self, texts: list[bytes]) -> tuple[Callable[[int], np.ndarray], np.ndarray]:
        """Unit hashes by family, and the unit numbers at which each text begins, and one past the last."""
        if self.words:
            words = Words(texts)
            return words.hashes, words.bounds
        data = np.frombuffer(b"".join(texts), np.uint8)
        return lambda family: byte_values(data, family), np.concatenate(([0], np.cumsum([len(t) for t in texts])))

    def split(self, text: bytes) -> list[bytes] | bytes:
        return text.split() if self.words else text

    def join(self, kept: list[bytes | list[bytes]]) -> bytes:
        return b" ".join(w for some in kept for w in some) if self.words else b"".join(kept)


WORD = Unit(words=True, run=12, every=4, landmark=16, width=6.5)
BYTE = Unit(words=False, run=64, every=32, landmark=32, width=1)


def _inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """Whether a window of ``size`` units from each unit stays in its text."""
    last = np.repeat(bounds[1:], np.diff(bounds))
    first = np.arange(max(0, len(last) - size + 1))
    return first + size <= last[:len(first)]


def _picked(values: np.ndarray, bounds: np.ndarray, unit: Unit, every: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the run at each unit, and which runs are picked: one in ``every``, by their hash."""
    run = runs(values, unit.run)
    return run >> np.uint64(8), ((run & np.uint64(every - 1)) == 0) & _inside(bounds, unit.run)


def _possible(values: np.ndarray, bounds: np.ndarray, unit: Unit, size: int, seen: Bitmaps) -> np.ndarray:
    """First units of the windows that may occur twice."""
    inside = _inside(bounds, size)
    if not len(inside):
        return np.zeros(0, np.int64)
    run, picked = _picked(values, bounds, unit, unit.every)
    at = np.flatnonzero(picked)
    once = np.zeros(len(run) + 1, np.int32)
    once[at[~seen.has(run[at])] + 1] = 1
    once = np.cumsum(once)
    first = np.arange(len(inside))
    return np.flatnonzero(inside & (once[first + size - unit.run + 1] == once[first]))


def _sketch(texts: DataFrame, unit: Unit) -> Bitmaps:
    bits = bits_for(input_bytes(texts, "text") / unit.width / unit.every)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[np.ndarray]:
            for batch in batches:
                for _, some in blocks(batch, "text"):
                    values, bounds = unit.read(some)
                    run, picked = _picked(values(0), bounds, unit, unit.every)
                    yield run[picked]
        return packed(each(), bits)

    return Bitmaps(texts.select("text").mapInArrow(cells, SCHEMA), bits)


def _survey(texts: DataFrame, unit: Unit, size: int, seen: Bitmaps) -> DataFrame:
    """(id, units, digest, text): text only where a window may occur twice."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in blocks(batch, "text"):
                values, bounds = unit.read(some)
                windows = _possible(values(0), bounds, unit, size, seen)
                per_text = np.diff(np.searchsorted(windows, bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(some)), pa.array(np.diff(bounds)),
                     pa.array([sha256(unit.join([unit.split(t)])).digest() for t in some], pa.binary()),
                     pa.array([t if n else None for t, n in zip(some, per_text)], pa.binary())],
                    ["id", "units", "digest", "text"])
    return texts.mapInArrow(look, f"id {texts.schema['id'].dataType.simpleString()}, units long, digest binary, text binary")


def _bundles(texts: DataFrame, unit: Unit, size: int, seen: Bitmaps) -> DataFrame:
    """Bundles of windows that may occur twice.

    Columns: landmark, low and high (hash of the stretch all its windows cover), row, id, copies,
    begin and end (first units of its first and last window). A window without a landmark is
    a bundle of its own.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in blocks(batch, "text"):
                values, bounds = unit.read(some)
                low = values(0)
                at = _possible(low, bounds, unit, size, seen)
                if not len(at):
                    continue
                run, marked = _picked(low, bounds, unit, unit.landmark)
                marks = np.append(np.flatnonzero(marked), len(low))
                mark = marks[np.searchsorted(marks, at)]
                alone = mark > at + size - unit.run
                text = np.searchsorted(bounds, at, side="right") - 1
                cut = (np.diff(at, prepend=-9) != 1) | (np.diff(text, prepend=-1) != 0) | (np.diff(mark, prepend=-1) != 0)
                cut |= alone | np.append(False, alone[:-1])
                begin = np.flatnonzero(cut)
                end = at[np.append(begin[1:], len(at)) - 1]
                text, mark, alone, start = text[begin], mark[begin], alone[begin], at[begin]
                stretch = spans(low, start, end + size)
                take = pa.array(first + text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(alone, stretch, run[np.where(alone, 0, mark)]).view(np.int64)), pa.array(stretch.view(np.int64)),
                     pa.array(spans(values(1), start, end + size, 1).view(np.int64)),
                     batch.column("row").take(take), batch.column("id").take(take), batch.column("copies").take(take),
                     pa.array((start - bounds[text]).astype(np.int32)), pa.array((end - bounds[text]).astype(np.int32))],
                    ["landmark", "low", "high", "row", "id", "copies", "begin", "end"])
    return texts.select("row", "id", "copies", "text").mapInArrow(
        emit, f"landmark long, low long, high long, row long, id {texts.schema['id'].dataType.simpleString()}, copies long, begin int, end int")


def _windows(texts: DataFrame, unit: Unit, size: int) -> DataFrame:
    """Every window of the bundles listed with each text: low, high, row, id, times, first."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, bundles) in enumerate(zip(batch.column("text"), batch.column("bundles"))):
                values, _ = unit.read([text.as_py()])
                begin, end, times = (np.asarray(bundles.values.field(i)).astype(np.int64) for i in range(3))
                count = end - begin + 1
                at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                take = pa.array(np.full(len(at), row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spans(values(0), at, at + size).view(np.int64)), pa.array(spans(values(1), at, at + size, 1).view(np.int64)),
                     batch.column("row").take(take), batch.column("id").take(take), pa.array(np.repeat(times, count)),
                     pa.array(at.astype(np.int32))], ["low", "high", "row", "id", "times", "first"])
    return texts.select("row", "id", "text", "bundles").mapInArrow(
        emit, f"low long, high long, row long, id {texts.schema['id'].dataType.simpleString()}, times long, first int")


def _cut(texts: DataFrame, unit: Unit, size: int) -> DataFrame:
    """Takes the windows from ``begin`` to ``end`` of each ``goes`` out of the text: row, removed, spans, kept."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, goes in zip(batch.column("text"), batch.column("goes")):
                units = unit.split(text.as_py())
                begin, end = (np.asarray(goes.values.field(i)).astype(np.int64) for i in range(2))
                order = np.argsort(begin, kind="stable")
                begin, end = begin[order], np.maximum.accumulate(end[order] + size)
                gap = np.flatnonzero(begin[1:] > end[:-1])
                begins, ends = begin[np.append(0, gap + 1)], end[np.append(gap, len(end) - 1)]
                removed.append(int((ends - begins).sum()))
                spans.append(len(begins))
                kept.append(unit.join([units[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(units)])]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["row", "removed", "spans", "kept"])
    return texts.select("row", "text", "goes").mapInArrow(cut, "row long, removed long, spans long, kept binary")


def without_repeats(docs: DataFrame, unit: Unit, size: int, keep_first: bool, id_column: str, text_column: str) -> DataFrame:
    """Takes repeated windows of ``size`` units out of every text.

    With ``keep_first`` a window goes only where a row with a smaller id holds it too; otherwise
    it goes wherever it occurs, if it begins at two places or more, in one text or several. Windows are judged on
    the input. Columns: id, units, removed (units), spans (runs of them), kept_sha256, kept
    (binary; null where nothing was removed). Null reads as empty. Of rows that repeat
    an id and its text, one counts as the earlier.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    seen = _sketch(texts, unit)
    scratch = Scratch(docs.sparkSession, "repeats")
    survey = scratch.stored(_survey(texts, unit, size, seen).withColumn("row", F.monotonically_increasing_id()))
    state = scratch.stored(survey.drop("text"))
    groups = (state.where(F.col("units") >= size).groupBy("digest")
              .agg(F.min(F.struct("id", "row")).alias("lead"), F.count(F.lit(1)).alias("copies")).select("lead.row", "copies"))
    leads = scratch.stored(survey.where("text is not null").select("row", "id", "text").join(groups, "row"))
    scratch.remove(survey)

    # All bundles of a landmark meet in one place, so they are moved once and compared where they lie.
    place = F.struct("row", "begin")
    same, near = Window.partitionBy("landmark", "low", "high"), Window.partitionBy("landmark")
    stretch = F.struct("low", "high")
    judged = scratch.stored(_bundles(leads, unit, size, seen).repartition("landmark")
                    .select("*", F.min("id").over(same).alias("first_id"), F.sum("copies").over(same).alias("times"), F.min(place).over(same).alias("lead"))
                    .select("*", (F.min(stretch).over(near) != F.max(stretch).over(near)).alias("open"))
                    .where("times > 1 or open")
                    .select("row", "id", "begin", "end", "times", "open",
                            (F.col("id") > F.col("first_id") if keep_first else F.col("times") > 1).alias("goes"),
                            (F.col("lead") == place).alias("leads")))
    # One of each open stretch speaks for all; where the first holder stays, so do its own repeats.
    speaks = judged.where(F.col("open") & (~F.col("goes") if keep_first else F.col("leads")))
    windows = _windows(leads.join(speaks.groupBy("row").agg(F.collect_list(F.struct("begin", "end", "times")).alias("bundles")), "row"), unit, size)
    alike = Window.partitionBy("low", "high")
    late = (windows.select("*", F.min("id").over(alike).alias("first_id"), F.sum("times").over(alike).alias("all_times")).where("all_times > 1")
            .where(F.col("id") > F.col("first_id") if keep_first else F.col("times") == 1))
    goes = (judged.where("goes").select("row", "begin", "end")
            .unionByName(late.select("row", F.col("first").alias("begin"), F.col("first").alias("end")))
            .groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("goes")))
    cut = scratch.stored(_cut(leads.join(goes, "row"), unit, size))
    scratch.remove(leads, judged)
    state = state.join(groups, "row", "left").join(cut, "row", "left")
    # Copies of an earlier text go whole; without keep_first, so does the text they copy.
    whole = (F.col("units") >= size) & (F.col("copies").isNull() | (F.lit(not keep_first) & (F.col("copies") > 1)))
    empty = F.lit(b"")
    return state.select(
        F.col("id").alias(id_column), "units",
        F.when(whole, F.col("units")).otherwise(F.coalesce("removed", F.lit(0))).alias("removed"),
        F.when(whole, F.lit(1)).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("spans"),
        F.when(whole, F.sha2(empty, 256)).when(F.col("kept").isNotNull(), F.sha2("kept", 256))
        .otherwise(F.lower(F.hex("digest"))).alias("kept_sha256"),
        F.when(whole, empty).otherwise(F.col("kept")).alias("kept"))
