"""Benchmark questions inside training documents, re-parameterised ones included.

Numbers, units after a number, and names become typed placeholders. Texts are read twice: word by
word, where a capital at the start of a sentence makes no name, and with 1,250 or New York as one
value, so that 40 or Paris can stand in its place, where it does. Windows of such templates are hash-joined between documents and benchmark items. The values behind the
placeholders must then be swapped consistently: a value of the question always stands for the
same value of the document. A document leaks an item when enough of the item's windows are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import Words, blocks, byte_values, mix, runs, spans
from eventide.llm.sketch import SCHEMA, Bitmaps, bits_for, packed
from eventide.llm.tables import documents, stored
from eventide.sources.tables import read_table

#: Words in a window, and how many of them at least are no placeholders.
WINDOW = 8
MIN_WORDS = 4
#: Share of an item's windows that a document must hold.
MIN_SHARE = 0.3
#: Share of an item's placeholder values that may be swapped inconsistently (rewording shifts some).
MAX_CONFLICTS = 0.2
#: Units, in lower case; they count as such right after a number.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters litre "
         "litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years percent "
         "dollar dollars euro euros cent cents degree degrees mph kmh watt watts volt volts").split()

_BREAK = np.zeros(256, bool)
_BREAK[:128] = [not chr(b).isalnum() for b in range(128)]
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, np.int32)
_STOP[[ord(c) for c in ".!?:;\n"]] = 1
_NUMBER, _UNIT, _NAME = (np.uint64(x) for x in (1, 2, 3))
#: What may stand between the parts of one number, and of one name.
_IN_NUMBER, _IN_NAME = np.zeros(256, bool), np.zeros(256, bool)
_IN_NUMBER[[ord(c) for c in ",.'/:"]] = True
_IN_NAME[[ord(c) for c in " -'"]] = True


def _lower(data: np.ndarray) -> np.ndarray:
    """ASCII and Latin-1 letters of UTF-8 text in lower case."""
    latin = np.append(False, data[:-1] == 0xC3) & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    return data + np.where((data >= 65) & (data <= 90) | latin, 32, 0).astype(np.uint8)


def _hashes(words: Words) -> np.ndarray:
    return spans(byte_values(_lower(words.data)), words.starts, words.ends)


_UNIT_HASHES = _hashes(Words([" ".join(UNITS).encode()]))


class Reading(NamedTuple):
    """Tokens of a block of texts: a word's hash or its placeholder; values are 0 for plain words."""

    text: np.ndarray
    bounds: np.ndarray
    token: np.ndarray
    value: np.ndarray


def readings(texts: list[bytes], names: bool = True) -> tuple[Reading, Reading]:
    """The texts word by word, and with each number and each name of several words as one token."""
    words = Words(texts, _BREAK)
    lower = _lower(words.data)
    value = spans(byte_values(lower), words.starts, words.ends)
    token = value.copy()
    if not len(value):
        return (Reading(words.text, words.bounds, token, value),) * 2
    first = words.data[words.starts]
    number = _DIGIT[first]
    unit = np.append(False, number[:-1]) & np.isin(value, _UNIT_HASHES)
    token[number], token[unit] = _NUMBER, _UNIT
    slot = number | unit
    wide_token, wide_slot = token, slot
    if names:
        # A capital followed by a small letter, not at the start of a sentence.
        size = np.where(first == 0xC3, 2, 1)
        inner = np.minimum(words.starts + size, len(lower) - 1)
        capital = (lower[words.starts + size - 1] != words.data[words.starts + size - 1]) & (
            (inner < words.ends) & (lower[inner] == words.data[inner]))
        stops = np.append(0, np.cumsum(_STOP[words.data]))
        opens = stops[words.starts] != stops[np.append(0, words.ends[:-1])]
        opens[words.bounds[:-1][words.counts > 0]] = True
        wide_token, wide_slot = np.where(capital & ~slot, _NAME, token), slot | capital
        name = capital & ~opens & ~slot
        token[name] = _NAME
        slot = slot | name
    by_word = Reading(words.text, words.bounds, token, np.where(slot, value, np.uint64(0)))
    # A part goes on with the one before it if a single separator lies between them.
    gap = words.data[words.ends[:-1]]
    joined = (words.starts[1:] == words.ends[:-1] + 1) & (wide_token[1:] == wide_token[:-1]) & (
        number[1:] & _IN_NUMBER[gap] | (wide_token[1:] == _NAME) & _IN_NAME[gap])
    first = np.flatnonzero(np.append(True, ~joined))
    last = np.append(first[1:], len(token)) - 1
    whole = spans(byte_values(lower), words.starts[first], words.ends[last])
    return by_word, Reading(words.text[first], np.searchsorted(first, words.bounds), wide_token[first],
                            np.where(wide_slot[first], whole, np.uint64(0)))


def _windows(texts: DataFrame, only: Bitmaps | None, both_forms: bool = False) -> DataFrame:
    """(id, reading, place, template, values) of each window; with ``only``, of those it may contain.

    ``both_forms`` adds each text with its names as plain words, for documents in lower case.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in blocks(batch, "text"):
                by_word, whole = readings(some)
                forms = [(0, by_word), (1, whole)]
                if both_forms:
                    # Word by word, names take as many places in either form.
                    forms += zip((0, 2), readings(some, names=False))
                for reading, (text, bounds, token, value) in forms:
                    if len(token) < WINDOW:
                        continue
                    template = runs(token, WINDOW)
                    slots = np.append(0, np.cumsum(value != 0))
                    fits = (text[WINDOW - 1:] == text[:len(template)]) & (slots[WINDOW:] - slots[:-WINDOW] <= WINDOW - MIN_WORDS)
                    at = np.flatnonzero(fits)
                    if only:
                        at = at[only.has(template[at])]
                    text = text[at]
                    values = value[at[:, None] + np.arange(WINDOW)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(first + text)), pa.array(np.full(len(at), reading, np.int32)),
                         pa.array((at - bounds[text]).astype(np.int32)),
                         pa.array(template[at].view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * WINDOW), pa.array(values.ravel().view(np.int64)))],
                        ["id", "reading", "place", "template", "values"])
    return texts.mapInArrow(emit, f"id {texts.schema['id'].dataType.simpleString()}, reading int, place int, template long, values array<long>")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item it leaks: id, item id, share, changed_values.

    ``share`` is the share of the item's windows that the document holds, in the reading that finds most, and ``changed_values``
    how many of the question's numbers, units and names it gives other values. Null texts leak
    nothing; items shorter than a window can't be told from chance and match nothing; repeated
    rows count once. Other columns are ignored; an empty table on either side gives no rows.
    """
    items = stored(_windows(benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")), None, both_forms=True)
                   .distinct(), "leaks")
    # So sparse a bitmap lets through about one chance window in a thousand.
    bits = bits_for(items.count() * 128)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed((batch.column("template").to_numpy().view(np.uint64) for batch in batches), bits)

    known = Bitmaps(items.select("template").mapInArrow(cells, SCHEMA), bits, (1,))
    found = _windows(docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).withColumnRenamed("doc", "id"), known)
    met = (found.select(F.col("id").alias("doc"), F.col("reading").alias("doc_reading"), F.col("place").alias("doc_place"), "template",
                        F.col("values").alias("doc_values"))
           .join(items.select(F.col("id").alias("item"), "reading", "place", "template", "values"), "template").distinct())
    pair = ["doc", "item", "doc_reading", "reading"]
    lined_up = met.withColumn("shift", F.col("doc_place") - F.col("place"))
    swaps = (lined_up.select(*pair, "shift", F.explode(F.arrays_zip("values", "doc_values")).alias("pair"))
             .where("pair.values != 0").distinct()
             .groupBy(*pair, "shift", F.col("pair.values").alias("value"))
             .agg(F.count(F.lit(1)).alias("stands_for"), F.max((F.col("pair.values") != F.col("pair.doc_values")).cast("int")).alias("changed"))
             .groupBy(*pair, "shift").agg(F.avg((F.col("stands_for") > 1).cast("int")).alias("conflicts"), F.sum("changed").alias("changed")))
    sizes = items.groupBy(F.col("id").alias("item"), "reading").agg(F.countDistinct("place").alias("windows"))
    return (lined_up.join(swaps, [*pair, "shift"], "left").where(F.coalesce("conflicts", F.lit(0.0)) <= MAX_CONFLICTS)
            .groupBy(*pair).agg(F.countDistinct("place").alias("met"), F.max(F.coalesce("changed", F.lit(0))).alias("changed_values"))
            .join(sizes, ["item", "reading"]).withColumn("share", F.col("met") / F.col("windows")).where(F.col("share") >= MIN_SHARE)
            .groupBy("doc", "item").agg(F.max(F.struct("share", "changed_values")).alias("best"))
            .select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "best.share", "best.changed_values"))


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return benchmark_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
