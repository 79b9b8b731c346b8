"""Documents that share most of their word shingles, by a prefix join on token combinations.

Shingles are put in one order: rare ones first. Where two similar sets differ, they break up few of the
pairs of shingles that follow one another in that order, so both hold a common pair near the start, and
sets are indexed under those pairs. Single shingles would do too, but many texts share one by chance: in
a large collection such meetings chain most documents into one group, to be compared all with all.

Candidates are verified exactly, by blocks of documents inside a candidate group, and only a
spanning star of each block leaves the task: the pairs of a large group are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.components import connected_components
from eventide.llm.hashing import Words, blocks, mix, runs, spans
from eventide.llm.sketch import SCHEMA, Bitmaps, bits_for, input_bytes, packed
from eventide.llm.tables import Scratch, documents

SHINGLE_WORDS = 5
#: Least similarity in hundredths.
SIMILAR = 80
#: A shingle is frequent from so many documents on.
FREQUENT = 50
#: Documents compared with one another in one step. Each is sent out once for every block it is compared with.
BLOCK = 2048
#: Shingles of such a block, about: longer documents stand in smaller blocks.
BLOCK_SHINGLES = 1 << 20
#: Shingles of a block that so many documents share are counted by a matrix product, rarer ones pair by pair.
COMMON = 16
_LOWER = bytes(range(256)).lower()


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; sorting beats the hash table of ``np.unique`` here."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; a shorter text is one shingle."""
    words = Words(texts, fold=_LOWER)
    values = words.hashes()
    shingle, inside = runs(values, size), words.within(size)
    ends = np.concatenate(([0], np.cumsum(inside)))
    ends = ends[np.minimum(words.bounds, len(inside))]
    shingle = shingle[inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    alone = dict(zip(short.tolist(), mix(spans(values, words.bounds[short], words.bounds[short + 1]) + words.counts[short].astype(np.uint64))))
    return [np.array([alone[i]], np.uint64) if i in alone else _distinct(shingle[a:b]) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:]))]


class _Threshold:
    """Prefix lengths for a least similarity of ``similar`` hundredths."""

    def __init__(self, similar: int):
        self.similar = similar

    def shared(self, n: int) -> int:
        """Fewest shingles that a set of ``n`` shares with any set similar to it."""
        return -(-n * self.similar // 100)

    def extended(self, n: int) -> int:
        """Length of the prefix whose shared shingles the survey counts."""
        return n - self.shared(n) + 1 + n * 3 // 10

    def seen_twice(self, n: int) -> int:
        """How many of those must occur in another set's prefix too."""
        return 1 + self.shared(n) * 3 // 10

    def together(self) -> int:
        """How many neighbouring shingles make a key. Less similar sets may have no two neighbours in common."""
        return 2 if self.similar >= 75 else 1

    def keys(self, n: int) -> int:
        """How many keys from the start hold one that a similar set has too.

        With x shingles that only this set has, the other has at most (n - x) / similar - n of its own. The
        former break up two pairs each, the latter one.
        """
        alone = n - self.shared(n)
        if self.together() == 1:
            return alone + 1
        return max(2 * x + (n - x) * 100 // self.similar - n for x in (0, alone)) + 2


def _survey(texts: DataFrame, limits: _Threshold) -> tuple[DataFrame, Bitmaps]:
    """(id, n, digest, shingles): shingles only where a similar document is possible."""
    # Half of all shingles are sketched; a fuller sketch does, as many of them must meet.
    bits = bits_for(input_bytes(texts, "text") / 6.5 * 0.5 / 2)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[np.ndarray]:
            for batch in batches:
                for _, some in blocks(batch, "text"):
                    yield np.concatenate([s[:limits.extended(len(s))] for s in shingle_sets(some)]) >> np.uint64(8)
        # Sets are cut by the order of whole hashes, so cells are taken from mixed ones.
        return packed((mix(s) for s in each()), bits)

    seen = Bitmaps(texts.select("text").mapInArrow(cells, SCHEMA), bits, (2, FREQUENT))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in blocks(batch, "text"):
                sets = shingle_sets(some)
                digests, kept = [], []
                for s in sets:
                    head = mix(s[:limits.extended(len(s))] >> np.uint64(8))
                    possible = len(s) and seen.has(head).sum() >= limits.seen_twice(len(s))
                    kept.append(s.tobytes() if possible else None)
                    digests.append(np.array([mix(s).sum(), mix(s ^ np.uint64(0x5BD1E995)).sum(), len(s)], np.uint64).tobytes() if possible else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(some)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(kept, pa.binary())], ["id", "n", "digest", "shingles"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(look, f"id {kind}, n long, digest binary, shingles binary"), seen


def _keys(sets: DataFrame, limits: _Threshold, seen: Bitmaps) -> DataFrame:
    """(id, key): what each set is indexed under, without most keys that no other set has."""
    def keys(data: pa.Scalar) -> np.ndarray:
        s = np.frombuffer(data.as_py(), np.uint64)
        often = seen.has(mix(s >> np.uint64(8)), 1)
        s = np.concatenate([s[~often], s[often]])
        if limits.together() == 2:
            s = mix(s[:-1] + mix(s[1:]))
        return s[:limits.keys(len(data.as_py()) // 8)]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packed((keys(data) for batch in batches for data in batch.column("shingles")), bits)

    bits = bits_for(sets.agg(F.sum("n")).first()[0] or 0)
    met = Bitmaps(sets.select("shingles").mapInArrow(cells, SCHEMA), bits)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [k[met.has(k)] for k in map(keys, batch.column("shingles"))]
            if found:
                rows = np.repeat(np.arange(len(found)), [len(k) for k in found])
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)),
                                                  pa.array(np.concatenate(found).view(np.int64))], ["id", "key"])
    return sets.select("id", "shingles").mapInArrow(emit, f"id {sets.schema['id'].dataType.simpleString()}, key long")


def _overlaps(sets: list[np.ndarray], split: int) -> np.ndarray:
    """Shared shingles of each of the first ``split`` sets with each later one, or of every two sets if none is later."""
    n, within = len(sets), split == len(sets)
    first_right = 0 if within else split
    width = n - first_right
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = np.repeat(np.arange(n), [len(s) for s in sets])[order], values[order]
    first = np.append(True, values[1:] != values[:-1])
    times = np.diff(np.append(np.flatnonzero(first), len(values)))
    rare = np.repeat((times > 1) & (times < COMMON), times)
    some, value = owner[rare], values[rare]
    total = np.zeros(split * width, np.int32)
    for step in range(1, COMMON - 1):
        # Owners of one shingle stand in rising order.
        same = value[step:] == value[:-step]
        if not same.any():
            break
        a, b = some[:-step][same], some[step:][same]
        across = (a < split) & (b >= first_right)
        total += np.bincount(a[across] * width + b[across] - first_right, minlength=len(total)).astype(np.int32)
    total = total.reshape(split, width)
    if within:
        total = total + total.T
    common = times >= COMMON
    owner = owner[np.repeat(common, times)]
    shingle = np.repeat(np.arange(common.sum()), times[common])
    for at in range(0, int(common.sum()), 2048):
        a, b = np.searchsorted(shingle, (at, at + 2048))
        has = np.zeros((n, 2048), np.float32)
        has[owner[a:b], shingle[a:b] - at] = 1
        total += (has[:split] @ has[first_right:].T).astype(np.int32)
    return total


def _blocked(leads: DataFrame, candidates: DataFrame, similar: int) -> DataFrame:
    """Each candidate once for every pair of blocks it is compared in: its own block, and left and right.

    Similar sets have similar sizes. A candidate group that exceeds one block is therefore cut by
    levels of set size, so wide that only neighbouring levels can hold similar sets.
    """
    level = F.floor(F.log("n") / (math.log(100 / similar) + 1e-6))
    members = leads.select("id", "n").join(candidates.withColumnRenamed("node", "id"), "id").select("id", "n", "component", level.alias("level"))
    # In blocks: by the number of documents or by their shingles, whichever fills more.
    filled = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") / BLOCK_SHINGLES)
    near = (members.groupBy("component", "level").agg(filled.alias("filled"))
            .withColumn("alone", F.sum("filled").over(Window.partitionBy("component")) <= 1)
            .select("component", "alone", "level", F.ceil("filled").alias("blocks"), F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("step"))
            .groupBy("component", "alone", (F.col("level") + F.col("step")).alias("level"))
            .agg(F.max(F.when(F.col("step") == 0, F.col("blocks"))).alias("n_blocks"), F.collect_list(F.struct("level", "blocks")).alias("near"))
            .where("n_blocks is not null"))
    zero = F.lit(0).cast("long")

    def numbered(level, block):
        return level * F.lit(1 << 32) + block

    others = F.flatten(F.transform("near", lambda at: F.transform(
        F.sequence(zero, at["blocks"] - 1), lambda block: numbered(at["level"], block))))
    placed = members.join(near, ["component", "level"]).select(
        "id", "component",
        F.when(F.col("alone"), zero).otherwise(numbered(F.col("level"), F.pmod(F.xxhash64("id"), "n_blocks"))).alias("block"),
        F.when(F.col("alone"), F.array(zero)).otherwise(others).alias("others"))
    return (leads.join(placed, "id").withColumn("other", F.explode("others"))
            .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")))


def _verified(groups: DataFrame, similar: int) -> DataFrame:
    """(a, b, links): each document of a block pair with the smallest one it is tied to there.

    Rows of a pair stand together; left and right say which of the two blocks a document is in.
    """
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judge(rows: list[tuple]) -> list[tuple]:
            rows.sort(key=lambda r: r[4])
            block = np.array([r[3] for r in rows])
            left, right = (np.flatnonzero(block == side) for side in rows[0][1:3])
            if not (len(left) and len(right)):
                return []
            sets = [np.frombuffer(r[6], np.uint64) for r in rows]
            within = rows[0][1] == rows[0][2]
            both = _overlaps(sets if within else [sets[i] for i in (*left, *right)], len(left))
            n = np.array([len(s) for s in sets])
            linked = np.empty(both.shape, bool)
            for i, shared in enumerate(both):
                linked[i] = 100 * shared.astype(np.int64) >= similar * (n[left[i]] + n[right] - shared)
            if within:
                np.fill_diagonal(linked, False)
            copies = np.array([r[5] for r in rows])
            links = np.zeros(len(rows), np.int64)
            links[right] = copies[left] @ linked
            links[left] = linked @ copies[right]
            root = np.arange(len(rows), dtype=np.int32)
            none = np.int32(len(rows))
            while True:
                near = root.copy()
                near[left] = np.minimum(near[left], np.where(linked, root[right], none).min(axis=1))
                near[right] = np.minimum(near[right], np.where(linked, root[left][:, None], none).min(axis=0))
                near = near[near]
                if (near == root).all():
                    break
                root = near
            return [(r[4], rows[t][4], int(k)) for r, t, k in zip(rows, root.tolist(), links.tolist()) if k]

        held: list[tuple] = []
        kind = pa.int64()
        for batch in batches:
            kind, out = batch.schema.field("id").type, []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0][:3] != row[:3]:
                    out += judge(held)
                    held = []
                held.append(row)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (kind, kind, pa.int64()))], ["a", "b", "links"])
        if held and (out := judge(held)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (kind, kind, pa.int64()))], ["a", "b", "links"])

    kind = groups.schema["id"].dataType.simpleString()
    return (groups.select("component", "left", "right", "block", "id", "copies", "shingles")
            .repartition("component", "left", "right").sortWithinPartitions("component", "left", "right")
            .mapInArrow(verify, f"a {kind}, b {kind}, links long"))


def similar_documents(docs: DataFrame, similar: int = SIMILAR, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id, n_links.

    Documents are linked when the Jaccard similarity of their sets of lower-cased 5-word
    shingles is at least ``similar`` hundredths; component_id is the smallest id reachable over
    links and n_links counts the documents linked directly. A null text or one without words is
    linked with nothing. Ids are expected to be unique; rows that repeat one share a component.
    """
    limits = _Threshold(similar)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    survey, seen = _survey(texts, limits)
    scratch = Scratch(docs.sparkSession, "similar")
    survey = scratch.stored(survey)
    digests = scratch.stored(survey.select("id", "n", "digest"))
    # Equal sets are one node, named by the smallest id.
    classes = digests.where("digest is not null").groupBy("digest").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("copies"))
    named = classes.groupBy(F.col("lead").alias("id")).agg(F.first("copies").alias("copies"), F.first("digest").alias("digest"))
    leads = scratch.stored(survey.where("digest is not null").join(named, ["id", "digest"])
                           .dropDuplicates(["id"]).select("id", "n", "copies", "shingles"))
    scratch.remove(survey)
    keys = scratch.stored(_keys(leads, limits, seen))
    met = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b != last").select("key", "b")
    candidates = connected_components(keys.join(met, "key").select(F.col("id").alias("a"), "b"))
    scratch.remove(keys)
    blocked = _blocked(leads, candidates, similar)
    linked = scratch.stored(_verified(blocked, similar))
    scratch.remove(leads)
    components = connected_components(linked.select("a", "b"))
    links = linked.groupBy("a").agg(F.sum("links").alias("links"))
    # Stored, so that the next join has an exchange on both sides and Spark can split a digest many rows share.
    named = scratch.stored(classes.join(components, classes["lead"] == components["node"], "left").join(links, classes["lead"] == links["a"], "left")
                           .select("digest", F.coalesce("component", "lead").alias("component_id"),
                                   (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return digests.join(named, "digest", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return similar_documents(documents(spark, folder))
