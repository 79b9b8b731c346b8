"""Exact best matches by inner product, longest vectors first.

Components become whole numbers, so scores are exact and ties are real. The search runs in tiles,
each a group of candidates of similar length against a part of the queries:

* The longest candidates of all give every query a score that its results reach at least. Groups
  whose longest vector can't reach it (|q| |x| bounds the product) never meet the query.
* Inside a tile, candidates come by descending length. Vectors are rotated so that most of their
  length lies in the leading dimensions; the sum over those, plus the product of the remaining
  lengths (Cauchy-Schwarz), bounds the score. What is left is scored in whole numbers.

Equal candidates are held once with their first ids, so a vector that a third of all rows share
costs as much as any other. Rotation and first scores only save work; results don't depend on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.tables import Scratch
from eventide.sources.tables import read_table

RESULTS = 5
SCALE = 256
#: Vectors of a candidate block and of a query block, and those of a tile's two sides.
CANDIDATE_BLOCK, QUERY_BLOCK = 2048, 512
TILE_CANDIDATES, TILE_QUERIES = 64 * CANDIDATE_BLOCK, 128 * QUERY_BLOCK
#: Longest vectors that give each query its first scores, and vectors that the rotation is fitted on.
FIRST_SCORED, FITTED = 4096, 10_000
#: Beyond this length, scores might not fit a long.
MAX_LENGTH = float(2**31 - 1)

_RESULT = "query_row long, query_id long, id long, score long"


def _packed(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = matrix.shape[1] * matrix.itemsize
    ends = np.arange(len(matrix) + 1, dtype=np.int64) * width
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(matrix.tobytes())]).cast(pa.binary())


def _whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """(id, is_query, vector, length) with whole components as little-endian 32-bit integers."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            dense = np.zeros((len(batch), width))
            row = np.repeat(np.arange(len(batch)), sizes)
            dense[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
            with np.errstate(over="ignore", invalid="ignore"):
                dense = np.floor(scale * dense)
                length = np.sqrt((dense * dense).sum(axis=1))
                good = np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False) & (length <= MAX_LENGTH))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(good)), batch.column("is_query").take(pa.array(good)),
                 _packed(dense[good].astype("<i4")), pa.array(length[good])], ["id", "is_query", "vector", "length"])
    return vectors.mapInArrow(whole, "id long, is_query boolean, vector binary, length double")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), width)


def _candidate_blocks(distinct: DataFrame, width: int) -> DataFrame:
    """Candidates by descending length as rows of one block each."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, seen = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for at in range(0, len(batch), CANDIDATE_BLOCK):
                some = batch.slice(at, CANDIDATE_BLOCK)
                owners = some.column("owners")
                sizes = pc.list_value_length(owners).to_numpy(zero_copy_only=False).astype("<i8")
                flat = owners.flatten()
                ids, rows = (flat.field(f).to_numpy(zero_copy_only=False).astype("<i8") for f in ("id", "row"))
                yield pa.RecordBatch.from_pylist([{
                    "group": partition + seen // TILE_CANDIDATES, "place": seen, "longest": some.column("length")[0].as_py(),
                    "vectors": _matrix(some.column("vector"), width).tobytes(), "sizes": sizes.tobytes(),
                    "ids": ids.tobytes(), "rows": rows.tobytes(), "need": None}], schema=_BLOCK)
                seen += len(some)
    ordered = distinct.repartitionByRange(F.col("length").desc(), "vector").sortWithinPartitions(F.col("length").desc(), "vector")
    return ordered.mapInArrow(blocks, _BLOCK_DDL)


_BLOCK = pa.schema([("group", pa.int64()), ("place", pa.int64()), ("longest", pa.float64()), ("vectors", pa.binary()),
                    ("sizes", pa.binary()), ("ids", pa.binary()), ("rows", pa.binary()), ("need", pa.binary())])
_BLOCK_DDL = "group long, place long, longest double, vectors binary, sizes binary, ids binary, rows binary, need binary"


def _query_blocks(queries: DataFrame, width: int, k: int, first: np.ndarray, groups: list[tuple[int, float]]) -> DataFrame:
    """Blocks of queries with the scores they need, once for each group that may reach them."""
    numbers = np.array([g for g, _ in groups], np.int64)
    reach = np.array([length for _, length in groups])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = TaskContext.get().partitionId() << 32
        head = first.astype(np.float64).T
        longest = np.sqrt((head * head).sum(axis=0)).max()
        for batch in batches:
            for at in range(0, len(batch), QUERY_BLOCK):
                some = batch.slice(at, QUERY_BLOCK)
                vectors = _matrix(some.column("vector"), width)
                length = some.column("length").to_numpy()
                need = np.full(len(some), -np.inf)
                if head.shape[1] > k:  # one of them may be the query itself
                    scores = vectors.astype(np.float64) @ head
                    need = np.partition(scores, -k - 1, axis=1)[:, -k - 1] - 1 - 1e-9 * length * longest
                ids, rows = (some.column(c).to_numpy().astype("<i8").tobytes() for c in ("id", "row"))
                for group in numbers[[bool((length * r * (1 + 1e-9) >= need).any()) for r in reach]].tolist():
                    yield pa.RecordBatch.from_pylist([{
                        "group": group, "place": seen, "longest": None, "vectors": vectors.tobytes(), "sizes": None,
                        "ids": ids, "rows": rows, "need": need.tobytes()}], schema=_BLOCK)
                seen += 1
    return queries.mapInArrow(blocks, _BLOCK_DDL)


class _Tile:
    """The candidates of a tile: blocks of vectors, whole and rotated, and the rows that own each vector."""

    def __init__(self, width: int, k: int, rotation: np.ndarray):
        self.width, self.k, self.rotation = width, k, rotation
        self.lead = max(1, width // 2)
        self.blocks, self.count = [], 0
        self._sizes, self._ids, self._rows = [], [], []

    def _rotated(self, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leading and remaining coordinates, and the length of the latter."""
        turned = (whole @ self.rotation).astype(np.float32)
        lead, rest = np.ascontiguousarray(turned[:, :self.lead]), np.ascontiguousarray(turned[:, self.lead:])
        return lead, rest, np.sqrt((rest * rest).sum(axis=1))

    def add(self, row: dict) -> None:
        whole = np.frombuffer(row["vectors"], "<i4").reshape(-1, self.width)
        self.blocks.append((self.count, row["longest"], whole, *self._rotated(whole)))
        self.count += len(whole)
        for held, name in ((self._sizes, "sizes"), (self._ids, "ids"), (self._rows, "rows")):
            held.append(np.frombuffer(row[name], "<i8"))

    def close(self) -> None:
        self.sizes, self.ids, self.rows = (np.concatenate(c) for c in (self._sizes, self._ids, self._rows))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _cut(self, query, score, ident, keep: int) -> np.ndarray:
        """Places of the first ``keep`` entries of each query, by descending score, then id."""
        order = np.lexsort((ident, -score, query))
        by_query = query[order]
        return order[np.arange(len(order)) - np.searchsorted(by_query, by_query) < keep]

    def search(self, row: dict) -> pa.RecordBatch:
        """The best results in this tile of a block of queries."""
        whole = np.frombuffer(row["vectors"], "<i4").reshape(-1, self.width)
        need = np.frombuffer(row["need"]).copy()
        lead, rest, tail = self._rotated(whole)
        length = np.sqrt((whole.astype(np.float64) ** 2).sum(axis=1))
        query = vector = score = np.zeros(0, np.int64)
        for first, longest, whole_c, lead_c, rest_c, tail_c in self.blocks:
            some = np.flatnonzero(length * longest * (1 + 1e-9) >= need)
            if not len(some):
                break  # all that follow are shorter, and needs only rise
            # Single precision may miss the true sum by this much.
            least = (need[some] - (self.width + 64) * 2.0**-22 * length[some] * longest).astype(np.float32)[:, None]
            least = np.nextafter(least, np.float32(-np.inf))
            part = lead[some] @ lead_c.T
            open_ = part + tail[some][:, None] * tail_c >= least
            if np.count_nonzero(open_) > open_.size // 64:
                part += rest[some] @ rest_c.T
                open_ &= part >= least
            q, c = np.nonzero(open_)
            q = some[q]
            exact = [np.einsum("ij,ij->i", whole[q[a:a + 65536]].astype(np.int64), whole_c[c[a:a + 65536]].astype(np.int64))
                     for a in range(0, len(q), 65536)]
            query, vector = np.concatenate((query, q)), np.concatenate((vector, c + first))
            score = np.concatenate((score, *exact))
            # One more than asked for: a vector may belong to the query alone.
            kept = self._cut(query, score, self.ids[self.starts[vector]], self.k + 1)
            query, vector, score = query[kept], vector[kept], score[kept]
            full = np.flatnonzero(np.bincount(query, minlength=len(need)) > self.k)
            last = np.searchsorted(query, full, side="right") - 1
            need[full] = np.maximum(need[full], score[last])
        return self._results(row, query, vector, score)

    def _results(self, row: dict, query, vector, score) -> pa.RecordBatch:
        size = self.sizes[vector]
        owner = np.repeat(self.starts[vector] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        query, score = np.repeat(query, size), np.repeat(score, size)
        ids, rows = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["rows"], "<i8")
        other = np.flatnonzero(self.rows[owner] != rows[query])
        query, score, owner = query[other], score[other], owner[other]
        kept = self._cut(query, score, self.ids[owner], self.k)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (rows[query[kept]], ids[query[kept]], self.ids[owner[kept]], score[kept])],
                                          ["query_row", "query_id", "id", "score"])


def _search(width: int, k: int, rotation: np.ndarray):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, now, closed = None, None, False
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                if (row["group"], row["part"]) != now:
                    now, tile, closed = (row["group"], row["part"]), _Tile(width, k, rotation), False
                if row["need"] is None:
                    tile.add(row)
                    continue
                if not closed:
                    tile.close()
                    closed = True
                yield tile.search(row)
    return search


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = RESULTS, scale: int = SCALE,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the largest inner product for each query row.

    Each component x counts as floor(scale * x). ``is_query`` chooses the queries among the rows; the
    others and all queries but the row itself are candidates. Ties go to the smaller id, and fewer than
    ``k`` rows are all returned. Left out are rows without an id, null vectors and vectors with a null,
    infinite or NaN component, or so long that scores would not fit a long. A shorter vector counts as
    ending in zeros. Repeated rows are rows of their own: each is answered and found. Other columns are
    ignored; an empty table has no results.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "top-inner-products")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                          F.col(vector_column).alias("vector")).where("id is not null")
    named = ["query_id", "rank", F.col("id").alias(id_column), "score"]
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if width is None or width < 1:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long").select(*named)
    whole = scratch.stored(_whole_vectors(rows, width, scale)).withColumn("row", F.monotonically_increasing_id())

    by_id = Window.partitionBy("vector", "length").orderBy("id", "row")
    distinct = (whole.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
                .groupBy("vector", "length").agg(F.sort_array(F.collect_list(F.struct("id", "row"))).alias("owners")))
    candidates = scratch.stored(_candidate_blocks(distinct, width), large_rows=True)

    sample = whole.orderBy(F.xxhash64("id", "row")).limit(FITTED).select("vector").toArrow().column("vector").combine_chunks()
    fitted = _matrix(sample, width).astype(np.float64)
    rotation = np.linalg.svd(fitted.T @ fitted)[0]
    head = whole.orderBy(F.col("length").desc()).select("vector", "length").limit(FIRST_SCORED).select("vector").distinct()
    first = _matrix(head.toArrow().column("vector").combine_chunks(), width)
    groups = [tuple(r) for r in candidates.groupBy("group").agg(F.max("longest")).collect()]

    queries = whole.where("is_query")
    parts = -(-queries.count() // TILE_QUERIES)
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long").select(*named)
    asked = _query_blocks(queries, width, k, first, groups).withColumn("part", F.pmod(F.xxhash64("place"), F.lit(parts)))
    offered = candidates.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    tiles = (offered.unionByName(asked).repartition(max(1, min(len(groups) * parts, 100_000)), "group", "part")
             .sortWithinPartitions("group", "part", F.col("need").isNotNull(), "place"))
    found = tiles.mapInArrow(_search(width, k, rotation), _RESULT)
    best = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(*named)


def top_inner_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    found = top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", "vec_id", "score")
