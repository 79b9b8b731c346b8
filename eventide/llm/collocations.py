"""Frequent phrases that belong together, mined set by set.

Occurrences of phrases form relations sorted by position, kept in runs of documents of one language:

1. Each run counts its distinct words, and tasks that each hold some of the words add them up.
2. The frequent ones go back to the runs, which drop all other occurrences. Where two that are left
   stand next to each other in a piece of text, they make an occurrence of a phrase one word longer:
   a merge join of the sorted relation with itself.
3. The longer phrases are counted in the same way, until the longest wanted.

A phrase can only be frequent if both its parts are, so relations shrink from step to step. Runs send
one record for each distinct phrase, so that common phrases weigh as much as rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.hashing import Words, blocks
from eventide.llm.tables import Scratch, documents

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one makes up this share (in %) of its occurrences.
COVERED_PERCENT = 80
RESULTS = 2000
NO_LANGUAGE = "und"
RUN_BYTES = 1 << 20

#: Bytes that end a piece of text, and those that part words.
_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_APART = _BREAK.copy()
_APART[list(b" \t")] = True
_FOLD = bytes(range(256)).lower()

_RELATION = """run long, language string, n_words long, occurrences binary,
               parts array<struct<radix: int, keys: binary, counts: binary>>"""
_COUNTED = "run long, radix int, ids binary, language string, id long, word string, first long, last long, n long"


def _squeezed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def _restored(squeezed: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(squeezed)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, first all their lowest bytes, then the next ones: the upper ones hardly differ."""
    return _squeezed(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_restored(packed), np.uint8).reshape(8, -1).T).view("<i8").reshape(-1)


def _occurrences(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and phrases."""
    steps, phrase = _unpacked(packed).reshape(2, -1)
    return np.cumsum(steps), phrase


def _distinct(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of distinct 128-bit hashes, and the number of each hash among them."""
    _, first, number = np.unique(low, return_index=True, return_inverse=True)
    if (high == high[first][number]).all():
        return first, number
    _, first, number = np.unique(np.stack((low, high), axis=1), axis=0, return_index=True, return_inverse=True)
    return first, number.reshape(-1)


def _row(run: int, language: str, n_words: int, at: np.ndarray, phrase: np.ndarray, radix: np.ndarray, times: np.ndarray, keys) -> pa.RecordBatch:
    """A run's relation; distinct phrases are renumbered so that those of one part follow one another.

    ``keys`` gives the identities of some of them as bytes.
    """
    order = np.argsort(radix, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    cuts = np.flatnonzero(np.diff(radix[order], prepend=-1)).tolist() + [len(order)]
    parts = [{"radix": int(radix[order[a]]), "keys": keys(order[a:b]), "counts": _packed(times[order[a:b]])}
             for a, b in zip(cuts, cuts[1:])]
    kind = pa.list_(pa.struct([("radix", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))
    # Steps between positions are mostly ones.
    occurrences = _packed(np.concatenate((np.diff(at, prepend=0), number[phrase])))
    return pa.RecordBatch.from_arrays(
        [pa.array([run]), pa.array([language]), pa.array([n_words]), pa.array([occurrences]),
         pa.array([parts], kind)], ["run", "language", "n_words", "occurrences", "parts"])


def _words(radices: int):
    """The relation of single words."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            languages = pc.fill_null(batch.column("language"), NO_LANGUAGE)
            for language in pc.unique(languages).to_pylist():
                own = batch.take(pc.indices_nonzero(pc.equal(languages, language)))
                for _, texts in blocks(own, "text", RUN_BYTES):
                    found = Words(texts, _APART, _FOLD)
                    n = len(found.starts)
                    if not n:
                        continue
                    low = found.hashes(0)
                    first, phrase = _distinct(low, found.hashes(1))
                    # Neighbours in a piece stand one position apart, all others more.
                    breaks = np.concatenate(([0], np.cumsum(_BREAK[found.data])))
                    parted = (breaks[found.starts[1:]] > breaks[found.ends[:-1]]) | (np.diff(found.text) > 0)
                    at = np.arange(n)
                    at[1:] += np.cumsum(parted)
                    data, starts, ends = found.data.tobytes(), found.starts[first], found.ends[first]
                    yield _row(run, language, n, at, phrase, (low[first] % np.uint64(radices)).astype(np.int64), np.bincount(phrase),
                               lambda some: _squeezed(b"\n".join([data[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist())])))
                    run += 1
    return words


def _longer(radices: int):
    """The relation of phrases one word longer, from the occurrences of frequent ones."""
    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                at, phrase = _occurrences(batch.column("occurrences")[i].as_py())
                ids = np.concatenate([_unpacked(part) for part in batch.column("ids")[i].as_py()])
                frequent = np.flatnonzero(ids[phrase])
                at, phrase = at[frequent], phrase[frequent].astype(np.int64)
                pair = np.flatnonzero(at[1:] == at[:-1] + 1)
                if not len(pair):
                    continue
                both, phrase_of = np.unique(phrase[pair] * len(ids) + phrase[pair + 1], return_inverse=True)
                first, last = ids[both // len(ids)], ids[both % len(ids)]
                mixed = (first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ last.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
                yield _row(batch.column("run")[i].as_py(), batch.column("language")[i].as_py(), 0, at[pair], phrase_of,
                           ((mixed >> np.uint64(32)) % np.uint64(radices)).astype(np.int64), np.bincount(phrase_of),
                           lambda some: _packed(np.concatenate((first[some], last[some]))))
    return longer


def _answers(names: list[tuple[int, int]], ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(names), 1000):
        some = names[at:at + 1000]
        yield _counted_rows(run=[r for r, _ in some], radix=[r for _, r in some], ids=[_packed(i) for i in ids[at:at + 1000]])


def _counted_rows(**columns) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    kinds = {"run": pa.int64(), "radix": pa.int32(), "ids": pa.binary(), "language": pa.string(), "id": pa.int64(), "word": pa.string(),
             "first": pa.int64(), "last": pa.int64(), "n": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(columns[c], k) if c in columns else pa.nulls(size, k) for c, k in kinds.items()], list(kinds))


def _parts(batches: Iterator[pa.RecordBatch]) -> tuple[list[tuple[int, int]], list[str], list[bytes], list[np.ndarray]]:
    names, languages, keys, counts = [], [], [], []
    for batch in batches:
        names += zip(batch.column("run").to_pylist(), batch.column("radix").to_pylist())
        languages += batch.column("language").to_pylist()
        keys += batch.column("keys").to_pylist()
        counts += [_unpacked(c.as_py()) for c in batch.column("counts")]
    return names, languages, keys, counts


def _count_words(least: int):
    """Frequent words with new ids, and for each part of a run the ids of its words (0: not frequent)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, languages, keys, counts = _parts(batches)
        totals: dict[str, dict[bytes, int]] = {}
        for language, words, times in zip(languages, keys, counts):
            total = totals.setdefault(language, {})
            for word, n in zip(_restored(words).split(b"\n"), times.tolist()):
                total[word] = total.get(word, 0) + n
        number = (TaskContext.get().partitionId() << 40) + 1
        ids: dict[str, dict[bytes, int]] = {}
        for language in sorted(totals):
            frequent = sorted(word for word, n in totals[language].items() if n >= least)
            ids[language] = dict(zip(frequent, range(number, number + len(frequent))))
            number += len(frequent)
            for at in range(0, len(frequent), 10_000):
                some = frequent[at:at + 10_000]
                yield _counted_rows(language=[language] * len(some), id=[ids[language][w] for w in some],
                                    word=[w.decode() for w in some], n=[totals[language][w] for w in some])
        del totals
        yield from _answers(names, [np.array([ids[language].get(w, 0) for w in _restored(words).split(b"\n")]) for language, words in zip(languages, keys)])
    return count


def _count_phrases(least: int):
    """The same for longer phrases, each known by the ids of its first and its last words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, languages, keys, counts = _parts(batches)
        if not names:
            return
        both = [_unpacked(k).reshape(2, -1) for k in keys]
        first, last = np.concatenate(both, axis=1)
        order = np.lexsort((last, first))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(first[order]) != 0) | (np.diff(last[order]) != 0)
        heads = np.flatnonzero(new)
        total = np.add.reduceat(np.concatenate(counts)[order], heads)
        ids = np.where(total >= least, np.cumsum(total >= least) + (TaskContext.get().partitionId() << 40), 0)
        of_record = np.empty(len(order), np.int64)
        of_record[order] = ids[np.cumsum(new) - 1]
        sizes = [b.shape[1] for b in both]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        frequent = np.flatnonzero(ids)
        for at in range(0, len(frequent), 10_000):
            some = frequent[at:at + 10_000]
            record = order[heads[some]]
            yield _counted_rows(language=[languages[o] for o in owner[record].tolist()], id=ids[some], first=first[record],
                                last=last[record], n=total[some])
        yield from _answers(names, np.split(of_record, np.cumsum(sizes)[:-1]))
    return count


def frequent_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, text_column: str = "text",
                     language_column: str = "lang") -> tuple[list[DataFrame], DataFrame]:
    """Stored tables of the frequent phrases of 1, 2, .. words, and the words in each language.

    Phrases: language, id, words, n, first and last (ids of the phrases without the last and the first
    word), heads and tails (counts of its first 1, 2, .. words and of its last ones).
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "collocations")
    radices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(language_column).alias("language"), F.col(text_column).alias("text"))
    relation = scratch.stored(texts.mapInArrow(_words(radices), _RELATION), large_rows=True)
    sizes = scratch.stored(relation.groupBy("language").agg(F.sum("n_words").alias("n_words")))
    phrases: list[DataFrame] = []
    for length in range(1, max_words + 1):
        parts = relation.select("run", "language", F.explode("parts").alias("part")).select("run", "language", "part.*")
        count = _count_phrases(min_count) if phrases else _count_words(min_count)
        counted = scratch.stored(parts.repartition(radices, "radix").mapInArrow(count, _COUNTED))
        found = counted.where("id is not null").select("language", "id", "word", "first", "last", "n")
        if phrases:
            head = phrases[-1].select(F.col("id").alias("first"), F.struct("words", "heads", "n").alias("head"))
            tail = phrases[-1].select(F.col("id").alias("last"), F.struct("words", "tails", "n").alias("tail"))
            found = found.join(head, "first").join(tail, "last").select(
                "language", "id", F.concat("head.words", F.slice("tail.words", -1, 1)).alias("words"), "n", "first", "last",
                F.concat("head.heads", F.array("head.n")).alias("heads"), F.concat("tail.tails", F.array("tail.n")).alias("tails"))
        else:
            none = F.array().cast("array<bigint>")
            found = found.select("language", "id", F.array("word").alias("words"), "n", "first", "last", none.alias("heads"), none.alias("tails"))
        phrases.append(scratch.stored(found))
        if length < max_words:
            answers = (counted.where("run is not null").groupBy("run")
                       .agg(F.sort_array(F.collect_list(F.struct("radix", "ids"))).getField("ids").alias("ids")))
            longer = relation.drop("parts").join(answers, "run").mapInArrow(_longer(radices), _RELATION)
            before, relation = relation, scratch.stored(longer, large_rows=True)
            scratch.remove(before)
        scratch.remove(counted)
    scratch.remove(relation)
    return phrases, sizes


def _weakest_cut(n: Column, heads: Column, tails: Column) -> Column:
    """(score, cut, l, r) of the cut with the lowest score; the first of equal ones."""
    def scored(cut: Column) -> Column:
        l, r = F.get(heads, cut - 1), F.get(tails, F.size(tails) - cut)
        share = F.call_function("div", n.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), l.cast("decimal(20,0)") + r.cast("decimal(20,0)"))
        return F.struct(share.alias("score"), cut.alias("cut"), l.alias("l"), r.alias("r"))
    return F.array_min(F.transform(F.sequence(F.lit(1), F.size(heads)), scored))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, results: int = RESULTS,
                 text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The ``results`` closest phrases of 2 to ``max_words`` words of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z count as a-z. Phrases don't reach over ``. , ; : ! ?`` or line ends. ``a`` counts a phrase's
    occurrences and ``n`` all words of the language; ``l`` and ``r`` count the two parts of the cut that
    gives the lowest score, 2,000,000 a / (l + r), rounded down. A phrase goes if a longer one makes up
    80 % of its occurrences. Ranks follow score, ``a`` and the phrase itself.

    A missing language counts as ``und``; null and empty texts hold no words; repeated rows count each
    time. Other columns are ignored; an empty table has no results.
    """
    phrases, sizes = frequent_phrases(docs, max_words, min_count, text_column, language_column)
    kept = []
    for length, found in enumerate(phrases[1:], 2):
        if length < max_words:
            longer = phrases[length]
            cover = (longer.select(F.col("first").alias("id"), F.col("n").alias("cover")).unionByName(
                longer.select(F.col("last").alias("id"), F.col("n").alias("cover"))).groupBy("id").agg(F.max("cover").alias("cover")))
            found = found.join(cover, "id", "left").where(
                F.col("cover").isNull() | (F.col("cover").cast("decimal(20,0)") * 100 < F.col("n").cast("decimal(20,0)") * COVERED_PERCENT))
        kept.append(found.select("language", "words", "n", "heads", "tails"))
    union = kept[0]
    for more in kept[1:]:
        union = union.unionByName(more)
    scored = union.select("language", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"),
                          _weakest_cut(F.col("n"), F.col("heads"), F.col("tails")).alias("cut")).select("language", "phrase", "a", "cut.*")
    best = Window.partitionBy("language").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= results)
    return ranked.join(sizes, "language").select(F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(documents(spark, folder))
