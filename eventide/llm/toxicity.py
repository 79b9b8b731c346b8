"""Toxicity scores from a classifier that is held to the same score when identities are swapped.

A sparse logistic model over the presence of words and word stems is fitted to a bounded sample of labelled documents.
Wherever a sample document mentions a group of people, the same document with another group
named, or none, is a counterfactual whose score should not differ; the squared difference
is part of what the fit minimises. So a neutral mention of a group gains little weight even when the
labelled data mention it mostly in insults.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.hashing import Words, blocks, byte_values, spans
from eventide.llm.tables import documents
from eventide.sources.tables import read_table

#: Words that name groups of people, by what they tell apart; within a line any may stand for another.
IDENTITIES = (
    ("women", "men", "girls", "boys", "transgender"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "bisexual", "straight", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("old", "young", "disabled", "blind", "deaf"),
)
#: At most so many labelled documents of each class are learned from.
SAMPLE_PER_CLASS = 5000
#: A word must occur in so many documents of the sample to get a weight.
MIN_DOCUMENTS = 5
#: ... and lean to one class by so many standard deviations.
MIN_DEVIATION = 2.0
STEMS = (4, 5, 6)
SPARSITY = 0.001
FAIRNESS = 1.0
ROUNDS = 200

_CELLS = 1 << 22
_NO_LETTER = np.zeros(256, bool)
_NO_LETTER[:128] = [not chr(b).isalpha() for b in range(128)]
_LOWER = bytes(range(256)).lower()


def word_cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, cell) of every word and of its stems, letter case and punctuation aside.

    Stems are a word's openings of ``STEMS`` bytes; they tie inflected forms together.
    """
    words = Words(texts, _NO_LETTER, _LOWER)
    size = words.ends - words.starts
    which = [np.arange(len(size)), *(np.flatnonzero(size > n) for n in STEMS)]
    ends = np.concatenate([words.ends, *(words.starts[w] + n for w, n in zip(which[1:], STEMS))])
    which = np.concatenate(which)
    hashes = spans(byte_values(words.data), words.starts[which], ends)
    return words.text[which], (hashes & np.uint64(_CELLS - 1)).astype(np.int64)


def _cells_of(texts: DataFrame) -> DataFrame:
    """(toxic, cells): the distinct word cells of each text, as 32-bit numbers."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in blocks(batch, "text"):
                text, cell = word_cells(some)
                found = np.unique(text * _CELLS + cell)
                ends = np.searchsorted(found, np.arange(1, len(some) + 1) * _CELLS)
                lists = pa.array([c.astype(np.int32).tobytes() for c in np.split(found % _CELLS, ends[:-1])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, len(some)), lists], ["toxic", "cells"])
    return texts.select("toxic", "text").mapInArrow(cells, "toxic int, cells binary")


def _counterfactuals(seen: np.ndarray, known: np.ndarray, identities: tuple[tuple[str, ...], ...]) -> tuple[np.ndarray, np.ndarray]:
    """(mentions, change): how often each swap of a term applies, and by how much of each known cell's weight it moves the score.

    A term counts with all its cells, those of its stems included. It is swapped for the next of its group, and for none.
    ``seen`` holds the number of sample documents with each cell.
    """
    mentions, change = [], []
    for group in identities:
        terms = [word_cells([term.encode()])[1] for term in group]
        for i, term in enumerate(terms):
            for other in (terms[(i + 1) % len(terms)], term[:0]):
                moved = np.isin(known, term).astype(np.float64) - np.isin(known, other)
                if seen[term[0]] and moved.any():
                    mentions.append(seen[term[0]])
                    change.append(moved)
    return np.array(mentions, np.float64), np.array(change).reshape(-1, len(known))


def fit(cells: list[np.ndarray], toxic: np.ndarray, class_sizes: tuple[int, int], identities: tuple[tuple[str, ...], ...] = IDENTITIES,
        fairness: float = FAIRNESS, min_documents: int = MIN_DOCUMENTS) -> tuple[np.ndarray, np.ndarray, float]:
    """(cells, weights, intercept) of the model.

    ``cells`` holds the distinct word cells of each sample document. Classes weigh as much as
    they hold among all labelled documents. Without both classes, every score is the same.
    """
    total = max(1, sum(class_sizes))
    if len(set(toxic.tolist())) < 2:
        prior = (class_sizes[1] + 1) / (total + 2)
        return np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior)))
    # Most words are as common in either class; leaving them out early keeps the fit small.
    documents_with, bad = np.zeros(_CELLS, np.int32), np.zeros(_CELLS, np.int32)
    for found, label in zip(cells, toxic):
        documents_with[found] += 1
        bad[found] += label
    share = toxic.mean()
    tells = np.abs(bad - share * documents_with) > MIN_DEVIATION * np.sqrt(share * (1 - share) * documents_with)
    cells = [found[tells[found]].astype(np.int64) for found in cells]
    doc = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    flat = np.concatenate(cells)
    known, word, seen = np.unique(flat, return_inverse=True, return_counts=True)
    common = seen >= min_documents
    doc, word = doc[common[word]], (np.cumsum(common) - 1)[word[common[word]]]
    known = known[common]
    weight = np.where(toxic == 1, class_sizes[1] / max(1, (toxic == 1).sum()), class_sizes[0] / max(1, (toxic == 0).sum())) / total
    mentions, change = _counterfactuals(documents_with, known, identities)
    # Gradient steps scaled for each word by its own past gradients, then shrinking towards zero.
    w, b = np.zeros(len(known)), float(np.log(class_sizes[1] / max(1, class_sizes[0])))
    past, past_b = np.full(len(known), 1e-8), 1e-8
    for _ in range(ROUNDS):
        z = b + np.bincount(doc, w[word], len(cells))
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic)
        slope = np.bincount(word, error[doc], len(known))
        slope += 2 * fairness / len(cells) * (mentions * (change @ w)) @ change
        past += slope**2
        past_b += error.sum() ** 2
        rate = 0.3 / np.sqrt(past)
        w = w - rate * slope
        w = np.sign(w) * np.maximum(np.abs(w) - rate * SPARSITY, 0)
        b -= 0.3 / np.sqrt(past_b) * error.sum()
    return known[w != 0], w[w != 0], b


def toxicity_model(docs: DataFrame, labels: DataFrame, learn: Column) -> tuple[np.ndarray, np.ndarray, float]:
    """Fits the model to documents (doc_id, text) with labels (doc_id, toxic) where ``learn`` holds."""
    rated = labels.where(learn & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in rated.groupBy("toxic").count().collect()}
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = rated.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_PER_CLASS).drop("place")
    sample = _cells_of(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")).collect()
    return fit([np.frombuffer(row["cells"], np.int32) for row in sample], np.array([row["toxic"] for row in sample], np.int64),
               (sizes.get(0, 0), sizes.get(1, 0)))


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, score from 0 to 1) of every row; a null or empty text scores as a text without known words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, intercept = shared.value
        table = np.zeros(_CELLS, np.float32)
        table[known] = weights
        for batch in batches:
            for first, texts in blocks(batch, "text"):
                text, cell = word_cells(texts)
                told = np.flatnonzero(table[cell])
                once = np.unique(text[told] * _CELLS + cell[told])
                z = intercept + np.bincount(once // _CELLS, table[once % _CELLS], len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(texts)), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], ["id", "score"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return (texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")
            .withColumnRenamed("id", id_column))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = documents(spark, folder)
    model = toxicity_model(docs, read_table(spark, folder, "labels"), ~_held_out())
    return toxicity_scores(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
