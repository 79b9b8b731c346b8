"""From raw documents to training sequences, in five stages over one another's output.

Each stage is ``stage(spark, docs, folder) -> DataFrame``. Its result is written as Parquet and
read back as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.benchmark_leaks import benchmark_leaks
from eventide.llm.exact_copies import without_copies
from eventide.llm.language import UNKNOWN, identified, language_parser
from eventide.llm.packing import packed_digest
from eventide.llm.similar_documents import similar_documents
from eventide.llm.tables import documents, stored
from eventide.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``document`` with a number, which names it inside a stage: ids may be missing or repeated.

    Stored, so that numbers stay the same in every later step.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")), "pipeline/numbered")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is not among the ``dropped`` ones.

    These are stored, so that Spark knows their size: it then moves the few of them instead of all texts.
    """
    return rows.join(stored(dropped.select("number"), "pipeline/dropped"), "number", "left_anti").select("document.*")


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a recognisable language; without any labelled text to learn from, none."""
    parser = language_parser(docs)
    if not parser.languages:
        return docs
    return identified(docs, parser).where(F.col("identified.language") != UNKNOWN).select("row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first of equal texts."""
    return without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones; rows without an id come last."""
    rows = _numbered(docs)
    groups = similar_documents(rows.select("number", "document.text"), id_column="number").select("number", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    members = stored(groups.join(rows.select("number", "document.doc_id"), "number"), "pipeline/groups")
    first = (members.groupBy("component_id").agg(F.min(order)["number"].alias("first"), F.count(F.lit(1)).alias("size"))
             .where("size > 1"))
    return _without(rows, members.join(first, "component_id").where("number != first"))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = _numbered(docs)
    leaks = benchmark_leaks(rows.select("number", "document.text"), read_table(spark, folder, "benchmark"), id_column="number")
    return _without(rows, leaks.select("number").distinct())


def into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packed_digest(docs.select("doc_id", "text"), os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", with_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_benchmark_leaks),
    ("packing", into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
