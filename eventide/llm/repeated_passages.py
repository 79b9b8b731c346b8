"""Removal of passages that an earlier document already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.repeats import WORD, without_repeats
from eventide.llm.tables import documents

WINDOW_WORDS = 50


def without_repeated_passages(docs: DataFrame, words: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drops each word covered by a run of ``words`` words that a document with a smaller id holds too.

    See ``repeats.without_repeats`` for the columns and for nulls, ties and repeated rows.
    """
    return without_repeats(docs, WORD, words, True, id_column, text_column)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of what is left."""
    return without_repeated_passages(documents(spark, folder)).selectExpr(
        "doc_id", "units as n_words", "removed as n_removed", "kept_sha256")
