"""Removal of long byte strings that occur more than once in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.repeats import BYTE, without_repeats
from eventide.llm.tables import documents

SUBSTRING_BYTES = 400


def without_repeated_substrings(docs: DataFrame, size: int = SUBSTRING_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drops each byte covered by a string of ``size`` bytes that also begins anywhere else.

    What is kept is bytes: a cut may fall inside a character. See ``repeats.without_repeats``
    for the columns and for nulls, ties and repeated rows.
    """
    return without_repeats(docs, BYTE, size, False, id_column, text_column)


def repeated_substrings_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document shares with others or repeats, and a digest of what is left."""
    return without_repeated_substrings(documents(spark, folder)).selectExpr(
        "doc_id", "units as n_bytes", "removed as n_removed", "spans as n_spans", "kept_sha256")
