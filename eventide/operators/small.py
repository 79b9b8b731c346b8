"""Small control tables (rules, rule versions) held as local relations.

A rule table is derived from a change log or feed through several steps; each plan branch
that reads it would re-run them. Collecting it once, behind a size bound, makes every
later reference and broadcast a cheap local relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def local_if_small(df: DataFrame, limit: int) -> DataFrame | None:
    """``df`` as a local relation, or None if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    return df.sparkSession.createDataFrame(rows, df.schema) if len(rows) <= limit else None


def collect_small(df: DataFrame, limit: int, what: str = "rows") -> DataFrame:
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {what}; this table is meant to be small")
    return df.sparkSession.createDataFrame(rows, df.schema)
