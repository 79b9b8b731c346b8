"""Exact copies by content sort.

Texts are range-partitioned by sampled splitters on their opening characters and digest, sorted
inside each partition, and compared in full with their neighbours; of equal texts the row
with the smallest id stays. Only DataFrame functions run.

A text that holds more than one row in a thousand would fill a single partition. There are at
most a thousand such texts, so they are counted up front by a partially aggregated group, their
rows are dealt out by id instead of content, and their groups are attached from that short list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.tables import documents, stored

#: A text is common when it holds more than this share of all rows.
COMMON_SHARE = 1000
_SPREAD = 4096


def normalised(text: Column | str) -> Column:
    """The text with each run of ASCII white space as one space; null reads as empty."""
    spaced = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    for other in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    # Few texts hold two spaces in a row; only they pay for a regular expression.
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, "  +", " ")).otherwise(spaced)


def _sorted_groups(rows: DataFrame, body: Column, drop_common: bool) -> DataFrame:
    """From row (all input columns) and id: row, id, sha, keep_id, group_size, kept.

    ``body`` gives a row's normalised text.
    """
    read = (rows.withColumn("body", body).withColumn("sha", F.sha2(F.col("body").cast("binary"), 256))
                  .withColumn("opening", F.substring("body", 1, 24)).drop("body"))
    common = (read.groupBy("sha").agg(F.count(F.lit(1)).alias("common_size"), F.min("id").alias("common_id"))
              .where(F.col("common_size") > max(2, read.count() // COMMON_SHARE)))
    read = read.join(F.broadcast(common), "sha", "left")
    if drop_common:
        read = read.where(F.col("common_size").isNull() | F.col("id").eqNullSafe(F.col("common_id")))
    is_common = F.col("common_size").isNotNull()
    ranged = (read.withColumn("deal", F.when(is_common, F.pmod(F.xxhash64("id"), F.lit(_SPREAD))).otherwise(0))
              .repartitionByRange("opening", "sha", "deal")
              .withColumn("body", F.when(~is_common, body)))
    # Equal ids sort together, so that of repeated rows only the first is kept.
    by_id = Window.partitionBy("opening", "sha", "deal", "body").orderBy(F.col("id").asc_nulls_last())
    whole = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (ranged
            .select("row", "id", "sha", "common_id", "common_size", F.min("id").over(whole).alias("first_id"),
                    F.count(F.lit(1)).over(whole).alias("size"), F.row_number().over(by_id).alias("place"))
            .withColumn("keep_id", F.coalesce("common_id", "first_id"))
            .withColumn("group_size", F.coalesce("common_size", "size"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after white-space normalisation; null equals empty. Of rows
    that also repeat the id, one is kept. A null id stays only if its whole group has no id.
    Other columns of ``docs`` are ignored, an empty table gives an empty result.
    """
    slim = docs.select(F.col(id_column).alias("id"), F.struct(normalised(text_column).alias("text")).alias("row"))
    # Normalised once: the common texts and the splitters both need a look at all rows before the sort.
    return _sorted_groups(stored(slim, "exact-copies"), F.col("row.text"), drop_common=False).select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    rows = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    return _sorted_groups(rows, normalised(F.col("row").getField(text_column)), drop_common=True).where("kept").select("row.*")


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each document's text."""
    return exact_copies(documents(spark, folder))
