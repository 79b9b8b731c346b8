"""Recurring line templates, found with a parse tree of fixed depth.

A line descends the tree by its number of words and its leading words; fields that hold a digit
count as variable from the start. In a leaf that many documents share, a position where no
single word prevails becomes variable too, which gives the leaf's template. Lines that don't follow
it descend further, by a position where a few words recur, until no leaf can hold another
template. A line is boilerplate when it follows a template, or is itself a template, that recurs in many documents.
Only DataFrame functions run. Words travel only for lines in shared leaves: a bitmap of fixed
size says which leaves those can be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import documents, stored

LEADING = 3
MIN_DOCUMENTS = 10
MIN_LIKENESS = 0.7
#: Leaves are looked up in a bitmap of so many bits (512 rows of 4 KB) before any join.
_LEAF_CELLS = 1 << 24
_BUCKET_BITS = 32768
#: Tried at the start of a field only and never taken back, so its time is linear in the text.
_DIGIT_FIELD = r"(?<![^ \n])[^ \n0-9]*+[0-9][^ \n]*+"


def _cell(leaf: Column) -> Column:
    return F.pmod(leaf, F.lit(_LEAF_CELLS))


def _lines(texts: DataFrame) -> DataFrame:
    """(id, line_no, words, leaf): non-blank lines with digit fields masked."""
    # Whole texts are masked before they are split, so each pattern runs once a document.
    masked = F.regexp_replace(F.regexp_replace("text", _DIGIT_FIELD, "<*>"), " {2,}", " ")
    return (texts.select("id", F.posexplode(F.split(masked, "\n")).alias("line_no", "line"))
            .where("trim(line) != ''")
            .withColumn("words", F.split(F.trim("line"), " "))
            .withColumn("leaf", F.xxhash64(F.size("words"), F.slice("words", 1, LEADING))))


def _judged(lines: DataFrame, min_documents: int, min_likeness: float) -> DataFrame:
    """``lines`` with ``follows``: whether a line follows the template of its leaf.

    The others get a narrower leaf, by their word at the position where recurring words tell
    most lines apart. Every such step makes leaves smaller; lines whose leaf can't hold a
    template any more are left out.
    """
    # Words are counted by document: one long document has no more say than a short one.
    counted = (lines.select("leaf", "id", F.posexplode("words").alias("place", "word")).distinct()
               .groupBy("leaf", "place", "word").agg(F.count(F.lit(1)).alias("docs")))
    # A word that prevails among enough documents is in more than half as many.
    common = F.when(F.col("docs") * 2 > min_documents, F.struct("docs", "word"))
    recurs = F.col("docs") >= min_documents
    places = stored(counted.groupBy("leaf", "place").agg(
        F.count(F.lit(1)).alias("n_words"), F.max(common).alias("top"), F.count(F.when(recurs, 1)).alias("n_recurring"),
        F.sum(F.when(recurs, F.col("docs").cast("double") * F.col("docs"))).alias("weight"),
        F.collect_list(F.when(recurs, F.col("word"))).alias("recurring")), "line-templates")
    sizes = (lines.select("leaf", "id").distinct().groupBy("leaf").agg(F.count(F.lit(1)).alias("leaf_docs"))
             .where(F.col("leaf_docs") >= min_documents))
    splits = (F.col("n_words") > 1) & (F.col("n_recurring") > 0)
    prevails = F.when(F.col("top.docs") * 2 > F.col("leaf_docs"), F.col("top.word"))
    leaves = (places.join(sizes, "leaf").groupBy("leaf")
              .agg(F.sort_array(F.collect_list(F.struct("place", prevails.alias("word"))))["word"].alias("fixed"),
                   F.count("top").alias("n_common"),
                   F.max(F.when(splits, F.struct(F.col("n_recurring") > 1, "weight", "place")))["place"].alias("split"))
              .where(F.col("n_common") >= min_likeness * F.size("fixed")))
    same = F.size(F.filter(F.zip_with("fixed", "words", lambda f, w: f == w), lambda x: x))
    near = lines.join(leaves, "leaf").withColumn("like", same >= min_likeness * F.size("words"))
    followed = _shared_by(near.where("like"), ["leaf"], min_documents).withColumn("has_template", F.lit(True))
    words = places.select("leaf", F.col("place").alias("split"), F.explode("recurring").alias("word"), F.lit(True).alias("recurs"))
    told = (near.join(followed, "leaf", "left")
            .withColumn("follows", F.col("like") & F.coalesce("has_template", F.lit(False)))
            .where("follows or split is not null")
            .withColumn("word", F.when(~F.col("follows"), F.get("words", F.col("split"))))
            .join(words, ["leaf", "split", "word"], "left"))
    return stored(told.select("id", "line_no", F.when(~F.col("follows"), F.col("words")).alias("words"),
                              F.xxhash64("leaf", "split", F.when(F.col("recurs"), F.col("word"))).alias("leaf"), "follows"), "line-templates")


def template_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   min_documents: int = MIN_DOCUMENTS, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """(id, line_no): lines whose template recurs in at least ``min_documents`` documents."""
    lines = _lines(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    shared = (lines.select("leaf", "id").distinct().groupBy("leaf").count()
              .where(F.col("count") >= min_documents).select(_cell(F.col("leaf")).alias("cell")))
    bitmap = (shared.groupBy((F.col("cell") / _BUCKET_BITS).cast("int").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.pmod("cell", F.lit(_BUCKET_BITS))).alias("bits")))
    cell = _cell(F.col("leaf"))
    byte = F.conv(F.hex(F.substring("bits", (F.pmod(cell, F.lit(_BUCKET_BITS)) / 8).cast("int") + 1, F.lit(1))), 16, 10)
    candidates = stored(
        lines.join(F.broadcast(bitmap), (cell / _BUCKET_BITS).cast("int") == F.col("bucket"))
        .where(F.getbit(byte.cast("int"), F.pmod(cell, F.lit(8)).cast("int")) == 1)
        .select("id", "line_no", "words", "leaf", F.xxhash64("words").alias("template")), "line-templates")

    # A line that recurs word for word, its digit fields aside.
    recurring = _shared_by(candidates, ["template"], min_documents)
    literal = candidates.join(recurring, "template", "left_semi").select("id", "line_no")

    found, rest = literal, candidates
    while not rest.isEmpty():
        judged = _judged(rest, min_documents, min_likeness)
        found = found.unionByName(judged.where("follows").select("id", "line_no"))
        rest = judged.where("not follows").drop("follows")
    return found.distinct()


def _shared_by(lines: DataFrame, keys: list[str], min_documents: int) -> DataFrame:
    return (lines.select(*keys, "id").distinct().groupBy(*keys).count()
            .where(F.col("count") >= min_documents).select(*keys))


def without_template_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_documents: int = MIN_DOCUMENTS, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """One row per document: id, n_lines, n_removed, text without its recurring template lines.

    Null reads as empty (one empty line); blank lines and the order of lines stay. Repeated
    ids are taken as one document's rows and lose the same line numbers. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    drop = (template_lines(texts, "id", "text", min_documents, min_likeness)
            .groupBy("id").agg(F.collect_set("line_no").alias("drop")))
    lines = F.split("text", "\n")
    keep = F.filter(lines, lambda line, i: ~F.array_contains(F.col("drop"), i))
    return (texts.join(drop, "id", "left")
            .select(F.col("id").alias(id_column), F.size(lines).alias("n_lines"),
                    F.coalesce(F.size("drop"), F.lit(0)).alias("n_removed"),
                    F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(keep, "\n")).alias("text")))


def line_templates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line templates it shares with many others."""
    return without_template_lines(documents(spark, folder))
