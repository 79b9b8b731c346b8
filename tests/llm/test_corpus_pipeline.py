"""Stages of the corpus pipeline on rows without ids, without labels and with columns of the stages' own names."""

from corpus_pipeline import with_language, without_benchmark_leaks, without_exact_copies, without_near_copies

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean pearl quartz river stone tidal".split()


def test_near_copies_of_rows_without_ids(spark):
    text = " ".join(WORDS * 3 + ["end"])
    rows = [(None, text), (7, text + " more"), (5, text), (None, " ".join(WORDS[::-1])), (None, "alone here"), (None, None), (9, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in without_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted(rows[2:], key=str)


def test_benchmark_leaks_of_rows_without_ids(spark, tmp_path):
    question = " ".join(WORDS)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, "so " + question), (None, "clean"), (3, question), (4, "clean too")], "doc_id long, text string")
    got = {tuple(r) for r in without_benchmark_leaks(spark, docs, str(tmp_path)).collect()}
    assert got == {(None, "clean"), (4, "clean too")}


def test_dropping_few_documents_moves_no_texts(spark):
    text = " ".join(WORDS * 3 + ["end"])
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "other")], "doc_id long, text string")
    kept = without_near_copies(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert with_language(spark, docs, "").count() == 2


def test_other_columns_come_back_as_they_were(spark, tmp_path):
    question = " ".join(WORDS)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "one text here", "en", "a", 7, "b"), (2, "another text there", "en", "c", 8, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _row string, number int, document string")
    for stage in (with_language, without_exact_copies, without_near_copies, without_benchmark_leaks):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == rows
