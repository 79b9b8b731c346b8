"""Small hand-made inputs with odd rows: ties, repeats, gaps, nulls and edges."""

from decimal import Decimal

from pyspark.sql import functions as F

from eventide.functions.conditions import Condition
from eventide.operators import items, live
from eventide.operators.counts import condition_counts, counts_long
from eventide.operators.ordered import global_rank
from eventide.operators.patterns import contiguous_sequences, not_followed_by, not_preceded_by, streaks
from eventide.sources.access_log import split_access

EVENT_SCHEMA = "recordId long, deviceId string, eventId string, timeStamp long, properties map<string,string>"


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_counts_follow_properties_and_report_zeros(spark):
    ev = _events(spark, [(1, "d", "010", 0, {"p1": "v1"}), (2, "d", "010", 0, {"p1": "v2"}),
                         (3, "d", "020", 0, {"p2": "v3"}), (4, "d", "020", 0, {"p2": "v3", "p3": "v4"}),
                         (5, "e", "999", 0, None)])
    conds = {"a": Condition.of("010", {"p1": "v1"}), "b": Condition.of("020", {"p2": "v3"})}
    got = {(r["deviceId"], r["condition"]): r["n"] for r in counts_long(condition_counts(ev, conds), ["a", "b"]).collect()}
    assert got == {("d", "a"): 1, ("d", "b"): 2, ("e", "a"): 0, ("e", "b"): 0}


def _live(spark, rows):
    return spark.createDataFrame([(f"g{i:03d}", dev, et, ts, "a1") for i, (dev, et, ts) in enumerate(rows)],
                                 "gid string, deviceId string, eventId string, timestamp long, anchor_id string")


def test_visits_merge_short_gaps(spark):
    m = 60_000
    rows = [("u", "liveEnter", 0), ("u", "liveLeave", 60 * m), ("u", "liveEnter", 89 * m),
            ("u", "liveLeave", 90 * m), ("u", "liveEnter", 120 * m)]
    r = live.audience_visits(_live(spark, rows)).first()
    assert (r["visits"], r["uv"], r["online"]) == (2, 1, 1)


def test_leave_without_enter_goes_negative(spark):
    r = live.audience_running(_live(spark, [("u", "liveLeave", 5)])).first()
    assert (r["online"], r["uv"], r["pv"]) == (-1, 0, 0)


def test_event_falls_in_four_sliding_windows(spark):
    prod = spark.createDataFrame([("g", "d", "productView", 21_000, "p", "c")],
                                 "gid string, deviceId string, eventId string, timestamp long, product_id string, category_id string")
    starts = sorted(r["window_start"].second for r in items.window_counts(prod, 20, 5).collect())
    assert starts == [5, 10, 15, 20]


def test_parse_splits_valid_and_dead_letters(spark):
    # made-up access records for the test, including broken text
    lines = spark.createDataFrame(
        [("t-0-1", '{"deviceId":"d","eventId":"e","timestamp":"17","properties":{"n":1}}'), ("t-0-2", "{x"),
         ("t-0-3", ""), ("t-0-4", None), ("t-0-5", '{"deviceId":12,"eventId":"e","timestamp":1}'),
         ("t-0-6", '{"deviceId":"d","eventId":"e","timestamp":"1.5"}')], "gid string, line string")
    good, bad = split_access(lines)
    g = good.collect()
    assert [(r["gid"], r["timestamp"], r["properties"]) for r in g] == [("t-0-1", 17, {"n": "1"})]
    assert sorted(r["gid"] for r in bad.collect()) == ["t-0-2", "t-0-3", "t-0-4", "t-0-5", "t-0-6"]


def test_absence_patterns(spark):
    h = 3_600_000
    ev = _events(spark, [(1, "d", "addCart", 0, {}), (2, "d", "payOrder", 10, {}), (3, "d", "payOrder", 30 * h, {}),
                         (4, "d", "addCart", 31 * h, {}), (5, "d", "submitOrder", 31 * h + h, {}),
                         (6, "d", "addCart", 40 * h, {})])
    np_ = sorted(r["recordId"] for r in not_preceded_by(ev, Condition.of("payOrder"), Condition.of("addCart"), 24 * h).collect())
    assert np_ == [3]
    nf = sorted(r["recordId"] for r in not_followed_by(ev, Condition.of("addCart"), Condition.of("submitOrder"),
                                                           h, 40 * h).collect())
    assert nf == [1]


def test_contiguity_and_streaks(spark):
    seq = ["A", "B", "C", "A", "X", "B", "C", "K", "K", "K", "A", "B", "C", "K", "K"]
    ev = _events(spark, [(i, "d", t, i, {}) for i, t in enumerate(seq)])
    occ = contiguous_sequences(ev, [Condition.of("A"), Condition.of("B"), Condition.of("C")]).collect()
    assert sorted(r["first_recordId"] for r in occ) == [0, 10]
    runs = streaks(ev, Condition.of("K"), 3).collect()
    assert [(r["start_recordId"], r["end_recordId"], r["length"]) for r in runs] == [(7, 9, 3)]


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("v"), F.col("id").cast("string").alias("k"))
    ranked = global_rank(df, [F.col("v").desc(), F.col("k").asc()], partitions=7).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 1001))
    top = min(ranked, key=lambda r: r["rank"])
    assert top["v"] == 36 and top["k"] == str(min((i for i in range(1000) if i % 37 == 36), key=str))
