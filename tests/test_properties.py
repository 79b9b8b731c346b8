"""Properties: random inputs with ties and nulls against brute force, and answers that do
not depend on partition counts or chunk sizes."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.ordered import Running, running_aggregates, with_previous
from eventide.operators.trailing import trailing_values
from eventide.plans import behaviour, live
from tests.conftest import data_dir

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 9))),
                min_size=1, max_size=40)


def _brute(rows, w):
    out = {}
    for i, (k, t, v) in enumerate(rows):
        frame = [x[2] for j, x in enumerate(rows) if x[0] == k and t - w <= x[1] and (x[1], j) <= (t, i) and x[2] is not None]
        out[i] = (sum(frame) if frame else None, len(frame), min(frame) if frame else None, max(frame) if frame else None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, w=st.sampled_from([1, 5, 16, 32, 48]))
def test_trailing_values_equal_brute_force(spark, rows, w):
    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(rows)], "k string, t long, id long, v long")
    got = {r["id"]: (r["w_sum"], r["w_count"], r["w_min"], r["w_max"])
           for r in trailing_values(df, ["k"], "t", "id", F.col("v"), w).collect()}
    assert got == _brute(rows, w)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ts=st.lists(st.integers(0, 500), min_size=1, max_size=60), chunk=st.sampled_from([1, 7, 100, 10_000]))
def test_running_aggregates_do_not_depend_on_chunks(spark, ts, chunk):
    rows = [("d" if i % 4 else "e", t, i, (i * 7) % 5) for i, t in enumerate(ts)]
    df = spark.createDataFrame(rows, "d string, t long, id long, v long")
    specs = [Running("n", F.lit(1).cast("long")), Running("s", F.col("v")), Running("mx", F.col("v"), "max", False)]
    got = {r["id"]: (r["n"], r["s"], r["mx"]) for r in running_aggregates(df, ["d"], "t", "id", specs, chunk).collect()}
    for d in ("d", "e"):
        mine = sorted((t, i, v) for dd, t, i, v in rows if dd == d)
        for pos, (t, i, v) in enumerate(mine):
            before = [x[2] for x in mine[:pos]]
            assert got[i] == (pos + 1, sum(x[2] for x in mine[: pos + 1]), max(before) if before else None)


def test_previous_row_is_the_lag(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("xyz"), rnd.randint(0, 30), i) for i in range(200)]
    df = spark.createDataFrame(rows, "d string, t long, id long")
    got = {r["id"]: r["prev_id"] for r in with_previous(df, ["d"], "t", "id", ["id"], chunk_ms=4).collect()}
    for d in "xyz":
        mine = sorted((t, i) for dd, t, i in rows if dd == d)
        for a, b in zip([None] + mine, mine):
            assert got[b[1]] == (a[1] if a else None)


def test_answers_do_not_depend_on_partition_count(spark):
    base = data_dir("sf0.01")
    jobs = [behaviour.rules_match_job, behaviour.sequence_depth_job, live.audience_running_job, live.anchor_leaderboard_job]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, j(spark, base).collect()), key=repr) for j in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["d", "e"]), st.integers(0, 60), st.sampled_from(["p", "q", "r", None])),
                     min_size=1, max_size=40), w=st.sampled_from([0, 3, 10]))
def test_trailing_distinct_equals_brute_force(spark, rows, w):
    from eventide.operators.patterns import trailing_distinct

    df = spark.createDataFrame([(i, d, t, {"product_id": p} if p else {}) for i, (d, t, p) in enumerate(rows)],
                               "recordId long, deviceId string, timeStamp long, properties map<string,string>")
    got = {r["recordId"]: r["n"] for r in trailing_distinct(df, F.col("properties")["product_id"], w, "n").collect()}
    expected = {i: len({p for dd, tt, p in rows if dd == d and t - w <= tt <= t and p})
                for i, (d, t, p) in enumerate(rows) if p}
    assert got == expected


def _visits_brute(rows, gap):
    out = {}
    for dev in {d for d, _, _ in rows}:
        mine = sorted((t, g, e) for g, (d, e, t) in enumerate(rows) if d == dev)
        entered, last = False, None
        visits = 0
        for t, _, e in mine:
            if e == "liveEnter":
                if not entered:
                    visits, entered = visits + 1, True
                elif last is not None and last[0] == "liveLeave" and t - last[1] >= gap:
                    visits += 1
            last = (e, t)
        out[dev] = visits
    return sum(out.values())


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["u", "v", "w"]), st.sampled_from(["liveEnter", "liveLeave"]),
                               st.integers(0, 100)), min_size=1, max_size=30))
def test_visits_equal_brute_force(spark, rows):
    from eventide.operators import live

    df = spark.createDataFrame([(f"g{i:03d}", d, e, t, "a") for i, (d, e, t) in enumerate(rows)],
                               "gid string, deviceId string, eventId string, timestamp long, anchor_id string")
    got = live.audience_visits(df, gap_ms=30).first()
    enters = sum(1 for _, e, _ in rows if e == "liveEnter")
    assert got["visits"] == _visits_brute(rows, 30)
    assert got["online"] == enters - (len(rows) - enters)
    assert got["uv"] == len({d for d, e, _ in rows if e == "liveEnter"})


def test_trailing_values_send_each_key_once(spark):
    df = spark.createDataFrame([("a", 1, 1, 2)], "k string, t long, id long, v long")
    out = trailing_values(df, ["k"], "t", "id", F.col("v"), 10)
    assert out.columns[:4] == df.columns
    assert "struct(k," not in out._jdf.queryExecution().analyzed().toString()
