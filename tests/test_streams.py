"""Streams over several micro-batches and restarts equal the batch answers."""

import datetime
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventide.plans import behaviour, live
from eventide.streaming import jobs
from eventide.streaming.io import CommittedBatches, table_stream
from tests.conftest import data_dir

BASE = "sf0.01"


def _split(spark, name, order_col, parts, folder, repeat_last=False):
    """Writes table ``name`` as ``parts`` files in ``order_col`` order, one append per file."""
    df = spark.read.parquet(f"{data_dir(BASE)}/{name}.parquet")
    if dict(df.dtypes)[order_col] == "timestamp":
        df = df.withColumn("_o", F.unix_micros(order_col))
    else:
        df = df.withColumn("_o", F.col(order_col))
    order_col = "_o"
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        df.filter(cond).drop("_o").coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
    if repeat_last:
        df.filter(F.col(order_col) > bounds[-1]).drop("_o").coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_exactly_once_sink_keeps_every_input_row_once(spark):
    src, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(spark, "device_events", "recordId", 3, src)
    for _ in range(2):
        ev = table_stream(spark, src, "device_events", max_files_per_trigger=1)
        jobs.exactly_once_sink(ev, f"{out}/target", f"{out}/ck").awaitTermination()
    got = CommittedBatches(f"{out}/target").read(spark)
    raw = spark.read.parquet(f"{data_dir(BASE)}/device_events.parquet")
    assert got.count() == raw.count()
    assert got.select("batch_id").distinct().count() == 3


def test_pv_uv_stream_over_batches_equals_batch(spark):
    src, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(spark, "access_records", "kafkaOffset", 3, src)
    rec = table_stream(spark, src, "access_records", max_files_per_trigger=1)
    jobs.stream_pv(rec, f"{out}/pv", f"{out}/ck_pv").awaitTermination()
    rec = table_stream(spark, src, "access_records", max_files_per_trigger=1)
    jobs.stream_uv(rec, f"{out}/uv", f"{out}/ck_uv").awaitTermination()
    keys = ["activity_id", "eventId"]
    pv = jobs.latest_updates(CommittedBatches(f"{out}/pv").read(spark), keys)
    uv = jobs.latest_updates(CommittedBatches(f"{out}/uv").read(spark), keys)
    got = {(r["activity_id"], r["eventId"], r["uv"], r["pv"]) for r in pv.join(uv, keys).collect()}
    expected = {(r["activity_id"], r["eventId"], r["uv"], r["pv"]) for r in live.pv_uv_job(spark, data_dir(BASE)).collect()}
    assert got == expected and got


def test_audience_stream_over_batches_equals_batch(spark):
    src, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(spark, "access_records", "kafkaTimestamp", 4, src)
    rec = table_stream(spark, src, "access_records", max_files_per_trigger=1)
    jobs.stream_audience(rec, f"{out}/audience", f"{out}/ck").awaitTermination()
    deltas = CommittedBatches(f"{out}/audience").read(spark, "deltas")
    got = {(r["anchor_id"], r["online"], r["uv"]) for r in jobs.audience_totals(deltas).collect()}
    totals = jobs.latest_updates(CommittedBatches(f"{out}/audience").read(spark, "totals"), ["anchor_id"])
    assert got == {(r["anchor_id"], r["online"], r["uv"]) for r in totals.collect()}
    expected = {(r["anchor_id"], r["online"], r["uv"])
                for r in live.audience_visits_job(spark, data_dir(BASE)).collect()}
    assert got == expected and got


def test_audience_changes_go_on_from_where_devices_stood(spark):
    from eventide.operators.live import audience_changes
    minute = 60_000
    # Made-up visits: one device comes back after 29 minutes, then after 30, in a later batch.
    visits = [("liveEnter", 0), ("liveLeave", 1), ("liveEnter", 30), ("liveLeave", 40), ("liveEnter", 70), ("liveEnter", 71)]
    rows = [("a", "d", kind, at * minute, "t", 0, n, datetime.datetime(2025, 3, 3, 0, n)) for n, (kind, at) in enumerate(visits)]
    schema = "anchor_id string, deviceId string, eventId string, timestamp long, topic string, kafkaPartition int, kafkaOffset long, kafkaTimestamp timestamp"
    whole = audience_changes(spark.createDataFrame(rows, schema))
    assert "Pandas" not in whole._jdf.queryExecution().executedPlan().toString()
    counts = ["online", "uv", "pv", "visits"]
    assert tuple(whole.select(*counts).first()) == (2, 1, 4, 2)
    for cut in range(1, len(rows)):
        first = audience_changes(spark.createDataFrame(rows[:cut], schema))
        then = audience_changes(spark.createDataFrame(rows[cut:], schema), first.withColumn("batch_id", F.lit(0)))
        assert [a + b for a, b in zip(first.select(*counts).first(), then.select(*counts).first())] == [2, 1, 4, 2]


def test_behaviour_stream_over_batches_equals_batch(spark):
    src, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(spark, "device_events", "recordId", 3, src, repeat_last=True)
    base = data_dir(BASE)
    for _ in range(2):
        ev = table_stream(spark, src, "device_events", max_files_per_trigger=1)
        jobs.behaviour_rule_stream(ev, f"{base}/device_profiles.parquet", f"{base}/rule_changes.parquet",
                                   f"{out}/store", f"{out}/ck").awaitTermination()
    got = {(r["rule_name"], r["recordId"]) for r in CommittedBatches(f"{out}/store").read(spark, "matches").collect()}
    expected = {(r["rule_name"], r["recordId"]) for r in behaviour.rules_match_by_arrival(spark, base).collect()}
    assert got == expected and got


def _within(approx, exact, rel=0.05):
    return abs(approx - exact) <= rel * exact


def test_approximate_uv_within_five_percent(spark):
    from eventide.plans import streams

    base = data_dir(BASE)
    exact = {(r["activity_id"], r["eventId"]): (r["uv"], r["pv"]) for r in live.pv_uv_job(spark, base).collect()}
    for job in (live.pv_uv_approx_job, streams.pv_uv_approx_stream_job):
        got = {(r["activity_id"], r["eventId"]): (r["uv"], r["pv"]) for r in job(spark, base).collect()}
        assert set(got) == set(exact)
        for k, (uv, pv) in got.items():
            assert pv == exact[k][1] and _within(uv, exact[k][0]), (job.__name__, k, uv, exact[k])


def test_streamed_windows_equal_batch_counts(spark):
    from eventide.plans import streams

    base = data_dir(BASE)
    key = ["eventId", "category_id", "product_id", "window_start"]
    batch = {tuple(r[k] for k in key): r["n"] for r in live.item_window_counts_job(spark, base).collect()}
    streamed = {tuple(r[k] for k in key): r["n"] for r in streams.stream_item_counts_job(spark, base).collect()}
    assert streamed and all(batch[k] == n for k, n in streamed.items())
    top_key = ["eventId", "category_id", "window_start", "rank"]
    top_batch = {tuple(r[k] for k in top_key): (r["product_id"], r["n"]) for r in live.hot_items_job(spark, base).collect()}
    top_stream = {tuple(r[k] for k in top_key): (r["product_id"], r["n"])
                  for r in streams.hot_items_stream_job(spark, base).collect()}
    assert top_stream and all(top_batch[k] == v for k, v in top_stream.items())


def test_gift_leaderboard_stream_over_batches_equals_batch(spark):
    src, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(spark, "access_records", "kafkaOffset", 3, src)
    base = data_dir(BASE)
    rec = table_stream(spark, src, "access_records", max_files_per_trigger=1)
    jobs.gift_leaderboard_stream(rec, f"{base}/gift_versions.parquet", f"{out}/priced", f"{out}/boards",
                                 f"{out}/ck").awaitTermination()
    boards = CommittedBatches(f"{out}/boards").read(spark)
    last = boards.agg(F.max("batch_id")).first()[0]
    got = {(r["rank"], r["anchor_id"], r["points"]) for r in boards.filter(F.col("batch_id") == last).collect()}
    expected = {(r["rank"], r["anchor_id"], r["points"]) for r in live.anchor_leaderboard_job(spark, base).collect()}
    assert got == expected and got


def test_no_board_is_lost_when_a_batch_stops_between_its_commits(spark, monkeypatch):
    src, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(spark, "access_records", "kafkaTimestamp", 2, src)
    commit, calls = CommittedBatches.commit, []

    def stopping(self, session, batch_id):
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("made-up crash between two commits")
        commit(self, session, batch_id)
    monkeypatch.setattr(CommittedBatches, "commit", stopping)

    def run():
        records = table_stream(spark, src, "access_records", max_files_per_trigger=1)
        jobs.gift_leaderboard_stream(records, f"{data_dir(BASE)}/gift_versions.parquet", f"{out}/priced", f"{out}/boards",
                                     f"{out}/ck").awaitTermination()
    with pytest.raises(StreamingQueryException):
        run()
    run()
    boards = CommittedBatches(f"{out}/boards").read(spark)
    assert {r["batch_id"] for r in boards.select("batch_id").distinct().collect()} == {0, 1}
    last = boards.where("batch_id = 1").select("anchor_id", "points").collect()
    assert {tuple(r) for r in last} == {tuple(r) for r in live.anchor_leaderboard_job(spark, data_dir(BASE)).select("anchor_id", "points").collect()}


def test_seen_ranges_equal_a_set_of_numbers():
    import random

    import numpy as np

    from eventide.streaming.seen import merged, unseen

    rng = random.Random(3)
    ranges, seen = np.empty((0, 2), "<i8"), set()
    for _ in range(300):
        numbers = np.array([rng.randrange(-1, 400) for _ in range(rng.randrange(1, 9))], "<i8")
        new = numbers[unseen(ranges, numbers)]
        assert sorted(new) == sorted(set(numbers.tolist()) - seen)
        if len(new):
            ranges = merged(ranges, np.sort(new))
        seen |= set(numbers.tolist())
        assert [n for lo, hi in ranges for n in range(lo, hi)] == sorted(seen)
        assert all(hi < lo for (_, hi), (lo, _) in zip(ranges, ranges[1:]))


def test_ingest_goes_on_after_a_restart(spark):
    src, out = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topics = ("app-access", "web-access", "txn-events")
    for _ in range(2):  # the second time every record is delivered again in new files
        spark.read.parquet(f"{data_dir('sf0.001')}/access_records.parquet").write.mode("append").parquet(f"{src}/access_records")
        rec = table_stream(spark, src, "access_records", max_files_per_trigger=1)
        jobs.ingest_records(rec, topics, f"{out}/records", f"{out}/ck").awaitTermination()
    got = sorted(r["gid"] for r in CommittedBatches(f"{out}/records").read(spark).collect())
    assert got == sorted(r["gid"] for r in live.log_ingest_job(spark, data_dir("sf0.001")).collect()) and got
