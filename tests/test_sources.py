"""Raw inputs at their edges: JSON text, rule lines, rule versions, tables in part files, lagging partitions."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from eventide.functions.json import is_one_object
from eventide.sources.access_log import parse_access_events, parse_transactions
from eventide.streaming import jobs
from eventide.streaming.io import CommittedBatches, table_stream

RECORDS = "topic string, kafkaPartition int, kafkaOffset long, kafkaTimestamp timestamp, value string"
NOON = dt.datetime(2025, 3, 3, 12)


def _event(device: str, **more) -> str:
    return json.dumps({"deviceId": device, "eventId": "activityView", "timestamp": 1, "properties": {"activity_id": "a"}} | more)


def test_a_record_is_valid_when_its_value_is_one_json_object(spark):
    good = _event("d")
    values = [good + "\n", " \t" + good + " ", good, good + good, good + "," + good, good + " junk}", "[" + good + "]", good[:-1], "", None, "5",
              good.replace('"', "'"), good + "]", good + "], [1", good + ",{}], [", good.replace('"timestamp": 1', '"timestamp": 1, "x": NaN')]
    rows = [("app-access", 0, i, NOON, v) for i, v in enumerate(values)]
    got = parse_access_events(spark.createDataFrame(rows, RECORDS)).select("gid").collect()
    assert sorted(r["gid"] for r in got) == ["app-access-0-0", "app-access-0-1", "app-access-0-2"]


def test_text_after_an_object_is_refused_everywhere(spark):
    assert not [t for t, ok in _objects(spark, ['{"a":1} x', '{"a":1}}', "{'a':1}", '{"a":1},{"b":2}', "[{}]", "1", "", None]).items() if ok]
    assert all(_objects(spark, ['{"a":1} ', "{}", '{"a":[{"b":null}]}']).values())


def _objects(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_one_object(F.col("t")).alias("ok"))
    return {r["t"]: r["ok"] for r in df.collect()}


def test_payment_lines_hold_utc_whatever_the_session_zone(spark):
    line = [("txn-events", 0, 1, NOON, "5,2025-03-03 12:00:00,1,2,CSH,3.50,0")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        got = parse_transactions(spark.createDataFrame(line, RECORDS)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["eventTime"] for r in got] == [1741003200000]


def test_a_lagging_partition_loses_nothing(spark):
    """One partition runs an hour behind, its records come in a later batch, and some are redelivered after a restart."""
    src, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    late = NOON - dt.timedelta(hours=1)
    batches = [[("app-access", 0, i, NOON, _event(f"d{i}")) for i in range(3)],
               [("app-access", 1, i, late, _event(f"e{i}")) for i in range(4)],
               [("app-access", 0, 1, NOON, _event("d1")), ("app-access", 1, 2, late, _event("e2")), ("app-access", 1, 4, late, _event("e4"))]]
    for rows in batches:  # a table in several part files
        spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(f"{src}/access_records.parquet")
        records = table_stream(spark, src, "access_records", max_files_per_trigger=1)
        jobs.stream_pv(records, f"{out}/pv", f"{out}/checkpoint").awaitTermination()
    got = jobs.latest_updates(CommittedBatches(f"{out}/pv").read(spark), ["activity_id", "eventId"]).collect()
    assert [r["pv"] for r in got] == [8]
