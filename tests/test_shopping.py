"""Products viewed together, purchase propensity and filling of geocoder replies."""

import duckdb
import pytest
from pyspark.sql import functions as F

from eventide.functions.localtime import utc_ms
from eventide.operators.propensity import propensity
from eventide.operators.recommendations import often_together
from eventide.plans import common, shopping
from tests.conftest import data_dir

CUT = utc_ms("2025-03-10 00:00:00")


def test_large_baskets_are_counted_whole(spark):
    """Baskets cut into blocks of three items give the same pairs as plain counting."""
    held = {b: [f"p{(b * 7 + i * i) % 40:02d}" for i in range(b * 5)] for b in range(8)}
    rows = [(b, p) for b, items in held.items() for p in items] + [(None, "p01"), (1, None), (3, "p02"), (3, "p02")]
    held[3].append("p02")
    got = often_together(spark.createDataFrame(rows, "basket int, p string"), ["basket"], F.col("p"), 5, block_items=3).collect()
    sets = [set(v) for v in held.values()]
    items = sorted(set().union(*sets))
    expected = set()
    for a in items:
        shared = sorted((-sum(a in s and b in s for s in sets), b) for b in items if b != a)
        n = sum(a in s for s in sets)
        expected |= {(a, i + 1, b, -c, -c / n) for i, (c, b) in enumerate(x for x in shared if x[0] < 0) if i < 5}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_no_views_recommend_nothing(spark):
    assert often_together(spark.createDataFrame([], "b int, p string"), ["b"], F.col("p")).collect() == []


def test_propensity_ranks_later_buyers_higher(spark):
    base = data_dir("sf0.1")
    scores = {r["deviceId"]: r["score"] for r in shopping.purchase_propensity_job(spark, base).collect()}
    path = f"{base}/device_events.parquet"
    known = {r[0] for r in duckdb.sql(f"SELECT DISTINCT deviceId FROM '{path}' WHERE timeStamp < {CUT}").fetchall()}
    assert set(scores) == known and all(0 <= s <= 1 for s in scores.values())
    buyers = {r[0] for r in duckdb.sql(f"SELECT DISTINCT deviceId FROM '{path}' WHERE eventId = 'payOrder' AND timeStamp >= {CUT} "
                                       f"AND timeStamp < {CUT + 7 * 86_400_000}").fetchall()}
    yes, no = [s for d, s in scores.items() if d in buyers], [s for d, s in scores.items() if d not in buyers]
    right = sum((a > b) + (a == b) / 2 for a in yes for b in no)
    assert right / (len(yes) * len(no)) >= 0.6


def test_propensity_reads_nothing_after_the_cut(spark):
    events = common.device_events(spark, data_dir("sf0.001"), ["recordId", "deviceId", "eventId", "timeStamp"])
    later = events.where(F.col("timeStamp") >= CUT).withColumn("eventId", F.lit("payOrder"))
    a = {r[0]: r[1] for r in propensity(events.where(F.col("timeStamp") < CUT), shopping.BUYING, CUT).collect()}
    b = {r[0]: r[1] for r in propensity(events.unionByName(later), shopping.BUYING, CUT).collect()}
    assert a.keys() == b.keys() and all(abs(a[d] - b[d]) < 0.001 for d in a)


def test_propensity_without_earlier_devices(spark):
    one = spark.createDataFrame([("d", "search", CUT - 5)], "deviceId string, eventId string, timeStamp long")
    assert [tuple(r) for r in propensity(one, shopping.BUYING, CUT).collect()] == [("d", 0.5)]
    assert propensity(one.limit(0), shopping.BUYING, CUT).collect() == []
