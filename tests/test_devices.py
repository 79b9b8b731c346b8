"""Incidents, effects of rules, messages and groups of parties against plain Python over the same rows."""

from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F
from eventide.operators import profiles
from eventide.operators.parties import cores


def _peeled(pairs):
    """Cores by taking away the party with fewest partners, one at a time."""
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    partners, found, k = {a: len(n) for a, n in near.items()}, {}, 0
    while near:
        a = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[a]))
        found[a] = (partners[a], k)
        for b in near.pop(a):
            near[b].discard(a)
    return found


def test_cores_of_small_groups(spark):
    pairs = [(a, b) for a in range(4) for b in range(a)] + [(9, 0), (0, 9), (7, 7)] + [(i, i + 1) for i in range(20, 30)]
    links = spark.createDataFrame(pairs, "a long, b long")
    assert {r["party"]: (r["partners"], r["core"]) for r in cores(links).collect()} == _peeled(pairs)
    assert cores(links.where("false")).collect() == []


def test_values_of_parties_do_not_pass_through_the_driver(spark, monkeypatch):
    from eventide.operators import parties

    plans, stored = [], parties.stored
    monkeypatch.setattr(parties, "stored", lambda df, job: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or stored(df, job))
    cores(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "a long, b long")).collect()
    joins = [p for p in plans if "Join" in p]
    assert joins and not [p for p in joins if "Broadcast" in p]


def test_refreshing_twice_changes_nothing(spark):
    old = spark.createDataFrame([("a", {"orders": "9", "city": None}), ("b", {"x": "1"})], "deviceId string, tags map<string,string>")
    new = spark.createDataFrame([("a", {"orders": "1"}), ("c", {"orders": "0"})], "deviceId string, computed map<string,string>")
    once = profiles.refreshed(old, new)
    twice = profiles.refreshed(once, new)
    expected = {"a": {"orders": "1", "city": None}, "b": {"x": "1"}, "c": {"orders": "0"}}
    assert {r[0]: r[1] for r in once.collect()} == expected == {r[0]: r[1] for r in twice.collect()}
