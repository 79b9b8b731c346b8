"""Random condition trees against a direct evaluation of each device."""

import collections
import random

import pandas as pd
import pytest
from eventide.plans.behaviour import campaign_audiences_job
from tests import brute
from tests.conftest import data_dir


def _tree(pick: random.Random, depth: int) -> dict:
    if depth and pick.random() < 0.7:
        return {pick.choice(["all", "any", "none"]): [_tree(pick, depth - 1) for _ in range(pick.randint(0, 3))]}
    types = ["search", "productView", "productClick", "addCart", "payOrder", "pageView"]
    kind = pick.choice(["tag", "event", "event", "steps"])
    if kind == "tag":
        return {"tag": pick.choice(["gender", "city_tier", "member_level"]), "is": pick.choice(["1", "2", "gold", "f", "female"])}
    if kind == "steps":
        return {"steps": [pick.choice(types) for _ in range(pick.randint(0, 3))]}
    node = {"event": pick.choice(types)}
    for key, value in (("min", pick.randint(0, 4)), ("max", pick.randint(0, 20)), ("from", 1741200000000), ("to", 1741900000000)):
        if pick.random() < 0.5:
            node[key] = value
    if node["event"] == "pageView" and pick.random() < 0.5:
        node["props"] = {"page_id": "live_hall"}
    return node


def _holds(node: dict, tags: dict, events: list[tuple]) -> bool:
    if "tag" in node:
        return (tags or {}).get(node["tag"]) == node["is"]
    if "event" in node:
        n = sum(e == node["event"] and node.get("from", 0) <= t <= node.get("to", 1 << 60)
                and all((props or {}).get(k) == v for k, v in node.get("props", {}).items()) for e, t, props in events)
        return node.get("min", 0) <= n <= node.get("max", 1 << 60)
    if "steps" in node:
        left = list(node["steps"])
        for e, _, _ in events:
            if left and e == left[0]:
                left.pop(0)
        return not left
    kind, children = next(iter(node.items()))
    found = [_holds(c, tags, events) for c in children]
    return {"all": all(found), "any": any(found), "none": not any(found)}[kind]


def test_random_trees_equal_a_direct_evaluation(spark):
    base = data_dir("sf0.001")
    pick = random.Random(1)
    trees = {f"c{i}": _tree(pick, 3) for i in range(12)}
    profiles = {r["deviceId"]: dict(r["tags"] or []) for r in pd.read_parquet(f"{base}/device_profiles.parquet").to_dict("records")}
    events = collections.defaultdict(list)
    for r in brute.load_events(base).to_dict("records"):
        events[r["deviceId"]].append((r["eventId"], r["timeStamp"], r["properties"]))
    expected = {(name, d) for name, tree in trees.items() for d in profiles.keys() | events.keys() if _holds(tree, profiles.get(d), events[d])}
    got = [tuple(r) for r in campaign_audiences_job(spark, base, trees).collect()]
    assert set(got) == expected and len(got) == len(expected) > 0
