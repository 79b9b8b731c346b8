"""Behaviour rules from change data capture, against a Python brute force."""

from eventide.plans import behaviour, streams
from tests import brute
from tests.conftest import data_dir

BASE = "sf0.01"


def test_active_rules_follow_every_change(spark):
    base = data_dir(BASE)
    expected = brute.final_rules(brute.cdc_changes(base))
    got = {r["rule_name"] for r in behaviour.active_rules_job(spark, base).collect()}
    assert got == set(expected) and got


def test_rules_match_equals_brute_force(spark):
    base = data_dir(BASE)
    rules = brute.final_rules(brute.cdc_changes(base))
    expected = brute.rule_matches(brute.load_events(base), brute.profiles(base), rules)
    got = {(r["rule_name"], r["recordId"]) for r in behaviour.rules_match_job(spark, base).collect()}
    assert got == expected and got


def test_rule_match_is_rules_match_of_one_rule(spark):
    base = data_dir(BASE)
    one = {(r["rule_name"], r["recordId"]) for r in behaviour.rule_match_job(spark, base).collect()}
    every = {(r["rule_name"], r["recordId"]) for r in behaviour.rules_match_job(spark, base).collect()}
    assert one and one == {m for m in every if m[0] == "cart_then_pay"}


def test_arrival_order_matching_equals_brute_force(spark):
    base = data_dir(BASE)
    versions = brute.rule_versions(brute.cdc_changes(base))
    expected = brute.rule_matches(brute.load_events(base), brute.profiles(base), {}, by_arrival_versions=versions)
    got = {(r["rule_name"], r["recordId"]) for r in behaviour.rules_match_by_arrival(spark, base).collect()}
    assert got == expected and got


def test_behaviour_rule_stream_equals_arrival_batch(spark):
    base = data_dir(BASE)
    stream = {(r["rule_name"], r["recordId"]) for r in streams.behaviour_rule_stream_job(spark, base).collect()}
    batch = {(r["rule_name"], r["recordId"]) for r in behaviour.rules_match_by_arrival(spark, base).collect()}
    assert stream == batch and stream


def _int_or_none(x):
    return int(x) if isinstance(x, str) and x.isdigit() else None


def test_cdc_decode_rows_equal_brute_force(spark):
    base = data_dir(BASE)
    expected = {(c["es"], c["idx"], c["type"], _int_or_none(c.get("id")), c.get("rule_name"),
                 _int_or_none(c.get("rule_status")), c.get("rule_version")) for c in brute.cdc_changes(base)
                if c is not None}
    got = {(r["es"], r["rowIndex"], r["changeType"], r["id"], r["rule_name"], r["rule_status"], r["rule_version"])
           for r in behaviour.cdc_decode_job(spark, base).collect()}
    assert got == expected and got


def test_active_rule_rows_equal_brute_force(spark):
    import datetime as dt
    base = data_dir(BASE)
    rules = {}
    for c in brute.cdc_changes(base):
        name = c.get("rule_name")
        if name is None or c["type"] not in ("INSERT", "UPDATE", "DELETE"):
            continue
        if c["type"] in ("INSERT", "UPDATE") and c.get("rule_status") == "1":
            rules[name] = c
        else:
            rules.pop(name, None)
    expected = {(n, int(c["id"]), c["rule_version"], c["rule_code"],
                 dt.datetime.fromtimestamp(c["es"] / 1000, dt.timezone.utc).replace(tzinfo=None))
                for n, c in rules.items() if brute._code_ok(c["rule_code"])}
    got = {(r["rule_name"], r["rule_id"], r["rule_version"], r["rule_code"], r["changed_at"])
           for r in behaviour.active_rules_job(spark, base).collect()}
    assert got == expected and got
