"""Behaviour jobs over the event history: conditions, counts, sequences and rules."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.conditions import Condition, predicate
from eventide.functions.localtime import DAY_MS, local_date, utc_ms
from eventide.operators.audiences import AudienceTrees, audiences
from eventide.operators.behaviour_rules import MAX_RULES, evaluate_rules, rule_effects, rule_vocabulary
from eventide.operators.small import collect_small
from eventide.operators.counts import condition_counts, counts_long, counts_meet, merge_counts
from eventide.operators.events import profile_filter
from eventide.operators.sequences import (depth_per_entity, funnel_columns, resume_sequence_depths,
                                          sequence_depths, step_events)
from eventide.plans.common import DATA_START_MS, LOCAL_ZONE, all_devices, device_events
from eventide.session import run_folder
from eventide.sources.rule_changes import active_rules, cdc_decode, rule_definitions
from eventide.sources.tables import read_table

SHOPPING_STEPS = [Condition.of("productView"), Condition.of("addCart"),
                  Condition.of("submitOrder"), Condition.of("payOrder")]


def match_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product views of category c07 between 5 and 9 March (UTC, both ends included)."""
    cond = Condition.of("productView", {"category_id": "c07"},
                        utc_ms("2025-03-05 00:00:00"), utc_ms("2025-03-09 23:59:59.999"))
    ev = device_events(spark, base_dir, where=predicate(cond), prop_keys=["category_id"])
    return ev.select("recordId", "deviceId", "timeStamp")


def profile_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of gold members living in tier-1 cities."""
    ev = device_events(spark, base_dir, ["recordId", "deviceId"])
    profiles = read_table(spark, base_dir, "device_profiles")
    return profile_filter(ev, profiles, {"member_level": "gold", "city_tier": "1"})


ACTION_CONDITIONS = {
    "c1": Condition.of("productView"),
    "c2": Condition.of("addCart"),
    "c3": Condition.of("search"),
    "c4": Condition.of("pageView", {"page_id": "home"}),
}


def action_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and condition, the number of matching events (zeros included)."""
    ev = device_events(spark, base_dir, prop_keys=["page_id"])
    wide = condition_counts(ev, ACTION_CONDITIONS)
    return counts_long(wide, list(ACTION_CONDITIONS))


def count_conditions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each device viewed products at least 5 times and added to cart at least twice."""
    conds = {"n_view": Condition.of("productView", range_start=DATA_START_MS, min_count=5),
             "n_cart": Condition.of("addCart", range_start=DATA_START_MS, min_count=2)}
    wide = condition_counts(device_events(spark, base_dir, ["recordId", "deviceId", "eventId", "timeStamp"]), conds)
    return wide.select("deviceId", "n_view", "n_cart", counts_meet(wide, conds).alias("ok"))


def sequence_depth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Progress of every device through view, cart, order, pay."""
    ev = device_events(spark, base_dir, prop_keys=[], event_types=[s.event_id for s in SHOPPING_STEPS])
    devices = all_devices(spark, base_dir)
    d = depth_per_entity(ev, SHOPPING_STEPS, ["deviceId"], devices)
    return d.select("deviceId", "depth", (F.col("depth") == len(SHOPPING_STEPS)).alias("ok"))


def funnel_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel flags per device over 3 to 9 March (UTC)."""
    lo, hi = utc_ms("2025-03-03 00:00:00"), utc_ms("2025-03-09 23:59:59.999")
    steps = [Condition.of(s.event_id, range_start=lo, range_end=hi) for s in SHOPPING_STEPS]
    in_range = F.col("timeStamp").between(lo, hi) & F.col("eventId").isin([s.event_id for s in steps])
    ev = device_events(spark, base_dir, where=in_range, prop_keys=[])
    devices = ev.select("deviceId").distinct()
    d = depth_per_entity(ev, steps, ["deviceId"], devices)
    return d.select("deviceId", *funnel_columns(F.col("depth"), len(steps)))


def funnel_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per local day, how many devices reach each step of the shopping sequence that day."""
    ev = device_events(spark, base_dir, ["recordId", "deviceId", "eventId", "timeStamp", "properties"],
                       prop_keys=[]).withColumn("date", local_date("timeStamp", LOCAL_ZONE))
    ent = ["deviceId", "date"]
    depths = sequence_depths(step_events(ev, SHOPPING_STEPS, ent), ent, len(SHOPPING_STEPS))
    days = ev.select("date").distinct()
    steps = days.select("date", F.explode(F.sequence(F.lit(1), F.lit(len(SHOPPING_STEPS)))).alias("step"))
    reached = (depths.select("date", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("step"))
               .groupBy("date", "step").agg(F.count(F.lit(1)).alias("devices")))
    return (steps.join(reached, ["date", "step"], "left")
            .select("date", F.col("step").cast("int").alias("step"),
                    F.coalesce("devices", F.lit(0)).cast("long").alias("devices")))


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def sequence_resume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shopping-sequence progress stored at 10 March, continued with newer events only."""
    cut = utc_ms("2025-03-10 00:00:00")
    folder = run_folder(spark, "sequence_resume")
    types = [s.event_id for s in SHOPPING_STEPS]
    older = device_events(spark, base_dir, where=F.col("timeStamp") < cut, prop_keys=[], event_types=types)
    depth_old = depth_per_entity(older, SHOPPING_STEPS, ["deviceId"],
                                 all_devices(spark, base_dir, F.col("timeStamp") < cut))
    stored = _write_read(depth_old.withColumn("through", F.lit(cut - 1)), f"{folder}/progress_0")
    newer = device_events(spark, base_dir, where=F.col("timeStamp") >= cut, prop_keys=[], event_types=types)
    merged = resume_sequence_depths(stored, newer, SHOPPING_STEPS, ["deviceId"])
    present = all_devices(spark, base_dir, F.col("timeStamp") >= cut).unionByName(stored.select("deviceId")).distinct()
    full = present.join(merged, "deviceId", "left").select(
        "deviceId", F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))
    covered = newer.agg(F.max("timeStamp")).first()[0]
    updated = full.withColumn("through", F.lit(max(covered or cut - 1, cut - 1)).cast("long"))
    saved = _write_read(updated, f"{folder}/progress_1")
    return saved.select("deviceId", "depth", (F.col("depth") == len(SHOPPING_STEPS)).alias("ok"))


def tiered_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts as of 12 March 18:30 from a history store and a recent store split at 17:00."""
    as_of, cut = utc_ms("2025-03-12 18:30:00"), utc_ms("2025-03-12 17:00:00")
    lo = utc_ms("2025-03-10 00:00:00")
    conds = {"c1": Condition.of("productView", range_start=lo, range_end=as_of),
             "c2": Condition.of("addCart", range_start=lo, range_end=as_of)}
    relevant = F.col("eventId").isin("productView", "addCart") & F.col("timeStamp").between(lo, as_of)
    history = device_events(spark, base_dir, where=relevant & (F.col("timeStamp") < cut), prop_keys=[])
    recent = device_events(spark, base_dir, where=relevant & (F.col("timeStamp") >= cut), prop_keys=[])
    wide = condition_counts(history.unionByName(recent), conds)
    return counts_long(wide, list(conds)).filter(F.col("n") >= 1)


INCREMENTAL_CONDITIONS = {"c1": Condition.of("productView"), "c2": Condition.of("addCart")}


def incremental_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts stored up to 10 March, then updated with newer events only."""
    cut = utc_ms("2025-03-10 00:00:00")
    folder = run_folder(spark, "incremental_counts")
    relevant = F.col("eventId").isin("productView", "addCart")
    older = device_events(spark, base_dir, where=relevant & (F.col("timeStamp") < cut), prop_keys=[])
    old_long = counts_long(condition_counts(older, INCREMENTAL_CONDITIONS), list(INCREMENTAL_CONDITIONS))
    stored = _write_read(old_long.withColumn("covered_to", F.lit(cut)), f"{folder}/summary_0")
    newer = device_events(spark, base_dir, where=relevant & (F.col("timeStamp") >= cut), prop_keys=[])
    fresh = counts_long(condition_counts(newer, INCREMENTAL_CONDITIONS), list(INCREMENTAL_CONDITIONS))
    covered = newer.agg(F.max("timeStamp").alias("m")).first()["m"]
    merged = merge_counts(stored, fresh, ["deviceId", "condition"])
    saved = _write_read(merged.withColumn("covered_to", F.lit(max(covered or cut, cut - 1) + 1)),
                        f"{folder}/summary_1")
    return saved.filter(F.col("n") >= 1).select("deviceId", "condition", "n")


def rule_tree_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(views >= 3 and 1 <= carts <= 10) or (no search and >= 2 rewards since 10 March)."""
    since = utc_ms("2025-03-10 00:00:00")
    conds = {"v": Condition.of("productView"), "c": Condition.of("addCart"),
             "s": Condition.of("search"), "r": Condition.of("liveReward", range_start=since)}
    w = condition_counts(device_events(spark, base_dir, ["recordId", "deviceId", "eventId", "timeStamp"]), conds)
    ok = ((F.col("v") >= 3) & F.col("c").between(1, 10)) | (~(F.col("s") >= 1) & (F.col("r") >= 2))
    return w.select("deviceId", ok.alias("ok"))


def segment_audience_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold or platinum members aged 25-34 with a payment of at least 100."""
    profiles = read_table(spark, base_dir, "device_profiles")
    members = profiles.filter(F.coalesce(F.col("tags")["member_level"].isin("gold", "platinum"), F.lit(False))
                              & F.coalesce(F.col("tags")["age_band"] == "25-34", F.lit(False))).select("deviceId")
    amount = F.col("properties")["amount"].try_cast("decimal(38,10)")
    buyers = (read_table(spark, base_dir, "device_events")
              .filter((F.col("eventId") == "payOrder") & F.coalesce(amount >= 100, F.lit(False)))
              .select("deviceId").distinct())
    return members.join(buyers, "deviceId", "left_semi")


CART_THEN_PAY = {
    "rule_name": "cart_then_pay",
    "trigger": {"eventId": "payOrder", "properties": {}},
    "profile": {"member_level": "gold"},
    "counts": [{"eventId": "productView", "properties": {}, "minCount": 5,
                "rangeStart": DATA_START_MS, "rangeEnd": None}],
    "sequence": [{"eventId": "addCart", "properties": {}, "minCount": None, "rangeStart": DATA_START_MS, "rangeEnd": None},
                 {"eventId": "submitOrder", "properties": {}, "minCount": None, "rangeStart": DATA_START_MS, "rangeEnd": None}],
}


def rule_table(spark: SparkSession, rules: list[dict]) -> DataFrame:
    """Typed rule definitions from Python dictionaries."""
    from eventide.sources.rule_changes import RULE_CODE_SCHEMA

    schema = "rule_name string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RULE_CODE_SCHEMA.fields if f.name != "ruleId")
    return spark.createDataFrame([(r["rule_name"], r["trigger"], r["profile"], r["counts"], r["sequence"])
                                  for r in rules], schema)


def _rule_events(spark: SparkSession, base_dir: str, rules: DataFrame) -> DataFrame:
    """Distinct events of the types and property keys that some rule reads."""
    types, keys = rule_vocabulary(rules)
    return device_events(spark, base_dir, prop_keys=keys, event_types=types)


def rule_match_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments by gold members after at least 5 product views and a cart-then-order sequence."""
    rules = rule_table(spark, [CART_THEN_PAY])
    profiles = read_table(spark, base_dir, "device_profiles")
    return evaluate_rules(_rule_events(spark, base_dir, rules), profiles, rules)


def cdc_decode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed row changes of the behaviour-rule table."""
    return cdc_decode(read_table(spark, base_dir, "rule_changes")).drop("changeSeq")


def active_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour rules stored after every change."""
    return active_rules(cdc_decode(read_table(spark, base_dir, "rule_changes")))


def rules_match_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active behaviour rule evaluated over the whole event history in one pass."""
    rules = collect_small(rule_definitions(active_rules_job(spark, base_dir)), MAX_RULES, "rules")
    profiles = read_table(spark, base_dir, "device_profiles")
    return evaluate_rules(_rule_events(spark, base_dir, rules), profiles, rules)


def rule_effect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases in the day after the events each rule picks out, against the trigger events it passes over."""
    rules = collect_small(rule_definitions(active_rules_job(spark, base_dir)), MAX_RULES, "rules")
    types, keys = rule_vocabulary(rules)
    events = device_events(spark, base_dir, prop_keys=keys, event_types=[*types, "payOrder"])
    matches = evaluate_rules(_rule_events(spark, base_dir, rules), read_table(spark, base_dir, "device_profiles"), rules)
    return rule_effects(events, rules, matches, "payOrder", DAY_MS, utc_ms("2025-03-16 00:00:00"))


def rule_hit_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily matches and distinct matched devices per behaviour rule (UTC+8 days)."""
    m = rules_match_job(spark, base_dir).withColumn("date", local_date("timeStamp", LOCAL_ZONE))
    return m.groupBy("rule_name", "date").agg(F.count(F.lit(1)).alias("matches"),
                                              F.countDistinct("deviceId").alias("devices"))


def behaviour_rule_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    from eventide.sources.rule_changes import rule_versions

    v = rule_versions(cdc_decode(read_table(spark, base_dir, "rule_changes")))
    return rule_definitions(v, ("rule_key", "valid_from", "valid_to"))


def rules_match_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every behaviour rule version judged on each event's arrival (batch form of the stream)."""
    from eventide.operators.behaviour_rules import evaluate_rules_by_arrival

    versions = collect_small(behaviour_rule_versions(spark, base_dir), MAX_RULES, "rule versions")
    profiles = read_table(spark, base_dir, "device_profiles")
    return evaluate_rules_by_arrival(_rule_events(spark, base_dir, versions), profiles, versions)


CAMPAIGNS = Path(__file__).with_name("campaigns.json")


def campaign_audiences_job(spark: SparkSession, base_dir: str, campaigns: dict[str, dict] | None = None) -> DataFrame:
    """The devices that each campaign addresses; ``campaigns`` maps names to condition trees."""
    trees = AudienceTrees(campaigns if campaigns is not None else json.loads(CAMPAIGNS.read_text()))
    events = device_events(spark, base_dir, event_types=trees.event_types, prop_keys=trees.property_keys)
    return audiences(trees, events, read_table(spark, base_dir, "device_profiles"), all_devices(spark, base_dir))
