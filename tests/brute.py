"""Brute-force Python versions of jobs that have no reference SQL (small inputs only)."""

import json

import pandas as pd


def _props(m):
    if m is None:
        return None
    return dict(m)


def load_events(base: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{base}/device_events.parquet",
                         columns=["recordId", "deviceId", "eventId", "timeStamp", "properties"])
    df = df.drop_duplicates("recordId").copy()
    df["properties"] = df["properties"].map(_props)
    return df.sort_values(["deviceId", "timeStamp", "recordId"]).reset_index(drop=True)


def cdc_changes(base: str) -> list[dict]:
    raw = pd.read_parquet(f"{base}/rule_changes.parquet").sort_values("changeSeq")
    seen, out = set(), []
    for seq, text in zip(raw["changeSeq"], raw["envelope"]):
        if text in seen:
            continue
        seen.add(text)
        try:
            env = json.loads(text)
        except ValueError:
            continue
        if not isinstance(env, dict) or env.get("table") != "behaviour_rule" or env.get("isDdl") is not False:
            continue
        for i, row in enumerate(env.get("data") or []):
            out.append({"es": env["es"], "seq": seq, "idx": i, "type": env["type"], **row})
    return sorted(out, key=lambda c: (c["es"], c["seq"], c["idx"]))


def _code_ok(code):
    try:
        return isinstance(json.loads(code), dict)
    except (TypeError, ValueError):
        return False


def final_rules(changes: list[dict]) -> dict[str, dict]:
    rules = {}
    for c in changes:
        name = c.get("rule_name")
        if name is None or c["type"] not in ("INSERT", "UPDATE", "DELETE"):
            continue
        if c["type"] in ("INSERT", "UPDATE") and c.get("rule_status") == "1":
            rules[name] = c
        else:
            rules.pop(name, None)
    return {k: json.loads(v["rule_code"]) for k, v in rules.items() if _code_ok(v["rule_code"])}


def rule_versions(changes: list[dict]) -> list[tuple[str, int, int | None, dict]]:
    by_rule: dict[str, list[dict]] = {}
    for c in changes:
        if c.get("rule_name") is not None and c["type"] in ("INSERT", "UPDATE", "DELETE"):
            by_rule.setdefault(c["rule_name"], []).append(c)
    out = []
    for name, cs in by_rule.items():
        for i, c in enumerate(cs):
            end = cs[i + 1]["es"] if i + 1 < len(cs) else None
            if c["type"] in ("INSERT", "UPDATE") and c.get("rule_status") == "1" and _code_ok(c["rule_code"]):
                out.append((name, c["es"], end, json.loads(c["rule_code"])))
    return out


def _match(cond, ev_type, props, ts, use_range=True):
    if ev_type != cond["eventId"]:
        return False
    for k, v in (cond.get("properties") or {}).items():
        if props is None or props.get(k) != v:
            return False
    if use_range:
        rs, re_ = cond.get("rangeStart", -1), cond.get("rangeEnd", -1)
        if rs is not None and rs != -1 and ts < rs:
            return False
        if re_ is not None and re_ != -1 and ts > re_:
            return False
    return True


def _passes(rule, hist, profile_tags):
    for k, v in (rule.get("profile") or {}).items():
        if profile_tags is None or profile_tags.get(k) != v:
            return False
    for c in rule.get("counts") or []:
        if (c.get("minCount") or 0) < 1:
            continue
        n = sum(1 for t, p, ts in hist if _match(c, t, p, ts))
        if n < c["minCount"]:
            return False
    steps = rule.get("sequence") or []
    d = 0
    for t, p, ts in hist:
        if d < len(steps) and _match(steps[d], t, p, ts):
            d += 1
    return d == len(steps)


def rule_matches(events: pd.DataFrame, profiles: dict, rules: dict[str, dict], by_arrival_versions=None):
    """(rule_name, recordId) of passing triggers; history in (ts, id) order up to the trigger,
    or, with ``by_arrival_versions``, events with recordId up to the trigger's."""
    out = set()
    for dev, g in events.groupby("deviceId", sort=False, observed=True):
        rows = list(zip(g["recordId"], g["eventId"], g["properties"], g["timeStamp"]))
        tags = profiles.get(dev)
        for i, (rid, t, p, ts) in enumerate(rows):
            if by_arrival_versions is None:
                candidates = list(rules.items())
                hist = [(x[1], x[2], x[3]) for x in rows[: i + 1]]
            else:
                candidates = [(n, r) for n, lo, hi, r in by_arrival_versions if lo <= ts and (hi is None or ts < hi)]
                hist = [(x[1], x[2], x[3]) for x in rows if x[0] <= rid]
            for name, rule in candidates:
                if _match(rule["trigger"], t, p, ts, use_range=False) and _passes(rule, hist, tags):
                    out.add((name, rid))
    return out


def profiles(base: str) -> dict:
    df = pd.read_parquet(f"{base}/device_profiles.parquet")
    return {d: dict(t) for d, t in zip(df["deviceId"], df["tags"])}


TXN_FIELDS = ["transactionId", "eventTime", "payeeId", "beneficiaryId", "paymentAmount", "paymentType",
              "ingestionTimestamp"]


def timeline(rules: list[dict]) -> list[dict]:
    """Rule versions from loaded feed rows (dicts), applied in (receivedAt, lineNo) order."""
    rows = sorted(rules, key=lambda r: (r["receivedAt"], r["lineNo"]))
    open_, out = {}, []
    for r in rows:
        t = r["receivedAt"]
        if r["ruleId"] is None:
            if r["controlType"] == "DELETE_RULES_ALL":
                for v in open_.values():
                    v["valid_to"] = t
                open_.clear()
            continue
        prev = open_.pop(r["ruleId"], None)
        if prev is not None:
            prev["valid_to"] = t
        if r["ruleState"] in ("ACTIVE", "PAUSE"):
            v = dict(r, valid_from=t, valid_to=None)
            open_[r["ruleId"]] = v
            out.append(v)
    return out


def key_text(txn: dict, names: list[str]) -> str:
    def text(v):
        if v is None:
            return "null"
        return f"{v:.2f}" if hasattr(v, "quantize") else str(v)
    return "{" + ";".join(f"{n}={text(txn[n])}" for n in names) + "}"


def _cmp(op, a, b):
    if a is None:
        return False
    return {"EQUAL": a == b, "NOT_EQUAL": a != b, "GREATER": a > b, "GREATER_EQUAL": a >= b,
            "LESS": a < b, "LESS_EQUAL": a <= b}[op]


def evaluations(txns: list[dict], versions: list[dict], clears: list[int] = ()) -> dict[tuple[int, int], tuple]:
    """(ruleId, transactionId) -> (key, value, passed) for ACTIVE fanned-out rows; each
    time in ``clears`` empties every window."""
    from decimal import ROUND_HALF_UP, Decimal

    def ms(t):
        return int(t.timestamp() * 1000)

    fan = []
    for tx in txns:
        for v in versions:
            lo, hi = ms(v["valid_from"]), (ms(v["valid_to"]) if v["valid_to"] is not None else None)
            if lo <= tx["eventTime"] and (hi is None or tx["eventTime"] < hi):
                fan.append((v, tx, key_text(tx, v["groupingKeyNames"])))
    groups: dict = {}
    for v, tx, key in fan:
        epoch = sum(1 for c in clears if c <= tx["eventTime"])
        groups.setdefault((v["ruleId"], key, epoch), []).append((v, tx))
    out = {}
    for (rid, key, _), rows in groups.items():
        rows.sort(key=lambda r: (r[1]["eventTime"], r[1]["transactionId"]))
        emptied = 0  # rows before this one left the window when a count reset it
        for i, (v, tx) in enumerate(rows):
            field = v["aggregateFieldName"]
            frame = [r[1] for r in rows[emptied: i + 1] if r[1]["eventTime"] >= tx["eventTime"] - v["windowMinutes"] * 60_000]
            if v["ruleState"] != "ACTIVE":
                continue
            if field == "COUNT_WITH_RESET_FLINK":
                passed = _cmp(v["limitOperatorType"], Decimal(len(frame)), v["limit"])
                out[(rid, tx["transactionId"])] = (key, Decimal(len(frame)), passed)
                if passed:
                    emptied = i + 1
                continue
            vals = [Decimal(1) if field == "COUNT_FLINK" else (None if x[field] is None else Decimal(x[field]))
                    for x in frame]
            vals = [x for x in vals if x is not None]
            fn = v["aggregatorFunctionType"]
            if not vals:
                value = None
            elif fn == "SUM":
                value = sum(vals)
            elif fn == "AVG":
                value = (sum(vals) / len(vals)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            elif fn == "MIN":
                value = min(vals)
            else:
                value = max(vals)
            out[(rid, tx["transactionId"])] = (key, value, _cmp(v["limitOperatorType"], value, v["limit"]))
    return out


def count_with_reset(txns: list[dict], window_ms: int, limit: int) -> dict[int, int]:
    groups: dict = {}
    for tx in txns:
        groups.setdefault((tx["payeeId"], tx["paymentType"]), []).append(tx)
    out = {}
    for rows in groups.values():
        rows.sort(key=lambda r: (r["eventTime"], r["transactionId"]))
        win: list[int] = []
        for tx in rows:
            t = tx["eventTime"]
            win = [x for x in win if x >= t - window_ms] + [t]
            if len(win) > limit:
                out[tx["transactionId"]] = len(win)
                win = []
    return out
