"""Temporal patterns over each device's ordered events: absences, contiguous steps,
streaks, trailing distinct counts, record values and habits.

Order within a device is (timeStamp, recordId). Everything that needs "the previous"
or "everything before" uses the chunked running aggregates of ``ordered``, so a device
with a large share of all events never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.conditions import Condition, matches
from eventide.operators.ordered import Running, running_aggregates, with_previous, with_rank

ENTITY = ["deviceId"]
TS, ID = "timeStamp", "recordId"


def not_preceded_by(events: DataFrame, a: Condition, b: Condition, within_ms: int) -> DataFrame:
    """A events with no B event earlier in the order whose time is within ``within_ms`` before."""
    rel = events.filter(matches(a) | matches(b)).withColumn("_is_a", matches(a)).withColumn("_is_b", matches(b))
    run = running_aggregates(rel, ENTITY, TS, ID,
                             [Running("_last_b", F.when(F.col("_is_b"), F.col(TS)), "max", inclusive=False)])
    keep = F.col("_is_a") & (F.col("_last_b").isNull() | (F.col("_last_b") < F.col(TS) - F.lit(within_ms)))
    return run.filter(keep).select(ID, "deviceId", TS)


def not_followed_by(events: DataFrame, a: Condition, b: Condition, within_ms: int, as_of_ms: int) -> DataFrame:
    """A events whose period has passed by ``as_of_ms`` with no later B inside the period."""
    rel = events.filter(matches(a) | matches(b)).withColumn("_is_a", matches(a)).withColumn("_is_b", matches(b))
    run = running_aggregates(rel, ENTITY, TS, ID,
                             [Running("_next_b", F.when(F.col("_is_b"), F.col(TS)), "min", inclusive=False)],
                             reverse=True)
    end = F.col(TS) + F.lit(within_ms)
    keep = F.col("_is_a") & (end <= F.lit(as_of_ms)) & (F.col("_next_b").isNull() | (F.col("_next_b") > end))
    return run.filter(keep).select(ID, "deviceId", TS)


def contiguous_sequences(events: DataFrame, steps: list[Condition]) -> DataFrame:
    """Occurrences of ``steps`` on consecutive events of a device (nothing in between).

    Each event gets its 1-based rank in the device order; step i must sit at rank r + i,
    which is an equi-join on (device, rank) rather than a window over the device.
    """
    ranked = with_rank(events, ENTITY, TS, ID, "_rank")
    legs = [ranked.filter(matches(s)).select("deviceId", (F.col("_rank") - i).alias("_start"),
                                             F.col(ID).alias(f"_id{i}"), F.col(TS).alias(f"_ts{i}"))
            for i, s in enumerate(steps)]
    out = legs[0]
    for leg in legs[1:]:
        out = out.join(leg, ["deviceId", "_start"], "inner")
    last = len(steps) - 1
    return out.select("deviceId", F.col("_id0").alias("first_recordId"), F.col(f"_id{last}").alias("last_recordId"),
                      F.col("_ts0").alias("first_ts"), F.col(f"_ts{last}").alias("last_ts"))


def streaks(events: DataFrame, cond: Condition, min_length: int) -> DataFrame:
    """Maximal runs of consecutive matching events of at least ``min_length``.

    Rank among all events minus rank among matching events is constant along a run,
    so runs are groups of an ordinary partial aggregate.
    """
    hit = matches(cond)
    run = running_aggregates(events.withColumn("_hit", hit), ENTITY, TS, ID,
                             [Running("_r_all", F.lit(1).cast("long")),
                              Running("_r_hit", F.col("_hit").cast("long"))])
    islands = (run.filter("_hit").withColumn("_island", F.col("_r_all") - F.col("_r_hit"))
               .groupBy("deviceId", "_island")
               .agg(F.count(F.lit(1)).alias("length"), F.min(F.struct(TS, ID)).alias("_s"),
                    F.max(F.struct(TS, ID)).alias("_e")))
    return islands.filter(F.col("length") >= min_length).select(
        "deviceId", F.col(f"_s.{ID}").alias("start_recordId"), F.col(f"_e.{ID}").alias("end_recordId"),
        F.col(f"_s.{TS}").alias("start_ts"), F.col(f"_e.{TS}").alias("end_ts"), F.col("length").cast("long"))


def trailing_distinct(events: DataFrame, value: Column, window_ms: int, name: str = "n_distinct") -> DataFrame:
    """Per event, distinct ``value`` among the device's events in ``[t - W, t]`` (all ties).

    An occurrence of a value at time ``a`` is the value's latest one until its next
    occurrence, and counts while ``t <= a + W``; so it covers query times
    ``[a, min(next - 1, a + W)]``. The distinct count at ``t`` is the number of covering
    intervals: a running sum of +1 at each start and -1 just after each end, taken with
    chunked running aggregates. Linear in the events, whatever the window or the device.
    """
    ev = events.withColumn("_value", value).filter(F.col("_value").isNotNull())
    occ = ev.select("deviceId", "_value", F.col(TS).alias("_a")).distinct()
    ranked = with_rank(occ, ["deviceId", "_value"], "_a", "_a", "_r")
    nxt = ranked.select("deviceId", "_value", (F.col("_r") - 1).alias("_r"), F.col("_a").alias("_next"))
    spans = ranked.join(nxt, ["deviceId", "_value", "_r"], "left").select(
        "deviceId", "_a", F.least(F.coalesce(F.col("_next") - 1, F.col("_a") + window_ms), F.col("_a") + window_ms)
        .alias("_b"))
    # Markers sort before queries at the same time; the order key only needs to be unique.
    big = F.lit(1 << 62)
    starts = spans.select("deviceId", F.col("_a").alias("_t"), F.lit(1).cast("long").alias("_d"),
                          F.lit(None).cast("long").alias(ID))
    ends = spans.select("deviceId", (F.col("_b") + 1).alias("_t"), F.lit(-1).cast("long").alias("_d"),
                        F.lit(None).cast("long").alias(ID))
    queries = ev.select("deviceId", F.col(TS).alias("_t"), F.lit(0).cast("long").alias("_d"), F.col(ID))
    marks = starts.unionByName(ends).withColumn("_o", F.monotonically_increasing_id() - big)
    points = marks.unionByName(queries.withColumn("_o", F.col(ID)))
    run = running_aggregates(points, ENTITY, "_t", "_o", [Running(name, F.col("_d"))])
    counts = run.filter(F.col(ID).isNotNull()).select(ID, F.col(name).cast("long").alias(name))
    return ev.drop("_value").join(counts, ID, "inner")


def record_signals(events: DataFrame, purchase: Condition, amount: Column) -> DataFrame:
    """Per purchase: whether its amount beats every earlier purchase amount, and the time
    since the device's previous event of any type."""
    gaps = with_previous(events.select("deviceId", ID, TS, "eventId"), ENTITY, TS, ID, [TS])
    gaps = gaps.filter(F.col("eventId") == F.lit(purchase.event_id)).select(ID, (F.col(TS) - F.col(f"prev_{TS}")).alias("gap_ms"))
    buys = events.filter(matches(purchase)).withColumn("amount", amount)
    best = running_aggregates(buys, ENTITY, TS, ID, [Running("_best", F.col("amount"), "max", inclusive=False)])
    rec = best.select(ID, "deviceId", "amount",
                      (F.col("amount").isNotNull() & (F.col("_best").isNull() | (F.col("amount") > F.col("_best"))))
                      .alias("is_record"))
    return rec.join(gaps, ID, "inner").select(ID, "deviceId", "amount", "is_record", "gap_ms")


def habits(events: DataFrame, hour: Column, cell: str, tolerance_h: int = 3) -> DataFrame:
    """Each device's most frequent hour and cell, and how many events depart from them."""
    e = events.withColumn("_hour", hour).withColumn("_cell", F.col(cell))
    by_hour = e.groupBy("deviceId", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    by_cell = e.filter(F.col("_cell").isNotNull()).groupBy("deviceId", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    usual_hour = by_hour.groupBy("deviceId").agg(
        F.min_by("_hour", F.struct(-F.col("_n"), F.col("_hour"))).alias("usual_hour"))
    usual_cell = by_cell.groupBy("deviceId").agg(
        F.min_by("_cell", F.struct(-F.col("_n"), F.col("_cell"))).alias("usual_cell"))
    d = F.abs(F.col("_hour") - F.col("usual_hour"))
    off_h = (by_hour.join(usual_hour, "deviceId")
             .groupBy("deviceId", "usual_hour")
             .agg(F.sum("_n").alias("events"),
                  F.sum(F.when(F.least(d, 24 - d) > tolerance_h, F.col("_n")).otherwise(0)).alias("off_hour")))
    off_c = (by_cell.join(usual_cell, "deviceId")
             .groupBy("deviceId", "usual_cell")
             .agg(F.sum(F.when(F.col("_cell") != F.col("usual_cell"), F.col("_n")).otherwise(0)).alias("off_place")))
    return off_h.join(off_c, "deviceId", "left").select(
        "deviceId", F.col("usual_hour").cast("int"), "usual_cell", F.col("events").cast("long"),
        F.col("off_hour").cast("long"), F.coalesce("off_place", F.lit(0)).cast("long").alias("off_place"))


def followed_within(events: DataFrame, start: Condition, first: Condition, second: Condition, barrier: Condition,
                    within_ms: int) -> DataFrame:
    """Each ``start`` event followed to ``first`` and then ``second`` within a time, other events between them or not.

    first_id, second_id: the next match, each step at its earliest event. any_matches: all pairs of a
    first and a later second. no_barrier: the next match is complete and no ``barrier`` lies before its
    end. not_repeated: the device's very next event is no start.

    Pairs are counted without listing them. With F(x) and S(x) events of both steps up to x, and P(x)
    pairs, those between a and b are P(b) - P(a) - F(a) (S(b) - S(a)).
    """
    at = F.struct(F.col(TS).alias("ts"), F.col(ID).alias("id"))
    typed = events.select("deviceId", ID, TS, *[matches(c).alias(n) for n, c in (("_start", start), ("_first", first), ("_second", second),
                                                                                   ("_barrier", barrier))])
    following = running_aggregates(typed, ENTITY, TS, ID, [
        Running("_next", F.struct(*[F.col(c).alias(c) for c in (TS, ID, "_start")]), "min", inclusive=False),
        Running("_next_second", F.when(F.col("_second"), at), "min", inclusive=False),
        Running("_next_barrier", F.when(F.col("_barrier"), at), "min", inclusive=False)], reverse=True)
    step = F.struct(F.col(TS).alias("ts"), F.col(ID).alias("id"), F.col("_next_second").alias("then"))
    matched = running_aggregates(following.where("_start or _first"), ENTITY, TS, ID,
                                 [Running("_next_first", F.when(F.col("_first"), step), "min", inclusive=False)], reverse=True).where("_start")
    end = F.col(TS) + F.lit(within_ms)
    found = F.when(F.col("_next_first.ts") <= end, F.col("_next_first"))
    then = F.when(found["then"]["ts"] <= end, found["then"])
    matched = matched.select(ID, "deviceId", found["id"].alias("first_id"), then["id"].alias("second_id"),
                             (then.isNotNull() & (F.col("_next_barrier").isNull() | (F.col("_next_barrier") > then))).alias("no_barrier"),
                             (~F.coalesce(F.col("_next._start"), F.lit(False))).alias("not_repeated"))

    # A mark at the end of each start's time, behind all events of that millisecond.
    steps = typed.where("_start or _first or _second").select("deviceId", TS, F.lit(0).alias("_mark"), ID, "_start", "_first", "_second")
    no = F.lit(False)
    marks = steps.where("_start").select("deviceId", end.alias(TS), F.lit(1).alias("_mark"), ID, no.alias("_start"), no.alias("_first"), no.alias("_second"))
    points = steps.unionByName(marks).withColumn("_place", F.struct("_mark", ID))
    sums = running_aggregates(points, ENTITY, TS, "_place", [Running("_f", F.col("_first").cast("decimal(19,0)")),
                                                             Running("_s", F.col("_second").cast("decimal(19,0)"))])
    sums = running_aggregates(sums, ENTITY, TS, "_place", [
        Running("_p", F.when(F.col("_second"), F.col("_f") - F.col("_first").cast("decimal(19,0)")).otherwise(0).cast("decimal(28,0)"))])
    here = sums.where("_start").select(ID, *[F.col(c).cast("decimal(38,0)").alias(c) for c in ("_f", "_s", "_p")])
    there = sums.where("_mark = 1").select(ID, *[F.col(c).cast("decimal(38,0)").alias(c + "2") for c in ("_s", "_p")])
    between = (F.col("_s2") - F.col("_s")).cast("decimal(18,0)")
    pairs = here.join(there, ID).select(ID, (F.col("_p2") - F.col("_p") - F.col("_f").cast("decimal(18,0)") * between).cast("long").alias("any_matches"))
    return matched.join(pairs, ID).select(ID, "deviceId", "first_id", "second_id", "any_matches", "no_barrier", "not_repeated")


def last_touch(events: DataFrame, touch: Condition, goal: Condition, carried: Column, within_ms: int) -> DataFrame:
    """Each ``goal`` event with ``carried`` of the last ``touch`` before it, null beyond ``within_ms``.

    The touch itself travels along the device's order, so there is no join of goals with touches.
    """
    rel = events.withColumn("_touch", matches(touch) & carried.isNotNull()).withColumn("_goal", matches(goal)).where("_touch or _goal")
    whole = F.struct(F.col(TS).alias("ts"), F.col(ID).alias("id"), carried.alias("carried"))
    run = running_aggregates(rel, ENTITY, TS, ID, [Running("_last", F.when(F.col("_touch"), whole), "max", inclusive=False)])
    near = F.col("_last.ts") >= F.col(TS) - F.lit(within_ms)
    return run.where("_goal").select(*events.columns, F.when(near, F.col("_last.carried")).alias("touched"))
