"""Live rooms: running audience per anchor, visits per viewer and a daily report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.gifts import priced_rewards
from eventide.operators.ordered import Running, running_aggregates, with_previous

ENTER, LEAVE, REWARD = "liveEnter", "liveLeave", "liveReward"


def live_events(access_events: DataFrame) -> DataFrame:
    """Enter and leave events that name an anchor."""
    anchor = F.col("properties")["anchor_id"]
    return (access_events.filter(F.col("eventId").isin(ENTER, LEAVE) & anchor.isNotNull())
            .select("gid", "deviceId", "eventId", "timestamp", anchor.alias("anchor_id")))


def _first_enter_flag(live: DataFrame) -> DataFrame:
    firsts = (live.filter(F.col("eventId") == ENTER)
              .groupBy("anchor_id", "deviceId")
              .agg(F.min(F.struct("timestamp", "gid")).alias("_first")))
    return (live.join(firsts, ["anchor_id", "deviceId"], "left")
            .withColumn("first_enter", F.coalesce(F.struct("timestamp", "gid") == F.col("_first"), F.lit(False)))
            .drop("_first"))


def audience_running(live: DataFrame) -> DataFrame:
    """One row per live event: online, distinct viewers and entries so far for its anchor.

    Ordered per anchor by (timestamp, gid); running sums are chunked so a hot anchor
    is spread over many tasks.
    """
    flagged = _first_enter_flag(live)
    is_enter = (F.col("eventId") == ENTER).cast("long")
    specs = [Running("online", F.when(F.col("eventId") == ENTER, 1).otherwise(-1).cast("long")),
             Running("uv", F.col("first_enter").cast("long")),
             Running("pv", is_enter)]
    out = running_aggregates(flagged, ["anchor_id"], "timestamp", "gid", specs)
    return out.select("anchor_id", "gid", "deviceId", "eventId", "timestamp",
                      F.col("online").cast("long"), F.col("uv").cast("long"), F.col("pv").cast("long"))


def audience_visits(live: DataFrame, gap_ms: int = 30 * 60_000) -> DataFrame:
    """Per anchor: visits, distinct entering devices and enters minus leaves.

    Per (anchor, device) in (timestamp, gid) order, the first enter starts a visit; an
    enter right after a leave starts a new one when it comes ``gap_ms`` or more after
    that leave; an enter after an enter continues the visit.
    """
    flagged = _first_enter_flag(live)
    prev = with_previous(flagged, ["anchor_id", "deviceId"], "timestamp", "gid", ["eventId", "timestamp"])
    new_visit = (F.col("eventId") == ENTER) & (
        F.col("first_enter")
        | (F.coalesce(F.col("prev_eventId") == LEAVE, F.lit(False))
           & (F.col("timestamp") - F.col("prev_timestamp") >= F.lit(gap_ms))))
    return prev.groupBy("anchor_id").agg(
        F.count_if(new_visit).cast("long").alias("visits"),
        F.count_distinct(F.when(F.col("eventId") == ENTER, F.col("deviceId"))).cast("long").alias("uv"),
        F.sum(F.when(F.col("eventId") == ENTER, 1).otherwise(-1)).cast("long").alias("online"),
    )


def room_events(access_events: DataFrame) -> DataFrame:
    """Enters, leaves and rewards that name an anchor; ``gift_id`` only for rewards with a proper one."""
    props = F.col("properties")
    gift = F.when((F.col("eventId") == REWARD) & props["gift_id"].rlike("^[0-9]+$"), props["gift_id"].try_cast("int"))
    return access_events.where(F.col("eventId").isin(ENTER, LEAVE, REWARD) & props["anchor_id"].isNotNull()).select(
        "gid", "deviceId", "eventId", "timestamp", props["anchor_id"].alias("anchor_id"), gift.alias("gift_id"))


def daily_report(rooms: DataFrame, versions: DataFrame, date: Column) -> DataFrame:
    """Viewers, first-time viewers, time watched, gifts, their points and givers per anchor and day.

    ``rooms``: distinct ``room_events``. An enter directly followed by the device's leave is a stay; its length counts
    on the day it began. Each part gives rows of measures that are added up at the end.
    """
    day = ["anchor_id", "date"]
    dated = rooms.withColumn("date", date)
    enters = dated.where(F.col("eventId") == ENTER).groupBy(*day, "deviceId").agg(F.lit(1).alias("viewers"))
    first = F.min("date").over(Window.partitionBy("anchor_id", "deviceId"))
    viewers = enters.withColumn("new_viewers", (F.col("date") == first).cast("int"))
    then = F.struct("timestamp", "gid", "eventId")
    following = running_aggregates(dated.where(F.col("eventId").isin(ENTER, LEAVE)), ["anchor_id", "deviceId"], "timestamp", "gid",
                                   [Running("_next", then, "min", inclusive=False)], reverse=True)
    stays = following.where((F.col("eventId") == ENTER) & (F.col("_next.eventId") == LEAVE)).select(
        *day, (F.col("_next.timestamp") - F.col("timestamp")).alias("watch_ms"))
    gifts = priced_rewards(dated.where("gift_id is not null"), versions).groupBy(*day, "deviceId").agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("points").alias("points"), F.lit(1).alias("givers"))
    rows = dated.select(*day).distinct()
    for part in (viewers, stays, gifts):
        rows = rows.unionByName(part.drop("deviceId"), allowMissingColumns=True)
    measures = ["viewers", "new_viewers", "watch_ms", "gifts", "points", "givers"]
    return rows.groupBy(*day).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures])


def audience_changes(events: DataFrame, before: DataFrame | None = None, merge_ms: int = 30 * 60_000) -> DataFrame:
    """What newly arrived room events add per (anchor, device): online, uv, pv, visits.

    ``entered`` and ``left_at`` (null unless the last event was a leave) say where the device stands
    afterwards. ``before`` holds earlier results with their ``batch_id``. Events count in order of arrival.
    """
    pair = ["anchor_id", "deviceId"]
    enter = F.col("eventId") == ENTER
    rows = events.select(*pair, F.struct("kafkaTimestamp", "topic", "kafkaPartition", "kafkaOffset").alias("arrival"), "timestamp",
                         enter.alias("enter"), enter.alias("entered"), F.when(~enter, F.col("timestamp")).alias("left_at"))
    if before is not None:
        stands = (before.join(events.select(*pair).distinct(), pair, "left_semi").groupBy(*pair)
                  .agg(F.max_by(F.struct("entered", "left_at"), "batch_id").alias("s")).select(*pair, "s.*"))
        rows = rows.unionByName(stands, allowMissingColumns=True)
    # Where a device stood comes first: it has no arrival.
    order = Window.partitionBy(*pair).orderBy(F.col("arrival").asc_nulls_first())
    known = F.coalesce(F.max("entered").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    away = F.coalesce(F.col("timestamp") - F.lag("left_at").over(order) >= merge_ms, F.lit(False))
    judged = rows.withColumn("first", F.col("enter") & ~known).withColumn("visit", F.col("enter") & (~known | away))

    def number(c: str) -> Column:
        return F.count_if(F.coalesce(F.col(c), F.lit(False)))

    return judged.groupBy(*pair).agg(
        (number("enter") * 2 - F.count("enter")).alias("online"), number("first").alias("uv"), number("enter").alias("pv"),
        number("visit").alias("visits"), F.max("entered").alias("entered"), F.max_by("left_at", "arrival").alias("left_at"))
