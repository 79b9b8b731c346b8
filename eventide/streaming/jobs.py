"""Streaming jobs. Each takes a streaming DataFrame and output/checkpoint folders and
returns the started query; ``trigger`` is a keyword of ``DataStreamWriter.trigger``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.localtime import local_date, local_hour
from eventide.operators import activity, geo, gifts, items
from eventide.operators.events import drop_copies
from eventide.operators.live import audience_changes
from eventide.sources import access_log
from eventide.streaming.io import CommittedBatches, path_exists
from eventide.streaming.seen import first_deliveries

RECORD_IDENTITY = [*access_log.RECORD_KEY, "kafkaTimestamp"]


#: Rows that Python gets at once. Spark's workers hold on to dozens of such batches of a group, so
#: their size, and not that of the groups, sets how much memory a stream needs.
PYTHON_ROWS = 1000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _start(writer, checkpoint: str, trigger: dict | None):
    conf = SparkSession.active().conf
    rows = conf.get(_ROWS_SETTING)
    # A query keeps the settings it is started with.
    conf.set(_ROWS_SETTING, str(min(int(rows), PYTHON_ROWS) if int(rows) > 0 else PYTHON_ROWS))
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        conf.set(_ROWS_SETTING, rows)


def distinct_records(records: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    """Drops redelivered records of ``topics``, and only those.

    Partitions may lag one another by any time: a record that is read late is still counted. The
    state holds ranges of offsets, so it grows with the gaps of a partition and not with its age.
    """
    return first_deliveries(records.filter(F.col("topic").isin(list(topics))), ["topic", "kafkaPartition"], "kafkaOffset")


def access_events_stream(records: DataFrame) -> DataFrame:
    recs = distinct_records(records, access_log.ACCESS_TOPICS)
    lines = recs.select(access_log.record_id().alias("gid"), *RECORD_IDENTITY, F.col("value").alias("line"))
    good, _ = access_log.split_access(lines)
    return good


def _access_with_arrival(records: DataFrame) -> DataFrame:
    """Access events with the place of their record, for jobs that go by arrival; copies are dropped by record key."""
    recs = records.filter(F.col("topic").isin(list(access_log.ACCESS_TOPICS))).dropDuplicates(access_log.RECORD_KEY)
    lines = recs.select(access_log.record_id().alias("gid"), *RECORD_IDENTITY, F.col("value").alias("line"))
    typed = access_log._typed_access(lines)
    return typed.filter(access_log._valid(typed)).select(*access_log.ACCESS_COLUMNS, *RECORD_IDENTITY)


# ---- windows over event time ---------------------------------------------------------

def product_events_by_event_time(records: DataFrame, delay: str) -> DataFrame:
    """Product events with one event-time watermark; copies share their time, so the
    record de-duplication state is bounded by the same watermark."""
    recs = records.filter(F.col("topic").isin(list(access_log.ACCESS_TOPICS)))
    lines = recs.select(access_log.record_id().alias("gid"), F.col("value").alias("line"))
    good, _ = access_log.split_access(lines)
    ev = items.product_events(good).withColumn("ts", F.timestamp_millis("timestamp"))
    return ev.withWatermark("ts", delay).dropDuplicates(["gid", "ts"])


def stream_item_counts(records: DataFrame, out: str, checkpoint: str, size_s: int = 20, slide_s: int = 5,
                       delay: str = "5 seconds", trigger: dict | None = None):
    """Counts per (eventId, category, product, window) emitted once when the window closes."""
    ev = product_events_by_event_time(records, delay)
    counted = (ev
               .groupBy(F.window("ts", f"{size_s} seconds", f"{slide_s} seconds").alias("w"),
                        "eventId", "category_id", "product_id")
               .agg(F.count(F.lit(1)).alias("n")))
    flat = counted.select("eventId", "category_id", "product_id", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "n")
    return _start(flat.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def stream_hot_items(records: DataFrame, out: str, checkpoint: str, size_s: int = 20, slide_s: int = 5,
                     n: int = 3, delay: str = "5 seconds", trigger: dict | None = None):
    """Top ``n`` products per (eventId, category, window), emitted when the watermark passes the end."""
    ev = product_events_by_event_time(records, delay)
    counted = (ev
               .groupBy(F.window("ts", f"{size_s} seconds", f"{slide_s} seconds").alias("w"),
                        "eventId", "category_id", "product_id")
               .agg(F.count(F.lit(1)).alias("n")))
    ranked = (counted.groupBy("w", "eventId", "category_id")
              .agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"), "product_id", "n"))), 1, n)
                   .alias("top")))
    flat = ranked.select("eventId", "category_id", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), F.posexplode("top").alias("pos", "t")).select(
        "eventId", "category_id", "window_start", "window_end", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.product_id").alias("product_id"), F.col("t.n").alias("n"))
    return _start(flat.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def stream_latency(payments: DataFrame, out: str, checkpoint: str, size_s: int = 10, trigger: dict | None = None):
    """Mean processing-time latency (now - ingestion stamp) per tumbling processing-time window."""
    now = F.current_timestamp()
    lat = payments.select(now.alias("processed_at"),
                          (F.unix_millis(now) - F.col("ingestionTimestamp")).alias("latency_ms"))
    agg = (lat.groupBy(F.window("processed_at", f"{size_s} seconds").alias("w"))
           .agg(F.avg("latency_ms").alias("mean_latency_ms"), F.count(F.lit(1)).alias("samples")))
    flat = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "mean_latency_ms", "samples")
    return _start(flat.writeStream.outputMode("update").foreachBatch(_updates_sink(out)), checkpoint, trigger)


# ---- running metrics -----------------------------------------------------------------

def _updates_sink(path: str):
    sink = CommittedBatches(path)

    def write(df: DataFrame, batch_id: int) -> None:
        if sink.is_committed(df.sparkSession, batch_id):
            return
        sink.write(df, batch_id)
        sink.commit(df.sparkSession, batch_id)
    return write


def stream_pv(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Running page views per (activity_id, eventId), updated rows per micro-batch."""
    ev = activity.activity_events(access_events_stream(records))
    pv = ev.groupBy("activity_id", "eventId").agg(F.count(F.lit(1)).alias("pv"))
    return _start(pv.writeStream.outputMode("update").foreachBatch(_updates_sink(out)), checkpoint, trigger)


def stream_uv(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Running exact unique visitors per (activity_id, eventId): first visits, then counts."""
    ev = activity.activity_events(access_events_stream(records))
    firsts = ev.dropDuplicates(["activity_id", "eventId", "deviceId"])
    uv = firsts.groupBy("activity_id", "eventId").agg(F.count(F.lit(1)).alias("uv"))
    return _start(uv.writeStream.outputMode("update").foreachBatch(_updates_sink(out)), checkpoint, trigger)


def stream_pv_uv_approx(records: DataFrame, out: str, checkpoint: str, lg_k: int = 14, trigger: dict | None = None):
    """Running page views and HLL unique-visitor estimates; state per key is one sketch."""
    ev = activity.activity_events(access_events_stream(records))
    agg = ev.groupBy("activity_id", "eventId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("deviceId", lg_k)).cast("double").alias("uv"),
        F.count(F.lit(1)).alias("pv"))
    return _start(agg.writeStream.outputMode("update").foreachBatch(_updates_sink(out)), checkpoint, trigger)


def latest_updates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Final value per key from an updates table: the row of the last batch."""
    return df.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in df.columns if c not in keys]), "batch_id").alias("r")) \
        .select(*keys, "r.*").drop("batch_id")


def stream_audience(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Changes of online, uv, pv and visits per (anchor, device) and batch, in arrival order, and totals per anchor.

    Where each device stands is stored with its changes, and read back for the devices of a batch.
    """
    ev = _access_with_arrival(records)
    anchor = F.col("properties")["anchor_id"]
    live = ev.filter(F.col("eventId").isin("liveEnter", "liveLeave") & anchor.isNotNull()).select(
        anchor.alias("anchor_id"), "deviceId", "eventId", "timestamp", *RECORD_IDENTITY)
    store = CommittedBatches(out)

    def write(df: DataFrame, batch_id: int) -> None:
        # Changes and the refreshed totals of the anchors they touch commit together.
        spark = df.sparkSession
        if store.is_committed(spark, batch_id):
            return
        df = df.persist()
        previous = store.read(spark, "deltas")
        deltas = audience_changes(df, previous).persist()
        store.write(deltas, batch_id, part="deltas")
        touched = deltas.select("anchor_id").distinct()
        everything = deltas.unionByName(previous.drop("batch_id")) if previous is not None else deltas
        totals = audience_totals(everything.join(touched, "anchor_id", "left_semi"))
        store.write(totals, batch_id, part="totals")
        store.commit(spark, batch_id)
        deltas.unpersist()
        df.unpersist()
    return _start(live.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def audience_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("anchor_id").agg(*[F.sum(c).cast("long").alias(c) for c in ("online", "uv", "pv", "visits")])


# ---- ETL sinks -----------------------------------------------------------------------

def event_history_load(events: DataFrame, table: str, checkpoint: str, zone: str = "+08:00",
                       trigger: dict | None = None):
    """Appends distinct events to a date-partitioned history sorted by (deviceId, timeStamp).

    Each batch drops copies within itself and events already in the touched dates of the
    table, so replays and restarts add nothing; earlier partitions are only appended to.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        arrived = drop_copies(df).withColumn("date", local_date("timeStamp", zone)).persist()
        fresh = arrived
        if path_exists(spark, table):
            dates = [r["date"] for r in arrived.select("date").distinct().collect()]
            known = spark.read.parquet(table).filter(F.col("date").isin(dates)).select("recordId")
            fresh = fresh.join(known, "recordId", "left_anti")
        (fresh.sortWithinPartitions("date", "deviceId", "timeStamp")
         .write.mode("append").partitionBy("date").parquet(table))
        arrived.unpersist()
    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def ingest_records(records: DataFrame, topics: tuple[str, ...], out: str, checkpoint: str, trigger: dict | None = None):
    """Every record of ``topics`` once, with its replay-stable gid; a restart goes on after the last committed offsets."""
    recs = distinct_records(records, topics)
    lines = recs.select(access_log.record_id().alias("gid"), *RECORD_IDENTITY, F.col("value").alias("line"))
    return exactly_once_sink(lines, out, checkpoint, trigger)


def exactly_once_sink(events: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Every input row lands once: batches commit atomically by id and replays are skipped."""
    sink = CommittedBatches(target)

    def write(df: DataFrame, batch_id: int) -> None:
        if sink.is_committed(df.sparkSession, batch_id):
            return
        sink.write(df, batch_id)
        sink.commit(df.sparkSession, batch_id)
    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def access_pre_etl(records: DataFrame, out: str, dead: str, checkpoint: str, trigger: dict | None = None):
    """Parsed, geohash-tagged events to ``out`` and raw rejected records to ``dead``, one commit per batch."""
    recs = distinct_records(records, access_log.ACCESS_TOPICS)
    lines = recs.select(access_log.record_id().alias("gid"), *RECORD_IDENTITY, F.col("value").alias("line"))
    main_sink, dead_sink = CommittedBatches(out), CommittedBatches(dead)

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if main_sink.is_committed(spark, batch_id):
            return
        df = df.persist()
        good, bad = access_log.split_access(df)
        main_sink.write(geo.geohash_tag(good), batch_id)
        dead_sink.write(bad.select("topic", "kafkaPartition", "kafkaOffset", F.col("line").alias("value")), batch_id)
        dead_sink.commit(spark, batch_id)
        main_sink.commit(spark, batch_id)
        df.unpersist()
    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


WAREHOUSE_COLUMNS = ["gid", "carrier", "deviceId", "deviceType", "eventId", "isNew", "country", "province", "city",
                     "district", "netType", "osName", "osVersion", "releaseChannel", "resolution", "sessionId",
                     "timestamp", "date", "hour", "processTime"]


def access_to_warehouse(records: DataFrame, replies: DataFrame, table: str, staging: str, dead: str,
                        checkpoint: str, zone: str = "+08:00", trigger: dict | None = None):
    """Located events upserted by gid into a (date, hour)-partitioned table; latest write wins.

    Per batch: the touched partitions are merged with the new rows, written to a staging
    folder, then swapped in with a dynamic partition overwrite (never overwriting a path
    the same plan reads). Rejected records go to ``dead``.
    """
    recs = distinct_records(records, access_log.ACCESS_TOPICS)
    lines = recs.select(access_log.record_id().alias("gid"), *RECORD_IDENTITY, F.col("value").alias("line"))
    dead_sink = CommittedBatches(dead)

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df = df.persist()
        good, bad = access_log.split_access(df)
        dead_sink.write(bad.select("topic", "kafkaPartition", "kafkaOffset", F.col("line").alias("value")), batch_id)
        dead_sink.commit(spark, batch_id)
        located = (geo.reverse_geocode(good, replies)
                   .withColumn("date", local_date("timestamp", zone))
                   .withColumn("hour", local_hour("timestamp", zone))
                   .withColumn("processTime", F.current_timestamp())
                   .select(*WAREHOUSE_COLUMNS))
        located = located.persist()
        touched = [(r["date"], r["hour"]) for r in located.select("date", "hour").distinct().collect()]
        merged = located
        if touched and path_exists(spark, table):
            cond = F.lit(False)
            for d, h in touched:
                cond = cond | ((F.col("date") == F.lit(d)) & (F.col("hour") == F.lit(h)))
            old = spark.read.parquet(table).filter(cond).select(*WAREHOUSE_COLUMNS)
            merged = old.unionByName(located)
        latest = (merged.groupBy("gid").agg(F.max_by(F.struct(*WAREHOUSE_COLUMNS), "processTime").alias("r"))
                  .select("r.*"))
        stage = f"{staging}/batch_id={batch_id}"
        latest.write.mode("overwrite").parquet(stage)
        (spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "hour").parquet(table))
        located.unpersist()
        df.unpersist()
    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def gift_leaderboard_stream(records: DataFrame, versions_path: str, out: str, boards: str, checkpoint: str,
                            trigger: dict | None = None):
    """Rewards priced once by the gift version in force at their time; the dimension is
    re-read every batch. Each batch appends priced rewards and writes the ranked board."""
    rewards = gifts.rewards(access_events_stream(records))
    priced_sink, board_sink = CommittedBatches(out), CommittedBatches(boards)

    def write(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        if priced_sink.is_committed(s, batch_id):
            return
        versions = s.read.parquet(versions_path)
        priced_sink.write(gifts.price_rewards_asof(df, versions), batch_id)
        priced = s.read.parquet(priced_sink.data).where(F.col("batch_id") == batch_id)
        totals = gifts.anchor_points(priced_sink.read(s).unionByName(priced))
        board_sink.write(gifts.anchor_leaderboard(totals), batch_id)
        # Prices are committed last: a batch that stops before that is done again as a whole.
        board_sink.commit(s, batch_id)
        priced_sink.commit(s, batch_id)
    return _start(rewards.writeStream.foreachBatch(write), checkpoint, trigger)


BEHAVIOUR_COLUMNS = ["recordId", "deviceId", "eventId", "timeStamp", "properties"]


def behaviour_rule_stream(events: DataFrame, profiles_path: str, changes_path: str, root: str, checkpoint: str,
                          trigger: dict | None = None):
    """Behaviour rules judged on each event's arrival, with rules re-read every batch.

    Per batch: copies already seen are dropped, the batch's events are judged against the
    rule versions in force at their time, using the stored history of the batch's devices
    plus the batch itself, and the batch is added to the history. History and matches
    share one commit per batch id, so a retried batch recomputes the same result.
    """
    from eventide.operators.behaviour_rules import evaluate_rules_by_arrival
    from eventide.sources.rule_changes import cdc_decode, rule_definitions, rule_versions

    store = CommittedBatches(root)

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if store.is_committed(spark, batch_id):
            return
        batch = drop_copies(df.select(*BEHAVIOUR_COLUMNS))
        history = store.read(spark, "history")
        if history is not None:
            batch = batch.join(history.select("recordId"), "recordId", "left_anti")
        batch = batch.persist()
        pool = batch
        if history is not None:
            pool = history.drop("batch_id").join(batch.select("deviceId").distinct(), "deviceId", "left_semi") \
                .unionByName(batch)
        first = batch.agg(F.min("timeStamp")).first()[0]
        # Versions that ended before this batch can't match any more, however many a long-lived stream has seen.
        v = rule_versions(cdc_decode(spark.read.parquet(changes_path))).where(
            F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(first)))
        versions = rule_definitions(v, ("rule_key", "valid_from", "valid_to"))
        matches = evaluate_rules_by_arrival(pool, spark.read.parquet(profiles_path), versions) \
            .join(batch.select("recordId"), "recordId", "left_semi")
        store.write(matches, batch_id, part="matches")
        store.write(batch, batch_id, part="history")
        store.commit(spark, batch_id)
        batch.unpersist()
    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def stream_threshold_alerts(payments: DataFrame, feed_path: str, root: str, checkpoint: str,
                            trigger: dict | None = None):
    """Threshold alerts from a payment stream; the rule feed is re-read every batch.

    Per batch: payments already seen are dropped; the batch is evaluated together with the
    retained tail (stored payments newer than the batch's earliest time minus the widest
    window) against the rule versions in force; alerts of the batch's payments are emitted.
    Nothing is retracted. Rules that empty their window after each alert are evaluated over
    the retained tail. Alerts, tail and seen ids share one commit per batch id.
    """
    from eventide.operators import alerts as A
    from eventide.sources.rule_feed import load_rules

    store = CommittedBatches(root)
    cols = ["transactionId", "eventTime", "payeeId", "beneficiaryId", "paymentAmount", "paymentType",
            "ingestionTimestamp"]

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if store.is_committed(spark, batch_id):
            return
        batch = drop_copies(df.select(*cols))
        seen = store.read(spark, "ids")
        if seen is not None:
            batch = batch.join(seen.select("transactionId"), "transactionId", "left_anti")
        batch = batch.withColumn("date", F.date_from_unix_date(F.floor(F.col("eventTime") / 86_400_000).cast("int")))
        batch = batch.persist()
        timeline = A.rule_timeline(load_rules(spark.read.parquet(feed_path)))
        widest = timeline.agg(F.max("windowMinutes")).first()[0] or 0
        lo = batch.agg(F.min("eventTime")).first()[0]
        pool = batch.drop("date")
        history = store.read(spark, "history")
        if history is not None and lo is not None:
            since = lo - widest * 60_000
            first_day = since // 86_400_000
            tail = history.filter((F.unix_date("date") >= F.lit(first_day)) & (F.col("eventTime") >= F.lit(since)))
            pool = tail.select(*cols).unionByName(pool)
        fan = A.rule_fanout(pool, timeline)
        alerts = A.alerts_of(A.rule_evaluations(fan), pool, timeline).join(batch.select("transactionId"), "transactionId",
                                                                           "left_semi")
        store.write(A.alerts_json(alerts), batch_id, part="alerts")
        store.write(batch, batch_id, partition_by=("date",), part="history")
        store.write(batch.select("transactionId"), batch_id, part="ids")
        store.commit(spark, batch_id)
        batch.unpersist()
    return _start(payments.writeStream.foreachBatch(write), checkpoint, trigger)
