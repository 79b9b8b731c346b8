"""Kafka access records: replay-stable ids, typed access events, dead letters, payments.

Records arrive as (topic, kafkaPartition, kafkaOffset, kafkaTimestamp, value). A
redelivered record repeats its (topic, partition, offset), so that triple is the
record's identity and ``topic-partition-offset`` its id (``gid``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json as J

ACCESS_TOPICS = ("app-access", "web-access")
PAYMENT_TOPIC = "txn-events"
RECORD_KEY = ["topic", "kafkaPartition", "kafkaOffset"]

ACCESS_STRING_FIELDS = ["id", "deviceId", "eventId", "sessionId", "carrier", "deviceType", "netType",
                        "osName", "osVersion", "releaseChannel", "resolution", "roomId"]


def record_id(topic: Column | str = "topic", partition: Column | str = "kafkaPartition",
              offset: Column | str = "kafkaOffset") -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in (topic, partition, offset)]
    return F.concat_ws("-", cols[0], cols[1].cast("string"), cols[2].cast("string"))


def log_ingest(records: DataFrame, topics: tuple[str, ...] | None = None) -> DataFrame:
    """One row per distinct record of ``topics`` with its gid; the payload is kept verbatim.

    A redelivered record is an identical row, so a whole-row hash ``distinct`` removes it.
    """
    df = records if topics is None else records.filter(F.col("topic").isin(list(topics)))
    return df.distinct().select(
        record_id().alias("gid"), "topic", "kafkaPartition", "kafkaOffset", "kafkaTimestamp",
        F.col("value").alias("line"))


def _typed_access(lines: DataFrame, text: str = "line") -> DataFrame:
    fields = ACCESS_STRING_FIELDS + ["isNew", "latitude", "longitude", "timestamp", "properties"]
    df = lines.withColumn("_j", J.parse_object(F.col(text), fields))
    j = F.col("_j")
    out = [J.string_field(j[f], "$").alias(f) for f in ACCESS_STRING_FIELDS]
    return df.select(
        *lines.columns, *out,
        J.int_field(j["isNew"], "$").alias("isNew"),
        J.double_field(j["latitude"], "$").alias("latitude"),
        J.double_field(j["longitude"], "$").alias("longitude"),
        J.digits_or_integer_field(j["timestamp"], "$").alias("timestamp"),
        J.text_map_field(j["properties"], "$").alias("properties"),
        j.isNotNull().alias("_is_object"),
    )


def _valid(df: DataFrame) -> Column:
    return (F.col("_is_object")
            & F.coalesce(F.length("deviceId") > 0, F.lit(False))
            & F.coalesce(F.length("eventId") > 0, F.lit(False))
            & F.col("timestamp").isNotNull())


ACCESS_COLUMNS = ["gid", "id", "deviceId", "eventId", "sessionId", "isNew", "carrier", "deviceType",
                  "netType", "osName", "osVersion", "releaseChannel", "resolution", "roomId",
                  "latitude", "longitude", "timestamp", "properties"]


def split_access(lines: DataFrame, text: str = "line") -> tuple[DataFrame, DataFrame]:
    """(valid events, rejected records) from one parse of ``lines`` (gid plus raw text).

    Valid: a JSON object with non-empty string deviceId and eventId and an integer (or
    digit-string) timestamp. Wrongly typed fields become null; unknown fields are ignored.
    """
    typed = _typed_access(lines, text)
    ok = _valid(typed)
    good = typed.filter(ok).select(*ACCESS_COLUMNS)
    bad = typed.filter(~ok).drop("_is_object", *[c for c in ACCESS_COLUMNS if c != "gid"])
    return good, bad


def parse_access_events(records: DataFrame) -> DataFrame:
    """Typed access events of the access topics, one row per distinct valid record."""
    good, _ = split_access(log_ingest(records, ACCESS_TOPICS))
    return good


def event_family(records: DataFrame, select: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Distinct events of one family, as ``select`` filters and projects typed access events.

    ``select`` keeps ``gid``. Copies of a record give identical rows, so they are removed
    after it, and the shuffle carries the selected columns instead of raw text.
    """
    lines = records.filter(F.col("topic").isin(list(ACCESS_TOPICS))).select(record_id().alias("gid"), F.col("value").alias("line"))
    good, _ = split_access(lines)
    return select(good).distinct()


def access_dead_letters(records: DataFrame) -> DataFrame:
    """Raw text of the distinct access records that fail to parse."""
    _, bad = split_access(log_ingest(records, ACCESS_TOPICS))
    return bad.select("topic", "kafkaPartition", "kafkaOffset", F.col("line").alias("value"))


PAYMENT_TYPES = ("CSH", "CRD")


def parse_transactions(records: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Typed payments from the payment topic: JSON objects or seven-field CSV lines.

    ``stamp`` is the ingestion stamp in epoch ms; by default the job's current time,
    never earlier than the record's append time.
    """
    recs = log_ingest(records, (PAYMENT_TOPIC,))
    line = F.col("line")
    pay_fields = ["transactionId", "eventTime", "payeeId", "beneficiaryId", "paymentAmount", "paymentType"]
    recs = recs.withColumn("_j", J.parse_object(line, pay_fields))
    j = F.col("_j")
    is_json = F.startswith(line, F.lit("{"))
    parts = F.split(line, ",", -1)
    csv_ok = (~is_json) & (F.size(parts) == 7)

    def part(i):
        return F.get(parts, i)

    def digits(c):
        return F.when(c.rlike("^-?[0-9]+$"), c.try_cast("bigint"))

    # The zone is part of the text, so the session's own doesn't matter.
    csv_time = F.try_to_timestamp(F.concat(part(1), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    amount_json = F.when(F.schema_of_variant(j["paymentAmount"]).rlike(
        "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"),
        F.try_variant_get(j["paymentAmount"], "$", "decimal(18,2)"))
    amount_csv = F.when(part(5).rlike("^-?[0-9]+(\\.[0-9]+)?$"), part(5).try_cast("decimal(18,2)"))
    typed = recs.select(
        "kafkaTimestamp",
        F.when(is_json, J.long_field(j["transactionId"], "$")).when(csv_ok, digits(part(0))).alias("transactionId"),
        F.when(is_json, J.long_field(j["eventTime"], "$"))
         .when(csv_ok & part(1).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
               F.unix_millis(csv_time)).alias("eventTime"),
        F.when(is_json, J.long_field(j["payeeId"], "$")).when(csv_ok, digits(part(2))).alias("payeeId"),
        F.when(is_json, J.long_field(j["beneficiaryId"], "$")).when(csv_ok, digits(part(3))).alias("beneficiaryId"),
        F.when(is_json, amount_json).when(csv_ok, amount_csv).alias("paymentAmount"),
        F.when(is_json, J.string_field(j["paymentType"], "$")).when(csv_ok, part(4)).alias("paymentType"),
        F.when(is_json, j.isNotNull()).otherwise(csv_ok).alias("_shape_ok"),
    )
    ingest = stamp if stamp is not None else F.unix_millis(F.current_timestamp())
    ok = (F.col("_shape_ok") & F.col("transactionId").isNotNull() & F.col("eventTime").isNotNull()
          & F.col("payeeId").isNotNull() & F.col("beneficiaryId").isNotNull()
          & F.col("paymentAmount").isNotNull() & F.col("paymentType").isin(list(PAYMENT_TYPES)))
    return typed.filter(F.coalesce(ok, F.lit(False))).select(
        "transactionId", "eventTime", "payeeId", "beneficiaryId", "paymentAmount", "paymentType",
        F.greatest(ingest, F.unix_millis("kafkaTimestamp")).alias("ingestionTimestamp"))
