"""Threshold alerts: feed parsing, rule versions, fan-out and evaluations."""

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from eventide.operators.trailing import trailing_aggregates, trailing_count

BASE = "sf0.01"


def _txns(base):
    df = pd.read_parquet(f"{base}/payments.parquet").drop_duplicates("transactionId")
    return [{k: (None if pd.isna(v) else v) for k, v in r.items()} for r in df.to_dict("records")]


def _tx(spark, rows):
    return spark.createDataFrame(
        [(i + 1, t, 1, 2, Decimal(a) if a is not None else None, "CRD", t) for i, (t, a) in enumerate(rows)],
        "transactionId long, eventTime long, payeeId long, beneficiaryId long, paymentAmount decimal(18,2), "
        "paymentType string, ingestionTimestamp long")


def _agg(spark, rows, window_ms=60_000):
    out = trailing_aggregates(_tx(spark, rows), ["payeeId"], "eventTime", "transactionId", "paymentAmount", window_ms)
    return [r.asDict() for r in out.orderBy("transactionId").collect()]


def test_window_edge_is_inclusive(spark):
    got = [r["sum"] for r in _agg(spark, [(0, "10"), (60_000, "20"), (60_001, "5")])]
    assert got == [Decimal("10.00"), Decimal("30.00"), Decimal("25.00")]


def test_ties_see_only_earlier_rows(spark):
    got = [r["sum"] for r in _agg(spark, [(5, "1"), (5, "2")])]
    assert got == [Decimal("1.00"), Decimal("3.00")]


def test_max_of_non_positive_and_half_up_mean(spark):
    last = _agg(spark, [(0, "-1"), (1, "0"), (2, "0")])[-1]
    assert last["max"] == Decimal("0.00") and last["avg"] == Decimal("-0.333333")


def test_null_amounts_are_skipped(spark):
    got = _agg(spark, [(0, None), (1, "4")])
    assert got[0]["sum"] is None and got[0]["avg"] is None and got[1]["sum"] == Decimal("4.00")


def test_trailing_count_across_blocks(spark):
    rows = [(t, "1") for t in (0, 599_999, 600_000, 1_199_999, 1_200_000, 1_200_000)]
    out = trailing_count(_tx(spark, rows), ["payeeId"], "eventTime", "transactionId", 600_000)
    assert [r["n"] for r in out.orderBy("transactionId").collect()] == [1, 2, 3, 3, 3, 4]


def _rule(spark, rows):
    return spark.createDataFrame(rows, "lineNo long, receivedAt timestamp, ruleId int, ruleState string, "
                                       "groupingKeyNames array<string>, unique array<string>, aggregateFieldName string, "
                                       "aggregatorFunctionType string, limitOperatorType string, limit decimal(22,6), "
                                       "windowMinutes int, controlType string")
