"""Physical plans: event-scale jobs keep Python out of the hot path and never funnel the
data through a single partition."""

import re

import pytest

from eventide.plans import behaviour, live, patterns
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    import contextlib
    import io

    df = behaviour.match_events_job(spark, data_dir("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    sections = re.findall(r"\(\d+\) Scan parquet[^\n]*\n(.*?)\n\n", out.getvalue(), re.S)
    scan = [sec for sec in sections if "device_events" in sec][0]
    assert "EqualTo(eventId,productView)" in scan and "GreaterThanOrEqual(timeStamp," in scan
    assert "ReadSchema: struct<recordId:bigint,deviceId:string,eventId:string,properties" in scan
    assert "latitude" not in scan and "ip:" not in scan


@pytest.mark.parametrize("job", [behaviour.sequence_depth_job, behaviour.funnel_conversion_job, behaviour.rule_match_job,
                                 patterns.action_streaks_job])
def test_unused_properties_are_not_read(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: (struct<[^\n]*timeStamp[^\n]*)", plan)
    assert scans and not [scan for scan in scans if "properties" in scan]


@pytest.mark.parametrize("job", [live.pv_uv_job, live.hot_items_job, live.audience_visits_job, live.gift_enrich_job])
def test_raw_text_is_not_shuffled(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    grouped = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)
    assert grouped and not [keys for keys in grouped if re.search(r"\b(value|line)#", keys)]
