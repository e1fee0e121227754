"""Plan shape of the batch jobs, and properties that tie jobs together."""

from __future__ import annotations

import re

import pytest

from eventlens.jobs import accounts, events, logs, sensors, words
from eventlens.sources.kafka import RECORD_SCHEMA, distinct_records

BATCH_JOBS = {
    "log_window_activity": logs.closed_window_emit,
    "late_drop": logs.late_drop,
    "log_late_summary": logs.log_late_summary,
    "keyed_running_sum": accounts.keyed_running_sum,
    "count_window_average": accounts.count_window_average,
    "running_word_count": words.running_word_count,
    "bounded_delay_watermark": sensors.bounded_delay_watermark,
    "events_disordered_late_rows": events.events_disordered_late_rows,
}

_AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_batch_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(BATCH_JOBS[name](spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_single_partition_exchanges_only_move_aggregates(spark, sf0001, name):
    """Every exchange into one partition sits on aggregated rows, never on the raw rows."""
    lines = _plan(BATCH_JOBS[name](spark, sf0001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            below = next(
                (l for l in lines[i + 1:] if len(l) - len(l.lstrip(" :+-")) > depth), ""
            )
            assert any(a in below for a in _AGGREGATES), (name, line, below)


def test_record_copies_are_sorted_by_offset_first(spark):
    """All records of a topic share its name, so a sort that begins with it compares whole keys."""
    sorts = re.findall(r"Sort \[(\w+)", _plan(distinct_records(spark.createDataFrame([], RECORD_SCHEMA).union(spark.range(3).selectExpr(
        "null", "null", "'access-log'", "0", "id", "timestamp_seconds(id)", "0")))))
    assert sorts and set(sorts) == {"offset"}


def test_on_time_and_late_rows_split_the_decoded_rows(spark, sf001):
    decoded = logs.json_log_decode(spark, sf001).select("partition", "offset")
    on_time = logs.late_drop(spark, sf001).select("partition", "offset")
    late = logs.log_late_rows(spark, sf001).select("partition", "offset")
    assert on_time.join(late, ["partition", "offset"]).count() == 0
    both = on_time.unionByName(late)
    assert both.count() == decoded.count()
    assert both.exceptAll(decoded).count() == 0


def test_late_drop_reports_the_dropped_count(spark, sf001):
    kept = logs.late_drop(spark, sf001)
    kept.count()
    dropped = logs.REPORTS["late_drop"].get["dropped_rows"]
    assert dropped == logs.log_late_rows(spark, sf001).count()
    assert re.fullmatch(r"\d+", str(dropped))
