"""Per-partition watermarks and lateness, against a brute-force definition."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventlens.jobs.logs import closed_window_activity
from eventlens.operators.eventtime import assign_tumbling_window, closed_flag, late_flag, partition_watermark

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
SCHEMA = "partition int, offset long, arrival timestamp, ip string, name string, occur_ms long"


def brute_force(rows, listed, delay):
    """The watermark before each row, straight from the definition."""
    order = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    out = {}
    for i, r in enumerate(order):
        earlier = order[:i]
        maxima = []
        for p in listed:
            times = [e[5] for e in earlier if e[0] == p]
            maxima.append(max(times) if times else None)
        out[(r[0], r[1])] = None if (not listed or None in maxima) else min(maxima) - delay
    finals = [max([r[5] for r in rows if r[0] == p], default=None) for p in listed]
    final = None if (not listed or None in finals) else min(finals) - delay
    return out, final


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        p = rnd.choice([0, 1, 2, 2, 2, 5])  # partition 5 is not listed
        arrival = T0 + dt.timedelta(seconds=rnd.randint(0, 40000))
        occur = int(arrival.timestamp() * 1000) - rnd.choice([0, 1000, 60_000, 900_000, 4_000_000, 9_000_000])
        rows.append((p, i, arrival, "ip", "n", occur))
    return rows


def test_partition_watermark_matches_definition(spark):
    for seed, listed in [(1, [0, 1, 2]), (2, [0, 2]), (3, [0, 1, 2, 3])]:
        rows = _random_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        parts = spark.createDataFrame([(p,) for p in listed], "partition int")
        wm = partition_watermark(df, parts, delay_ms=600_000, n_buckets=5)
        got = {(r.partition, r.offset): r.watermark_ms for r in wm.rows.collect()}
        want, final = brute_force(rows, listed, 600_000)
        assert got == want
        assert wm.final_watermark_ms == final


def test_one_pass_over_the_rows(spark, tmp_path):
    spark.createDataFrame(_random_rows(6), SCHEMA).write.parquet(f"{tmp_path}/rows")
    listed = spark.createDataFrame([(0,), (1,)], "partition int")
    wm = partition_watermark(spark.read.parquet(f"{tmp_path}/rows"), listed, delay_ms=0, n_buckets=4)
    plan = wm.rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_seeded_watermark_equals_one_pass(spark):
    rows = sorted(_random_rows(4), key=lambda r: (r[2], r[0], r[1]))
    listed = spark.createDataFrame([(0,), (1,), (2,)], "partition int")
    whole = partition_watermark(spark.createDataFrame(rows, SCHEMA), listed, delay_ms=0, n_buckets=4)
    first = partition_watermark(spark.createDataFrame(rows[:150], SCHEMA), listed, delay_ms=0, n_buckets=4)
    second = partition_watermark(
        spark.createDataFrame(rows[150:], SCHEMA), listed, delay_ms=0, n_buckets=4, initial_max=first.partition_max
    )
    split = {(r.partition, r.offset): r.watermark_ms for r in first.rows.unionByName(second.rows).collect()}
    assert split == {(r.partition, r.offset): r.watermark_ms for r in whole.rows.collect()}
    assert second.final_watermark_ms == whole.final_watermark_ms


def test_log_fixture(spark):
    # The eight log rows of the fixture, one partition, arrival in listed order.
    times = [1000, 5000, 3000, 7200000, 7100000, 7799999, 2000, 14400000]
    keys = [("10.0.0.1", "login"), ("10.0.0.1", "login"), ("10.0.0.2", "logout"), ("10.0.0.1", "login"),
            ("10.0.0.1", "login"), ("10.0.0.2", "logout"), ("10.0.0.1", "login"), ("10.0.0.2", "logout")]
    rows = [(0, i, T0 + dt.timedelta(seconds=i), k[0], k[1], t) for i, (k, t) in enumerate(zip(keys, times))]
    df = spark.createDataFrame(rows, SCHEMA)
    wm = partition_watermark(df, spark.createDataFrame([(0,)], "partition int"), delay_ms=600_000, n_buckets=2)
    flagged = assign_tumbling_window(wm.rows, "occur_ms", 7_200_000)
    flagged = flagged.withColumn("is_late", late_flag("window_start_ms", "watermark_ms", 7_200_000)).withColumn(
        "window_closed", closed_flag("window_start_ms", wm.final_watermark_ms, 7_200_000)
    )
    assert [r.offset for r in flagged.where("is_late").collect()] == [6]
    got = sorted(tuple(r) for r in closed_window_activity(flagged).collect())
    assert got == [(0, 7200000, "10.0.0.1", "login", 7100000, 3), (0, 7200000, "10.0.0.2", "logout", 3000, 1)]
    opened = sorted(
        (r.window_start_ms, r.ip) for r in flagged.where(~F.col("window_closed")).select("window_start_ms", "ip").distinct().collect()
    )
    assert opened == [(7200000, "10.0.0.1"), (7200000, "10.0.0.2"), (14400000, "10.0.0.2")]


def test_silent_listed_partition_holds_everything(spark):
    rows = _random_rows(5, 50)
    df = spark.createDataFrame(rows, SCHEMA)
    parts = spark.createDataFrame([(0,), (1,), (2,), (9,)], "partition int")
    wm = partition_watermark(df, parts, delay_ms=0, n_buckets=3)
    assert wm.final_watermark_ms is None
    assert wm.rows.where(F.col("watermark_ms").isNotNull()).count() == 0


def test_extreme_event_times_do_not_fail_the_job(spark):
    top, bottom = 2**63 - 1, -(2**63)
    rows = [(0, 0, T0, "a", "n", 1000), (0, 1, T0 + dt.timedelta(seconds=1), "a", "n", top),
            (0, 2, T0 + dt.timedelta(seconds=2), "a", "n", bottom), (0, 3, T0 + dt.timedelta(seconds=3), "a", "n", 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    wm = partition_watermark(df, spark.createDataFrame([(0,)], "partition int"), delay_ms=600_000, n_buckets=2)
    flagged = assign_tumbling_window(wm.rows, "occur_ms", 7_200_000).withColumn(
        "is_late", late_flag("window_start_ms", "watermark_ms", 7_200_000)
    ).withColumn("window_closed", closed_flag("window_start_ms", wm.final_watermark_ms, 7_200_000))
    got = {r.offset: (r.window_end_ms, r.is_late) for r in flagged.collect()}
    assert got[1][0] is None  # the window of the greatest time ends beyond 64 bits
    assert got[0] == (7_200_000, False)
    assert got[3][1] is True  # the window [0, 7200000) closed when the greatest time arrived
    closed_window_activity(flagged).collect()
