"""Bucketed running aggregates equal a single ordered window, hot keys included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.eventtime import global_watermark
from eventlens.operators.keyed import running_count, running_sum
from eventlens.plans.ordered import BUCKET, order_buckets, running_aggregate


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one key, as a hot key would.
        key = "hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 40)}"
        rows.append((i * 3 + rnd.randint(0, 2), key, rnd.randint(-50, 200)))
    return rows


def test_running_sum_matches_window(spark):
    df = spark.createDataFrame(_rows(), "seq long, key string, value int")
    got = {r.seq: r.running_sum for r in running_sum(df, n_buckets=13).collect()}
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.seq: r.s for r in df.select("seq", F.sum(F.col("value").cast("long")).over(w).alias("s")).collect()}
    assert got == want


def test_exclusive_suffix_min_matches_window(spark):
    df = spark.createDataFrame(_rows(), "seq long, key string, value int")
    b = order_buckets(df, "seq", 9)
    got = running_aggregate(
        b, keys=["key"], order=[F.col("seq")], aggregates={"m": ("min", F.col("value"))}, inclusive=False, descending=True
    ).drop(BUCKET)
    w = Window.partitionBy("key").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.min("value").over(w).alias("m"))
    assert {r.seq: r.m for r in got.collect()} == {r.seq: r.m for r in want.collect()}


def test_running_count_orders_by_two_columns(spark):
    rows = [(s, p, t) for s in range(200) for p, t in enumerate(["a", "b", "a", ""][: 1 + s % 4])]
    df = spark.createDataFrame(rows, "seq long, pos int, token string")
    got = {(r.seq, r.pos): r.running_count for r in running_count(df, key="token", order=["seq", "pos"], n_buckets=7).collect()}
    seen, want = {}, {}
    for s, p, t in sorted(rows):
        seen[t] = seen.get(t, 0) + 1
        want[(s, p)] = seen[t]
    assert got == want


def test_global_watermark_ignores_ties(spark):
    # Equal order values do not see each other's times.
    rows = [(1, 10), (2, 50), (2, 70), (3, 5), (4, 80)]
    df = spark.createDataFrame(rows, "o long, t long")
    got = {(r.o, r.t): r.watermark_ms for r in global_watermark(df, order="o", ms="t", delay_ms=5, n_buckets=3).collect()}
    assert got == {(1, 10): None, (2, 50): 5, (2, 70): 5, (3, 5): 65, (4, 80): 65}


def test_hot_key_is_spread_over_buckets(spark):
    rows = _rows(6000, seed=3)
    df = spark.createDataFrame(rows, "seq long, key string, value int")
    b = order_buckets(df, "seq", 12)
    per_part = b.groupBy("key", BUCKET).count()
    hot_rows = sum(1 for r in rows if r[1] == "hot")
    biggest = per_part.agg(F.max("count")).first()[0]
    # The hot key holds about a third of the rows; no window partition holds more
    # than about a twelfth of it (twice that, to allow for quantile error).
    assert hot_rows > 1800
    assert biggest <= 2 * hot_rows / 12
    assert per_part.where(F.col("key") == "hot").count() >= 10
