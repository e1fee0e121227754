"""Keyed aggregates and feedback loops on the fixture rows and their properties."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from eventlens.operators import keyed, loops


def _readings(spark, pairs):
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(pairs)], "seq long, key string, value int")


def test_count_window_average_fixture(spark):
    df = _readings(spark, [("tom", 4), ("tom", 1), ("sunny", 9), ("tom", 3), ("sunny", 2), ("sunny", 41),
                           ("tom", 14), ("sunny", 12), ("tom", 7), ("x", 5), ("x", 5)])
    got = sorted((r.key, r.avg) for r in keyed.count_window_average(df).collect())
    assert got == [("sunny", 5.5), ("sunny", 26.5), ("tom", 2.5), ("tom", 8.5), ("x", 5.0)]
    buffered = sorted(tuple(r) for r in keyed.count_window_average_buffered(df).collect())
    assert buffered == sorted(tuple(r) for r in keyed.count_window_average(df).collect())
    pending = [tuple(r) for r in keyed.count_window_pending(df).collect()]
    assert pending == [("tom", 1, 7)]


def test_running_sum_fixture_and_totals(spark):
    df = _readings(spark, [("tom", 4), ("sun", 1), ("sun", 2)])
    assert [(r.key, r.running_sum) for r in keyed.running_sum(df).orderBy("seq").collect()] == [
        ("tom", 4), ("sun", 1), ("sun", 3)
    ]
    rnd = random.Random(3)
    big = _readings(spark, [(f"k{rnd.randint(0, 5)}", rnd.choice([2**31 - 1, -5, 7])) for _ in range(500)])
    last = keyed.running_sum(big).groupBy("key").agg(F.max_by("running_sum", "seq").alias("last"))
    totals = big.groupBy("key").agg(F.sum(F.col("value").cast("long")).alias("total"))
    assert last.join(totals, "key").where(F.col("last") != F.col("total")).count() == 0


def test_countdown_fixture(spark):
    seeds = spark.createDataFrame([(0, 1), (1, -4), (2, 2), (3, -3), (4, 7), (5, None)], "seq long, value long")
    rows = loops.countdown(seeds).collect()
    by_seed = {}
    for r in sorted(rows, key=lambda r: (r.seq, r.round)):
        by_seed.setdefault(r.seq, []).append((r.value, r.is_exit))
    assert by_seed == {
        0: [(0, True)],
        1: [(-5, True)],
        2: [(1, False), (0, True)],
        3: [(-4, True)],
        4: [(6, False), (5, False), (4, False), (3, False), (2, False), (1, False), (0, True)],
    }


def test_recirculate_fixture(spark):
    seeds = spark.createDataFrame([(0, 1), (1, -4), (2, 0)], "seq long, value long")
    got = sorted(tuple(r) for r in loops.recirculate(seeds, 3).collect())
    assert got == [(0, 1, 1, "fed_back"), (0, 2, 1, "fed_back"), (0, 3, 1, "unfinished"), (1, 1, -4, "exit"), (2, 1, 0, "exit")]


def test_general_loop_equals_closed_form(spark):
    seeds = spark.createDataFrame([(i, v) for i, v in enumerate([1, -4, 2, -3, 7, 150, 0])], "seq long, value long")
    general = loops.iterate(
        seeds, step=lambda x: x - 1, keep_going=lambda x: x > 0, out_dir=tempfile.mkdtemp() + "/loop", stretch=4, most_stretches=8
    )
    closed = loops.countdown(seeds).select(
        "seq", "round", "value", F.when(F.col("is_exit"), "exit").otherwise("fed_back").alias("status")
    )
    assert sorted(tuple(r) for r in general.collect()) == sorted(tuple(r) for r in closed.collect())


def test_general_loop_round_limit(spark):
    seeds = spark.createDataFrame([(0, 10), (1, 2)], "seq long, value long")
    rows = loops.iterate(
        seeds, step=lambda x: x - 3, keep_going=lambda x: x > 0, out_dir=tempfile.mkdtemp() + "/loop", max_rounds=2
    ).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1, 7, "fed_back"), (0, 2, 4, "unfinished"), (1, 1, -1, "exit")]


def test_long_loop_takes_few_passes(spark, monkeypatch):
    seeds = spark.createDataFrame([(0, 100_000), (1, 3), (2, None)], "seq long, value long")
    passes, plain = [], loops.reuse
    monkeypatch.setattr(loops, "reuse", lambda df: passes.append(df) or plain(df))
    # A step on a value that has exited would fail.
    step = lambda x: F.when(x > 0, x - 1).otherwise(F.raise_error(F.lit("stepped after the exit")).cast("long"))
    rows = loops.iterate(seeds, step=step, keep_going=lambda x: x > 0, out_dir=tempfile.mkdtemp() + "/loop")
    agg = rows.groupBy("seq").agg(F.count("*"), F.countDistinct("round"), F.min("value"), F.max("round"), F.count_if(F.col("status") == "exit"))
    assert sorted(tuple(r) for r in agg.collect()) == [(0, 100_000, 100_000, 0, 100_000, 1), (1, 3, 3, 0, 3, 1)]
    assert len(passes) < 10 and rows.where("value != 100000 - round AND seq = 0").isEmpty()


def test_large_seed_is_expanded_across_tasks(spark):
    seeds = spark.createDataFrame([(0, 200_000)], "seq long, value long")
    rows = loops.countdown(seeds)
    agg = rows.agg(F.count("*"), F.min("value"), F.max("round"), F.sum(F.col("is_exit").cast("int"))).first()
    assert tuple(agg) == (200_000, 0, 200_000, 1)
