"""Merges into result tables are idempotent and never hold a key twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from eventlens.jobs import logs
from eventlens.sources.kafka import RECORD_KEY, read_landed
from eventlens.sources.tables import table_path

WINDOW_SCHEMA = "window_start_ms long, window_end_ms long, ip string, name string, last_occur_ms long, event_count long"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


def test_upsert_inserts_replaces_and_repeats(spark):
    table = tempfile.mkdtemp() + "/results"
    first = spark.createDataFrame(
        [(0, 10, "a", "x", 5, 1), (0, 10, None, "x", 6, 2), (10, 20, "a", "x", 15, 1)], WINDOW_SCHEMA
    )
    second = spark.createDataFrame([(0, 10, None, "x", 7, 3), (20, 30, "b", None, 25, 1)], WINDOW_SCHEMA)
    logs.upsert_windows(spark, table, first)
    once = _rows(logs.upsert_windows(spark, table, second))
    assert once == _rows(spark.createDataFrame(
        [(0, 10, "a", "x", 5, 1), (0, 10, None, "x", 7, 3), (10, 20, "a", "x", 15, 1), (20, 30, "b", None, 25, 1)],
        WINDOW_SCHEMA,
    ))
    assert _rows(logs.upsert_windows(spark, table, second)) == once


def test_upsert_writes_touched_days_only(spark):
    table = tempfile.mkdtemp() + "/results"
    day = logs.DAY_MS
    both = spark.createDataFrame([(0, 10, "a", "x", 5, 1), (day, day + 10, "a", "x", day + 5, 1)], WINDOW_SCHEMA)
    logs.upsert_windows(spark, table, both)
    merged = logs.upsert_windows(spark, table, spark.createDataFrame([(day, day + 10, "a", "x", day + 6, 2)], WINDOW_SCHEMA))
    assert _rows(merged) == [(0, 10, "a", "x", 5, 1), (day, day + 10, "a", "x", day + 6, 2)]
    versions = spark.read.parquet(table).select("day", "version").distinct()
    assert _rows(versions) == [(0, 0), (1, 0), (1, 1)]
    assert _rows(logs.upsert_windows(spark, table, both.limit(0))) == _rows(merged)


def test_unfinished_version_is_not_read(spark):
    table = tempfile.mkdtemp() + "/results"
    whole = spark.createDataFrame([(0, 10, "a", "x", 5, 1), (0, 10, "b", "x", 5, 1)], WINDOW_SCHEMA)
    logs.upsert_windows(spark, table, whole)
    # A run that died while its files appeared: half of a version, and no marker.
    half = whole.limit(1).selectExpr("*", "0L AS day", "1L AS version")
    half.write.mode("append").partitionBy("day", "version").parquet(table)
    schema = whole.withColumn("day", F.lit(0).cast("long")).schema
    assert _rows(logs.read_windows(spark, table, schema)) == _rows(whole)
    more = spark.createDataFrame([(0, 10, "c", "x", 5, 1)], WINDOW_SCHEMA)
    assert _rows(logs.upsert_windows(spark, table, more)) == _rows(whole.unionByName(more))


def test_corrections_change_nothing_the_second_time(spark, sf0001):
    flagged, _ = logs.LogTopic(spark, sf0001).flagged()
    flagged = flagged.cache()
    table = tempfile.mkdtemp() + "/results"
    published = logs.upsert_windows(spark, table, logs.closed_window_activity(flagged))
    before = {r[:4]: r[4:] for r in _rows(published)}
    changed = _rows(logs.correct_windows(spark, table, flagged))
    schema = published.withColumn("day", F.lit(0).cast("long")).schema
    after = _rows(logs.read_windows(spark, table, schema))
    assert changed and sum(r[5] for r in changed) == flagged.where("is_late").count()
    assert {r[:4]: r[4:] for r in after} == before | {r[:4]: (r[7], r[6]) for r in changed}
    assert sum(r[5] for r in after) == flagged.where("window_closed").count()
    assert _rows(logs.correct_windows(spark, table, flagged)) == changed
    assert _rows(logs.read_windows(spark, table, schema)) == after


def test_window_merge_equals_one_full_run(spark, sf0001):
    merged = logs.log_window_activity_merge(spark, sf0001)
    assert _rows(merged) == _rows(logs.log_window_activity(spark, sf0001))
    assert merged.groupBy("window_start_ms", "ip", "name").count().where("count > 1").count() == 0


def test_landing_merge_adds_only_new_keys(spark, odd):
    table = tempfile.mkdtemp() + "/records"
    records = read_landed(spark, table_path(odd, "log_messages"))
    logs.merge_new_records(spark, table, records.where(F.col("partition") < 5))
    merged = logs.merge_new_records(spark, table, records)
    merged = logs.merge_new_records(spark, table, records)
    assert merged.groupBy(*RECORD_KEY).count().where("count > 1").count() == 0
    assert merged.count() == records.select(*RECORD_KEY).distinct().count()
