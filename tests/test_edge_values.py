"""Newlines beside numbers, repeated fields, times out of range, late landings and redone epochs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions.payload import decode_log_payload
from eventlens.functions.text import parse_int, parse_long, split_dropping_trailing_empty
from eventlens.operators.loops import iterate
from eventlens.operators.records import with_event_time
from eventlens.operators.windows import window_distinct_ips
from eventlens.plans.ordered import order_buckets, running_aggregate
from eventlens.sources.kafka import RECORD_SCHEMA, stream_landed
from eventlens.streaming.ingest import TopicIngest, ingest_topic
from eventlens.streaming.sinks import RecordingWriter, recorded


def test_newlines_are_no_spaces(spark):
    df = spark.createDataFrame([("12\n",), (" 12 ",), (",\n",), (",,",)], "t string")
    got = df.select(parse_long("t"), parse_int("t"), split_dropping_trailing_empty("t")).collect()
    assert [(r[0], r[1]) for r in got] == [(None, None), (12, 12), (None, None), (None, None)]
    assert got[2][2] == ["", "\n"] and got[3][2] == []


def test_repeated_extra_fields_and_time_text(spark):
    values = [b'{"occurTime": 5, "x": 1, "x": 2}', b'{"occurTime": "12\\n"}', b'{"occurTime": " 12 "}']
    df = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "i int, value binary")
    got = {r.i: (r.reason, r.occur_ms) for r in decode_log_payload(df).collect()}
    assert got == {0: (None, 5), 1: ("bad_time", None), 2: (None, 12)}


def test_times_beyond_timestamps_keep_their_row(spark):
    df = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (1000,)], "occur_ms long")
    got = {r.occur_ms: r.s for r in with_event_time(df).select("occur_ms", F.unix_seconds("event_ts").alias("s")).collect()}
    assert got == {2**63 - 1: None, -(2**63): None, 1000: 1}


def test_the_empty_text_is_an_ip(spark):
    df = spark.createDataFrame([(0, "a", ""), (0, "a", ""), (0, "b", None), (0, "c", ""), (0, "c", "1.1.1.1")], "window_start_ms long, name string, ip string")
    assert {r.name: r.distinct_ips for r in window_distinct_ips(df).collect()} == {"a": 1, "b": 0, "c": 2}


def test_a_null_key_sums_on_over_buckets(spark):
    df = order_buckets(spark.createDataFrame([(i, None, 1) for i in range(200)], "seq long, key string, v int"), "seq", 8)
    got = running_aggregate(df, keys=["key"], order=[F.col("seq")], aggregates={"s": ("sum", F.col("v"))}, inclusive=True)
    assert sorted(r.s for r in got.collect()) == list(range(1, 201))


def test_the_step_stops_with_the_row(spark, tmp_path):
    seeds = spark.createDataFrame([(1, -(2**63) + 1), (2, 3)], "seq long, value long")
    rows = iterate(seeds, step=lambda x: x - 1, keep_going=lambda x: x > 0, out_dir=f"{tmp_path}/a").collect()
    assert sorted((r.seq, r.round, r.value) for r in rows) == [(1, 1, -(2**63)), (2, 1, 2), (2, 2, 1), (2, 3, 0)]


def _land(spark, folder, *records):
    """Land made-up notes (offset, arrival, text) as one more file."""
    rows = [(None, bytearray(v.encode()), "notes", 0, o, t, 0) for o, t, v in records]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_landings_and_copies(spark, tmp_path):
    day, folder = dt.datetime(2026, 3, 10), f"{tmp_path}/in"

    def run():
        processor = TopicIngest(spark, f"{tmp_path}/out", kind="text")
        return sorted(r.offset for r in ingest_topic(stream_landed(spark, folder), processor, f"{tmp_path}/checkpoint").collect())

    _land(spark, folder, (1, day, "a"), (2, day, "b"), (2, day, "b"))
    assert run() == [1, 2]
    _land(spark, folder, (3, day - dt.timedelta(days=3), "late"), (1, day, "a"))
    assert run() == [1, 2, 3]


def test_latest_keeps_its_first_start(spark, tmp_path):
    folder, now = f"{tmp_path}/in", dt.datetime.now()

    def run():
        processor = TopicIngest(spark, f"{tmp_path}/out", kind="text")
        return sorted(r.offset for r in ingest_topic(stream_landed(spark, folder), processor, f"{tmp_path}/checkpoint", start="latest").collect())

    _land(spark, folder, (1, now - dt.timedelta(days=2), "before"))
    assert run() == []
    _land(spark, folder, (2, dt.datetime.now(), "while stopped"))
    assert run() == [2]


def test_a_redone_epoch_replaces_its_rows(spark, tmp_path):
    def write(run, parts):
        for k, rows in enumerate(parts):
            writer = RecordingWriter(f"file://{tmp_path}/rec", run)
            writer.open(k, 0)
            for i in rows:
                writer.process({"seq": i, "message": str(i)})
            writer.close(None)

    write("r1", [[1, 2], [3, 4]])
    write("r2", [[1, 2, 3, 4]])
    assert sorted(r.seq for r in recorded(spark, f"file://{tmp_path}/rec").collect()) == [1, 2, 3, 4]
