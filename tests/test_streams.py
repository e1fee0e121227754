"""Streams give the batch result for any batch split and survive a restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from eventlens.jobs import streams
from eventlens.operators import keyed
from eventlens.streaming.batches import BatchStore

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _drop(folder: str, name: str, table: pa.Table, order: int) -> None:
    """Write one input file with a modification time that fixes its read order."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{order:04d}-{name}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_000_000 + order, 1_000_000 + order))


def _sortable(row):
    return tuple((v is None, v) for v in row)


def _chunks(rows, cuts):
    bounds = [0, *cuts, len(rows)]
    return [rows[a:b] for a, b in zip(bounds, bounds[1:])]


def test_keyed_running_sum_stream_any_split_and_restart(spark):
    rnd = random.Random(11)
    rows = [(i, f"k{rnd.randint(0, 4)}", rnd.randint(-9, 99)) for i in range(300)]
    batch = spark.createDataFrame(rows, "seq long, key string, value int")
    want = {r.seq: r.running_sum for r in keyed.running_sum(batch).collect()}
    for cuts in ([150], [1, 2, 100, 299]):
        work = tempfile.mkdtemp()
        for j, part in enumerate(_chunks(rows, cuts)):
            table = pa.table({"seq": [r[0] for r in part], "key": [r[1] for r in part], "value": [r[2] for r in part]},
                             schema=pa.schema([("seq", pa.int64()), ("key", pa.string()), ("value", pa.int32())]))
            _drop(f"{work}/in", "kv", table, j)
            # Run after every file: each run stops and the next restarts on the checkpoint.
            got = streams.keyed_running_sum_stream(spark, f"{work}/in", f"{work}/out", file_glob=None)
        result = got.collect()
        assert len(result) == len(rows)
        assert {r.seq: r.running_sum for r in result} == want


def test_count_window_stream_groups_span_batches(spark):
    rows = [(0, "x", 5), (1, "x", 5), (2, "y", 1), (3, "x", 3), (4, "y", 3), (5, "x", 1)]
    work = tempfile.mkdtemp()
    schema = pa.schema([("seq", pa.int64()), ("key", pa.string()), ("value", pa.int32())])
    for j, part in enumerate(_chunks(rows, [1, 3, 4])):
        _drop(f"{work}/in", "kv", pa.table(list(zip(*part)), schema=schema), j)
        got = streams.count_window_average_stream(spark, f"{work}/in", f"{work}/out", file_glob=None)
    assert sorted(tuple(r) for r in got.collect()) == [("x", 1, 5.0), ("x", 5, 2.0), ("y", 4, 2.0)]


def test_word_count_stream_resumes_counts(spark):
    lines = [(0, "a,b,a"), (1, "pk"), (2, "a,pk"), (3, ",,"), (4, "b")]
    work = tempfile.mkdtemp()
    schema = pa.schema([("seq", pa.int64()), ("value", pa.string())])
    for j, part in enumerate(_chunks(lines, [1, 3])):
        _drop(f"{work}/in", "lines", pa.table(list(zip(*part)), schema=schema), j)
        got = streams.resumable_word_count(spark, f"{work}/in", f"{work}/out", file_glob=None, every="0 seconds")
    assert sorted(tuple(r) for r in got.collect()) == [
        (0, 0, "a", 1), (0, 1, "b", 1), (0, 2, "a", 2), (2, 0, "a", 3), (2, 1, "pk", 1), (4, 0, "b", 2)
    ]
    quarantined = spark.read.parquet(f"{work}/out/quarantine").collect()
    assert [(r.seq, r.value) for r in quarantined] == [(1, "pk")]


def test_foreach_writer_records_each_row_once(spark):
    lines = [(i, f"random : {i}") for i in range(40)]
    work = tempfile.mkdtemp()
    schema = pa.schema([("seq", pa.int64()), ("value", pa.string())])
    for j, part in enumerate(_chunks(lines, [10, 25])):
        _drop(f"{work}/in", "labelled", pa.table(list(zip(*part)), schema=schema), j)
        got = streams.foreach_sink(spark, f"{work}/in", f"{work}/out", file_glob=None)
    assert sorted((r.seq, r.message) for r in got.collect()) == [(i, str(i)) for i in range(40)]


def _part_files(spark, table: str) -> str:
    """A tables folder whose ``table`` is a folder of part files: 40 numbered lines, every fifth null."""
    tables = tempfile.mkdtemp()
    lines = [(i, f"random : {i}" if i % 5 else None) for i in range(40)]
    spark.createDataFrame(lines, "seq long, value string").repartition(3).write.parquet(f"{tables}/{table}.parquet")
    return tables


def test_foreach_writer_gets_the_rows_of_part_files(spark):
    got = streams.foreach_sink(spark, _part_files(spark, "labelled_lines")).collect()
    assert sorted((r.seq, r.message) for r in got) == [(i, str(i)) for i in range(40) if i % 5]


def test_replay_reads_part_files(spark):
    got = streams.bounded_table_replay(spark, _part_files(spark, "text_lines")).collect()
    assert sorted(r.seq for r in got) == list(range(40))


def test_odd_numbers_of_part_files_reach_the_writer(spark):
    got = streams.labelled_odd_sink(spark, _part_files(spark, "labelled_lines")).collect()
    assert sorted((r.seq, r.message) for r in got) == [(i, str(i)) for i in range(40) if i % 5 and i % 2]


def _log_records(n=600, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        p = rnd.choice([0, 1, 2])
        arrival = T0 + dt.timedelta(seconds=30 * i + rnd.randint(0, 20))
        occur = int(arrival.timestamp() * 1000) - rnd.choice([0, 5000, 700_000, 3_000_000, 9_000_000])
        ip = rnd.choice(["10.0.0.1", "10.0.0.2", None])
        payload = (
            b"{bad" if rnd.random() < 0.05
            else ('{"ip":%s,"name":"login","occurTime":%d}' % ("null" if ip is None else f'"{ip}"', occur)).encode()
        )
        rows.append((None, payload, "access-log", p, i, arrival, 0))
        if rnd.random() < 0.05:
            rows.append(rows[-1])  # a copy landed twice
    return sorted(rows, key=lambda r: (r[5], r[3], r[4]))


def test_log_window_stream_equals_batch_for_any_split(spark):
    from eventlens.jobs.logs import closed_window_activity, LogTopic

    records = _log_records()
    tables = tempfile.mkdtemp()
    arrow_schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                              ("partition", pa.int32()), ("offset", pa.int64()),
                              ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    pq.write_table(pa.table(list(zip(*records)), schema=arrow_schema), f"{tables}/log_messages.parquet")
    pq.write_table(pa.table({"topic": ["access-log"] * 3, "partition": pa.array([0, 1, 2], pa.int32()),
                             "leader": ["b1"] * 3}), f"{tables}/topic_partitions.parquet")
    topic = LogTopic(spark, tables, materialize=False)
    flagged, _ = topic.flagged()
    want = sorted((tuple(r) for r in closed_window_activity(flagged).collect()), key=_sortable)
    assert want
    # Cut between the two copies of a record too, so copies fall in different batches.
    dup = next(i for i in range(1, len(records)) if records[i] == records[i - 1])
    for cuts in ([300], [dup, 450], [50, 100, 101, 500]):
        work = tempfile.mkdtemp()
        for j, part in enumerate(_chunks(records, cuts)):
            _drop(f"{work}/in", "records", pa.table(list(zip(*part)), schema=arrow_schema), j)
            processor = streams.log_window_stream(
                spark, f"{work}/in", f"{tables}/topic_partitions.parquet", f"{work}/out", file_glob=None
            )
        got = sorted((tuple(r) for r in processor.windows().collect()), key=_sortable)
        assert got == want


def test_micro_batches_read_their_rows_once(spark, monkeypatch):
    from eventlens.streaming.sensors import SensorWindowStream

    written, plain = {}, BatchStore.write_state

    def write_state(self, name, batch_id, df):
        written[name] = df._jdf.queryExecution().withCachedData().toString()
        plain(self, name, batch_id, df)

    monkeypatch.setattr(BatchStore, "write_state", write_state)
    work = tempfile.mkdtemp()
    arrow_schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                              ("partition", pa.int32()), ("offset", pa.int64()),
                              ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    _drop(f"{work}/records", "records", pa.table(list(zip(*_log_records(60))), schema=arrow_schema), 0)
    pq.write_table(pa.table({"topic": ["access-log"], "partition": pa.array([0], pa.int32()), "leader": ["b1"]}), f"{work}/partitions.parquet")
    streams.log_window_stream(spark, f"{work}/records", f"{work}/partitions.parquet", f"{work}/logs", file_glob=None)
    _drop(f"{work}/lines", "lines", pa.table({"seq": [1, 2], "value": ["1772400000000", "1772400009000"]}), 0)
    lines = spark.readStream.schema("seq long, value string").parquet(f"{work}/lines")
    processor = SensorWindowStream(spark, f"{work}/sensors")
    lines.writeStream.foreachBatch(processor).option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert "InMemoryRelation" in written["pending"] and "InMemoryRelation" in written["items"]


def test_shuffled_backlog_is_taken_in_arrival_order(spark):
    from eventlens.jobs.logs import LogTopic, closed_window_activity, late_rows

    records = _log_records()
    tables, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    arrow_schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                              ("partition", pa.int32()), ("offset", pa.int64()),
                              ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    pq.write_table(pa.table(list(zip(*records)), schema=arrow_schema), f"{tables}/log_messages.parquet")
    pq.write_table(pa.table({"topic": ["access-log"] * 3, "partition": pa.array([0, 1, 2], pa.int32()),
                             "leader": ["b1"] * 3}), f"{tables}/topic_partitions.parquet")
    flagged, _ = LogTopic(spark, tables, materialize=False).flagged()
    landed = records[:]
    random.Random(3).shuffle(landed)
    for j, part in enumerate(_chunks(landed, [100, 250, 300])):
        _drop(f"{work}/in", "records", pa.table(list(zip(*part)), schema=arrow_schema), j)
    processor = streams.log_window_stream(
        spark, f"{work}/in", f"{tables}/topic_partitions.parquet", f"{work}/out", file_glob=None, fanout=True, step_rows=150
    )
    assert len(processor.store.committed()) > 2
    for got, want in ((processor.windows(), closed_window_activity(flagged)), (processor.late(), late_rows(flagged))):
        assert sorted(map(tuple, got.collect()), key=_sortable) == sorted(map(tuple, want.collect()), key=_sortable) != []


def test_split_batch_goes_on_where_it_failed(spark):
    from eventlens.streaming.batches import ArrivalSteps

    class Recorder:
        def __init__(self, root, fail_at):
            self.store, self.fail_at, self.seen = BatchStore(spark, root), fail_at, []

        def __call__(self, batch, batch_id):
            if len(self.seen) == self.fail_at:
                raise RuntimeError("stopped")
            self.seen.append(sorted(r.n for r in batch.collect()))
            self.store.commit(batch_id)

    root = tempfile.mkdtemp()
    rows = spark.createDataFrame([(n, T0 + dt.timedelta(seconds=n)) for n in range(100)], "n long, timestamp timestamp").repartition(5)
    first, second = Recorder(root, 2), Recorder(root, 99)
    try:
        ArrivalSteps(first, 20)(rows, 7)
    except RuntimeError:
        pass
    ArrivalSteps(second, 20)(rows, 7)
    steps = first.seen + second.seen
    assert len(first.seen) == 2 and len(steps) >= 4 and sum(steps, []) == list(range(100))


def test_topic_ingest_reads_keys_of_its_own_days_only(spark, monkeypatch):
    from eventlens.streaming.ingest import TopicIngest

    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    ingest = TopicIngest(spark, tempfile.mkdtemp())
    opened, plain = [], BatchStore._read
    monkeypatch.setattr(BatchStore, "_read", lambda self, path, schema=None: opened.append(path) or plain(self, path, schema))

    def land(batch_id, *days):
        rows = [(None, f"n{d}".encode(), "notes", 0, d, T0 + dt.timedelta(days=d), 0) for d in days]
        opened.clear()
        ingest(spark.createDataFrame(rows * 2, schema), batch_id)
        return {p.rpartition("day=")[2] for p in opened if "day=" in p}

    day = int(T0.timestamp()) // 86400
    for b in range(50):
        assert land(b, b) == {str(day + b)}
    # Copies of the first and last day's records land late, one batch twice.
    for _ in range(2):
        assert land(50, 0, 49, 60) == {str(day), str(day + 49), str(day + 60)}
    assert sorted(r.offset for r in ingest.rows().collect()) == [*range(50), 60]


def test_keyed_state_is_written_for_touched_keys_only(spark, monkeypatch):
    from eventlens.streaming import batches
    from eventlens.streaming.keyed import CountWindowAverages, RunningTotals

    monkeypatch.setattr(batches, "MERGE_EVERY", 4)
    root, rng, rows = tempfile.mkdtemp(), random.Random(1), []
    for b in range(10):
        keys = [f"k{k}" for k in (range(3000) if b == 0 else rng.sample(range(3000), 10))]
        part = [(len(rows) + i, k, rng.randint(0, 9)) for i, k in enumerate(keys)]
        rows += part
        batch = spark.createDataFrame(part, "seq long, key string, value int")
        # New objects, as after a restart.
        totals = RunningTotals(spark, f"{root}/totals", key="key", amount="value", out="running_sum")
        averages = CountWindowAverages(spark, f"{root}/averages")
        totals(batch, b)
        averages(batch, b)
        for folder in (f"{root}/totals/changes/totals", f"{root}/averages/changes/pending"):
            assert spark.read.parquet(f"{folder}/batch_id={b}").count() == len(keys)
    whole = spark.createDataFrame(rows, "seq long, key string, value int")
    got = totals.rows("seq long, key string, running_sum long").collect()
    assert sorted(map(tuple, got)) == sorted((r.seq, r.key, r.running_sum) for r in keyed.running_sum(whole).collect())
    want = {(r.key, r.avg) for r in keyed.count_window_average(whole).collect()}
    assert {(r.key, r.avg) for r in averages.averages().collect()} == want != set()


def test_sensor_stream_fixture(spark):
    # The listed sensor times, one reading per batch, watermark bias 1.
    values = ["1000", "2000", "3000", "4000", "4999", "5999", "100", "200", "90000"]
    work = tempfile.mkdtemp()
    schema = pa.schema([("seq", pa.int64()), ("value", pa.string()), ("received_at", pa.timestamp("us", tz="UTC"))])
    for i, v in enumerate(values):
        _drop(f"{work}/in", "lines", pa.table([[i], [v], [T0]], schema=schema), i)
    processor = streams.sensor_window_stream(spark, f"{work}/in", f"{work}/out", file_glob=None)
    summaries = sorted((r["window_start_ms"], r["id"], r["count"]) for r in processor.summaries().collect())
    assert summaries == [(0, "[a]-1000", 1), (2000, "[a]-2000-3000", 2), (4000, "[a]-4000-4999-5999", 3)]
    assert sorted(r.occurTime for r in processor.late().collect()) == [100, 200]
    assert {r.tag for r in processor.late().collect()} == {"late-data"}


def test_native_watermark_stream_lies_between_exact_and_all_rows(spark):
    from eventlens.jobs.logs import LogTopic, closed_window_activity
    from eventlens.operators import records as rec
    from eventlens.sources.kafka import stream_landed
    from eventlens.streaming.logs import native_window_activity
    from eventlens.streaming.runs import file_sink, run_until_caught_up

    records = _log_records(300, seed=9)
    tables = tempfile.mkdtemp()
    arrow_schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                              ("partition", pa.int32()), ("offset", pa.int64()),
                              ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    pq.write_table(pa.table(list(zip(*records)), schema=arrow_schema), f"{tables}/log_messages.parquet")
    pq.write_table(pa.table({"topic": ["access-log"] * 3, "partition": pa.array([0, 1, 2], pa.int32()),
                             "leader": ["b1"] * 3}), f"{tables}/topic_partitions.parquet")
    work = tempfile.mkdtemp()
    for j, part in enumerate(_chunks(records, [100, 200])):
        _drop(f"{work}/in", "records", pa.table(list(zip(*part)), schema=arrow_schema), j)
    decoded = rec.with_event_time(rec.valid_log_rows(rec.classify_log_records(
        stream_landed(spark, f"{work}/in", max_files_per_trigger=1))))
    run_until_caught_up(file_sink(native_window_activity(decoded), f"{work}/out", f"{work}/ck"))
    native = {(r.window_start_ms, r.ip): r.event_count
              for r in spark.read.parquet(f"{work}/out").collect()}
    topic = LogTopic(spark, tables, materialize=False)
    flagged, _ = topic.flagged()
    exact = {(r.window_start_ms, r.ip): r.event_count for r in closed_window_activity(flagged).collect()}
    every = {(r.window_start_ms, r.ip): r.c for r in flagged.groupBy("window_start_ms", "ip").count()
             .withColumnRenamed("count", "c").collect()}
    assert native
    for key, n in native.items():
        assert n <= every[key]
    assert set(native) <= set(every)
    assert any(key in exact for key in native)


def test_batch_failing_before_commit_is_redone_exactly_once(spark):
    from pyspark.sql import functions as F

    from eventlens.streaming.runs import run_until_caught_up
    from eventlens.streaming.sensors import SensorWindowStream

    class FailsOnce(SensorWindowStream):
        """Crashes after writing batch 1's outputs, before its commit marker."""

        def __call__(self, lines, batch_id):
            if batch_id == 1:
                original = self.store.commit

                def crash(_batch_id):
                    raise RuntimeError("injected failure after the outputs were written")

                self.store.commit = crash
                try:
                    super().__call__(lines, batch_id)
                finally:
                    self.store.commit = original
            else:
                super().__call__(lines, batch_id)

    values = [str(v) for v in (1000, 2000, 3000, 100, 4000, 4999, 5999, 200, 90000, 92000)]
    work = tempfile.mkdtemp()
    schema = pa.schema([("seq", pa.int64()), ("value", pa.string()), ("received_at", pa.timestamp("us", tz="UTC"))])
    for j, part in enumerate(_chunks(list(enumerate(values)), [3, 6])):
        _drop(f"{work}/in", "lines", pa.table([[s for s, _ in part], [v for _, v in part], [T0] * len(part)],
                                              schema=schema), j)

    def start(processor):
        lines = (spark.readStream.schema("seq long, value string, received_at timestamp")
                 .option("maxFilesPerTrigger", "1").parquet(f"{work}/in").select("seq", "value"))
        return run_until_caught_up(
            lines.writeStream.foreachBatch(processor).option("checkpointLocation", f"{work}/checkpoint")
        )

    try:
        start(FailsOnce(spark, f"{work}/batches"))
    except Exception:
        pass
    else:
        raise AssertionError("the injected failure did not stop the query")
    resumed = SensorWindowStream(spark, f"{work}/batches")
    start(resumed)
    unbroken = streams.sensor_window_stream(spark, f"{work}/in", tempfile.mkdtemp(), file_glob=None)
    assert sorted(map(tuple, resumed.summaries().collect())) == sorted(map(tuple, unbroken.summaries().collect()))
    assert sorted(map(tuple, resumed.late().collect())) == sorted(map(tuple, unbroken.late().collect()))
    assert resumed.summaries().groupBy("window_start_ms").count().where(F.col("count") > 1).count() == 0


def test_live_job_keeps_its_first_start(spark):
    records = _log_records(300, seed=3)
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    work = tempfile.mkdtemp()
    listed = f"{work}/partitions.parquet"
    pq.write_table(pa.table({"topic": ["access-log"] * 3, "partition": pa.array([0, 1, 2], pa.int32()),
                             "leader": ["b1"] * 3}), listed)
    start = records[60][5]
    for j, part in enumerate(_chunks(records, [150])):
        _drop(f"{work}/in", "records", pa.table(list(zip(*part)), schema=schema), j)
        # The second run names a later start, which must not count.
        got = streams.log_activity_live(spark, f"{work}/in", listed, f"{work}/out", start + j * dt.timedelta(days=9), file_glob=None)
    since = [r for r in records if r[5] >= start]
    _drop(f"{work}/since", "records", pa.table(list(zip(*since)), schema=schema), 0)
    want = streams.log_window_stream(spark, f"{work}/since", listed, f"{work}/whole", file_glob=None).windows().collect()
    assert want and sorted(map(tuple, got.collect()), key=_sortable) == sorted(map(tuple, want), key=_sortable)


def test_old_state_versions_are_removed(spark):
    from eventlens.streaming.batches import BatchStore

    root = tempfile.mkdtemp()
    store = BatchStore(spark, root)
    for batch_id in range(5):
        store.write_state("totals", batch_id, spark.createDataFrame([(batch_id,)], "n long"))
        store.commit(batch_id)
    # A retry of the last batch reads the one before it.
    assert sorted(os.listdir(f"{root}/state/totals")) == ["batch_id=3", "batch_id=4"]


def test_feedback_loop_keeps_values_across_restarts(spark):
    rows = [(0, 2), (1, -4), (2, None), (3, 200), (4, 200), (5, 64), (6, 65), (7, -(2**63) + 1), (8, 1)]
    schema = pa.schema([("seq", pa.int64()), ("value", pa.int64())])
    work = tempfile.mkdtemp()
    for j, part in enumerate(_chunks(rows, [5, 7])):
        _drop(f"{work}/in", "seeds", pa.table(list(zip(*part)), schema=schema), j)
        stopped = streams.feedback_loop_stream(spark, f"{work}/in", f"{work}/out", file_glob=None, until_empty=False)
        if j == 0:
            assert stopped.where("seq = 3").agg({"round": "max"}).first()[0] == 64  # still in the loop
            # An interrupted step without seeds leaves rows that are never committed.
            store = BatchStore(spark, f"{work}/out/batches")
            store.write_output("exit", store.committed()[-1] + 1, stopped)
    for _ in range(2):  # running it again changes nothing
        got = streams.feedback_loop_stream(spark, f"{work}/in", f"{work}/out", file_glob=None)
        want = sorted((s, k, v - k, v - k <= 0) for s, v in rows if v is not None for k in range(1, max(v, 1) + 1))
        assert sorted(tuple(r) for r in got.collect()) == want


def test_sensor_summary_writes_rejects_and_last_windows(spark):
    rows = [(0, "1000"), (1, "abc"), (2, "5000"), (3, "1500"), (4, "5500"), (5, None)]
    schema = pa.schema([("seq", pa.int64()), ("value", pa.string())])
    work = tempfile.mkdtemp()
    _drop(f"{work}/in", "lines", pa.table(list(zip(*rows)), schema=schema), 0)
    job = streams.sensor_window_stream(spark, f"{work}/in", f"{work}/out", file_glob=None)
    assert [r.id for r in job.summaries().collect()] == ["[a]-1000"]
    assert [r.id for r in job.open_windows().collect()] == ["[a]-5000-5500"]
    assert [r.seq for r in job.late().collect()] == [3]
    assert job.store.output("quarantine", "seq long, value string").orderBy("seq").first().value == "abc"
