"""Streaming jobs: each reads a folder of input files as a stream.

Every job takes the input folder (by default a tables folder, of which only
the job's table file is read) and an output folder ``out`` that holds its
checkpoint and sinks (by default a fresh folder under the session's
checkpoint folder).  Running a job again with the same ``out`` resumes from
its checkpoint: files already read are skipped, state (totals, counts,
pending windows, watermarks) continues, and nothing is emitted twice.  Each
run processes the input available when it starts and returns everything the
job has emitted so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import stateless as st
from eventlens.operators.windows import joined_key
from eventlens.jobs.labelled import odd_messages
from eventlens.sources.kafka import stream_landed, topic_partitions
from eventlens.sources.tables import SCHEMAS, stream_parquet, table_path
from eventlens.streaming import ingest, keyed, sinks
from eventlens.streaming import words as stream_words
from eventlens.streaming.batches import STEP_ROWS, ArrivalSteps
from eventlens.streaming.loops import FeedbackLoop
from eventlens.streaming.logs import LogWindowStream, start_log_window_stream
from eventlens.streaming.runs import file_sink, run_until_caught_up
from eventlens.streaming.sensors import SensorWindowStream
from eventlens.session import run_dir, use_utc


def _glob(table: str) -> str:
    return f"{table}.parquet"


def _stream_table(
    spark: SparkSession, folder: str, table: str, file_glob: str | None, max_files_per_trigger: int | None = None
) -> DataFrame:
    return stream_parquet(spark, SCHEMAS[table], folder, file_glob, max_files_per_trigger)


def keyed_running_sum_stream(
    spark: SparkSession, folder: str, out: str | None = None, file_glob: str | None = _glob("keyed_values")
) -> DataFrame:
    """Keyed running sums over ``keyed_values`` files, one output row per input row."""
    out = out or run_dir(spark, "keyed_running_sum_stream")
    readings = _stream_table(spark, folder, "keyed_values", file_glob)
    readings = readings.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    processor = keyed.RunningTotals(spark, f"{out}/batches", key="key", amount="value", out="running_sum")
    run_until_caught_up(readings.writeStream.foreachBatch(processor).option("checkpointLocation", f"{out}/checkpoint"))
    return processor.rows("seq long, key string, running_sum long")


def count_window_average_stream(
    spark: SparkSession, folder: str, out: str | None = None, file_glob: str | None = _glob("keyed_values")
) -> DataFrame:
    """Count-window means over ``keyed_values`` files; groups may span batches."""
    out = out or run_dir(spark, "count_window_average_stream")
    readings = _stream_table(spark, folder, "keyed_values", file_glob)
    readings = readings.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    processor = keyed.CountWindowAverages(spark, f"{out}/batches")
    run_until_caught_up(readings.writeStream.foreachBatch(processor).option("checkpointLocation", f"{out}/checkpoint"))
    return processor.averages()


def resumable_word_count(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    file_glob: str | None = _glob("text_lines"),
    every: str = "1 second",
) -> DataFrame:
    """Checkpointed running word counts over ``text_lines`` files."""
    out = out or run_dir(spark, "resumable_word_count")
    lines = _stream_table(spark, folder, "text_lines", file_glob)
    return stream_words.resumable_word_count(
        spark, lines, sink=f"{out}/rows", quarantine=f"{out}/quarantine", checkpoint=f"{out}/checkpoint", every=every
    )


def sensor_window_stream(
    spark: SparkSession, folder: str, out: str | None = None, file_glob: str | None = _glob("reading_lines")
) -> SensorWindowStream:
    """The sensor job over ``reading_lines`` files; returns the processor to read its outputs."""
    out = out or run_dir(spark, "sensor_window_stream")
    lines = _stream_table(spark, folder, "reading_lines", file_glob).select("seq", "value")
    processor = SensorWindowStream(spark, f"{out}/batches")
    run_until_caught_up(lines.writeStream.foreachBatch(processor).option("checkpointLocation", f"{out}/checkpoint"))
    return processor


def feedback_loop_stream(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    file_glob: str | None = _glob("loop_values"),
    until_empty: bool = True,
) -> DataFrame:
    """The countdown loop over ``loop_values`` files: fed-back and exit rows of every seed.

    Without ``until_empty`` the run stops once the input is read, and values still in
    the loop go on in the next run with the same ``out``.
    """
    out = out or run_dir(spark, "feedback_loop_stream")
    seeds = _stream_table(spark, folder, "loop_values", file_glob)
    loop = FeedbackLoop(spark, f"{out}/batches")
    run_until_caught_up(seeds.writeStream.foreachBatch(loop).option("checkpointLocation", f"{out}/checkpoint"))
    if until_empty:
        loop.drain()
    return loop.rows()


def log_window_stream(
    spark: SparkSession,
    folder: str,
    partitions_path: str,
    out: str | None = None,
    *,
    fanout: bool = False,
    delay_ms: int = 600_000,
    step_rows: int = STEP_ROWS,
    start: dt.datetime | None = None,
    file_glob: str | None = _glob("log_messages"),
) -> LogWindowStream:
    """The log-window job over landed record files; returns the processor to read its outputs.

    With ``fanout`` the same pass also writes the decoded rows and the late rows.
    Records landed before a run may lie in any order in their files; more than
    ``step_rows`` of them are taken in arrival order, step by step.
    Records that arrived before ``start`` are left out; the first run's start
    holds for every later run with the same ``out``.
    """
    use_utc(spark)
    out = out or run_dir(spark, "log_window_stream")
    records = stream_landed(spark, folder, file_glob=file_glob)
    records = records.where(F.col("topic") == "access-log")
    listed = topic_partitions(spark, partitions_path, "access-log")
    processor = LogWindowStream(
        spark, f"{out}/batches", listed, delay_ms=delay_ms, write_decoded=fanout, write_late=fanout
    )
    if start is not None:
        records = records.where(F.col("timestamp") >= F.lit(processor.store.first_start(start)))
    run_until_caught_up(start_log_window_stream(records, ArrivalSteps(processor, step_rows), f"{out}/checkpoint"))
    return processor


def log_activity_live(
    spark: SparkSession,
    folder: str,
    partitions_path: str,
    out: str | None = None,
    start: dt.datetime | None = None,
    file_glob: str | None = _glob("log_messages"),
) -> DataFrame:
    """Closed window activity of the records that arrive from the first start (default: now) on.

    A later run with the same ``out`` also reads what arrived while the job was stopped.
    """
    start = start or dt.datetime.now(dt.timezone.utc)
    return log_window_stream(spark, folder, partitions_path, out, start=start, file_glob=file_glob).windows()


def log_window_key_count_stream(
    spark: SparkSession,
    folder: str,
    partitions_path: str,
    out: str | None = None,
    file_glob: str | None = _glob("log_messages"),
) -> DataFrame:
    """On-time rows per joined key ``ip#name`` and closed window, with no disorder bound.

    All pairs of a window are emitted by the same batch, so a joined key's count is final too.
    """
    windows = log_window_stream(spark, folder, partitions_path, out, delay_ms=0, file_glob=file_glob).windows()
    return windows.groupBy("window_start_ms", "window_end_ms", joined_key("ip", "name").alias("log_key")).agg(
        F.sum("event_count").alias("event_count")
    )


def kafka_log_ingest(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    start: str | dt.datetime = "earliest",
    file_glob: str | None = _glob("log_messages"),
) -> DataFrame:
    """Typed log rows with event time from landed access-log records, from ``start`` on."""
    out = out or run_dir(spark, "kafka_log_ingest")
    records = stream_landed(spark, folder, file_glob=file_glob).where(F.col("topic") == "access-log")
    processor = ingest.TopicIngest(spark, f"{out}/batches", kind="log")
    return ingest.ingest_topic(records, processor, f"{out}/checkpoint", start=start)


def kafka_text_prefix(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    prefix: str = st.TAG_PREFIX,
    file_glob: str | None = _glob("text_messages"),
) -> DataFrame:
    """Text records from the earliest offset with a constant tag in front."""
    out = out or run_dir(spark, "kafka_text_prefix")
    records = stream_landed(spark, folder, file_glob=file_glob).where(F.col("topic") == "notes")
    processor = ingest.TopicIngest(spark, f"{out}/batches", kind="text", prefix=prefix)
    return ingest.ingest_topic(records, processor, f"{out}/checkpoint")


def bounded_table_replay(
    spark: SparkSession, folder: str, out: str | None = None, file_glob: str = _glob("text_lines")
) -> DataFrame:
    """Replay the finite ``text_lines`` table as a stream that ends by itself."""
    out = out or run_dir(spark, "bounded_table_replay")
    return ingest.replay_table(
        spark, folder, file_glob, SCHEMAS["text_lines"], f"{out}/rows", f"{out}/checkpoint"
    ).select("seq", "value")


def line_stream_ingest(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Lines of the text files dropped into ``folder``."""
    return ingest.ingest_lines(spark, folder, f"{out}/rows", f"{out}/checkpoint")


def retained_checkpoint_passthrough(spark: SparkSession, folder: str, out: str, every: str = "1 second") -> DataFrame:
    """Lines copied unchanged, checkpointed every second; the checkpoint outlives the run."""
    return ingest.passthrough_lines(spark, folder, f"{out}/rows", f"{out}/checkpoint", every=every)


def foreach_sink(
    spark: SparkSession, folder: str, out: str | None = None, file_glob: str | None = _glob("labelled_lines")
) -> DataFrame:
    """Every parsed labelled line handed to a recording writer on the workers."""
    out = out or run_dir(spark, "foreach_sink")
    lines = _stream_table(spark, folder, "labelled_lines", file_glob)
    parsed = st.labelled_value_parse(lines).select("seq", F.col("n").cast("string").alias("message"))
    return sinks.record_each(spark, parsed, f"{out}/recorded", f"{out}/checkpoint")


def labelled_odd_sink(
    spark: SparkSession, folder: str, out: str | None = None, file_glob: str | None = _glob("labelled_lines")
) -> DataFrame:
    """Launcher job: parse labelled lines, keep odd numbers, record each kept number."""
    out = out or run_dir(spark, "labelled_odd_sink")
    lines = _stream_table(spark, folder, "labelled_lines", file_glob)
    run_until_caught_up(
        file_sink(st.labelled_value_rejects(lines), f"{out}/quarantine", f"{out}/checkpoint-quarantine")
    )
    return sinks.record_each(spark, odd_messages(lines), f"{out}/recorded", f"{out}/checkpoint")


def log_window_activity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship as a stream over the landed access-log records; its emitted windows."""
    return log_window_stream(spark, tables_dir, table_path(tables_dir, "topic_partitions")).windows()


def sensor_window_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor job as a stream over ``reading_lines``; its emitted window summaries."""
    return sensor_window_stream(spark, tables_dir).summaries()
