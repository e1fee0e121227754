"""Streaming ingest jobs: line files, tables replayed as streams, topics, sinks.

Each function takes a streaming DataFrame (or a folder) plus the folders for
its checkpoint and sink, runs the query until the input available now is
consumed, and returns the sink's content as a batch DataFrame.  Restarting
a function on the same checkpoint folder resumes where the last committed
batch ended: the file sources record which files they read, the file sinks
record which files they committed, so nothing is read twice or lost.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import records as rec
from eventlens.operators import stateless as st
from eventlens.plans.partitioning import spread
from eventlens.sources.tables import stream_parquet
from eventlens.streaming.batches import BatchStore
from eventlens.streaming.runs import file_sink, run_until_caught_up

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files in ``folder`` as a stream of lines (``value``), new files picked up as they appear."""
    reader = spark.readStream.option("wholetext", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def ingest_lines(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Copy every line of the files dropped into ``folder`` to a Parquet sink, once."""
    lines = stream_lines(spark, folder, max_files_per_trigger)
    run_until_caught_up(file_sink(lines, sink, checkpoint))
    return spark.read.schema(LINE_SCHEMA).parquet(sink)


def passthrough_lines(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, every: str = "1 second"
) -> DataFrame:
    """Copy lines unchanged, checkpointing on a processing-time schedule.

    The checkpoint folder is left in place when the query stops or is
    cancelled, so a later run on the same folder resumes from it; a run with
    a new checkpoint folder reads every file again.
    """
    lines = stream_lines(spark, folder)
    run_until_caught_up(file_sink(lines, sink, checkpoint), every=every)
    return spark.read.schema(LINE_SCHEMA).parquet(sink)


def replay_table(
    spark: SparkSession, folder: str, file_glob: str, schema: T.StructType, sink: str, checkpoint: str
) -> DataFrame:
    """Run a finite Parquet table through a stream that ends when the table is exhausted."""
    rows = stream_parquet(spark, schema, folder, file_glob)
    run_until_caught_up(file_sink(rows, sink, checkpoint))
    return spark.read.schema(schema).parquet(sink)


@dataclass
class TopicIngest:
    """``foreachBatch`` processor writing decoded rows and a quarantine from one read.

    ``kind`` is ``text`` (values decoded as UTF-8, optionally tagged with
    ``prefix``) or ``log`` (JSON log payloads with event time).
    """

    spark: SparkSession
    root: str
    kind: str = "text"
    prefix: str | None = None

    @cached_property
    def store(self) -> BatchStore:
        return BatchStore(self.spark, self.root)

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch without records that an earlier batch has landed, and note its own.

        Copies of a record share its arrival time, so only the keys of the
        days on which the batch's records arrived are read, however late the
        copies land and however long the job has run.
        """
        keys = ["topic", "partition", "offset", "timestamp"]
        found = batch.select(*keys, F.expr("unix_seconds(timestamp) div 86400").alias("day"))
        # At most the days that the batch's arrivals cover.
        days = sorted(r[0] for r in found.select("day").distinct().collect())
        seen = self.store.noted("keys", days, batch_id, "topic string, partition int, offset long, timestamp timestamp")
        fresh = batch if seen is None else batch.join(seen, keys, "left_anti")
        self.store.note("keys", batch_id, found)
        return fresh

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        batch = self.unseen(batch, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(store, batch, batch_id)
        finally:
            batch.unpersist()

    def _write(self, store: BatchStore, batch: DataFrame, batch_id: int) -> None:
        if self.kind == "text":
            rows, rejects = rec.decode_text_records(batch)
            if self.prefix is not None:
                rows = st.prefix_tag(rows, "value", self.prefix)
            store.write_output("rows", batch_id, rows)
            store.write_output("quarantine", batch_id, rejects)
        else:
            # Both outputs come from one decode of the batch.
            classified = rec.classify_log_records(spread(batch)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                rows = rec.with_event_time(rec.valid_log_rows(classified)).select(*rec.LOG_COLUMNS, "event_ts")
                store.write_output("rows", batch_id, rows)
                store.write_output("quarantine", batch_id, rec.rejected_log_rows(classified))
            finally:
                classified.unpersist()
        store.commit(batch_id)

    def rows(self) -> DataFrame:
        schema = (
            "partition int, offset long, value string"
            if self.kind == "text"
            else "partition int, offset long, arrival timestamp, ip string, name string, occur_ms long, "
            "event_ts timestamp"
        )
        return self.store.output("rows", schema)


def ingest_topic(
    records: DataFrame,
    processor: TopicIngest,
    checkpoint: str,
    start: str | dt.datetime = "earliest",
) -> DataFrame:
    """Run a topic ingest from ``start`` (``earliest``, ``latest`` or a time) and return its rows.

    For landed record files the start is applied to the arrival time; the
    checkpoint keeps which files (or, for a live topic, which offsets) were
    read, so records before the start are never read again after a restart.
    ``latest`` is fixed at the first start: a restart also reads what arrived
    while the job was stopped.
    """
    if start == "latest":
        start = processor.store.first_start(dt.datetime.now(dt.timezone.utc))
    if start != "earliest":
        records = records.where(F.col("timestamp") >= F.lit(start))
    writer = records.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    return processor.rows()
