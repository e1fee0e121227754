"""The log-window job as a restartable stream over the access-log records.

Records arrive in arrival order ``(arrival, partition, offset)``, split into
micro-batches in any way.  Each batch is processed once inside
``foreachBatch`` (see :mod:`eventlens.streaming.batches`):

1. decode and quarantine the batch's records, dropping copies of a record
   seen in this batch or at the end of the previous one (copies are
   identical, so they are adjacent in arrival order);
2. compute the per-partition watermark before every row, seeded with each
   partition's greatest time from earlier batches;
3. drop late rows, fold the on-time rows into the pending window aggregates
   and emit every window the new watermark closes, exactly once;
4. write the new state: pending windows, partition maxima and the keys of
   the records at the greatest arrival time so far.

The union of the emitted windows equals the batch job's closed windows for
any batch split, and a stop and restart on the same checkpoint resumes
without loss or repeats.  The same pass can also write the decoded rows, the
late rows and the quarantine (a fan-out from one read of each batch).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import records as rec
from eventlens.operators.eventtime import (
    assign_tumbling_window,
    closed_flag,
    late_flag,
    partition_watermark,
    window_end,
)
from eventlens.operators.windows import ACTIVITY_COLUMNS
from eventlens.plans.partitioning import spread
from eventlens.streaming.batches import ArrivalSteps, BatchStore

PENDING_SCHEMA = "window_start_ms long, ip string, name string, last_occur_ms long, event_count long"
MAXIMA_SCHEMA = "partition int, max_ms long"
BOUNDARY_SCHEMA = "partition int, offset long, arrival timestamp"
WINDOWS_SCHEMA = (
    "window_start_ms long, window_end_ms long, ip string, name string, last_occur_ms long, event_count long"
)
DECODED_SCHEMA = "partition int, offset long, arrival timestamp, ip string, name string, occur_ms long"
LATE_SCHEMA = (
    "partition int, offset long, arrival timestamp, ip string, name string, occur_ms long, "
    "window_start_ms long, watermark_ms long"
)
QUARANTINE_SCHEMA = "partition int, offset long, arrival timestamp, payload binary, reason string"


@dataclass
class LogWindowStream:
    """``foreachBatch`` processor for the log-window job."""

    spark: SparkSession
    root: str
    listed_partitions: DataFrame
    window_ms: int = 7_200_000
    delay_ms: int = 600_000
    allowed_lateness_ms: int = 0
    write_decoded: bool = False
    write_late: bool = False

    @cached_property
    def store(self) -> BatchStore:
        return BatchStore(self.spark, self.root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        prev = store.previous(batch_id)
        pending = store.read_state("pending", prev, PENDING_SCHEMA)
        maxima = store.read_state("maxima", prev, MAXIMA_SCHEMA)
        boundary = store.read_state("boundary", prev, BOUNDARY_SCHEMA)

        classified = rec.classify_log_records(spread(batch))
        classified = classified.join(boundary.select("partition", "offset"), ["partition", "offset"], "left_anti")
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._process(store, batch_id, classified, pending, maxima, boundary)
        finally:
            classified.unpersist()
        store.commit(batch_id)

    def _process(self, store, batch_id, classified, pending, maxima, boundary) -> None:
        valid = rec.valid_log_rows(classified)
        store.write_output("quarantine", batch_id, rec.rejected_log_rows(classified))
        if self.write_decoded:
            store.write_output("decoded", batch_id, valid)

        wm = partition_watermark(valid, self.listed_partitions, delay_ms=self.delay_ms, initial_max=maxima)
        flagged = assign_tumbling_window(wm.rows, "occur_ms", self.window_ms).withColumn(
            "is_late", late_flag("window_start_ms", "watermark_ms", self.window_ms, self.allowed_lateness_ms)
        )
        # The late output and the window fold both read the flagged rows.
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._fold(store, batch_id, flagged, pending, wm.final_watermark_ms)
        finally:
            flagged.unpersist()
        store.write_state("maxima", batch_id, wm.partition_max)
        seen = classified.select("partition", "offset", "arrival").unionByName(boundary)
        top = seen.agg(F.max("arrival")).first()[0]
        if top is not None:
            store.write_state("boundary", batch_id, seen.where(F.col("arrival") == F.lit(top)).distinct())
        else:
            store.write_state("boundary", batch_id, boundary)

    def _fold(self, store, batch_id, flagged, pending, final) -> None:
        if self.write_late:
            late = flagged.where(F.col("is_late")).select(
                "partition", "offset", "arrival", "ip", "name", "occur_ms", "window_start_ms", "watermark_ms"
            )
            store.write_output("late", batch_id, late)

        # Rows count as windows of one event, so that one shuffle adds them up with the pending windows.
        on_time = flagged.where(~F.col("is_late")).select(
            "window_start_ms", "ip", "name", F.col("occur_ms").alias("last_occur_ms"), F.lit(1).cast("long").alias("event_count")
        )
        # The batch comes first, as the union runs in the session of its first part, and only the batch's finds the persisted rows.
        merged = (
            on_time.unionByName(pending)
            .groupBy("window_start_ms", "ip", "name")
            .agg(F.max("last_occur_ms").alias("last_occur_ms"), F.sum("event_count").alias("event_count"))
        )
        if final is None:
            closed_cond = F.lit(False)
        else:
            closed_cond = closed_flag("window_start_ms", final, self.window_ms, self.allowed_lateness_ms)
        merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            closed = merged.where(closed_cond).select(
                "window_start_ms",
                window_end("window_start_ms", self.window_ms).alias("window_end_ms"),
                "ip",
                "name",
                "last_occur_ms",
                "event_count",
            )
            store.write_output("windows", batch_id, closed.select(*ACTIVITY_COLUMNS))
            store.write_state("pending", batch_id, merged.where(~closed_cond))
        finally:
            merged.unpersist()

    def windows(self) -> DataFrame:
        return self.store.output("windows", WINDOWS_SCHEMA)

    def decoded(self) -> DataFrame:
        return self.store.output("decoded", DECODED_SCHEMA)

    def late(self) -> DataFrame:
        return self.store.output("late", LATE_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.store.output("quarantine", QUARANTINE_SCHEMA)


def start_log_window_stream(
    records: DataFrame,
    processor: LogWindowStream | ArrivalSteps,
    checkpoint: str,
):
    """A ``DataStreamWriter`` feeding the landed or live records to ``processor``."""
    return records.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint)


def native_window_activity(
    rows: DataFrame,
    *,
    window: str = "2 hours",
    delay: str = "10 minutes",
    time: str = "event_ts",
) -> DataFrame:
    """Window activity with Spark's own event-time watermark (append mode).

    ``rows`` is a stream of decoded log rows with an event-time timestamp
    column.  Spark's watermark is the greatest event time seen by the end of
    the previous micro-batch (over all partitions) minus ``delay``; a window
    is emitted once, after the watermark passes its end, and rows for a window
    already closed are dropped (counted in the query progress as
    ``numRowsDroppedByWatermark``).  This is cheaper than the exact
    per-row, per-partition rule of :class:`LogWindowStream` but lags it by a
    micro-batch and follows the fastest partition, so it can drop rows the
    exact rule keeps and keep rows it drops.
    """
    w = F.window(F.col(time), window)
    return (
        rows.withWatermark(time, delay)
        .groupBy(w.alias("w"), "ip", "name")
        .agg(F.max("occur_ms").alias("last_occur_ms"), F.count(F.lit(1)).alias("event_count"))
        .select(
            F.unix_millis(F.col("w.start")).alias("window_start_ms"),
            F.unix_millis(F.col("w.end")).alias("window_end_ms"),
            "ip",
            "name",
            "last_occur_ms",
            "event_count",
        )
    )
