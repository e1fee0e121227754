"""The sensor job as a restartable stream.

Lines arrive in ``seq`` order, split into micro-batches in any way.  Each
batch runs inside ``foreachBatch`` with its own versioned state (see
:mod:`eventlens.streaming.batches`): the greatest reading time so far (the
watermark seed) and the on-time readings of windows not yet closed.  Per
batch the lines are parsed (non-integers quarantined), the watermark before
each reading is computed from the seed and the earlier readings of the
batch, late readings go to their own output tagged ``late-data``, and every
window the new watermark closes is emitted once as a ``[a]-t1-t2...``
listing.  Emitted summaries are never revised.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import stateless as st
from eventlens.operators.eventtime import assign_tumbling_window, closed_flag, global_watermark, late_flag
from eventlens.operators.windows import window_listing
from eventlens.streaming.batches import BatchStore

ITEMS_SCHEMA = "window_start_ms long, seq long, occurTime long"
SEED_SCHEMA = "max_ms long"
SUMMARY_SCHEMA = "window_start_ms long, window_end_ms long, id string, count int, occurTime long"
LATE_SCHEMA = "seq long, id string, count int, occurTime long, tag string"
REJECT_SCHEMA = "seq long, value string, reason string"


@dataclass
class SensorWindowStream:
    """``foreachBatch`` processor for the sensor job."""

    spark: SparkSession
    root: str
    window_ms: int = 2_000
    delay_ms: int = 0
    bias_ms: int = 1
    allowed_lateness_ms: int = 0
    key: str = "a"

    @cached_property
    def store(self) -> BatchStore:
        return BatchStore(self.spark, self.root)

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        store = self.store
        prev = store.previous(batch_id)
        seed_row = store.read_state("seed", prev, SEED_SCHEMA).first()
        seed = None if seed_row is None else seed_row[0]
        pending = store.read_state("items", prev, ITEMS_SCHEMA)

        store.write_output("quarantine", batch_id, st.epoch_text_rejects(lines))
        readings = st.epoch_text_to_reading(lines, key=self.key).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._fold(store, batch_id, readings, seed, pending)
        finally:
            readings.unpersist()
        store.commit(batch_id)

    def _fold(self, store: BatchStore, batch_id: int, readings: DataFrame, seed: int | None, pending: DataFrame) -> None:
        wm = global_watermark(
            readings, order="seq", ms="occurTime", delay_ms=self.delay_ms, bias_ms=self.bias_ms, seed_ms=seed
        )
        flagged = assign_tumbling_window(wm, "occurTime", self.window_ms).withColumn(
            "is_late", late_flag("window_start_ms", "watermark_ms", self.window_ms, self.allowed_lateness_ms)
        )
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            late = flagged.where(F.col("is_late")).select(
                "seq", "id", "count", "occurTime", F.lit("late-data").alias("tag")
            )
            store.write_output("late", batch_id, late)
            batch_max = readings.agg(F.max("occurTime")).first()[0]
            top = max((v for v in (seed, batch_max) if v is not None), default=None)
            # The batch comes first, as the union runs in the session of its first part, and only the batch's finds the persisted rows.
            items = flagged.where(~F.col("is_late")).select("window_start_ms", "seq", "occurTime").unionByName(pending)
            watermark = None if top is None else top - self.delay_ms - self.bias_ms
            closed_cond = closed_flag("window_start_ms", watermark, self.window_ms, self.allowed_lateness_ms)
            closed = items.where(closed_cond).withColumn("id", F.lit(self.key))
            store.write_output("summaries", batch_id, window_listing(closed, size_ms=self.window_ms))
            store.write_state("items", batch_id, items.where(~closed_cond))
            store.write_state("seed", batch_id, self.spark.createDataFrame([(top,)], SEED_SCHEMA))
        finally:
            flagged.unpersist()

    def summaries(self) -> DataFrame:
        return self.store.output("summaries", SUMMARY_SCHEMA)

    def open_windows(self) -> DataFrame:
        """Summaries of the windows that only the end of the input would close."""
        committed = self.store.committed()
        items = self.store.read_state("items", committed[-1] if committed else None, ITEMS_SCHEMA)
        return window_listing(items.withColumn("id", F.lit(self.key)), size_ms=self.window_ms)

    def late(self) -> DataFrame:
        return self.store.output("late", LATE_SCHEMA)
