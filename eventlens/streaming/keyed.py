"""Keyed running aggregates as restartable, exactly-once streams.

Each micro-batch runs the same bucketed aggregates as the batch operators, so
a key that holds a large share of the rows is spread over many tasks.  What
earlier batches left of a key goes in as one more row, ahead of all others.
The state is one row per key, and a batch writes only those of its own keys.
Batches that arrive in order give the same rows
as the batch operators for any batch split.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.keyed import COUNT_WINDOW
from eventlens.plans.ordered import BUCKET, order_buckets, running_aggregate
from eventlens.plans.partitioning import spread
from eventlens.streaming.batches import BatchStore


def _after_state(rows: DataFrame, state: DataFrame, key: str, order: str) -> DataFrame:
    """The batch's rows in order buckets from 0, and what the state has of their keys in bucket -1."""
    known = state.join(rows.select(key).distinct(), key, "left_semi")
    return order_buckets(rows, order).unionByName(known.withColumn(BUCKET, F.lit(-1)), allowMissingColumns=True)


@dataclass
class RunningTotals:
    """``foreachBatch`` processor that adds ``out``, the sum of ``amount`` over the key's rows so far."""

    spark: SparkSession
    root: str
    key: str
    amount: str
    out: str
    order: tuple[str, ...] = ("seq",)

    @cached_property
    def store(self) -> BatchStore:
        return BatchStore(self.spark, self.root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        schema = f"{self.key} string, amount long"
        state = store.read_keyed("totals", [self.key], batch_id, schema)
        rows = spread(batch.select(*self.order, self.key, F.col(self.amount).cast("long").alias("amount")))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            known = _after_state(rows, state, self.key, self.order[0])
            summed = running_aggregate(
                known,
                keys=[self.key],
                order=[F.col(c) for c in self.order],
                aggregates={self.out: ("sum", F.col("amount"))},
            )
            store.write_output("rows", batch_id, summed.where(F.col(BUCKET) >= 0).select(*self.order, self.key, self.out))
            store.write_keyed("totals", [self.key], batch_id, known.groupBy(self.key).agg(F.sum("amount").alias("amount")), schema)
        finally:
            rows.unpersist()
        store.commit(batch_id)

    def rows(self, schema: str) -> DataFrame:
        return self.store.output("rows", schema)


@dataclass
class CountWindowAverages:
    """``foreachBatch`` processor for the mean of every ``size`` consecutive readings of a key.

    The state holds the count and sum of each key's incomplete group.
    """

    spark: SparkSession
    root: str
    size: int = COUNT_WINDOW

    @cached_property
    def store(self) -> BatchStore:
        return BatchStore(self.spark, self.root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        schema = "key string, readings long, amount long"
        state = store.read_keyed("pending", ["key"], batch_id, schema).where("readings > 0")
        one = F.lit(1).cast("long").alias("readings")
        rows = spread(batch.select("seq", "key", one, F.col("value").cast("long").alias("amount")))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        ranked = running_aggregate(
            _after_state(rows, state, "key", "seq"),
            keys=["key"],
            order=[F.col("seq")],
            aggregates={"rank": ("sum", F.col("readings"))},
        )
        groups = ranked.groupBy("key", F.floor((F.col("rank") - 1) / self.size).alias("group")).agg(
            F.sum("readings").alias("readings"), F.sum("amount").alias("amount"), F.max("seq").alias("last_seq")
        )
        groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            full = groups.where(F.col("readings") == self.size)
            averages = full.select("key", "last_seq", (F.col("amount") / F.lit(float(self.size))).alias("avg"))
            store.write_output("averages", batch_id, averages)
            # A key without an incomplete group has one of no readings.
            left = F.col("readings") < self.size
            pending = groups.groupBy("key").agg(*(F.sum(F.when(left, F.col(c)).otherwise(0)).alias(c) for c in ("readings", "amount")))
            store.write_keyed("pending", ["key"], batch_id, pending, schema)
        finally:
            groups.unpersist()
            rows.unpersist()
        store.commit(batch_id)

    def averages(self) -> DataFrame:
        return self.store.output("averages", "key string, last_seq long, avg double")
