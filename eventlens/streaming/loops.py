"""A feedback loop over a stream of seeds.

Each pass subtracts 1 from every value in the loop.  A result above zero is
fed back and passes again together with the seeds that have arrived
meanwhile; any other result exits.  The values still in the loop are the
job's state (see :mod:`eventlens.streaming.batches`), so a stop and restart
neither loses nor repeats a row.

A micro-batch runs a bounded number of passes, so one large seed does not hold
up the seeds behind it.  Once the input is used up, :meth:`FeedbackLoop.drain`
goes on without new seeds until the loop is empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.loops import CHUNK, EXIT, FED_BACK, expand_rounds
from eventlens.plans.materialize import reuse
from eventlens.streaming.batches import STEPS, BatchStore

LIVE_SCHEMA = "seq long, done long, value long"
ROW_SCHEMA = "seq long, round long, value long, is_exit boolean"


@dataclass
class FeedbackLoop:
    """``foreachBatch`` processor for seeds ``seq, value``; null seeds take no part."""

    spark: SparkSession
    root: str
    passes: int = 64

    @cached_property
    def store(self) -> BatchStore:
        return BatchStore(self.spark, self.root)

    def __call__(self, seeds: DataFrame, batch_id: int) -> None:
        new = seeds.where(F.col("value").isNotNull()).select("seq", F.lit(0).cast("long").alias("done"), "value")
        self._run(new, batch_id * STEPS, self.passes)

    def _run(self, new: DataFrame | None, step_id: int, passes: int) -> None:
        """Take every value in the loop through up to ``passes`` passes."""
        store = self.store
        live = store.read_state("live", store.previous(step_id), LIVE_SCHEMA)
        if new is not None:
            live = reuse(live.unionByName(new))
        rounds = F.least(F.greatest("start", F.lit(1)), F.lit(passes)).cast("long")
        produced = expand_rounds(live.withColumnRenamed("value", "start"), rounds)
        rows = produced.select(
            "seq",
            (F.col("done") + F.col("round")).alias("round"),
            F.try_subtract("start", "round").alias("value"),
            (F.col("start") <= F.col("round")).alias("is_exit"),
        )
        store.write_output(FED_BACK, step_id, rows.where(~F.col("is_exit")))
        store.write_output(EXIT, step_id, rows.where("is_exit"))
        left = live.where(F.col("value") > passes)
        store.write_state("live", step_id, left.withColumns({"done": F.col("done") + passes, "value": F.col("value") - passes}))
        store.commit(step_id)

    def in_loop(self) -> DataFrame:
        """Values that still have passes to go."""
        committed = self.store.committed()
        return self.store.read_state("live", committed[-1] if committed else None, LIVE_SCHEMA)

    def drain(self) -> None:
        """Run the loop without new seeds until every value has exited.

        Call it only while the stream is stopped.  The passes of a step double,
        so a few large seeds take few steps.
        """
        passes = self.passes
        while not self.in_loop().isEmpty():
            passes = min(2 * passes, max(CHUNK, self.passes))
            self._run(None, self.store.committed()[-1] + 1, passes)

    def rows(self) -> DataFrame:
        """Every value produced so far, from both branches."""
        return self.store.output(FED_BACK, ROW_SCHEMA).unionByName(self.store.output(EXIT, ROW_SCHEMA))
