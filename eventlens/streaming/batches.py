"""Exactly-once ``foreachBatch`` jobs with their own versioned state.

Some rules cannot be expressed with Spark's built-in stateful operators (for
example a watermark that must advance after every row, or a per-partition
low watermark).  Those jobs process each micro-batch with ordinary DataFrame
operations inside ``foreachBatch`` and keep their state as small tables:

* every output of batch ``b`` is written to ``<root>/out/<name>/batch_id=b``
  (overwritten if the batch is retried);
* every state table of batch ``b`` goes to ``<root>/state/<name>/batch_id=b``;
* state with one row per key is kept as changes: a batch writes only the keys
  it touched, to ``<root>/changes/<name>/batch_id=b``, and every
  ``MERGE_EVERY`` batches all keys are merged into ``<root>/merged/<name>``;
* notes on a day's records go to ``<root>/notes/<name>/day=d/batch_id=b``, so
  that a batch can read those of its own days alone;
* a commit marker ``<root>/commits/batch_id=b`` is written last.

A batch reads the state of the greatest committed batch before it, so a retry
of batch ``b`` (after a failure or a restart on the same checkpoint) sees the
same state and rewrites the same outputs: each output row is kept exactly
once.  Readers only read committed batches.  State versions that no retry can
need any more are removed by the run that wrote them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.ordered import BUCKET, order_buckets

#: Batches whose changes are read one by one before they are merged.
MERGE_EVERY = 32
#: Steps that a micro-batch may have: step ``s`` of batch ``b`` has the id ``b * STEPS + s``.
STEPS = 1 << 32
#: Records of a step.
STEP_ROWS = 50_000_000


class BatchStore:
    """Outputs, state versions and commit markers of one ``foreachBatch`` job."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: list[int] | None = None
        self._states: dict[str, int] = {}  # state versions written by this object
        self._changes: dict[str, int] = {}  # changes and merged states written by this object

    def _read(self, path: str, schema: str | None = None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def committed(self) -> list[int]:
        """Committed batch ids; read from storage once, then kept up to date by :meth:`commit`."""
        if self._committed is None:
            commits = self._read(f"{self.root}/commits", "done boolean, batch_id long")
            found = [] if commits is None else [r[0] for r in commits.select("batch_id").distinct().collect()]
            self._committed = sorted(found)
        return list(self._committed)

    def previous(self, batch_id: int) -> int | None:
        earlier = [b for b in self.committed() if b < batch_id]
        return earlier[-1] if earlier else None

    def read_state(self, name: str, batch_id: int | None, schema: str) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        df = self._read(f"{self.root}/state/{name}/batch_id={batch_id}", schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def write_state(self, name: str, batch_id: int, df: DataFrame) -> None:
        path = f"{self.root}/state/{name}/batch_id={batch_id}"
        df.write.mode("overwrite").parquet(path)
        self._states[path] = batch_id

    def _remove_old_states(self, batch_id: int) -> None:
        """Remove this run's states from before the one that a retry of ``batch_id`` reads."""
        merged, _ = self._versions(batch_id)
        for written, needed in ((self._states, self.previous(batch_id)), (self._changes, merged)):
            for path in [p for p, b in written.items() if needed is not None and b < needed]:
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
                del written[path]

    def _versions(self, batch_id: int) -> tuple[int | None, list[int]]:
        """The last merged state before ``batch_id``, and the batches that have changed it since."""
        earlier = [b for b in self.committed() if b < batch_id]
        whole = len(earlier) // MERGE_EVERY * MERGE_EVERY
        return (earlier[whole - 1] if whole else None), earlier[whole:]

    def read_keyed(self, name: str, keys: list[str], batch_id: int, schema: str) -> DataFrame:
        """The row that each key had before ``batch_id``."""
        merged, since = self._versions(batch_id)
        return self._latest(name, keys, merged, since, schema)

    def _latest(self, name: str, keys: list[str], merged: int | None, since: list[int], schema: str) -> DataFrame:
        root, versions = f"{self.root}/changes/{name}", []
        if since:
            reader = self.spark.read.schema(f"{schema}, batch_id long").option("basePath", root)
            versions.append(reader.parquet(*(f"{root}/batch_id={b}" for b in since)))
        if merged is not None:
            whole = self.spark.read.schema(schema).parquet(f"{self.root}/merged/{name}/batch_id={merged}")
            versions.append(whole.withColumn("batch_id", F.lit(merged).cast("long")))
        if not versions:
            return self.spark.createDataFrame([], schema)
        versions = reduce(DataFrame.unionByName, versions)
        values = [c for c in versions.columns if c not in (*keys, "batch_id")]
        latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("row"))
        return latest.select(*keys, "row.*")

    def write_keyed(self, name: str, keys: list[str], batch_id: int, changes: DataFrame, schema: str) -> None:
        """Write the new rows of the keys that ``batch_id`` has changed."""
        root = f"{self.root}/changes/{name}"
        changes.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        self._changes[f"{root}/batch_id={batch_id}"] = batch_id
        merged, since = self._versions(batch_id)
        if len(since) == MERGE_EVERY - 1:
            path = f"{self.root}/merged/{name}/batch_id={batch_id}"
            self._latest(name, keys, merged, [*since, batch_id], schema).write.mode("overwrite").parquet(path)
            self._changes[path] = batch_id

    def note(self, name: str, batch_id: int, rows: DataFrame) -> None:
        """Add a batch's ``rows`` to the notes of their ``day``; a retry replaces its own."""
        noted = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "day")
        noted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(f"{self.root}/notes/{name}")

    def noted(self, name: str, days: list[int], batch_id: int, schema: str) -> DataFrame | None:
        """What batches before ``batch_id`` noted for ``days``; other days' files are not even listed."""
        found = [self._read(f"{self.root}/notes/{name}/day={day}", f"{schema}, batch_id long") for day in days]
        found = [df.where(F.col("batch_id") < batch_id).drop("batch_id") for df in found if df is not None]
        return reduce(DataFrame.unionByName, found) if found else None

    def write_output(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/out/{name}/batch_id={batch_id}")

    def first_start(self, now: dt.datetime) -> dt.datetime:
        """``now`` on the job's first start, and that same time on every later one."""
        schema = "started timestamp"
        known = self._read(f"{self.root}/start", schema)
        if known is None or known.isEmpty():
            self.spark.createDataFrame([(now,)], schema).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/start")
            known = self._read(f"{self.root}/start", schema)
        return known.first()[0]

    def commit(self, batch_id: int) -> None:
        marker = self.spark.createDataFrame([(True,)], "done boolean")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/batch_id={batch_id}")
        if self._committed is not None and batch_id not in self._committed:
            self._committed = sorted([*self._committed, batch_id])
        self._remove_old_states(batch_id)

    def output(self, name: str, schema: str) -> DataFrame:
        """All committed rows of output ``name`` (without the batch column)."""
        commits = self._read(f"{self.root}/commits", "done boolean, batch_id long")
        df = self._read(f"{self.root}/out/{name}", f"{schema}, batch_id long")
        if df is None or commits is None:
            return self.spark.createDataFrame([], schema)
        return df.join(commits, "batch_id", "left_semi").drop("batch_id")

    def split(self, batch: DataFrame, batch_id: int, parts: int, order: Column) -> list[DataFrame]:
        """The batch in ``parts`` ranges of ``order``, written once; a retry gets the same ranges."""
        folder, done = f"{self.root}/split/rows/batch_id={batch_id}", f"{self.root}/split/done/batch_id={batch_id}"
        if self._read(done, f"{BUCKET} int") is None:
            ranges = order_buckets(batch, order, parts)
            ranges.write.mode("overwrite").partitionBy(BUCKET).parquet(folder)
            self.spark.read.parquet(folder).select(BUCKET).distinct().write.mode("overwrite").parquet(done)
        numbers = sorted(r[0] for r in self._read(done, f"{BUCKET} int").collect())
        return [self.spark.read.schema(batch.schema).parquet(f"{folder}/{BUCKET}={n}") for n in numbers]


@dataclass
class ArrivalSteps:
    """``foreachBatch`` processor that hands large batches on in steps, in arrival order.

    The first run over a backlog gets all of its files at once, and these may
    hold records in any order.  A batch of more than ``rows`` records is cut
    into ranges of arrival time of about that size.  Every step is committed
    on its own, so a restart goes on with the step that failed.  Records of
    one instant stay together.
    """

    processor: Callable[[DataFrame, int], None]  # with a ``store``
    rows: int = STEP_ROWS

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store, first = self.processor.store, batch_id * STEPS
        parts = -(-batch.count() // self.rows)
        steps = [batch] if parts <= 1 else store.split(batch, batch_id, parts, F.unix_micros("timestamp"))
        for k, step in enumerate(steps):
            if first + k not in store.committed():
                self.processor(step, first + k)
