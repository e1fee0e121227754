"""Sinks that hand rows to user code on the workers.

:class:`RecordingWriter` is a ``foreach`` writer: Spark opens it once per
partition and epoch, passes it every row of that partition and closes it.
It writes the rows it received as one Parquet file named after the epoch and
partition, through Arrow's file-system layer (local, HDFS or object stores).
A retried task rewrites the same file.  An epoch that a restart redoes gets
files of its own, and only the latest run of an epoch is read, so every row is
recorded exactly once however the redone epoch is partitioned.
"""

from __future__ import annotations

import sys
import time
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.streaming.runs import run_until_caught_up

# The functions here run in Python workers; shipping them by value means the
# workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("message", T.StringType())])


class RecordingWriter:
    """Record ``(seq, message)`` of every row, one file per run, epoch and partition."""

    CHUNK = 10_000

    def __init__(self, folder: str, run: str, seq: str = "seq", message: str = "message") -> None:
        self.folder = folder.rstrip("/")
        self.run = run
        self.seq = seq
        self.message = message

    def open(self, partition_id: int, epoch_id: int) -> bool:
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        self.filesystem, root = pafs.FileSystem.from_uri(self.folder)
        folder = f"{root}/epoch={epoch_id}/run={self.run}"
        self.filesystem.create_dir(folder, recursive=True)
        self.final = f"{folder}/part-{partition_id:05d}.parquet"
        self.staging = f"{folder}/.part-{partition_id:05d}-{uuid.uuid4().hex}.tmp"
        self.schema = pa.schema([("seq", pa.int64()), ("message", pa.string())])
        self.file = pq.ParquetWriter(self.staging, self.schema, filesystem=self.filesystem)
        self.rows: list[dict] = []
        return True

    def process(self, row) -> None:
        self.rows.append({"seq": row[self.seq], "message": row[self.message]})
        if len(self.rows) >= self.CHUNK:
            self._flush()

    def _flush(self) -> None:
        import pyarrow as pa

        self.file.write_table(pa.Table.from_pylist(self.rows, self.schema))
        self.rows = []

    def close(self, error) -> None:
        self._flush()
        self.file.close()
        if error is None:
            self.filesystem.move(self.staging, self.final)


def recorded(spark: SparkSession, folder: str) -> DataFrame:
    """What the writers recorded: of an epoch that was redone, only the latest run."""
    schema = T.StructType([*MESSAGE_SCHEMA, T.StructField("epoch", T.LongType()), T.StructField("run", T.StringType())])
    rows = spark.read.schema(schema).parquet(folder)
    latest = rows.groupBy(F.col("epoch").alias("of_epoch")).agg(F.max("run").alias("last_run"))
    kept = rows.join(latest, (F.col("epoch") == F.col("of_epoch")) & (F.col("run") == F.col("last_run")), "left_semi")
    return kept.select("seq", "message")


def record_each(
    spark: SparkSession, rows: DataFrame, folder: str, checkpoint: str
) -> DataFrame:
    """Hand every row of the stream ``rows`` (``seq, message``) to a :class:`RecordingWriter`.

    Returns what the writer recorded.
    """
    run = f"r{time.time_ns():020d}"
    writer = rows.writeStream.foreach(RecordingWriter(folder, run)).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    return recorded(spark, folder)
