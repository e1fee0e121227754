"""Kafka records: live topics and landed record tables.

A landed table has Kafka's record shape (``key, value, topic, partition,
offset, timestamp, timestampType``).  Landing is at-least-once, so the same
record can appear several times; ``(topic, partition, offset)`` names it.

The live readers need the Spark Kafka connector on the classpath; the landed
readers work with any Parquet table of the same shape, in batch or as a file
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.tables import stream_parquet

# The offset comes first, as sorts on the key then seldom compare more than that.
RECORD_KEY = ["offset", "partition", "topic"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

PARTITION_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("leader", T.StringType()),
    ]
)


def read_landed(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of a landed record table, optionally one topic only.

    The declared schema keeps the read independent of the files' footers and
    lets the topic filter reach the Parquet scan.
    """
    df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return df.where(F.col("topic") == topic) if topic is not None else df


def stream_landed(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a folder of landed record files; each new file is read once."""
    return stream_parquet(spark, RECORD_SCHEMA, folder, file_glob, max_files_per_trigger)


def read_kafka(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Read a live topic with the Kafka connector (same record shape as landed tables).

    ``starting_offsets`` is ``earliest``, ``latest`` or Kafka's JSON offset map.
    Offsets are kept in the query checkpoint; ``group_id`` is optional.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load()


def distinct_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per record: copies landed more than once collapse to one.

    Copies are identical, so any copy can stand for the record.  The
    aggregate is partial on the map side, so a record's copies meet after one
    shuffle on the record key.
    """
    return df.dropDuplicates(key or RECORD_KEY)


def topic_partitions(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """The listed partitions of ``topic`` (one row per partition number)."""
    return (
        spark.read.schema(PARTITION_SCHEMA)
        .parquet(path)
        .where(F.col("topic") == topic)
        .select("partition")
        .distinct()
    )
