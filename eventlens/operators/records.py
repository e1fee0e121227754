"""Operators over landed topic records: decode, quarantine and progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.payload import decode_log_payload
from eventlens.functions.text import is_utf8
from eventlens.sources.kafka import RECORD_KEY, distinct_records

#: Timestamps hold microseconds in 64 bits.
TIMESTAMP_MS = (2**63 - 1) // 1000

LOG_COLUMNS = ["partition", "offset", "arrival", "ip", "name", "occur_ms"]


def classify_log_records(records: DataFrame) -> DataFrame:
    """Decode every record once: record key, arrival, payload and the decoded struct.

    Decoding happens before the copies collapse, so the shuffle that removes
    repeated landings moves the narrow decoded rows.  The raw payload is kept
    only for rejected records (the quarantine needs it unchanged).
    """
    decoded = decode_log_payload(
        records.select("topic", "partition", "offset", F.col("timestamp").alias("arrival"), "value")
    )
    narrow = decoded.select(
        "topic",
        "partition",
        "offset",
        "arrival",
        "reason",
        "ip",
        "name",
        "occur_ms",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("payload"),
    )
    return distinct_records(narrow, RECORD_KEY)


def valid_log_rows(classified: DataFrame) -> DataFrame:
    """Typed log rows: ``partition, offset, arrival, ip, name, occur_ms``."""
    return classified.where(F.col("reason").isNull()).select(*LOG_COLUMNS)


def rejected_log_rows(classified: DataFrame) -> DataFrame:
    """Quarantine rows: ``partition, offset, arrival, payload, reason``."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "arrival", "payload", "reason")


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Number of quarantined records per partition and reason."""
    return rejected.groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("records"))


def with_event_time(rows: DataFrame, ms: str = "occur_ms", out: str = "event_ts") -> DataFrame:
    """Attach the event time ``ms`` milliseconds after the epoch as a timestamp.

    A time outside the timestamp range keeps its row, with a null timestamp.
    """
    inside = F.col(ms).between(-TIMESTAMP_MS, TIMESTAMP_MS)
    return rows.withColumn(out, F.timestamp_millis(F.when(inside, F.col(ms))))


def decode_text_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct text records into decoded rows and non-UTF-8 rejects.

    Returns ``(rows, rejects)``: rows are ``partition, offset, value`` with the
    value decoded exactly (null stays null); rejects keep the raw bytes.
    """
    distinct = distinct_records(records.select("topic", "partition", "offset", "value", "timestamp"), RECORD_KEY)
    ok = is_utf8("value")
    rows = distinct.where(ok).select("partition", "offset", F.col("value").cast("string").alias("value"))
    rejects = distinct.where(~ok).select(
        "partition", "offset", F.col("timestamp").alias("arrival"), F.col("value").alias("payload"),
        F.lit("not_utf8").alias("reason"),
    )
    return rows, rejects


def offset_progress(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per listed ``(topic, partition)``: distinct records, offset range, last arrival.

    ``records`` may hold several topics; ``partitions`` lists ``topic,
    partition``.  Listed partitions without records report 0 and nulls.
    """
    distinct = distinct_records(records.select("topic", "partition", "offset", "timestamp"), RECORD_KEY)
    per_partition = distinct.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("last_arrival"),
    )
    listed = partitions.select("topic", "partition").distinct()
    return listed.join(per_partition, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        "min_offset",
        "max_offset",
        "last_arrival",
    )


def arrival_delay_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per partition: exact count and max, approximate p50/p90/p99 of arrival delay.

    delay = arrival in epoch ms minus ``occur_ms``.  ``percentile_approx`` with
    accuracy 10000 keeps every rank within 1/10000 of the count, well inside a
    1% rank error, and merges map-side so a hot partition is no bottleneck.
    """
    delay = F.try_subtract(F.unix_millis("arrival"), F.col("occur_ms")).alias("delay_ms")
    d = rows.select("partition", delay)
    pct = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"),
        pct.alias("_p"),
        F.max("delay_ms").alias("max_ms"),
    ).select(
        "partition",
        "rows",
        F.col("_p")[0].cast("long").alias("p50_ms"),
        F.col("_p")[1].cast("long").alias("p90_ms"),
        F.col("_p")[2].cast("long").alias("p99_ms"),
        F.col("max_ms").cast("long").alias("max_ms"),
    )
