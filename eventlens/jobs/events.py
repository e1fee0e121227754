"""Cross-checks over the shared ``events`` table rendered as log rows.

``events`` (``event_id, ts, user_id, event_type, ...``) stands in for the
log topic: ``ip = '10.0.0.' || user_id % 4``, ``name = event_type`` and
``occur_ms`` = ``ts`` read as UTC, floored to milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.eventtime import assign_tumbling_window, global_watermark, late_flag
from eventlens.operators.windows import window_activity
from eventlens.session import use_utc

WINDOW_MS = 7_200_000
DELAY_MS = 600_000


def events_as_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    events = spark.read.parquet(f"{tables_dir.rstrip('/')}/events.parquet")
    return events.select(
        "event_id",
        F.concat(F.lit("10.0.0."), (F.col("user_id") % 4).cast("string")).alias("ip"),
        F.col("event_type").alias("name"),
        F.unix_millis(F.col("ts").cast("timestamp")).alias("occur_ms"),
    )


def events_log_window_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window activity over the events as log rows, every row counted."""
    rows = assign_tumbling_window(events_as_log(spark, tables_dir), "occur_ms", WINDOW_MS)
    return window_activity(rows, WINDOW_MS)


def disordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events as log rows with every seventh event pushed back by up to three hours."""
    rows = events_as_log(spark, tables_dir)
    shift = F.when(F.col("event_id") % 7 == 0, (F.col("event_id") % 181) * 60000).otherwise(F.lit(0))
    return rows.withColumn("occur_ms", F.col("occur_ms") - shift)


def events_disordered_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows of the disordered events: 2-hour windows, 10-minute bound, arrival by event_id."""
    rows = disordered(spark, tables_dir)
    wm = global_watermark(rows, order="event_id", ms="occur_ms", delay_ms=DELAY_MS)
    flagged = assign_tumbling_window(wm, "occur_ms", WINDOW_MS)
    late = flagged.where(late_flag("window_start_ms", "watermark_ms", WINDOW_MS))
    return late.select("event_id", "occur_ms", "window_start_ms", "watermark_ms")
