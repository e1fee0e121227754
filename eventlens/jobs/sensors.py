"""Sensor jobs over ``reading_lines``: epoch-millisecond text lines in arrival order.

Every line becomes a reading ``seq, id='a', count=1, occurTime``; lines that
are not integers are quarantined.  The watermark before a reading is the
greatest time of the readings with a smaller ``seq``, minus a delay and a
bias; a reading is late when its 2-second window had closed by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import parse_long
from eventlens.jobs.streams import sensor_window_stream
from eventlens.operators import stateless as st
from eventlens.operators.eventtime import assign_tumbling_window, global_watermark, late_flag
from eventlens.operators.windows import window_listing
from eventlens.plans.materialize import write_parquet
from eventlens.session import run_dir
from eventlens.sources.tables import read_table

WINDOW_MS = 2_000
READING_COLUMNS = ["seq", "id", "count", "occurTime"]


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.epoch_text_to_reading(read_table(spark, tables_dir, "reading_lines"))


def flag_late(
    reads: DataFrame,
    *,
    delay_ms: int = 0,
    bias_ms: int = 1,
    size_ms: int = WINDOW_MS,
    allowed_lateness_ms: int = 0,
) -> DataFrame:
    """Readings with ``watermark_ms``, ``window_start_ms``, ``window_end_ms`` and ``is_late``."""
    wm = global_watermark(reads, order="seq", ms="occurTime", delay_ms=delay_ms, bias_ms=bias_ms)
    windowed = assign_tumbling_window(wm, "occurTime", size_ms)
    return windowed.withColumn("is_late", late_flag("window_start_ms", "watermark_ms", size_ms, allowed_lateness_ms))


def epoch_text_to_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from the lines that are integers; the others go to a quarantine table."""
    lines = read_table(spark, tables_dir, "reading_lines")
    write_parquet(st.epoch_text_rejects(lines), f"{run_dir(spark, 'epoch_text_to_reading')}/quarantine")
    return st.epoch_text_to_reading(lines)


def bounded_delay_watermark(spark: SparkSession, tables_dir: str, delay_ms: int = 0, bias_ms: int = 1) -> DataFrame:
    """The watermark in force when each reading arrived."""
    wm = global_watermark(readings(spark, tables_dir), order="seq", ms="occurTime", delay_ms=delay_ms, bias_ms=bias_ms)
    return wm.select("seq", "occurTime", "watermark_ms")


def late_side_output(spark: SparkSession, tables_dir: str, allowed_lateness_ms: int = 0) -> DataFrame:
    """Each reading flagged on time or late for its 2-second window."""
    flagged = flag_late(readings(spark, tables_dir), allowed_lateness_ms=allowed_lateness_ms)
    return flagged.select("seq", "occurTime", "window_start_ms", "is_late")


def _summary_and_late(spark: SparkSession, tables_dir: str, bias_ms: int, job: str) -> tuple[DataFrame, DataFrame]:
    flagged = flag_late(readings(spark, tables_dir), bias_ms=bias_ms)
    out = run_dir(spark, job)
    late = write_parquet(
        flagged.where(F.col("is_late")).select(*READING_COLUMNS, F.lit("late-data").alias("tag")), f"{out}/late"
    )
    lines = read_table(spark, tables_dir, "reading_lines")
    write_parquet(lines.where(parse_long("value").isNull()), f"{out}/quarantine")
    summary = window_listing(flagged.where(~F.col("is_late")), size_ms=WINDOW_MS)
    return summary, late


def sensor_window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time readings per 2-second window as ``[a]-t1-t2...`` with a count.

    The lines are read as a stream that ends with the table, which closes the
    last windows too.  Late readings and lines that aren't integers are written aside.
    """
    processor = sensor_window_stream(spark, tables_dir)
    return processor.summaries().unionByName(processor.open_windows())


def sensor_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings that arrived after their 2-second window closed."""
    _, late = _summary_and_late(spark, tables_dir, 1, "sensor_late_readings")
    return late.select(*READING_COLUMNS)


def sensor_list_window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the sensor summary with a watermark of bias 0 that advances after every reading."""
    summary, _ = _summary_and_late(spark, tables_dir, 0, "sensor_list_window_summary")
    return summary


def window_element_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's time per 2-second window, none late (the watermark only moves at the end)."""
    reads = assign_tumbling_window(readings(spark, tables_dir), "occurTime", WINDOW_MS)
    return window_listing(reads, size_ms=WINDOW_MS)
