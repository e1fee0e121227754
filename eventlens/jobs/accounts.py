"""Keyed-reading jobs over ``keyed_values`` (``seq, key, value``).

Rows with a null key or value take no part.  Keys compare exactly: case,
spaces and Unicode matter and the empty string is a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import keyed
from eventlens.sources.tables import read_table


def keyed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "keyed_values")
    return df.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def keyed_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reading, the 64-bit total of its key's values so far."""
    summed = keyed.running_sum(keyed_readings(spark, tables_dir))
    return summed.select("seq", "key", "running_sum")


def count_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the mean of every two consecutive readings."""
    return keyed.count_window_average(keyed_readings(spark, tables_dir))


def count_window_average_buffered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count-window mean computed from each group's buffered readings."""
    return keyed.count_window_average_buffered(keyed_readings(spark, tables_dir))


def count_window_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the incomplete count-window group left after all input."""
    return keyed.count_window_pending(keyed_readings(spark, tables_dir))
