"""Keeping CPU-heavy row work spread over the cluster.

A scan has as many tasks as its input has splits.  Large inputs have plenty,
but a table stored as one file with one row group is read by a single task,
and per-row work on it (JSON decoding, tokenizing) would run on one core.
``spread`` adds a round-robin exchange only in that case, so big inputs are
never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks when its scan has fewer splits.

    ``min_partitions`` defaults to the cluster's default parallelism.
    Streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
