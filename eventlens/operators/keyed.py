"""Keyed aggregates in arrival order: running sums, running counts, count windows.

All of them order a key's rows by an arrival column (``seq``).  They are
built on :func:`eventlens.plans.ordered.running_aggregate`, so a key that
holds a large share of the rows is spread over many order buckets instead of
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.plans.ordered import BUCKET, order_buckets, running_aggregate

COUNT_WINDOW = 2  # readings per count window


def running_sum(
    df: DataFrame,
    *,
    key: str = "key",
    value: str = "value",
    order: Sequence[str] = ("seq",),
    out: str = "running_sum",
    n_buckets: int | None = None,
) -> DataFrame:
    """Add the 64-bit sum of ``value`` over the key's rows up to and including each row."""
    bucketed = order_buckets(df, order[0], n_buckets)
    summed = running_aggregate(
        bucketed,
        keys=[key],
        order=[F.col(c) for c in order],
        aggregates={out: ("sum", F.col(value).cast("long"))},
    )
    return summed.drop(BUCKET)


def running_count(
    df: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    out: str = "running_count",
    n_buckets: int | None = None,
    splits_from: DataFrame | None = None,
) -> DataFrame:
    """Add the number of rows of the same key up to and including each row (a per-key rank).

    ``splits_from`` may give a cheaper DataFrame with the first order column to cut order buckets.
    """
    bucketed = order_buckets(df, order[0], n_buckets, splits_from=splits_from)
    counted = running_aggregate(
        bucketed,
        keys=[key],
        order=[F.col(c) for c in order],
        aggregates={out: ("sum", F.lit(1).cast("long"))},
    )
    return counted.drop(BUCKET)


def count_window_groups(
    df: DataFrame, *, key: str = "key", order: str = "seq", size: int = COUNT_WINDOW, n_buckets: int | None = None
) -> DataFrame:
    """Add ``group``: the 0-based index of the key's consecutive run of ``size`` rows."""
    ranked = running_count(df, key=key, order=[order], out="_rank", n_buckets=n_buckets)
    return ranked.withColumn("group", F.floor((F.col("_rank") - 1) / F.lit(size)).cast("long")).drop("_rank")


def count_window_average(
    df: DataFrame, *, key: str = "key", value: str = "value", order: str = "seq", size: int = COUNT_WINDOW
) -> DataFrame:
    """Mean of every ``size`` consecutive rows of a key: ``key, last_seq, avg``.

    An incomplete last group emits nothing.  Sums are 64-bit.
    """
    groups = count_window_groups(df, key=key, order=order, size=size)
    agg = groups.groupBy(key, "group").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(value).cast("long")).alias("_sum"), F.max(order).alias("last_seq")
    )
    return agg.where(F.col("_n") == size).select(
        F.col(key).alias("key"), "last_seq", (F.col("_sum") / F.lit(float(size))).alias("avg")
    )


def count_window_average_buffered(
    df: DataFrame, *, key: str = "key", value: str = "value", order: str = "seq", size: int = COUNT_WINDOW
) -> DataFrame:
    """Same result as :func:`count_window_average`, buffering each group's readings.

    Each reading is kept as ``(seq, value)``, so equal values stay separate;
    a group is emitted when it holds ``size`` readings.
    """
    groups = count_window_groups(df, key=key, order=order, size=size)
    buffered = groups.groupBy(key, "group").agg(
        F.collect_list(F.struct(F.col(order).alias("seq"), F.col(value).cast("long").alias("value"))).alias("_buf")
    )
    total = F.aggregate(F.col("_buf"), F.lit(0).cast("long"), lambda acc, x: acc + x["value"])
    last = F.array_max(F.transform(F.col("_buf"), lambda x: x["seq"]))
    return buffered.where(F.size("_buf") == size).select(
        F.col(key).alias("key"), last.alias("last_seq"), (total / F.lit(float(size))).alias("avg")
    )


def count_window_pending(
    df: DataFrame, *, key: str = "key", value: str = "value", order: str = "seq", size: int = COUNT_WINDOW
) -> DataFrame:
    """Per key, the incomplete last group: ``key, pending_rows, pending_sum``."""
    groups = count_window_groups(df, key=key, order=order, size=size)
    agg = groups.groupBy(key, "group").agg(
        F.count(F.lit(1)).alias("pending_rows"), F.sum(F.col(value).cast("long")).alias("pending_sum")
    )
    return agg.where(F.col("pending_rows") < size).select(F.col(key).alias("key"), "pending_rows", "pending_sum")
