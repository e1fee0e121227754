"""Event time, tumbling windows, watermarks and lateness.

Times are epoch milliseconds (``long``).  A tumbling window of size ``W`` and
offset ``O`` holding time ``t`` starts at ``t - pmod(t - O, W)``; this also
holds below zero.

Watermarks here follow the "advance after every row" rule, so results do not
depend on how the input is split into batches:

* *global*: the watermark before a row is the greatest time among the rows
  earlier in arrival order, minus a delay and a bias;
* *per partition*: for each listed source partition take the greatest time of
  its earlier rows; the watermark is the least of these minus the delay, and
  is undefined while any listed partition has no earlier row.

A row is *late* when its window had closed before it arrived:
``window_end - 1 + allowed_lateness <= watermark``.  A window is *closed* at
the end of the input when the same holds for the final watermark.

Both watermarks cut the order into buckets (:mod:`eventlens.plans.ordered`),
so no step orders all rows in one task.  The per-partition watermark uses the
identity::

    min_p max{t(r) : r in p, r before x}
        = min( min over rows y at or after x of m(y),  min_p max{t(r) : r in p} )

where ``m(y)`` is the greatest time of the rows of ``y``'s own partition
before ``y`` (minus infinity for a partition's first row): the first row of
each partition at or after ``x`` carries exactly that partition's maximum
before ``x``, and later rows only carry larger values.  So the watermark is a
per-partition running maximum followed by a global suffix minimum, with no
partition-by-position grid.

Along one partition ``m`` never falls, so the least ``m`` of a bucket is among
what its partitions had reached before it.  One small table of each
partition's greatest time per bucket therefore says what every bucket starts
from and what the buckets after it add.  These few values join the bucket as
rows of its own, and both running values come from a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.plans.materialize import reuse
from eventlens.plans.ordered import BUCKET, order_buckets, running_aggregate

MIN_LONG = -(2**63)
_PLACE = "_place"  # before, among or after the rows of a bucket


def window_start(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window holding ``ms``; null where it leaves the 64-bit range."""
    t = F.col(ms) if isinstance(ms, str) else ms
    shifted = F.try_subtract(t, F.lit(offset_ms).cast("long")) if offset_ms else t
    return F.try_subtract(t, F.pmod(shifted, F.lit(size_ms).cast("long")))


def window_end(start: Column | str, size_ms: int) -> Column:
    """End of the window starting at ``start``; null where it leaves the 64-bit range."""
    s = F.col(start) if isinstance(start, str) else start
    return F.try_add(s, F.lit(size_ms).cast("long"))


def assign_tumbling_window(
    rows: DataFrame, ms: str = "occur_ms", size_ms: int = 7_200_000, offset_ms: int = 0
) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the row's tumbling window."""
    if not 0 <= offset_ms < size_ms:
        raise ValueError("offset must satisfy 0 <= offset < size")
    start = window_start(ms, size_ms, offset_ms)
    return rows.withColumn("window_start_ms", start).withColumn(
        "window_end_ms", window_end("window_start_ms", size_ms)
    )


def global_watermark(
    rows: DataFrame,
    *,
    order: str,
    ms: str,
    delay_ms: int = 0,
    bias_ms: int = 0,
    out: str = "watermark_ms",
    ties_see_each_other: bool = False,
    n_buckets: int | None = None,
    seed_ms: int | None = None,
) -> DataFrame:
    """Add the watermark in force before each row: max earlier time - delay - bias.

    ``order`` is an integral arrival-order column.  Rows with an equal order
    value do not count as earlier than each other unless
    ``ties_see_each_other``.  Null for the first row(s).  ``seed_ms`` is the
    greatest time of rows seen before ``rows`` (earlier micro-batches).
    """
    bucketed = order_buckets(rows, order, n_buckets)
    o = F.col(order)
    strict = None if ties_see_each_other else o
    with_max = running_aggregate(
        bucketed,
        order=[o],
        aggregates={"_max_before": ("max", F.col(ms))},
        inclusive=False,
        strictly_before=strict,
    )
    before = F.col("_max_before") if seed_ms is None else F.greatest(F.col("_max_before"), F.lit(seed_ms))
    return with_max.withColumn(out, F.try_subtract(before, F.lit(delay_ms + bias_ms).cast("long"))).drop(
        "_max_before", BUCKET
    )


@dataclass
class PartitionWatermark:
    """Rows with ``watermark_ms`` (before each row) and the final watermark."""

    rows: DataFrame
    final_watermark_ms: int | None
    partition_max: DataFrame | None = None  # partition, max_ms after these rows


def partition_watermark(
    rows: DataFrame,
    listed_partitions: DataFrame,
    *,
    delay_ms: int,
    arrival: str = "arrival",
    ms: str = "occur_ms",
    partition: str = "partition",
    offset: str = "offset",
    out: str = "watermark_ms",
    n_buckets: int | None = None,
    splits_from: DataFrame | None = None,
    initial_max: DataFrame | None = None,
) -> PartitionWatermark:
    """Per-partition low watermark before each row, in ``(arrival, partition, offset)`` order.

    ``listed_partitions`` has a ``partition`` column naming the partitions
    that hold the watermark; rows of other partitions get a watermark but do
    not move it.  ``splits_from`` may give a cheap DataFrame with the
    ``arrival`` column (for example the raw record scan) to cut order buckets.
    ``initial_max`` (``partition, max_ms``) carries each partition's greatest
    time from rows before ``rows`` (earlier micro-batches).
    """
    listed = listed_partitions.select(F.col("partition").alias(partition)).distinct().withColumn("_listed", F.lit(True))
    arrival_us = "_arrival_us"
    base = rows.join(listed, partition, "left").withColumn(arrival_us, F.unix_micros(F.col(arrival)))
    if initial_max is not None:
        seeds = initial_max.select(F.col("partition").alias(partition), F.col("max_ms").alias("_seed"))
        base = base.join(seeds, partition, "left")
    else:
        base = base.withColumn("_seed", F.lit(None).cast("long"))
    split_source = None
    if splits_from is not None:
        split_source = splits_from.select(F.unix_micros(F.col(arrival)).alias(arrival_us))
    bucketed = order_buckets(base, arrival_us, n_buckets, splits_from=split_source)

    # Phase one, written once: at most a row for each partition and bucket.
    reached = reuse(bucketed.groupBy(partition, BUCKET).agg(F.max(ms).alias("_max"), F.first("_seed").alias("_seed"), F.first("_listed").alias("_listed")))
    earlier = Window.partitionBy(partition).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    begins = reached.select(partition, BUCKET, "_listed", F.greatest(F.max("_max").over(earlier), F.col("_seed")).alias(ms))
    least = begins.groupBy(BUCKET).agg(F.min(F.when(F.col("_listed"), F.coalesce(F.col(ms), F.lit(MIN_LONG)))).alias("_least"))
    later = Window.orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    ends = least.select(BUCKET, F.min("_least").over(later).alias("_least"))

    # Phase two: what a bucket begins with stands before its rows, and what follows it stands after them.
    marked = bucketed.drop("_seed").withColumn(_PLACE, F.lit(0))
    marked = marked.unionByName(begins.drop("_listed").withColumn(_PLACE, F.lit(-1)), allowMissingColumns=True)
    marked = marked.unionByName(ends.withColumn(_PLACE, F.lit(1)), allowMissingColumns=True).repartition(BUCKET)
    order = [F.col(c) for c in (_PLACE, arrival_us, partition, offset)]
    before = F.max(ms).over(Window.partitionBy(BUCKET, partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    own = F.when(F.col(_PLACE) == 1, F.col("_least")).when(F.col("_listed") & (F.col(_PLACE) == 0), F.coalesce("_before", F.lit(MIN_LONG)))
    from_here = Window.partitionBy(BUCKET).orderBy(*(c.desc() for c in order)).rowsBetween(Window.unboundedPreceding, 0)
    with_suffix = marked.withColumn("_before", before).withColumn("_suffix_min", F.min(own).over(from_here)).where(F.col(_PLACE) == 0)

    per_partition = reached.groupBy(partition).agg(F.max("_max").alias("_final_max"))
    if initial_max is not None:
        per_partition = (
            per_partition.unionByName(
                initial_max.select(F.col("partition").alias(partition), F.col("max_ms").alias("_final_max"))
            )
            .groupBy(partition)
            .agg(F.max("_final_max").alias("_final_max"))
        )
    floor = (
        listed.join(per_partition, partition, "left")
        .agg(F.min(F.coalesce(F.col("_final_max"), F.lit(MIN_LONG))).alias("floor"), F.count(F.lit(1)).alias("n"))
        .first()
    )
    final_floor = MIN_LONG if floor is None or not floor["n"] else int(floor["floor"])
    wm = F.least(F.col("_suffix_min"), F.lit(final_floor))
    result = with_suffix.withColumn(out, F.when(wm != F.lit(MIN_LONG), F.try_subtract(wm, F.lit(delay_ms).cast("long"))))
    final_wm = None if final_floor == MIN_LONG or final_floor - delay_ms < MIN_LONG else final_floor - delay_ms
    maxima = per_partition.select(F.col(partition).alias("partition"), F.col("_final_max").alias("max_ms"))
    return PartitionWatermark(result.select(*rows.columns, out), final_wm, maxima)


def late_flag(
    window_start_ms: Column | str,
    watermark_ms: Column | str,
    size_ms: int,
    allowed_lateness_ms: int = 0,
) -> Column:
    """True when the row's window had closed before the row arrived; false without a watermark."""
    s = F.col(window_start_ms) if isinstance(window_start_ms, str) else window_start_ms
    w = F.col(watermark_ms) if isinstance(watermark_ms, str) else watermark_ms
    # s + K <= w written as s <= w - K; below the 64-bit range nothing is late.
    bound = F.try_subtract(w, F.lit(size_ms - 1 + allowed_lateness_ms).cast("long"))
    return F.coalesce(s <= bound, F.lit(False))


def closed_flag(window_start_ms: Column | str, final_watermark_ms: int | None, size_ms: int, allowed_lateness_ms: int = 0) -> Column:
    """True when the window is closed under the final watermark."""
    s = F.col(window_start_ms) if isinstance(window_start_ms, str) else window_start_ms
    if final_watermark_ms is None:
        return F.lit(False)
    bound = final_watermark_ms - (size_ms - 1 + allowed_lateness_ms)
    if bound < MIN_LONG:
        return F.lit(False)
    return F.coalesce(s <= F.lit(bound), F.lit(False))


def window_closing_rows(
    rows: DataFrame, windows: DataFrame, listed: list[int], *, delay_ms: int, size_ms: int
) -> DataFrame:
    """Per ``window_end_ms`` of ``windows``, the row in arrival order that lifts the watermark past it.

    The watermark passes a window's end once every listed partition has sent a
    row far enough beyond it, so the closing row is the last of the
    partitions' first such rows.  A window that some partition never passes
    gets no row.  Returns ``window_end_ms, closed_at, closed_by``.
    """
    # The greatest window end that a row's time lets its own partition pass.
    ahead = rows.withColumn("_ahead", F.try_subtract("occur_ms", F.lit(delay_ms - 1).cast("long")))
    passed = ahead.where(F.col("partition").isin(listed)).groupBy(
        "partition", window_start("_ahead", size_ms).alias("window_end_ms")
    ).agg(F.min(F.struct("arrival", "partition", "offset")).alias("row"))
    wanted = windows.select("window_end_ms").distinct().withColumn("partition", F.explode(F.lit(listed).cast("array<int>")))
    both = passed.withColumn("wanted", F.lit(False)).unionByName(wanted.withColumn("wanted", F.lit(True)), allowMissingColumns=True)
    # Partitions are few, and each has at most two rows a window here.
    later = Window.partitionBy("partition").orderBy(F.desc("window_end_ms"))
    first = both.withColumn("row", F.min("row").over(later)).where("wanted")
    closing = first.groupBy("window_end_ms").agg(F.max("row").alias("row"), F.count("row").alias("partitions"))
    return closing.where(F.col("partitions") == len(listed)).select(
        "window_end_ms", F.col("row.arrival").alias("closed_at"), F.col("row.partition").alias("closed_by")
    )
