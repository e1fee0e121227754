"""Sessions of keyed events, how many are open at once, and successes that follow failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.eventtime import window_end, window_start
from eventlens.plans.materialize import reuse
from eventlens.plans.ordered import BUCKET, order_buckets, running_aggregate


def client_sessions(rows: DataFrame, gap_ms: int) -> DataFrame:
    """Per non-null ip, its runs of events with no more than ``gap_ms`` between neighbours.

    Events within one slice of ``gap_ms`` always share a session, so they are
    first summed up per ip, slice and name.  Only these sums are ordered, and
    an ip has few of them however many events it sends.
    """
    # Floored division, also before 1970.
    time_slice = F.expr(f"occur_ms div {gap_ms} - if(occur_ms % {gap_ms} < 0, 1, 0)")
    parts = rows.where(F.col("ip").isNotNull()).groupBy("ip", time_slice.alias("slice"), "name").agg(
        F.min("occur_ms").alias("first_ms"), F.max("occur_ms").alias("last_ms"), F.count(F.lit(1)).alias("events")
    )
    by_time = Window.partitionBy("ip").orderBy("slice")
    parts = parts.withColumns(
        {
            "slice_start": F.min("first_ms").over(Window.partitionBy("ip", "slice")),
            "last_before": F.max("last_ms").over(by_time.rangeBetween(Window.unboundedPreceding, -1)),
        }
    )
    # A difference beyond 64 bits is null and certainly a gap.
    parted = F.coalesce(F.try_subtract("slice_start", "last_before") > gap_ms, F.lit(True))
    session = F.max(F.when(parted, F.col("slice_start"))).over(by_time)
    return parts.withColumn("session_start_ms", session).groupBy("ip", "session_start_ms").agg(
        F.max("last_ms").alias("session_end_ms"),
        F.sum("events").alias("event_count"),
        F.countDistinct("name").alias("distinct_names"),
    )


def concurrent_sessions(sessions: DataFrame, size_ms: int) -> DataFrame:
    """Per window, the most sessions open at one millisecond, when that was first so, and how many started.

    A session is open from ``session_start_ms`` to ``session_end_ms``, both
    included.  Sessions are summed up per millisecond at which their number
    changes; a running sum over order buckets then gives how many are open.
    """
    start, end = F.col("session_start_ms"), F.col("session_end_ms")
    nothing = F.lit(0).cast("long")

    def change(ms: Column, opened: Column, started: Column) -> Column:
        return F.struct(ms.alias("ms"), opened.alias("opened"), started.alias("started"))

    # Each further window that a session reaches into is also looked at in its first millisecond.
    windows = F.sequence(window_start(start, size_ms), window_start(end, size_ms), F.lit(size_ms).cast("long"))
    own = F.array(change(start, nothing + 1, nothing + 1), change(F.try_add(end, F.lit(1)), nothing - 1, nothing))
    later = F.transform(F.slice(windows, 2, F.greatest(F.size(windows), F.lit(1))), lambda w: change(w, nothing, nothing))
    # Windows beyond the 64-bit range are null.
    changes = F.concat(own, F.coalesce(later, F.slice(own, 1, 0)))
    moments = sessions.select(F.inline(changes)).where("ms IS NOT NULL").groupBy("ms").agg(F.sum("opened").alias("opened"), F.sum("started").alias("started"))
    moments = reuse(moments)
    counted = running_aggregate(order_buckets(moments, "ms"), order=[F.col("ms")], aggregates={"open": ("sum", F.col("opened"))})
    per_window = counted.groupBy(window_start("ms", size_ms).alias("window_start_ms")).agg(
        F.max("open").alias("peak_clients"), F.min_by("ms", F.struct(-F.col("open"), F.col("ms"))).alias("peak_at_ms"), F.sum("started").alias("sessions_started")
    )
    return per_window.where("peak_clients > 0").select(
        "window_start_ms", window_end("window_start_ms", size_ms).alias("window_end_ms"), "peak_clients", "peak_at_ms", "sessions_started"
    )


def successes_after_failures(rows: DataFrame, *, failure: str, success: str, least: int, span_ms: int) -> DataFrame:
    """Successes of an ip with at least ``least`` failures in the ``span_ms`` before them and since its last success.

    ``rows`` has ``partition, offset, ip, name, occur_ms``; time order is
    ``(occur_ms, partition, offset)``.  The successes so far number the runs
    of failures.  Failures meet the success that ends their run by slices of
    time, so that an ip with very many of them is spread over many tasks.
    """
    named = reuse(rows.where(F.col("ip").isNotNull() & F.col("name").isin(failure, success)))
    order = [F.col(c) for c in ("occur_ms", "partition", "offset")]
    succeeded = F.when(F.col("name") == success, 1).otherwise(0).cast("long")
    runs = running_aggregate(order_buckets(named, "occur_ms"), keys=["ip"], order=order, aggregates={"run": ("sum", succeeded)}, inclusive=False)
    runs = reuse(runs.withColumn("run", F.coalesce("run", F.lit(0))).drop(BUCKET))
    here = window_start("occur_ms", span_ms)
    slices = F.array(here, F.try_subtract(here, F.lit(span_ms).cast("long")))
    ends = runs.where(F.col("name") == success).select("partition", "offset", "ip", "run", F.col("occur_ms").alias("login_ms"), F.explode(slices).alias("slice"))
    failed = runs.where(F.col("name") == failure).select("ip", "run", here.alias("slice"), F.col("occur_ms").alias("failed_ms"))
    # One row for each millisecond with failures of an ip's run.
    failed = failed.groupBy("ip", "run", "slice", "failed_ms").agg(F.count(F.lit(1)).alias("failures"))
    recent = ends.join(failed, ["ip", "run", "slice"]).where(F.coalesce(F.col("failed_ms") >= F.try_subtract("login_ms", F.lit(span_ms).cast("long")), F.lit(True)))
    counted = recent.groupBy("partition", "offset", "ip", "login_ms").agg(F.sum("failures").alias("failures"), F.min("failed_ms").alias("first_failure_ms"))
    return counted.where(F.col("failures") >= least)
