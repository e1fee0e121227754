"""Aggregates per tumbling event-time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.eventtime import window_end

ACTIVITY_COLUMNS = ["window_start_ms", "window_end_ms", "ip", "name", "last_occur_ms", "event_count"]


def joined_key(*parts: str, sep: str = "#") -> Column:
    """Text key ``a#b``: a null part is written as ``null``.

    The parts are joined as texts, so ``("a#b", "c")`` and ``("a", "b#c")``
    share a key, as do null and the text ``null``.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(p), F.lit("null")) for p in parts])


def window_activity(rows: DataFrame, size_ms: int) -> DataFrame:
    """Per ``(window_start_ms, ip, name)``: row count and greatest ``occur_ms``.

    Grouping keeps null as its own group.  The aggregate is partial on the
    map side, so a hot ip costs one small partial row per task.
    """
    return rows.groupBy("window_start_ms", "ip", "name").agg(
        F.max("occur_ms").alias("last_occur_ms"), F.count(F.lit(1)).alias("event_count")
    ).select(
        "window_start_ms",
        window_end("window_start_ms", size_ms).alias("window_end_ms"),
        "ip",
        "name",
        "last_occur_ms",
        "event_count",
    )


def window_key_count(rows: DataFrame, size_ms: int) -> DataFrame:
    """Per ``(window_start_ms, ip#name)``: row count."""
    return rows.groupBy("window_start_ms", joined_key("ip", "name").alias("log_key")).agg(
        F.count(F.lit(1)).alias("event_count")
    ).select(
        "window_start_ms",
        window_end("window_start_ms", size_ms).alias("window_end_ms"),
        "log_key",
        "event_count",
    )


def key_count(rows: DataFrame) -> DataFrame:
    """Row count per joined key ``ip#name``."""
    return rows.groupBy(joined_key("ip", "name").alias("log_key")).agg(F.count(F.lit(1)).alias("rows"))


def window_distinct_ips(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per ``(window_start_ms, name)``: exact rows and approximate distinct non-null ips.

    A DataSketches HLL sketch per group (``2**lg_config_k`` buckets, about 0.8%
    standard error at the default); it counts small sets exactly, and it
    merges map-side, so the cost does not depend on how many rows one ip
    sends.
    """
    agg = rows.groupBy("window_start_ms", "name").agg(
        F.count(F.lit(1)).alias("rows"),
        # The sketch skips empty texts, which count as an ip.
        (F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)) + F.max(F.coalesce(F.col("ip") == "", F.lit(False)).cast("int"))).alias("_approx"),
    )
    return agg.select("window_start_ms", "name", "rows", F.least("_approx", "rows").alias("distinct_ips"))


def window_listing(
    readings: DataFrame,
    *,
    size_ms: int,
    key: str = "id",
    time: str = "occurTime",
    order: str = "seq",
) -> DataFrame:
    """Per window: ``[key]-t1-t2...`` of the readings' times in arrival order, and their count.

    The listing is the output itself, so each window's times meet in one
    task; the times travel as ``(order, time)`` pairs and are sorted there.
    """
    grouped = readings.groupBy("window_start_ms", key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(time).alias("t")))).alias("_items")
    )
    times = F.transform(F.col("_items"), lambda x: x["t"].cast("string"))
    return grouped.select(
        "window_start_ms",
        window_end("window_start_ms", size_ms).alias("window_end_ms"),
        F.concat(F.lit("["), F.col(key), F.lit("]-"), F.array_join(times, "-")).alias("id"),
        F.size("_items").cast("int").alias("count"),
        F.lit(0).cast("long").alias("occurTime"),
    )
