"""Approximate jobs stay inside their error bounds against exact computations."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from eventlens.jobs import logs
from eventlens.operators.eventtime import assign_tumbling_window


def test_distinct_ips_within_five_percent(spark, sf001):
    got = logs.log_window_distinct_ips(spark, sf001)
    valid = assign_tumbling_window(logs.json_log_decode(spark, sf001), "occur_ms", logs.WINDOW_MS)
    exact = valid.groupBy("window_start_ms", "name").agg(
        F.count(F.lit(1)).alias("exact_rows"), F.count_distinct("ip").alias("exact_ips")
    )
    joined = got.join(exact, [got.window_start_ms.eqNullSafe(exact.window_start_ms), got.name.eqNullSafe(exact.name)], "full")
    rows = joined.collect()
    assert rows and all(r.rows is not None and r.exact_rows is not None for r in rows)
    for r in rows:
        assert r.rows == r.exact_rows
        assert r.distinct_ips <= r.rows
        assert abs(r.distinct_ips - r.exact_ips) <= 0.05 * r.exact_ips


def test_delay_quantile_ranks_within_one_percent(spark, sf001):
    got = {r.partition: r for r in logs.arrival_delay_quantiles(spark, sf001).collect()}
    valid = logs.json_log_decode(spark, sf001).select(
        "partition", (F.unix_millis("arrival") - F.col("occur_ms")).alias("d")
    )
    delays: dict[int, list[int]] = {}
    for r in valid.collect():
        delays.setdefault(r.partition, []).append(r.d)
    assert set(got) == set(delays)
    for p, ds in delays.items():
        ds.sort()
        n = len(ds)
        row = got[p]
        assert row.rows == n and row.max_ms == ds[-1]
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            lo = bisect.bisect_left(ds, v)
            hi = bisect.bisect_right(ds, v)
            # Some rank held by v must lie within 1% of n of the exact rank q*n.
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1
