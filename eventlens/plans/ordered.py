"""Order-dependent aggregates that stay distributed.

Running totals, running maxima and "watermark so far" columns depend on an
order over the whole input (or over a key).  A window ordered over all rows
runs in a single task, and a window partitioned by a key runs a hot key in a
single task.  The helpers here split the order into *order buckets* instead:

1. ``order_buckets`` cuts the order's leading numeric column at approximate
   quantiles, so every bucket holds about the same number of rows and the
   bucket number never decreases along the order.
2. ``running_aggregate`` computes the aggregate inside each ``(key, bucket)``
   with an ordinary window, computes one total per ``(key, bucket)``, runs an
   exclusive prefix over those totals (a table of at most keys x buckets rows)
   and joins it back.  The result equals the single ordered window exactly.

The bucket count is a parameter (default: four per shuffle partition, at most
``MAX_BUCKETS``), so the
per-bucket table has a proven size bound and a hot key is spread over as many
tasks as there are buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import shuffle_partitions

BUCKET = "_order_bucket"


MAX_BUCKETS = 20_000  # keeps the quantile sketch and the per-bucket tables small


def default_bucket_count(df: DataFrame) -> int:
    return min(MAX_BUCKETS, max(8, 4 * shuffle_partitions(df.sparkSession)))


def quantile_splits(df: DataFrame, column: str, n_buckets: int) -> list[float]:
    """Increasing split points that cut ``column`` into about ``n_buckets`` parts."""
    if n_buckets <= 1:
        return [float("-inf"), float("inf")]
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    error = max(1e-4, 0.25 / n_buckets)
    values = df.select(F.col(column).cast("double").alias(column)).approxQuantile(column, probabilities, error)
    inner = sorted({v for v in values if v == v and v not in (float("inf"), float("-inf"))})
    return [float("-inf"), *inner, float("inf")]


def order_buckets(
    df: DataFrame,
    leading: Column | str,
    n_buckets: int | None = None,
    out: str = BUCKET,
    splits_from: DataFrame | None = None,
) -> DataFrame:
    """Add an int column ``out`` that is non-decreasing in ``leading``.

    ``leading`` must be numeric and non-null.  Equal values of
    ``leading`` always land in the same bucket.  ``splits_from`` may name a
    cheaper DataFrame with the same ``leading`` column (for example the raw
    scan) to draw the quantiles from.
    """
    n = n_buckets or default_bucket_count(df)
    lead = F.col(leading) if isinstance(leading, str) else leading
    tmp = f"{out}_key"
    with_key = df.withColumn(tmp, _as_double(lead))
    source = with_key if splits_from is None else splits_from.select(_as_double(lead).alias(tmp))
    splits = quantile_splits(source, tmp, n)
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=f"{out}_d").transform(with_key)
    return bucketed.withColumn(out, F.col(f"{out}_d").cast("int")).drop(tmp, f"{out}_d")


def _as_double(c: Column) -> Column:
    # Rounding a long to double is monotone, so the buckets keep the order.
    return c.cast("double")


_AGG = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
}


def _combine(how: str, carry: Column, local: Column) -> Column:
    if how == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if how == "max":
        return F.greatest(carry, local)
    if how == "min":
        return F.least(carry, local)
    raise ValueError(f"unsupported running aggregate {how!r}")


def running_aggregate(
    df: DataFrame,
    *,
    order: Sequence[Column],
    aggregates: dict[str, tuple[str, Column]],
    keys: Sequence[str] = (),
    bucket: str = BUCKET,
    inclusive: bool = True,
    descending: bool = False,
    strictly_before: Column | None = None,
) -> DataFrame:
    """Add running aggregates, one column per entry of ``aggregates``.

    ``aggregates`` maps an output name to ``(how, value)`` with ``how`` one of
    ``sum``, ``max``, ``min``.  The aggregate covers the rows of the same
    ``keys`` that come earlier in ``order`` (and the row itself when
    ``inclusive``).  ``descending`` runs the aggregate from the end of the
    order instead (a suffix aggregate); the ``order`` columns are given in
    ascending form either way.

    ``strictly_before`` (a single integral order column) switches to "rows
    whose order value is strictly smaller", so rows that tie on the order
    value do not see each other.  ``df`` must carry the ``bucket`` column from
    :func:`order_buckets` computed on the same order.
    """
    keys = list(keys)
    part = [*keys, bucket]
    if strictly_before is not None:
        if descending:
            raise ValueError("strictly_before supports ascending order only")
        local_w = Window.partitionBy(*part).orderBy(strictly_before).rangeBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
    else:
        ordered = [c.desc() for c in order] if descending else list(order)
        local_w = Window.partitionBy(*part).orderBy(*ordered).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )

    value_cols = {f"_v_{name}": value for name, (_, value) in aggregates.items()}
    staged = df.select("*", *[v.alias(k) for k, v in value_cols.items()])
    local = staged.select(
        "*",
        *[_AGG[how](F.col(f"_v_{name}")).over(local_w).alias(f"_l_{name}") for name, (how, _) in aggregates.items()],
    )

    totals = staged.groupBy(*part).agg(
        *[_AGG[how](F.col(f"_v_{name}")).alias(f"_t_{name}") for name, (how, _) in aggregates.items()]
    )
    bucket_order = F.col(bucket).desc() if descending else F.col(bucket).asc()
    carry_w = (Window.partitionBy(*keys) if keys else Window).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(
        *part,
        *[_AGG[how](F.col(f"_t_{name}")).over(carry_w).alias(f"_c_{name}") for name, (how, _) in aggregates.items()],
    )

    # Null-safe, so that the rows of a null key go on from bucket to bucket too.
    carry = carry.withColumnsRenamed({c: f"_k_{c}" for c in part})
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in part]
    joined = local.join(carry, on=same, how="left")
    result = joined.select(
        *[F.col(c) for c in df.columns],
        *[
            _combine(how, F.col(f"_c_{name}"), F.col(f"_l_{name}")).alias(name)
            for name, (how, _) in aggregates.items()
        ],
    )
    return result
