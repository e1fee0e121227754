"""Feedback loops over seed rows.

A feedback loop applies a step to every live value and feeds the result back
while a condition holds.  Two forms are offered:

* :func:`iterate` - the general loop for any step and condition given as
  column functions.  A pass first steps ahead from every live value and keeps
  only the value that each stretch of rounds starts from.  The stretches are
  then run again, in parallel, to produce their rows.  So a value that goes
  round a hundred thousand times takes a few passes, and its rows come from
  many tasks.  Where each pass ended is checkpointed, and a lost executor only
  repeats the current pass.
* closed forms for the linear loops (:func:`countdown`, :func:`recirculate`),
  where the number of rounds of each seed is known up front; the rows are
  generated with ``sequence``.  Seeds with very many rounds are cut into
  chunks that are spread over tasks before they are expanded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.plans.materialize import reuse
from eventlens.session import shuffle_partitions

FED_BACK = "fed_back"
EXIT = "exit"
UNFINISHED = "unfinished"

CHUNK = 1 << 16  # rounds expanded per task for one seed
FIRST_ROUNDS = 64  # rounds of the general loop's first pass


def expand_rounds(seeds: DataFrame, rounds: Column, chunk: int = CHUNK) -> DataFrame:
    """One row per ``round`` in ``1..rounds`` for every seed row.

    Seeds with more than ``chunk`` rounds are first cut into chunk rows and
    redistributed, so one large seed does not expand in a single task.
    """
    with_n = seeds.withColumn("_n", rounds)
    small = with_n.where(F.col("_n") <= chunk).withColumn("round", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
    big = (
        with_n.where(F.col("_n") > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / chunk).cast("long"))))
        .repartition(shuffle_partitions(seeds.sparkSession), "seq", "_chunk")
        .withColumn(
            "round",
            F.explode(
                F.sequence(F.col("_chunk") * chunk + 1, F.least(F.col("_n"), F.col("_chunk") * chunk + chunk))
            ),
        )
        .drop("_chunk")
    )
    return small.unionByName(big).drop("_n")


def countdown(seeds: DataFrame, seq: str = "seq", value: str = "value") -> DataFrame:
    """Do-while countdown: round k produces ``v - k``; fed back while > 0.

    Rows ``seq, round, value, is_exit``; a seed ``v <= 0`` exits at once as
    ``v - 1``.  Null seeds give no rows.
    """
    v = F.col(value)
    s = seeds.where(v.isNotNull()).select(F.col(seq).alias("seq"), v.alias("_v"))
    rounds = F.when(F.col("_v") > 0, F.col("_v")).otherwise(F.lit(1).cast("long"))
    expanded = expand_rounds(s, rounds)
    out = F.try_subtract(F.col("_v"), F.col("round"))
    return expanded.select("seq", "round", out.alias("value"), (out <= 0).alias("is_exit"))


def recirculate(seeds: DataFrame, rounds: int = 3, seq: str = "seq", value: str = "value") -> DataFrame:
    """Positive seeds fed back unchanged for ``rounds`` rounds; others exit once.

    Rows ``seq, round, value, status``; the last round of a positive seed is
    ``unfinished`` (it never exits).
    """
    if rounds < 1:
        raise ValueError("rounds must be >= 1")
    v = F.col(value)
    s = seeds.where(v.isNotNull()).select(F.col(seq).alias("seq"), v.alias("value"))
    n = F.when(F.col("value") > 0, F.lit(rounds).cast("long")).otherwise(F.lit(1).cast("long"))
    expanded = expand_rounds(s, n)
    status = (
        F.when(F.col("value") <= 0, F.lit(EXIT))
        .when(F.col("round") == rounds, F.lit(UNFINISHED))
        .otherwise(F.lit(FED_BACK))
    )
    return expanded.select("seq", "round", "value", status.alias("status"))


def iterate(
    seeds: DataFrame,
    *,
    step: Callable[[Column], Column],
    keep_going: Callable[[Column], Column],
    out_dir: str,
    max_rounds: int | None = None,
    stretch: int = 512,
    most_stretches: int = 2048,
    seq: str = "seq",
    value: str = "value",
) -> DataFrame:
    """General feedback loop; returns ``seq, round, value, status`` read from ``out_dir``.

    Round ``k`` produces ``x_k = step(x_{k-1})`` (``x_0`` is the seed).  The row
    is ``fed_back`` while ``keep_going(x_k)``, ``exit`` for the first value that
    stops, and ``unfinished`` at ``max_rounds`` when it would still go on.
    The step runs at least once, and never on a value that has exited.  Rows
    are written to ``out_dir`` partitioned by ``branch`` (``fed_back`` or
    ``exit``) as the loop runs.

    The first pass covers one short stretch, as most values soon exit; later
    ones cover 1, 64 and so on up to ``most_stretches`` stretches.
    """
    if max_rounds is not None and max_rounds < 1:
        raise ValueError("max_rounds must be >= 1")

    def goes_on(at: Column) -> Column:
        again = (at["round"] == 0) | F.coalesce(keep_going(at["value"]), F.lit(False))
        return again if max_rounds is None else again & (at["round"] < max_rounds)

    def following(at: Column) -> Column:
        return F.struct((at["round"] + 1).alias("round"), step(at["value"]).alias("value"))

    def ahead(at: Column) -> Column:
        """Where a value is after a stretch, without the rounds between."""
        return F.aggregate(F.sequence(F.lit(1), F.lit(stretch)), at, lambda now, _: F.when(goes_on(now), following(now)).otherwise(now))

    def marked(way: Column) -> Column:
        """A way with one more stretch: where it starts, and where it leads."""
        return F.struct(F.array_append(way["starts"], way["at"]).alias("starts"), ahead(way["at"]).alias("at"))

    spark, stretches, first = seeds.sparkSession, 1, True
    full, stretch = stretch, min(FIRST_ROUNDS, stretch)
    start = F.struct(F.lit(0).cast("long").alias("round"), F.col(value).alias("value"))
    live = seeds.where(F.col(value).isNotNull()).select(F.col(seq).alias("seq"), start.alias("at"))
    while first or not live.isEmpty():
        way = F.struct(F.slice(F.array("at"), 1, 0).alias("starts"), F.col("at").alias("at"))
        way = F.aggregate(F.sequence(F.lit(1), F.lit(stretches)), way, lambda now, _: F.when(goes_on(now["at"]), marked(now)).otherwise(now))
        passed = reuse(live.select("seq", way.alias("way")))
        starts = passed.select("seq", F.explode("way.starts").alias("at"))
        if not first:
            starts = starts.repartition(shuffle_partitions(spark), "seq", "at.round")
        rounds = F.aggregate(
            F.sequence(F.lit(1), F.lit(stretch)),
            F.array("at"),
            lambda done, _: F.when(goes_on(F.element_at(done, -1)), F.array_append(done, following(F.element_at(done, -1)))).otherwise(done),
        )
        produced = starts.select("seq", F.inline(F.slice(rounds, 2, stretch)))
        status = F.when(~F.coalesce(keep_going(F.col("value")), F.lit(False)), F.lit(EXIT))
        if max_rounds is not None:
            status = status.when(F.col("round") == max_rounds, F.lit(UNFINISHED))
        produced = produced.withColumn("status", status.otherwise(F.lit(FED_BACK)))
        branch = F.when(F.col("status") == EXIT, F.lit(EXIT)).otherwise(F.lit(FED_BACK))
        produced.withColumn("branch", branch).write.mode("append").partitionBy("branch").parquet(out_dir)
        live = passed.select("seq", F.col("way.at").alias("at")).where(goes_on(F.col("at")))
        stretches, stretch, first = 1 if first else min(64 * stretches, most_stretches), full, False
    schema = "seq long, round long, value long, status string, branch string"
    return spark.read.schema(schema).parquet(out_dir).select("seq", "round", "value", "status")
