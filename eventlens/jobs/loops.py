"""Feedback-loop jobs over ``loop_values`` (``seq, value``); null seeds take no part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import loops
from eventlens.operators import stateless as st
from eventlens.session import run_dir
from eventlens.sources.tables import read_table


def seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loop_values")


def sign_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seed in exactly one branch: ``positive`` or ``non_positive``."""
    return st.sign_split(seeds(spark, tables_dir)).select("seq", "value", "branch")


def countdown_loop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decrement each seed and feed it back while positive; fed-back and exit rows.

    Both branches are written (``branch=fed_back`` and ``branch=exit``) and
    the table is returned.
    """
    rows = loops.countdown(seeds(spark, tables_dir))
    out = f"{run_dir(spark, 'countdown_loop')}/rows"
    branch = F.when(F.col("is_exit"), F.lit(loops.EXIT)).otherwise(F.lit(loops.FED_BACK))
    rows.withColumn("branch", branch).write.partitionBy("branch").parquet(out)
    schema = "seq long, round long, value long, is_exit boolean, branch string"
    return spark.read.schema(schema).parquet(out).select("seq", "round", "value", "is_exit")


def iterate_until(
    spark: SparkSession, tables_dir: str, step_size: int = 1, max_rounds: int | None = None
) -> DataFrame:
    """General loop: subtract ``step_size`` and feed back while positive, up to ``max_rounds``."""
    if step_size < 1:
        raise ValueError("step_size must be >= 1")
    return loops.iterate(
        seeds(spark, tables_dir),
        step=lambda x: x - F.lit(step_size),
        keep_going=lambda x: x > 0,
        max_rounds=max_rounds,
        out_dir=f"{run_dir(spark, 'iterate_until')}/rows",
    )


def bounded_recirculate(spark: SparkSession, tables_dir: str, rounds: int = 3) -> DataFrame:
    """Positive seeds recirculate unchanged for ``rounds`` rounds and never exit; others exit once."""
    return loops.recirculate(seeds(spark, tables_dir), rounds)
