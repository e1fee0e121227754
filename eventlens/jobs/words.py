"""Word-count jobs over comma-separated lines.

Lines (``seq, value``) pass the poison guard (the whole line ``pk`` is set
aside), are cut into tokens at commas, and each token occurrence gets the
number of times its exact text has been seen so far in ``(seq, pos)`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import stateless as st
from eventlens.operators.keyed import running_count
from eventlens.plans.materialize import write_parquet
from eventlens.plans.partitioning import spread
from eventlens.session import run_dir
from eventlens.sources.tables import read_table


def running_word_counts(lines: DataFrame) -> DataFrame:
    """``seq, pos, token, running_count`` for the tokens of the lines that pass the guard."""
    tokens = st.comma_tokenize(st.poison_guard(lines))
    counted = running_count(tokens, key="token", order=["seq", "pos"], splits_from=lines.select("seq"))
    return counted.select("seq", "pos", "token", "running_count")


def comma_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated token of every line."""
    return st.comma_tokenize(read_table(spark, tables_dir, "text_lines"))


def poison_guard(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Lines other than the poison line; poison lines go to a quarantine table.

    With ``fail`` the job raises, naming the first poison line, instead.
    """
    lines = read_table(spark, tables_dir, "text_lines")
    if fail:
        st.fail_on_poison(lines)
    write_parquet(st.poison_rejects(lines), f"{run_dir(spark, 'poison_guard')}/quarantine")
    return st.poison_guard(lines).select("seq", "value")


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token occurrence, how often its text has been seen so far."""
    return running_word_counts(read_table(spark, tables_dir, "text_lines"))


def word_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final count of each token over the lines that pass validation."""
    tokens = st.comma_tokenize(st.poison_guard(read_table(spark, tables_dir, "text_lines")))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("total"))


def documents_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running word count over the shared documents, each text taken as one line."""
    docs = spread(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select("doc_id", "text"))
    lines = docs.select(F.col("doc_id").cast("long").alias("seq"), F.col("text").alias("value"))
    return running_word_counts(lines)


def prefix_tag(spark: SparkSession, tables_dir: str, prefix: str = st.TAG_PREFIX) -> DataFrame:
    """Every text line with a constant tag in front; null lines stay null."""
    return st.prefix_tag(read_table(spark, tables_dir, "text_lines"), "value", prefix).select("seq", "value")
