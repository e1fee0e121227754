"""Jobs over labelled number lines (``label : n``) and integer pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import stateless as st
from eventlens.plans.materialize import write_parquet
from eventlens.session import run_dir
from eventlens.sources.tables import read_table


def labelled_value_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, line, n`` for the lines whose second ``:`` piece is a 32-bit integer.

    Lines that do not parse are written to a quarantine table.
    """
    lines = read_table(spark, tables_dir, "labelled_lines")
    write_parquet(st.labelled_value_rejects(lines), f"{run_dir(spark, 'labelled_value_parse')}/quarantine")
    return st.labelled_value_parse(lines)


def odd_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines whose number is odd and positive (truncating remainder 1)."""
    return st.odd_filter(st.labelled_value_parse(read_table(spark, tables_dir, "labelled_lines")))


def odd_messages(lines: DataFrame) -> DataFrame:
    """The kept odd numbers as the writer records them: ``seq, message``."""
    return st.odd_filter(st.labelled_value_parse(lines)).select("seq", F.col("n").cast("string").alias("message"))


def collection_pair_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair with its 64-bit sum."""
    return st.pair_sum(read_table(spark, tables_dir, "int_pairs")).select("seq", "a", "b", "total")
