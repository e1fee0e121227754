"""Jobs over the ``notes`` text topic landed as Kafka records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import records as rec
from eventlens.plans.materialize import write_parquet
from eventlens.session import run_dir
from eventlens.sources.kafka import read_landed
from eventlens.sources.tables import table_path

TEXT_TOPIC = "notes"


def text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, table_path(tables_dir, "text_messages"), TEXT_TOPIC)


def kafka_text_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record values as UTF-8 text from the earliest offset; non-UTF-8 values are quarantined."""
    rows, rejects = rec.decode_text_records(text_records(spark, tables_dir))
    write_parquet(rejects, f"{run_dir(spark, 'kafka_text_ingest')}/quarantine")
    return rows
