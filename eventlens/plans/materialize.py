"""Materializing intermediate results and writing job outputs.

Intermediate results that several branches of a plan read (for example the
decoded log rows, which feed the watermark, the window aggregate and the late
output) are written once with ``DataFrame.checkpoint``, which stores them in
the cluster's checkpoint folder and cuts the lineage, so a lost executor
never forces the payloads to be decoded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import work_dir


def reuse(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
