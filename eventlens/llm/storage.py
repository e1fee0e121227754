"""Tables that later steps read again, and objects that tasks share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.materialize import write_parquet
from eventlens.session import run_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the written table.

    Later steps read the table instead of computing ``df`` again, also after
    an executor is lost.
    """
    return write_parquet(df, run_dir(df.sparkSession, name))


def share(spark: SparkSession, thing: object) -> Callable[[], object]:
    """Broadcast ``thing`` together with its classes; tasks call the result to get it.

    A plain broadcast names the classes only, which workers without this package can't load.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(thing))
    return lambda: cloudpickle.loads(sent.value)
