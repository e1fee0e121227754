"""Reading the Parquet tables of a data folder.

A *tables folder* holds one ``<name>.parquet`` per table.  Jobs take the
folder as an argument and read only the tables and columns they use, so the
scan prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "reading_lines": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("value", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "keyed_values": T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()), T.StructField("value", T.IntegerType())]
    ),
    "text_lines": T.StructType([T.StructField("seq", T.LongType()), T.StructField("value", T.StringType())]),
    "labelled_lines": T.StructType([T.StructField("seq", T.LongType()), T.StructField("value", T.StringType())]),
    "loop_values": T.StructType([T.StructField("seq", T.LongType()), T.StructField("value", T.LongType())]),
    "int_pairs": T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_parquet(
    spark: SparkSession,
    schema: T.StructType,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder``, or only those that ``file_glob`` matches; each new file is read once.

    A table may be one file or a folder of part files, whose names say nothing
    of the table: a folder named ``file_glob`` is streamed whole.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        table = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_glob}")
        files = table.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(table) and files.getFileStatus(table).isDirectory():
            return reader.parquet(table.toString())
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
