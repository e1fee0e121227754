"""Deal a stored table out into shards, shuffled by a Feistel permutation of its row numbers.

A row's number is its place in the stored table: files in the order of their
paths, rows as they stand in them.  The permutation is computed from the
number, the table's row count and a seed alone, so the place of any row, and
the row at any place, can be worked out without the data, and the same table
always gives the same shards.  Their row counts differ by one at most.

Nulls, repeated rows and empty texts are rows like any other; an empty table
gives empty shards.  Rows keep their own columns in a struct, so no name clashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.text import mix
from eventlens.session import shuffle_partitions

ROUNDS = 6


@dataclass(frozen=True)
class Shuffle:
    """A permutation of the row numbers ``0 .. rows - 1``, dealt out to ``shards`` in turn."""

    rows: int
    shards: int
    seed: int = 0

    def _round(self, k: int, half: np.ndarray) -> np.ndarray:
        side = np.uint64(max(1, math.isqrt(max(0, self.rows - 1)) + 1))
        key = mix(np.array([self.seed * ROUNDS + k + 1], np.int64).view(np.uint64))
        return mix(half.astype(np.uint64) ^ key) % side

    def _walk(self, numbers: np.ndarray, step: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Permute the least square of numbers that holds all rows, again for those that leave the rows."""
        side = max(1, math.isqrt(max(0, self.rows - 1)) + 1)
        out, outside = np.array(numbers, np.int64), np.arange(len(numbers))
        while len(outside):
            left, right = np.divmod(out[outside], side)
            left, right = step(left, right, side)
            out[outside] = left * side + right
            outside = outside[out[outside] >= self.rows]
        return out

    def positions(self, numbers: np.ndarray) -> np.ndarray:
        """The shuffled position of each row number."""

        def forth(left: np.ndarray, right: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
            for k in range(ROUNDS):
                left, right = right, (left + self._round(k, right).astype(np.int64)) % side
            return left, right

        return self._walk(numbers, forth)

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """The row number at each shuffled position."""

        def back(left: np.ndarray, right: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
            for k in reversed(range(ROUNDS)):
                left, right = (right - self._round(k, left).astype(np.int64)) % side, left
            return left, right

        return self._walk(positions, back)

    def place(self, number: int) -> tuple[int, int]:
        """The shard and slot of a row."""
        slot, shard = divmod(int(self.positions(np.array([number]))[0]), self.shards)
        return shard, slot

    def row_at(self, shard: int, slot: int) -> int:
        """The number of the row in a slot of a shard."""
        return int(self.numbers(np.array([slot * self.shards + shard]))[0])


def number_rows(table: DataFrame) -> tuple[DataFrame, int]:
    """(``row_number``, ``document``: the row's own columns) of a table read from Parquet files, and its row count."""
    stored = table.metadataColumn("_metadata")
    rows = table.select(stored["file_path"].alias("path"), stored["row_index"].alias("place"), F.struct("*").alias("document"))
    counts = table.select(stored["file_path"].alias("path")).groupBy("path").agg(F.count("*").alias("n"))
    # One row a file: less than Spark's own list of the files, which the driver holds as well.
    before = F.sum("n").over(Window.orderBy("path")) - F.col("n")
    offsets = counts.select("path", before.alias("before"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    numbered = rows.join(F.broadcast(offsets), "path").select((F.col("before") + F.col("place")).alias("row_number"), "document")
    return numbered, int(total)


def shard_rows(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``shard``, ``slot``, ``row_number`` and ``document`` of every row of a table read from Parquet files."""
    numbered, total = number_rows(table)
    shuffle = Shuffle(total, shards, seed)

    @F.pandas_udf("long")
    def position(number: pd.Series) -> pd.Series:
        return pd.Series(shuffle.positions(number.to_numpy()))

    placed = numbered.select(position("row_number").alias("position"), "row_number", "document")
    return placed.select((F.col("position") % shards).cast("int").alias("shard"), F.expr(f"position div {shards}").alias("slot"), "row_number", "document")


def write_shards(table: DataFrame, folder: str, shards: int, seed: int = 0) -> DataFrame:
    """Write a table read from Parquet files to ``folder``, a sub-folder for each shard; returns what was written.

    Every file holds a run of slots, in order.  The setting
    ``spark.sql.shuffle.partitions`` decides into how many files a shard goes.
    """
    spark = table.sparkSession
    rows = shard_rows(table, shards, seed)
    files = -(-shuffle_partitions(spark) // shards)
    # Slots are gapless, so runs of equal length are known without sampling.
    length = -(-table.count() // (shards * files)) or 1
    run = F.least(F.expr(f"slot div {length}"), F.lit(files - 1)).cast("int")
    dealt = rows.repartitionById(shards * files, F.col("shard") * files + run).sortWithinPartitions("slot")
    dealt.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
