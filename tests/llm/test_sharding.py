"""Shards as an exact round trip, and places worked out without the data."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from eventlens.llm import queries
from eventlens.llm.sharding import Shuffle, write_shards


@pytest.mark.parametrize("rows", [0, 1, 2, 16, 17, 1000, 4097])
def test_permutation_and_its_inverse(rows):
    shuffle, numbers = Shuffle(rows, 16, seed=3), np.arange(rows)
    positions = shuffle.positions(numbers)
    assert sorted(positions) == numbers.tolist()
    assert (shuffle.numbers(positions) == numbers).all()
    if rows > 100:
        assert (positions != Shuffle(rows, 16, seed=4).positions(numbers)).any()
        assert abs(np.corrcoef(numbers, positions)[0, 1]) < 0.1
        assert shuffle.row_at(*shuffle.place(77)) == 77


def test_rows_stand_where_the_shuffle_says(spark, tmp_path):
    rows = [(i, None if i % 5 == 0 else f"té {i // 3}", "clash") for i in range(50)] + [(7, "same", "x")] * 20 + [(None, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3).write.parquet(f"{tmp_path}/in")
    table = spark.read.parquet(f"{tmp_path}/in")
    got = write_shards(table, f"{tmp_path}/out", 4).collect()
    assert sorted(map(str, (tuple(r.document) for r in got))) == sorted(map(str, rows))
    shuffle = Shuffle(len(rows), 4)
    assert all(shuffle.place(r.row_number) == (r.shard, r.slot) for r in got)
    assert {r.row_number for r in got} == set(range(len(rows)))
    again = write_shards(table.repartition(5).sparkSession.read.parquet(f"{tmp_path}/in"), f"{tmp_path}/again", 4).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_document_shards(spark, tmp_path):
    rows = [(i, None if i == 3 else "é" * i) for i in range(37)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_shards(spark, str(tmp_path)).collect()}
    slots = {}
    for i, text in rows:
        data = (text or "").encode()
        assert (got[i]["size"], got[i].text_crc32, got[i].law, got[i].grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots.setdefault(got[i].shard, []).append(got[i].slot)
    assert set(slots) == set(range(16)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} == {2, 3}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_shards(spark, str(tmp_path)).collect() == []
