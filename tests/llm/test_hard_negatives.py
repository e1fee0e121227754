"""Mined negatives against scoring all pairs."""

from __future__ import annotations

import math

import numpy as np

from eventlens.llm import hard_negatives, queries

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def plain(rows: list[tuple]) -> set[tuple]:
    """Every rule applied to all pairs, one by one."""
    known = {}
    for i, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = ((label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in vector])
    out = set()
    for a, (own, v) in known.items():
        if a % 100:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in known.items() if i != a)
        for p, i in [(p, i) for p, i in ranked if known[i][0] == own][:5]:
            fits = [(n, j) for n, j in ranked if known[j][0] != own and -80 * p <= -100 * n <= -100 * p][:5]
            out |= {(a, i, k + 1, j, -p, -n) for k, (n, j) in enumerate(fits)}
    return out


def mined(spark, tmp_path, rows) -> list[tuple]:
    folder = f"{tmp_path}/{len(list(tmp_path.iterdir()))}"
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return [tuple(r) for r in queries.mined_negatives(spark, folder).collect()]


def test_same_as_all_pairs(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 20))
    rows = []
    for i in range(700):
        v = (centres[i % 6] + rng.normal(0, 0.4, 20)).astype(np.float32).tolist()
        rows.append((i, v, int(rng.integers(0, 10)), "clash"))
    same = rows[200][1]
    rows += [(i, same, i % 3, "") for i in range(700, 760)]  # many ties
    rows += [(800, None, 1, ""), (900, same, None, ""), (1000, [math.nan, *same[1:]], 1, ""), (1001, [None, *same[1:]], 1, ""), (1002, [math.inf], 1, ""), (1100, [0.0] * 20, 2, "")]
    want = plain(rows)
    assert len(want) > 60
    for size in (hard_negatives.ROWS, 50):
        monkeypatch.setattr(hard_negatives, "ROWS", size)
        got = mined(spark, tmp_path, rows)
        assert len(got) == len(set(got)) and set(got) == want


def test_few_and_no_rows(spark, tmp_path):
    few = [(100, [1.0, 0.5], 1, ""), (101, [1.0, 0.25], 1, ""), (102, [0.9, 0.25], 2, ""), (102, [0.9, 0.25], 2, "")]
    assert set(mined(spark, tmp_path, few)) == plain(few[:3]) != set()
    assert mined(spark, tmp_path, []) == []


def test_bounds_hold(spark):
    rng = np.random.default_rng(0)
    a, b = (rng.integers(-300, 300, (200, 32)) for _ in range(2))
    exact = a @ b.T
    for mine, theirs in zip(*(np.split(hard_negatives._summaries(x), [2 * hard_negatives.SEGMENTS[0]], 1) for x in (a, b))):
        k = mine.shape[1] // 2
        off = np.abs(exact - mine[:, :k] @ theirs[:, :k].T)
        assert (off <= mine[:, k:] @ theirs[:, k:].T + 1 + 1e-5 * np.abs(exact)).all()
