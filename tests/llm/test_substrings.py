"""Repeated passages against a count of every window."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from eventlens.llm import substrings
from eventlens.llm.fm_index import FMIndex, WaveletMatrix
from eventlens.llm.substrings import remove_repeated_passages


def by_every_window(docs, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in docs]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for (doc_id, *_), w in zip(docs, words):
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        out.append((doc_id, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return sorted(out, key=str)


def test_wavelet_matrix_counts():
    symbols = np.random.default_rng(3).integers(0, 37, 500)
    matrix = WaveletMatrix(symbols, 37)
    ends, symbol = np.arange(501), np.arange(501) % 37
    assert matrix.rank(symbol, ends).tolist() == [int((symbols[:e] == s).sum()) for e, s in zip(ends, symbol)]


def test_index_counts_every_window():
    rng = np.random.default_rng(4)
    for length in (2, 3, 5, 8):
        texts = [rng.integers(0, 3, rng.integers(1, 30)).astype(np.uint32) for _ in range(40)]
        weights = rng.integers(1, 4, 40)
        index = FMIndex(np.concatenate(texts), np.array([len(t) for t in texts]), weights, length)
        seen = Counter()
        for t, weight in zip(texts, weights.tolist()):
            for i in range(len(t) - length + 1):
                seen[t[i : i + length].tobytes()] += weight
        want = [seen[t[i : i + length].tobytes()] if i + length <= len(t) else 0 for t in texts for i in range(len(t) + 1)]
        assert index.occurrences().tolist() == want


def docs_with_copies(sentences):
    shared = sentences(70, 5000)
    docs = [(i, sentences(50, 5000) + " " + (" ".join(shared.split()[i : i + 30 + i]) if i % 3 else "") + " " + sentences(40, 5000), "x") for i in range(40)]
    docs += [(60, docs[1][1], None), (61, docs[1][1] + " more", None), (62, None, None), (62, "", None), (63, "a " * 300, None), (64, docs[2][1] + "\n" + docs[2][1], None)]
    return [*docs, docs[5], docs[5], (None, "b c " * 40_000, None), (None, "some words", None)]


def test_every_repeated_window_goes(spark, sentences, monkeypatch):
    docs = docs_with_copies(sentences)
    frame = spark.createDataFrame(docs, "doc_id long, text string, spans string").repartition(4)
    for common, shard in ((20_000, 2_000_000), (3, 500)):
        monkeypatch.setattr(substrings, "COMMON_RUNS", common)
        got = remove_repeated_passages(frame, shard_words=shard)
        assert got.columns == ["doc_id", "text", "n_words", "n_removed"]
        assert sorted((tuple(r) for r in got.collect()), key=str) == by_every_window(docs, 35)


def test_phrases_repeated_back_to_back_in_one_document(spark, sentences):
    # Made-up texts, each with a phrase that no other text has.
    phrases = [("one " * 40, 1), ("two three " * 19, 2), (" ".join(f"p{i}" for i in range(30)) + " ", 3), ("four " * 35, 1), ("five " * 36, 1)]
    docs = [(i, f"{sentences(20, 9000)} {phrase * times} {sentences(20, 9000)}") for i, (phrase, times) in enumerate(phrases)]
    got = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in got), key=str) == by_every_window(docs, 35)
    assert {r.doc_id for r in got if r.n_removed} == {0, 1, 2, 4}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
