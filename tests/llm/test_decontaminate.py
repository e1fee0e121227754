"""Benchmark passages against a search of every window."""

from __future__ import annotations

import re

from eventlens.llm.decontaminate import find_benchmark_passages

DOCS = "doc_id long, text string, n_hit string, note string"


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_every_window(docs, items):
    out = []
    for doc_id, text, *_ in docs:
        words, hit, found = tokens(text), set(), set()
        for item_id, item in items:
            item = tokens(item)
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=str)


def test_every_shared_window_is_found(spark, sentences):
    items = [(i, sentences(12 + 3 * i)) for i in range(12)] + [(50, "Two words"), (51, "solo"), (52, None), (53, ""), (54, sentences(9))]
    items += [(99, items[3][1]), (None, None)]
    docs = [(i, sentences(60) + " " + items[i % 12][1].upper() + "! " + sentences(30), "x", None) for i in range(30)]
    docs += [(40, "a two, words b", None, None), (41, None, None, None), (42, "", None, None), (43, "...", None, None), (44, "solo solo", None, None)]
    docs += [(45, " ".join(items[5][1].split()[2:12]), None, None), (46, " ".join(items[5][1].split()[2:11]), None, None)]
    docs += [docs[0], docs[0], (47, "zz " * 30_000 + items[1][1], None, None), (48, items[-4][1], None, None)]
    got = find_benchmark_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["doc_id", "note", "n_words", "n_hit", "items", "contaminated"]
    rows = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()]
    assert sorted(rows, key=str) == by_every_window(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, items).collect() == []
    one = spark.createDataFrame([(1, "some words here", None, None)], DOCS)
    assert [(r.n_words, r.contaminated) for r in find_benchmark_passages(one, items).collect()] == [(3, False)]
