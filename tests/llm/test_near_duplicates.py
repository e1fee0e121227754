"""The join against the Jaccard similarity of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from eventlens.llm import near_duplicates
from eventlens.llm.components import connected_components
from eventlens.llm.near_duplicates import join_near_duplicates


def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(docs):
    sets = [grams(t) for _, t in docs]
    near = [[j for j, b in enumerate(sets) if i != j and a and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(sets)]
    out = []
    for i, (doc_id, _) in enumerate(docs):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        ids = [docs[j][0] for j in seen if docs[j][0] is not None]
        out.append((doc_id, min(ids, default=None), len(near[i])))
    return sorted(out, key=str)


@pytest.fixture
def docs(sentences):
    rng, out = random.Random(2), []
    for i in range(40):
        words = sentences(rng.randrange(60, 400), 5000).split()
        out.append((10 * i, " ".join(words)))
        for k in range(1, i % 7):  # near copies with a few words changed
            copy = list(words)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append((10 * i + k, " ".join(copy)))
    passage = sentences(40, 5000)
    out += [(1000 + i, f"{sentences(60, 9000)} {passage}") for i in range(60)]
    out += [(2000, None), (2001, ""), (2002, "!?"), (2003, "Two words"), (2004, "two, WORDS"), (2005, "a b c d e f"), out[0], (None, out[0][1]), (2006, "w " * 50_000)]
    return out


@pytest.mark.parametrize("small", [1000, 4])
def test_classes_and_links_equal_all_pairs(spark, docs, small, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", small)  # 4: paths split again and groups part into blocks
    got = join_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    assert sorted((tuple(r) for r in got.collect()), key=str) == by_all_pairs(docs)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}}


def test_empty_table(spark):
    assert join_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
