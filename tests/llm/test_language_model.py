"""The recurrent model against finite differences and single steps; word counts against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from eventlens.llm import language_model
from eventlens.llm.language_model import HIDDEN, VOCABULARY, RecurrentModel, score_documents


def test_gradients_equal_finite_differences():
    rng, model = np.random.default_rng(0), RecurrentModel()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    ids, targets, state = rng.integers(0, 50, (5, 3)), rng.integers(0, 90, (5, 3)), rng.normal(0, 0.1, (3, HIDDEN))
    _, found, _ = model.gradients(ids, targets, state)
    for name, weight in model.weights.items():
        place = np.unravel_index(np.abs(found[name]).argmax(), weight.shape)
        before, sides = weight[place], []
        for shift in (1e-2, -1e-2):
            weight[place] = before + shift
            sides.append(model.gradients(ids, targets, state)[0])
        weight[place] = before
        assert math.isclose((sides[0] - sides[1]) / 2e-2, found[name][place], rel_tol=0.02), name


def test_long_texts_are_scored_whole():
    rng, model = np.random.default_rng(1), RecurrentModel()
    size = [1, 75, 16, 17, 2]
    ids, first = rng.integers(0, VOCABULARY, sum(size)), np.concatenate([[0], np.cumsum(size)])
    want = []
    for a, b in zip(first, first[1:]):
        state, total, previous = np.zeros((1, HIDDEN), np.float32), 0.0, 5
        for word in ids[a:b]:
            states, _ = model.read(np.array([[previous]]), state)
            state, previous = states[-1], word
            total += float(model.predict(state, np.array([word]))[0])
        want.append(total)
    assert np.allclose(model.score(ids, first, 5), want, rtol=1e-4)


def test_scores(spark, sentences):
    train = [(i, "The quick fox jumps over the lazy dog near the old river bank " * 4) for i in range(150)] + [(500, None), (501, "É x")]
    rows = [(1, "the QUICK fox jumps over the lazy dog"), (2, "dog lazy the over jumps fox quick the"), (3, None), (4, ""), (4, ""), (5, "new é words"), (6, "the fox " * 20_000), (None, "x")]
    got = score_documents(spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, rare string"), spark.createDataFrame(train, "doc_id long, text string"))
    assert got.columns == ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def tokens(t):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]

    seen = Counter(x for _, t in train for x in tokens(t))
    total = sum(seen.values())
    want = {(i, len(tokens(t)), sum(seen[x] > 0 for x in tokens(t)), total, round(sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in tokens(t)), 3)) for i, t in rows}
    got = got.collect()
    assert len(got) == len(rows) and {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got} == want
    score = {r.doc_id: r.score for r in got}
    assert score[1] > score[2] + 2 and all(x < 0 for x in score.values())  # word order counts


def test_recurrent_model_learns_from_documents_outside_the_sample(spark):
    train = spark.createDataFrame([(i, "the quick fox jumps over a lazy dog near that old river bank " * 40) for i in range(600)], "doc_id long, text string")
    rows = spark.createDataFrame([(1, "the quick fox jumps over a lazy dog"), (2, "dog lazy a over jumps fox quick the")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_documents(rows, train, sample=0).collect()}
    assert score[1] > score[2] + 2


def test_rare_training_words_count_as_seen(spark, monkeypatch):
    train = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(i, 3000, i + 1))) for i in range(40)], "doc_id long, text string")
    rows = spark.createDataFrame([(1, "w2999 w2998 w2998 w17"), (2, "w1 unseen w2500"), (3, None)], "doc_id long, text string")
    scores = []
    for common in (200_000, VOCABULARY + 10):
        monkeypatch.setattr(language_model, "COMMON", common)
        monkeypatch.setattr(language_model, "train_round", lambda *_: None)
        scores.append([r.score for r in score_documents(rows, train, sample=0).orderBy("doc_id").collect()])
    assert np.allclose(*scores, rtol=1e-6)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(none, none).collect() == []
    assert score_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), none).first().n_known == 0
