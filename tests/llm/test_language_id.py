"""Language identification: the forward sum against all segmentations, and held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import text
from eventlens.llm.language_id import PIECE, Lattice, _piece_hashes, fit, identify_languages

#: Made-up languages: each has its own words.
WORDS = {"aa": "the house of many rivers and small winding roads".split(), "bb": "der schöne garten mit vielen alten bäumen und blumen".split()}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_and_expected_counts_sum_all_segmentations():
    pieces = [(True, b"a"), (False, b"b"), (True, b"ab"), (False, b"ba"), (False, b"a"), (True, b"aba")]
    keys = np.array([list(_piece_hashes(np.frombuffer(x, np.uint8), np.array([0]), np.array([s])))[len(x) - 1][0] for s, x in pieces])
    numbers = np.argsort(keys)
    p = np.array([0.3, 0.2, 0.1, 0.15, 0.05, 0.2, 1e-7])
    w = text.words(pa.array(["aba", "xb"]), text.SPACED)
    lattice = Lattice(w, keys[numbers], numbers)
    # a|b|a, ab|a, a|ba, aba
    whole = 0.3 * 0.2 * 0.05 + 0.1 * 0.05 + 0.3 * 0.15 + 0.2
    assert np.allclose(lattice.forward(p[:, None])[lattice.last, 0], [whole, 1e-7 * 0.2])
    used = lattice.expected(p, np.array([2.0, 0.0]))
    assert np.allclose(used[5], 2 * 0.2 / whole) and np.allclose(used[3], 2 * 0.3 * 0.15 / whole)
    assert PIECE >= 3


def test_held_out_texts_and_odd_rows(spark, vocabulary):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=12)), lang) for i in range(200) for lang in WORDS]
    model = fit(spark.createDataFrame(rows[:200] + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string"), vocabulary)
    odd = [(None, None), (None, ""), ("aa", "12 34!"), (None, "RIVERS " * 30_000), ("x", "ß" * 9000)]
    docs = spark.createDataFrame([(t, lang, "kept") for _, t, lang in rows[200:]] + [(t, lang, None) for lang, t in odd], "text string, lang string, score string")
    got = identify_languages(docs, model)
    assert got.columns == ["text", "lang", "lang_pred", "score"]
    got = got.collect()
    assert len(got) == 205 and all(r.lang == r.lang_pred for r in got if r.text and r.lang in WORDS and len(r.text) > 20)
    by_text = {r.text: r for r in got}
    assert [by_text[t].lang_pred for t in (None, "", "12 34!")] == ["und"] * 3 and by_text["RIVERS " * 30_000].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fit(none, vocabulary) is None
    assert identify_languages(none, None).collect() == []
    assert identify_languages(spark.createDataFrame([("words",)], "text string"), None).first().lang_pred == "und"
