"""The operators bound to whole tables: their columns, digests and held-out rows against plain Python."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = r"[^\x20\x09-\x0D]+"


def held_out(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds == 2


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: two languages, copies, a shared passage, and texts without words."""
    rng = np.random.default_rng(8)
    words = {"en": "the house of old river and green stone with many small birds".split(), "de": "das haus und der alte fluss mit vielen kleinen grünen steinen".split()}
    found = {}
    for i in range(120):
        lang = "de" if i % 3 == 0 else "en"
        found[i] = (" ".join(f"{w}{'.' if rng.random() < 0.1 else ''}" for w in rng.choice(words[lang], 60)), lang)
    passage = " ".join(f"Shared{k}" for k in range(50))
    found |= {200: (f"before {passage} after", "en"), 201: (f"{passage}\nand more", "en"), 202: found[5], 203: (None, "en"), 204: ("", None), 205: ("12 34 !", None), 206: ("a <|endoftext|> b", "en")}
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, lang, "web", len(text or "")) for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [(i, " ".join(f"shared{k}" for k in range(i, i + 12))) for i in (2, 10, 30)] + [(7, "never seen"), (8, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(9, "http://a.example/", "<p>é</p>"), (3, "http://b.example/", "<p>é</p>"), (4, None, None), (5, "http://c.example/", ""), (6, "http://d.example/", "<b>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def by_id(frame, key="doc_id"):
    rows = {r[key]: r for r in frame.collect()}
    assert len(rows) == frame.count()
    return rows


def test_document_languages(spark, folder, texts):
    got = by_id(queries.document_languages(spark, folder))
    assert {i: r.held_out for i, r in got.items()} == {i: held_out(i, 4) for i in texts}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {203, 204, 205}
    assert all(got[i].lang_pred == texts[i][1] for i in range(120)) and all(0 <= r.score <= 1 for r in got.values())


def test_languages_are_learned_outside_the_held_out_rows(spark, tmp_path):
    # The made-up language "xx" stands in held-out rows only, so no text can get it.
    rows = [(i, f"same words here {i}", "xx" if held_out(i, 4) else "yy", "web", 0) for i in range(60)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.lang_pred for r in queries.document_languages(spark, str(tmp_path)).collect()} == {"yy"}


def test_token_files(spark, folder, texts):
    tokenizer, start = Tokenizer.from_file(queries.tokenizer_file()), 0
    got = by_id(queries.token_files(spark, folder))
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i][0] or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), i
        start += len(ids)
    assert set(got) == set(texts)


def test_quality_verdicts(spark, folder, texts):
    got = by_id(queries.quality_verdicts(spark, folder))
    for i, (text, _) in texts.items():
        words = re.findall(WORD, text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {a + k for a, x in enumerate(zip(words, words[1:], words[2:])) if windows[x] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (got[i].n_words, got[i].n_repeat_words, got[i].base_failed) == (len(words), len(repeated), failed)
        assert not (failed and got[i].kept)
    assert set(got) == set(texts)


def test_repeated_passages(spark, folder, texts):
    words = {i: re.findall(WORD, text or "") for i, (text, _) in texts.items()}
    seen = Counter(tuple(w[a : a + 35]) for w in words.values() for a in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {a + k for a in range(len(w) - 34) if seen[tuple(w[a : a + 35])] > 1 for k in range(35)}
        want[i] = (len(w), len(gone), sha256(" ".join(x for a, x in enumerate(w) if a not in gone)))
    got = by_id(queries.repeated_passages(spark, folder))
    assert {i: (r.n_words, r.n_removed, r.kept_sha256) for i, r in got.items()} == want
    assert want[200][1] == want[201][1] == 50 and want[202][1] == 60


def test_web_archive(spark, folder):
    def digest(html):
        return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()

    got = {tuple(r) for r in queries.web_archive(spark, folder).collect()}
    assert got == {
        (3, len("<p>é</p>".encode()), digest("<p>é</p>"), "response", None),
        (9, len("<p>é</p>".encode()), digest("<p>é</p>"), "revisit", 3),
        (4, 0, digest(""), "response", None),
        (5, 0, digest(""), "revisit", 4),
        (6, 3, digest("<b>"), "response", None),
    }


def test_language_model_scores(spark, folder, texts):
    tokens = {i: [*re.findall(WORD, lower(text)), None] for i, (text, _) in texts.items()}
    seen = Counter(x for i, t in tokens.items() if not held_out(i, 7) for x in t)
    total = sum(seen.values())
    got = by_id(queries.language_model_scores(spark, folder))
    for i, t in tokens.items():
        base = sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in t)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (held_out(i, 7), len(t), sum(seen[x] > 0 for x in t), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-6) and got[i].score < 0
    assert set(got) == set(texts)


def test_benchmark_passages(spark, folder, texts):
    got = by_id(queries.benchmark_passages(spark, folder))
    assert {i for i, r in got.items() if r.contaminated} == {200, 201}
    # Sorted as strings; the items cover the words 2 to 21 and 30 to 41 of the passage.
    assert {(r.n_items, r.items_sha256, r.n_hit) for r in (got[200], got[201])} == {(3, sha256("10,2,30"), 32)}
    assert (got[203].n_words, got[203].n_items, got[203].items_sha256) == (0, 0, sha256(""))
    assert set(got) == set(texts)


def test_near_duplicate_classes(spark, folder, texts):
    def grams(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(text) for i, (text, _) in texts.items()}
    links = {i: sum(5 * len(a & b) >= 4 * len(a | b) for j, b in sets.items() if j != i and a and b) for i, a in sets.items()}
    got = by_id(queries.near_duplicate_classes(spark, folder))
    assert {i: r.n_links for i, r in got.items()} == links
    assert got[202].class_id == got[5].class_id == 5 and all(r.class_id == i for i, r in got.items() if not links[i])
