"""Secret scanning on made-up credentials and look-alikes."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import Observation
from pyspark.sql import functions as F

from eventlens.llm.secrets import MASK, describe, find_candidates, frequent_words, label_by_evidence, mask_secrets, scan_secrets

SCHEMA = "document_key long, text string"


def fake_key(i: int) -> str:
    """A made-up credential."""
    return hashlib.sha1(str(i).encode()).hexdigest()


def corpus():
    rows = [(i, f'some words, token = "{fake_key(i)}" and more words') for i in range(60)]
    rows += [(100 + i, f"see https://example.com/static/{fake_key(i + 500)}/index.html for number {1234567890123456 + i} here") for i in range(60)]
    return rows


def test_forest_keeps_secrets_and_drops_look_alikes(spark):
    # Held out of the labels: the word before isn't an assignment, but speaks of a token.
    odd = [(300, None), (301, ""), (302, "short a1"), (303, "x" * 100_000), (304, f"the\ttoken\n{fake_key(9000)}")]
    rows = corpus() + odd + [corpus()[0]]
    got = scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.document_key for r in got if r.is_secret} == {*range(60), 304}
    assert sum(r.document_key == 0 for r in got) == 2
    assert {r.value for r in got if r.document_key == 304} == {fake_key(9000)}
    assert sum(r.document_key >= 100 and r.document_key < 300 and not r.is_secret for r in got) == 120
    assert all(0 <= r.score <= 1 for r in got)


def test_masking_changes_secrets_only(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in corpus()] + [(7, None, None), (7, "", None), (8, "clean", None)], "doc_id long, text string, value string")
    got = mask_secrets(docs)
    assert got.columns == docs.columns
    want = [(i, t.replace(fake_key(i), MASK) if t and i < 60 and "token" in t else t, v) for i, t, v in (tuple(r) for r in docs.collect())]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_every_match_of_a_word_is_a_candidate(spark):
    # Made-up credentials in the forms of settings files, compact JSON and signed tokens.
    a, b, c = (fake_key(i) for i in (7001, 7002, 7003))
    texts = [
        f"export AWS_SECRET_ACCESS_KEY={a} now",
        f'{{"user_name_of_owner":"x","url":"https://example.com/{b}/a.html","token":"{a}"}}',
        f"bearer: {a}.{b}.{c}",
        " ".join([f"GITHUB_ACCESS_TOKEN={a}"] * 2),
        ",".join(f"{i:020d}" for i in range(50)),
    ]
    got = find_candidates(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).orderBy("document_key", "place", "part").collect()
    by_text = [[r for r in got if r.document_key == i] for i in range(len(texts))]
    assert [r.value for r in by_text[0]] == [a] and by_text[0][0].before == "export AWS_SECRET_ACCESS_KEY="
    assert [r.value for r in by_text[1]] == [f"com/{b}/a", a]
    assert by_text[1][0].address == f"https://example.com/{b}/a.html" and by_text[1][1].address == a
    assert by_text[1][1].before.endswith('.html","token":"')
    assert [r.value for r in by_text[2]] == [a, b, c]
    assert [(r.place, r.value) for r in by_text[3]] == [(0, a), (1, a)]
    assert len(by_text[4]) == len({(r.place, r.part) for r in by_text[4]}) == 50


def test_credentials_in_settings_are_masked(spark):
    # Made-up credentials, each right after its variable's long name.
    rows = corpus() + [(400 + i, f"AWS_SECRET_ACCESS_KEY={fake_key(8000 + i)}") for i in range(20)]
    got = {r.document_key: r.text for r in mask_secrets(spark.createDataFrame(rows, SCHEMA).selectExpr("document_key AS doc_id", "text")).selectExpr("doc_id AS document_key", "text").collect()}
    assert all(got[400 + i] == f"AWS_SECRET_ACCESS_KEY={MASK}" for i in range(20))


def fake_base64(i: int) -> str:
    """A made-up credential in letters of both cases."""
    return base64.b64encode(hashlib.sha256(str(i).encode()).digest()).decode().rstrip("=")


def test_labels_by_evidence(spark):
    # Made-up credentials; keys in base64 often have slashes.
    key = fake_key(1)
    texts = [f"secret = {key[:9]}/{key[9:20]}/{key[20:]}", f"token={key}@host", f"key: {key}.json", f"number {key}"]
    texts += [f'"shard" : "{key}"', f'"commit_sha1": "{key}"', f"use ghp_{key[:36]} here", "account = 1234567890123456", f"the key {key}"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    got = label_by_evidence(describe(find_candidates(docs), frequent_words(docs))).collect()
    assert {r.document_key: r.label for r in got} == {0: 1.0, 1: 1.0, 2: None, 3: 0.0, 4: 1.0, 5: 0.0, 6: 1.0, 7: 0.0, 8: 0.0}


def test_nothing_is_masked_without_assigned_credentials(spark):
    docs = spark.createDataFrame(corpus()[60:], "doc_id long, text string")
    assert sorted(mask_secrets(docs).collect()) == sorted(docs.collect())


def test_only_one_kind_of_label_and_empty_table(spark):
    assert all(r.is_secret for r in scan_secrets(spark.createDataFrame(corpus()[:5], SCHEMA)).collect())
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).collect() == []
    assert find_candidates(spark.createDataFrame([(1, "a" * 40)], SCHEMA)).collect() == []


def test_forest_decides_beyond_credential_words(spark):
    # Made-up credentials with and without a credential's name, and digests beside the word "key".
    rows = [(i, f'connect with {["token", "upstream", "payload"][i % 3]} = "{fake_base64(i)}" as before') for i in range(90)]
    rows += [(100 + i, f'the cache key of {["commit", "checksum"][i % 2]} {fake_key(i)} was found') for i in range(90)]
    held_out = [(200 + i, f"please write {fake_base64(900 + i)} into the form") for i in range(8)] + [(300 + i, f"this key digest {fake_key(900 + i)} today") for i in range(8)]
    got = scan_secrets(spark.createDataFrame(rows + held_out, SCHEMA)).filter("document_key >= 200").collect()
    caught = {r.document_key for r in got if r.is_secret}
    assert {r.document_key for r in got} == {i for i, _ in held_out} and caught == set(range(200, 208))
    assert all(r.credential_words == 0 for r in got if r.is_secret) and all(r.credential_words > 0 for r in got if not r.is_secret)


def test_works_after_an_observed_query(spark):
    observed = Observation("rows seen before")
    spark.range(10).observe(observed, F.count("*").alias("n")).collect()
    assert observed.get == {"n": 10}
    assert any(r.is_secret for r in scan_secrets(spark.createDataFrame(corpus(), SCHEMA)).collect())


def test_columns_with_names_of_its_own(spark):
    docs = spark.createDataFrame([(i, t, "a", "b", "c") for i, t in corpus()], "doc_id long, text string, document_key string, secret_values string, document string")
    got = mask_secrets(docs)
    assert got.columns == docs.columns and {tuple(r)[2:] for r in got.collect()} == {("a", "b", "c")}
