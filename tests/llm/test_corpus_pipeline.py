"""The stages' decisions on a small made-up corpus."""

from __future__ import annotations

import hashlib

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path, sentences):
    base = [sentences(120, 9000) for _ in range(12)]
    secret = hashlib.sha1(b"made up").hexdigest()
    item = " ".join(f"question{i}" for i in range(20))
    rows = [(i, t) for i, t in enumerate(base)] + [(20, base[3] + " end"), (21, base[3]), (22, f"{base[4][:200]} {item}"), (23, None), (24, "123 456"), (25, f'a few words token = "{secret}" more'), (26, "")]
    names = ["score", "lang_pred", "gone", "document", "document_key", "secret_values"]
    kinds = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", {x} string" for x in names)
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), *names) for i, t in rows], kinds)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = docs
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        left = stage(spark, left, str(tmp_path))
        left.write.parquet(f"{tmp_path}/stage{k}")
        left = spark.read.parquet(f"{tmp_path}/stage{k}")
        assert left.columns == docs.columns and {tuple(r) for r in left.select(names).collect()} == {tuple(names)}
    kept = {r.doc_id: r.text for r in left.collect()}
    assert set(kept) == {*range(12), 25} and secret not in kept[25] and kept[3] == base[3]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept)
    assert corpus_pipeline.STAGES[1][1](spark, docs.limit(0), str(tmp_path)).collect() == []
