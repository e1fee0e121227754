"""Merkle proofs against trees built node by node."""

from __future__ import annotations

import hashlib
import zlib

from eventlens.llm import manifest, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's siblings before and after it, level by level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, place):
            run = i // 8 * 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        nodes, place = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in place]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict[int, tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    digests = {lang: [leaf((r[0], r[3], r[2], r[4], r[1])) for r in own[lang]] for lang in langs}
    trees = {lang: plain_tree(digests[lang]) for lang in langs}
    root, tops = plain_tree([trees[lang][0] for lang in langs])
    out = {}
    for lang, top in zip(langs, tops):
        for r, digest, path in zip(own[lang], digests[lang], trees[lang][1]):
            siblings, text = path + top, r[1]
            if zlib.crc32(str(r[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf((r[0], r[3], r[2], r[4], text))
            for before, after in siblings:
                folded = sha(before, folded, after)
            out[r[0]] = (digest, trees[lang][0], root, sha(*(a + b for a, b in siblings)), folded, folded == root)
    return out


def test_document_proofs(spark, tmp_path):
    # Trees of one block, of several, of a lone leaf and with a block of its own for the last leaf.
    sizes = {"en": 1200, "de": manifest.BLOCK + 1, None: 9, "": 1, "É": 8, "fr": 65}
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            rows.append((i * 7 % 100_003, [None, "", f"Text É {i}", "plain"][i % 4], lang, "web" if i % 3 else None, i, "clash"))
            i += 1
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_proofs(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(rows)


def test_one_document_and_none(spark, tmp_path):
    rows = [(5, "Only", "en", None, 4, "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/one/documents.parquet")
    assert {r[0]: tuple(r)[1:] for r in queries.document_proofs(spark, f"{tmp_path}/one").collect()} == expected(rows)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.document_proofs(spark, f"{tmp_path}/none").collect() == []


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "en", sha("a")), (1, "en", sha("b")), (1, "en", sha("a")), (None, "en", sha("c"))]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    want, _ = plain_tree([sha("c"), *sorted([sha("a"), sha("a"), sha("b")])])
    for parts in (1, 4):
        proven = manifest.prove(leaves.repartition(parts), group="lang", order="doc_id")
        got = proven.withColumn("folded", manifest.fold("leaf", "proof")).collect()
        assert len(got) == 4 and {r.root for r in got} == {r.folded for r in got} == {want}
