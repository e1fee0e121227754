"""Token files as exact round trips, and packing against its own rules."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventlens.llm import packing, token_blocks, tokens

ODD = ["don't stop, it's!", "Éa,b.c! é»,", "x́, a̧.", "ΑΣ. İstanbul!", "'s 's' a'S, I'M.", "<|endoftext|> a<|endoftext|>", "<|startoftext|><|endoftext|>A<|ENDOFTEXT|>'s <|endoftext|",  "\x01\x02 a", "ß.. ÷. ×!", "ñ\x85b", "", "   ", None, "Ǆa. ŉ. ſ! Ÿ?", "a", "b.", "a|b", "1,2a3.b", "y" * 5000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_are_the_tokenizers(vocabulary, plain, sentences):
    texts = ODD + [sentences(200) for _ in range(20)]
    for _ in range(2):  # the second time from memory
        ids, counts = tokens.encode(pa.array(texts), vocabulary)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [plain(t) for t in texts]
        assert tokens.count(pa.array(texts), vocabulary).tolist() == counts.tolist()


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 5000])
@pytest.mark.parametrize("top", [1, 300, 50_000, 2**32 - 1])
def test_blocks_round_trip(n, top):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, top, n, np.uint32)
    ids[::97] = rng.integers(0, 2**32 - 1, len(ids[::97]), np.uint32)
    blocks = token_blocks.pack_blocks(ids)
    starts = np.cumsum([0, *map(len, blocks)])[:-1].astype(np.int64)
    sizes = np.minimum(token_blocks.BLOCK, n - np.arange(len(blocks)) * token_blocks.BLOCK)
    assert np.array_equal(token_blocks.unpack_blocks(b"".join(blocks), starts, sizes), ids) if n else blocks == []


def test_files_round_trip(spark, tmp_path, vocabulary, plain, sentences):
    rows = [(3 * i, t) for i, t in enumerate(ODD + [sentences(300) for _ in range(60)])] + [(None, "no id"), (6, "again"), (7, sentences(40_000))]
    manifest = token_blocks.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), str(tmp_path), vocabulary, 2)
    got = sorted(token_blocks.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert sorted((str(r.doc_id), r.ids) for r in got) == sorted((str(i), [*plain(t), 2]) for i, t in rows)
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.n_tokens == len(r.ids) for r in got)
    empty = token_blocks.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), vocabulary, 2)
    assert token_blocks.read_token_files(empty).collect() == []


def test_best_fit_takes_the_tightest_bin():
    bins, places, lengths = packing.best_fit([9, 6, 4, 3, 1], [5, 10], cost=lambda n: n)
    assert bins == [0, 1, 1, 2, 0] and places == [0, 0, 6, 0, 9] and lengths == [10, 10, 5]


def plain_best_fit(sizes, lengths, cost):
    """Every open bin is looked at for every part."""
    bins, places, left = [], [], sum(sizes)
    for size in sizes:
        open_bins = [(b["length"] - b["used"], -k, k) for k, b in enumerate(bins) if b["length"] - b["used"] >= size]
        if open_bins:
            room = min(open_bins)[0]
            k = next(k for r, _, k in open_bins if r == room)
        else:
            k = len(bins)
            bins.append({"used": 0, "length": min((n for n in lengths if n >= size), key=lambda n: cost(n) / min(n, left))})
        places.append((k, bins[k]["used"]))
        bins[k]["used"] += size
        left -= size
    return places, bins


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_equals_looking_at_every_bin(seed):
    rng = np.random.default_rng(seed)
    sizes, lengths = sorted(rng.integers(1, 64, 400).tolist(), reverse=True), [16, 32, 64]
    bins, places, filled = packing.best_fit(sizes, lengths)
    _, plain_bins = plain_best_fit(sizes, lengths, packing.training_cost)
    # Bins with equal room may be taken in any order, so their contents compare as a whole.
    assert sorted(filled) == sorted(next(n for n in lengths if n >= b["used"]) for b in plain_bins)
    assert sorted(np.bincount(bins, sizes).tolist()) == sorted(b["used"] for b in plain_bins)


def test_parts_with_ids_of_another_kind(spark, vocabulary):
    rows = spark.createDataFrame([("b", "one two"), (None, "x"), ("a", None)], "doc_id string, text string")
    assert {(p.doc_id, p.n_tokens) for p in packing.pack_documents(rows, vocabulary).collect()} == {("b", 3), (None, 2), ("a", 1)}


def test_every_token_is_packed_once(spark, vocabulary, plain, sentences):
    rows = list(enumerate(ODD + [sentences(30 * i) for i in range(1, 40)])) + [(1, "again"), (1, "again"), (None, "x")]
    parts = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, (64, 256), shard_parts=50).collect()
    total: dict = {}
    for i, t in rows:
        total[i] = total.get(i, 0) + len(plain(t)) + 1
    packed: dict = {}
    held: dict = {}
    for p in parts:
        packed[p.doc_id] = packed.get(p.doc_id, 0) + p.n_tokens
        held.setdefault((p.bin, p.bin_length), []).append((p.bin_start, p.n_tokens))
    assert packed == total and len({b for b, _ in held}) == len(held)
    for (_, length), inside in held.items():
        ends = np.cumsum([n for _, n in sorted(inside)]).tolist()
        assert [a for a, _ in sorted(inside)] == [0, *ends[:-1]] and ends[-1] <= length
        assert length == 64 or ends[-1] > 64
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []
