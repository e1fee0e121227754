"""Remove word passages that occur more than once in a corpus.

A window is ``WINDOW`` consecutive words.  All occurrences of a window share
its least ``GRAM``-word hash, so the corpus is cut into runs of windows with
the same least hash, and these are dealt out by it.  Runs whose hash occurs
once can't repeat, unless a run holds equal windows itself.  The others form
shards with an FM-index each; streaming
them through it gives, for every window, how often it occurs.

A hash that very many runs share would fill one shard: its runs are cut into
single windows, dealt out by the whole window.  Equal runs are counted before
they are dealt out and again as a shard reads them, so a shard holds each once.
Words are compared by 32-bit and runs by 64-bit hashes.

Null and empty texts have no words.  Repeated rows are occurrences of their
own, so they lose all their windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import text
from eventlens.llm.fm_index import FMIndex
from eventlens.llm.storage import keep

WINDOW = 35
GRAM = 10
#: Words in one shard's index.
SHARD_WORDS = 2_000_000
#: A hash is common if more runs than this, and than a ten-millionth of all, have it.
COMMON_RUNS = 2_000
#: Bits of the filter of repeated hashes; as it fills up it only lets more pass.
FILTER_BITS = 27


class Runs(NamedTuple):
    """Runs of windows: the first window, how many, and the hashes that deal out and name them."""

    first: np.ndarray
    count: np.ndarray
    key: np.ndarray
    name: np.ndarray


def cut_runs(w: text.Words, h: np.ndarray, common: np.ndarray, window: int, gram: int) -> Runs:
    whole = text.grams(h, window)
    least = text.sliding_min(text.grams(h, gram), window - gram + 1)[: len(whole)]
    inside = np.flatnonzero(text.gram_starts(w.first, window, len(h)))
    key = least[inside]
    single = np.isin(key, common)
    key = np.where(single, whole[inside], key)
    begins = np.ones(len(inside), bool)
    begins[1:] = (np.diff(inside) != 1) | (key[1:] != key[:-1]) | single[1:]
    # The first and the last window of a run must cover all of its words.
    group = np.flatnonzero(begins)
    begins |= (np.arange(len(inside)) - np.repeat(group, np.diff(np.append(group, len(inside))))) % window == 0
    group = np.flatnonzero(begins)
    count = np.diff(np.append(group, len(inside)))
    name = text.mix(whole[inside[group]] ^ text.mix(whole[inside[group + count - 1]] + count.astype(np.uint64)))
    return Runs(inside[group], count, key[group], name)


def _holds_copies(h: np.ndarray, runs: Runs, window: int) -> np.ndarray:
    """For each run, whether two of its own windows are equal."""
    number = np.repeat(np.arange(len(runs.count)), runs.count)
    whole = text.grams(h, window)[np.arange(len(number)) + np.repeat(runs.first - np.cumsum(runs.count) + runs.count, runs.count)]
    found = np.zeros(len(runs.count), bool)
    for apart in range(1, int(runs.count.max(initial=1))):
        at = np.flatnonzero(whole[apart:] == whole[:-apart])
        found[number[at[number[at] == number[at + apart]]]] = True
    return found


def _slot(values: np.ndarray) -> np.ndarray:
    return values >> np.uint64(64 - FILTER_BITS)


def _repeated_hashes(documents: DataFrame, window: int, gram: int) -> tuple[Broadcast, np.ndarray]:
    """A bitmap of the hashes whose windows may repeat, and the common ones.

    These are the hashes of several runs, and of a run with equal windows, which counts twice.
    """
    none = np.zeros(0, np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            w = text.words(run["text"])
            h = text.word_hashes(w)
            runs = cut_runs(w, h, none, window, gram)
            key, number = np.unique(runs.key, return_inverse=True)
            n = np.bincount(number, 1 + _holds_copies(h, runs, window), len(key)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    counted = documents.select("text").mapInArrow(scan, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter("n > 1")
    counted = keep(counted, "repeated-passage-hashes")
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")
    cells = counted.groupBy(F.shiftright(slot, 6).cast("int").alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    total = counted.agg(F.sum("n")).first()[0] or 0
    common = counted.filter(F.col("n") > max(COMMON_RUNS, total // 10_000_000)).select("key").toPandas()["key"].to_numpy(np.int64)
    return documents.sparkSession.sparkContext.broadcast(bits.view(np.uint64)), common.view(np.uint64)


def _counted(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The first of each row of equal neighbours by ``name``, with their weights added up."""
    name = batch["name"].to_numpy()
    first = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
    weight = pa.array(np.add.reduceat(batch["weight"].to_numpy(), first))
    return batch.take(pa.array(first)).set_column(batch.schema.get_field_index("weight"), "weight", weight)


def _shards(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` and ``name`` in tables of about so many words that part no key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in map(_counted, batches):
        key = batch["key"].to_numpy()
        cuts = np.flatnonzero(np.diff(key)) + 1
        if size >= words and held and (len(cuts) or key[0] != held[-1]["key"][-1].as_py()):
            cut = 0 if key[0] != held[-1]["key"][-1].as_py() else int(cuts[0])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch["words"].nbytes // 4
    if held:
        yield pa.Table.from_batches(held)


def repeated_windows(documents: DataFrame, window: int = WINDOW, gram: int = GRAM, shard_words: int = SHARD_WORDS) -> DataFrame:
    """For each document (by ``document_key``) with repeated windows, where these are.

    ``spans`` lists a run's first window in the document and a flag byte for
    each of its windows.
    """
    shared, common = _repeated_hashes(documents, window, gram)

    def candidates(run: pa.RecordBatch) -> tuple[text.Words, np.ndarray, Runs]:
        w = text.words(run["text"])
        h = text.word_hashes(w)
        runs = cut_runs(w, h, common, window, gram)
        # Single windows of common hashes are dealt out by another hash than the one counted.
        slot = _slot(runs.key)
        maybe = (shared.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
        if len(common):
            least = text.sliding_min(text.grams(h, gram), window - gram + 1)
            maybe |= np.isin(least[runs.first], common)
        return w, h, Runs(*(x[maybe] for x in runs))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            _, h, runs = candidates(run)
            name, first, weight = np.unique(runs.name, return_index=True, return_counts=True)
            length = runs.count[first] + window - 1
            offsets = np.concatenate([[0], np.cumsum(length)])
            flat = (h >> np.uint64(32)).astype(np.uint32)[np.arange(offsets[-1]) + np.repeat(runs.first[first] - offsets[:-1], length)]
            for a in range(0, len(name), 20_000):
                b = min(len(name), a + 20_000)
                words = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(((offsets[a : b + 1] - offsets[a]) * 4).astype(np.int32)), pa.py_buffer(flat[offsets[a] : offsets[b]].copy())])
                yield pa.RecordBatch.from_arrays([pa.array(runs.key[first[a:b]].view(np.int64)), pa.array(name[a:b].view(np.int64)), pa.array(weight[a:b]), words], ["key", "name", "weight", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards((b for b in batches if len(b)), shard_words):
            name, first, number = np.unique(shard["name"].to_numpy(), return_index=True, return_inverse=True)
            weight = np.bincount(number, shard["weight"].to_numpy()).astype(np.int64)
            words = shard["words"].take(pa.array(first)).to_pylist()
            counts = np.fromiter(map(len, words), np.int64, len(words)) // 4
            index = FMIndex(np.frombuffer(b"".join(words), np.uint32), counts, weight, window)
            repeated = (index.occurrences() > 1).astype(np.uint8)
            begins = index.ends - counts
            some = np.add.reduceat(repeated, begins) > 0
            flags = [repeated[a : b - window + 1].tobytes() for a, b in zip(begins[some].tolist(), index.ends[some].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(name[some]), pa.array(flags, pa.binary())], ["name", "flags"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            w, _, runs = candidates(run)
            doc = w.doc()[runs.first]
            yield pa.RecordBatch.from_arrays(
                [run["document_key"].take(pa.array(doc)), pa.array(runs.name.view(np.int64)), pa.array((runs.first - w.first[doc]).astype(np.int32))],
                ["document_key", "name", "first"],
            )

    dealt = documents.select("text").mapInArrow(passages, "key long, name long, weight long, words binary").repartition("key").sortWithinPartitions("key", "name")
    found = keep(dealt.mapInArrow(search, "name long, flags binary"), "repeated-passages")
    placed = documents.select("document_key", "text").mapInArrow(places, "document_key long, name long, first int")
    return placed.join(found, "name").groupBy("document_key").agg(F.collect_set(F.struct("first", "flags")).alias("spans"))


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, gram: int = GRAM, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Drop every word covered by a window that occurs anywhere else.

    Returns the columns of ``documents`` with ``text`` replaced by the kept
    words, joined by one space, plus ``n_words`` and ``n_removed``.
    """
    carried = [c for c in documents.columns if c not in ("text", "n_words", "n_removed", "document_key", "spans")]
    kinds = {f.name: f.dataType.simpleString() for f in documents.schema}
    # Equal rows share a key and have the same repeated windows.
    key = F.xxhash64(*([F.col("doc_id")] if "doc_id" in carried else []), F.col("text"))
    documents = documents.select(*carried, "text", key.alias("document_key"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            kept, n_words, n_removed = [], [], []
            for value, spans in zip(run["text"].to_pylist(), run["spans"]):
                words = (value or "").encode().split()
                n_words.append(len(words))
                if spans.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    for span in spans.as_py():
                        at = span["first"] + np.flatnonzero(np.frombuffer(span["flags"], np.uint8))
                        np.add.at(change, at, 1)
                        np.add.at(change, at + window, -1)
                    words = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([*(run[c] for c in carried), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], [*carried, "text", "n_words", "n_removed"])

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in carried), "text string, n_words long, n_removed long"])
    spans = repeated_windows(documents, window, gram, shard_words)
    return documents.join(spans, "document_key", "left").select(*carried, "text", "spans").mapInArrow(remove, schema)
