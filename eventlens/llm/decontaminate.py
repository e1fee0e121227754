"""Find benchmark passages inside a corpus by winnowing.

A window is ``WINDOW`` consecutive words.  Of the ``GRAM``-word hashes inside
a window, the least is its fingerprint, so equal windows have equal
fingerprints wherever they stand, and every shared span of a window's length
is found.  Documents keep only fingerprints that a fixed-size bitmap of the
benchmark's fingerprints lets through; a join on fingerprints then extends
each hit to whole windows.

Texts are compared in lower case (A-Z) as runs of letters and digits.  Items
shorter than a window count as one window.  A null or empty text has no words
and is never hit; null item ids aren't listed; repeated documents each get
their own row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import text
from eventlens.llm.storage import keep

WINDOW = 10
GRAM = 5
BITMAP_BITS = 24  # 2 MB whatever the benchmark's size


def _windows(w: text.Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every whole window of the documents."""
    h = text.word_hashes(w)
    whole = text.grams(h, window)
    prints = text.sliding_min(text.grams(h, gram), window - gram + 1)[: len(whole)]
    at = np.flatnonzero(text.gram_starts(w.first, window, len(h)))
    return at, prints[at], whole[at]


def _short(w: text.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    h = text.grams(text.word_hashes(w), length)
    at = np.flatnonzero(text.gram_starts(w.first, length, len(w.starts)))
    return at, h[at]


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per distinct window: print, hash, length and the items that have it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            w = text.words(run["text"], text.ALPHANUMERIC, lower=True)
            doc, n = w.doc(), w.counts()
            parts = [(*_windows(w, window, gram), window)]
            for length in np.unique(n[(n > 0) & (n < window)]).tolist():
                at, h = _short(w, length)
                own = n[doc[at]] == length
                parts.append((at[own], h[own], h[own], length))
            for at, prints, whole, length in parts:
                yield pa.RecordBatch.from_arrays(
                    [run["item_id"].take(pa.array(doc[at])), prints.view(np.int64), whole.view(np.int64), np.full(len(at), length, np.int32)],
                    ["item_id", "print", "hash", "length"],
                )

    rows = benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(scan, "item_id string, print long, hash long, length int")
    return rows.groupBy("print", "hash", "length").agg(F.collect_set("item_id").alias("items"))


def _bitmap(windows: DataFrame) -> np.ndarray:
    """Which of the 2**BITMAP_BITS slots hold a fingerprint, as 64-bit words."""
    slot = F.shiftrightunsigned("print", 64 - BITMAP_BITS)
    filled = (
        windows.select(F.shiftright(slot, 6).cast("int").alias("word"), F.expr("shiftleft(1L, cast(%s & 63 as int))" % f"shiftrightunsigned(print, {64 - BITMAP_BITS})").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    bits = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bits[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Add to each document its words, hit words and the benchmark items found in it.

    ``documents`` needs a ``text``; its other columns are kept, unless they are
    called like an added one: ``n_words``, ``n_hit`` (words inside any
    occurring window), ``items`` (sorted item ids as strings) or
    ``contaminated``.
    """
    spark = documents.sparkSession
    windows = keep(benchmark_windows(benchmark, window, gram), "benchmark-windows")
    shared = spark.sparkContext.broadcast(_bitmap(windows))
    short = [r.length for r in windows.filter(F.col("length") < window).select("length").distinct().collect()]
    added = ["n_words", "n_hit", "items", "contaminated"]
    carried = [c for c in documents.columns if c not in ("text", "hits", "document_row", *added)]
    schema = documents.select(*carried).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for run in text.runs(batches):
            w = text.words(run["text"], text.ALPHANUMERIC, lower=True)
            doc, found = w.doc(), []
            for at, prints, whole, length in [(*_windows(w, window, gram), window), *((a, h, h, m) for m in short for a, h in [_short(w, m)])]:
                slot = prints >> np.uint64(64 - BITMAP_BITS)
                maybe = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                found.append((at[maybe], prints[maybe], whole[maybe], np.full(maybe.sum(), length, np.int32)))
            at, prints, whole, length = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(at, kind="stable")
            at = at[order]
            hits = pa.StructArray.from_arrays(
                [pa.array((at - w.first[doc[at]]).astype(np.int32)), pa.array(length[order]), pa.array(prints[order].view(np.int64)), pa.array(whole[order].view(np.int64))],
                ["start", "length", "print", "hash"],
            )
            yield pa.RecordBatch.from_arrays(
                [*(run[c] for c in carried), pa.array(w.counts()), text.lists(hits, np.bincount(doc[at], minlength=len(run)))],
                [*carried, "n_words", "hits"],
            )

    out = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), "n_words long", "hits array<struct<start int, length int, print long, hash long>>"])
    scanned = documents.select(*carried, "text").mapInArrow(scan, out).withColumn("document_row", F.monotonically_increasing_id())
    scanned = keep(scanned, "document-fingerprints")
    spans = (
        scanned.select("document_row", F.inline("hits"))
        .join(windows, ["print", "hash", "length"])
        .groupBy("document_row")
        .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
            (a["words"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("words"),
        ),
    )["words"]
    hit = spans.select("document_row", covered.alias("n_hit"), "items")
    return scanned.drop("hits").join(hit, "document_row", "left").select(
        *carried,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
