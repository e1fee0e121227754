"""Mine hard negatives: rows of another label that are almost as close to an anchor as its positives.

Vectors hold integers and a score is their inner product.  Every vector is cut
into equal segments, and each segment's mean and deviation are stored.  The
product of two segments' means, times their length, plus or minus the product
of their deviations, bounds their part of the score.  Pairs that these bounds
rule out are dropped, first with few long segments, then with more short ones;
only what is left is scored exactly.  So the result is that of scoring all
pairs.

The anchors are a query set that the caller states.  Blocks of anchors meet
blocks of rows, and a task keeps only the best partners of its anchors.

Rows without an id, label or vector, or with a null in the vector, take no
part.  Of rows with the same id, the one with the least label and vector does.
Missing places of shorter vectors count as 0.  Equal scores are ordered by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import keep

#: Segments of a vector, coarse to fine; each number divides the next.
SEGMENTS = (4, 16)
ROWS = 4096
ANCHORS = 512
#: What bounds of single precision may be off by, as a share of the vectors' lengths.
SLACK = 1e-5
NOTHING = -(2**63)

Found = tuple[np.ndarray, np.ndarray, np.ndarray]  # wants, scores and row ids


@dataclass
class Block:
    """Vectors of one block with their segments' summaries; anchors also have score ranges that they want."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summaries: list[np.ndarray]  # per entry of SEGMENTS: means times the root of the length, then deviations
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Block:
        n = len(row["ids"]) // 8
        low, high = (np.frombuffer(row[k], np.int64).reshape(n, -1) for k in ("low", "high"))
        summaries = np.frombuffer(row["summaries"], np.float32).reshape(n, -1)
        cuts = np.cumsum([2 * k for k in SEGMENTS])[:-1]
        return cls(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(n, -1), np.split(summaries, cuts, 1), low, high)


def quantized(vector: Column | str, steps: int) -> Column:
    """A vector of fractions as whole numbers of ``1 / steps``, rounded down; null if a place is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _summaries(vectors: np.ndarray) -> np.ndarray:
    out = []
    for k in SEGMENTS:
        parts = vectors.reshape(len(vectors), k, -1).astype(np.float64)
        mean = parts.mean(2)
        out += [mean * np.sqrt(parts.shape[2]), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(2))]
    return np.concatenate(out, 1).astype(np.float32)


def _pack(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Blocks of up to ``size`` of ``rows`` (id, label, vector, low, high)."""
    names = ["block", "ids", "labels", "vectors", "summaries", "low", "high"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                vectors = np.zeros((len(part), width), np.int64)
                length = part["vector"].value_lengths().to_numpy(zero_copy_only=False)
                vectors[np.arange(width) < length[:, None]] = part["vector"].flatten().to_numpy(zero_copy_only=False)
                wanted = [part[k].flatten().to_numpy(zero_copy_only=False) for k in ("low", "high")]
                numbers = [part["id"].to_numpy(), part["label"].to_numpy(), vectors, _summaries(vectors), *wanted]
                # Anchors are told apart by their block's first id.
                yield pa.RecordBatch.from_arrays([pa.array([part["id"][0].as_py()]), *(pa.array([np.ascontiguousarray(x).tobytes()]) for x in numbers)], names)

    return rows.mapInArrow(pack, "block long, ids binary, labels binary, vectors binary, summaries binary, low binary, high binary")


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products, in floating point where every partial sum fits its mantissa."""
    most = np.sqrt((a.astype(np.float64) ** 2).sum(1).max() * (b.astype(np.float64) ** 2).sum(1).max())
    if most >= 2**52:
        return a @ b.T
    kind = np.float32 if most < 2**23 else np.float64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _best(found: list[Found], most: int) -> Found:
    """The first ``most`` rows of each want."""
    want, score, row = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((row, -score, want))
    want, score, row = want[order], score[order], row[order]
    first = np.searchsorted(want, want)
    keeps = np.arange(len(want)) - first < most
    return want[keeps], score[keeps], row[keeps]


def _compare(anchors: Block, rows: Block, same_label: bool, most: int, least: np.ndarray) -> Iterator[Found]:
    """Candidates among ``rows`` for each want of the anchors; ``least`` has the scores that they must reach."""
    a, r = np.arange(len(anchors.ids)), np.arange(len(rows.ids))
    fits = ((anchors.labels[:, None] == rows.labels) == same_label) & (anchors.ids[:, None] != rows.ids)
    floor, ceiling = np.maximum(anchors.low, least).min(1), anchors.high.max(1)
    lengths = [np.sqrt((x.summaries[0].astype(np.float64) ** 2).sum(1)) for x in (anchors, rows)]
    for mine, theirs in zip(anchors.summaries, rows.summaries):
        k = mine.shape[1] // 2
        means, deviations = mine[a, :k] @ theirs[r, :k].T, mine[a, k:] @ theirs[r, k:].T
        slack = SLACK * np.outer(lengths[0][a], lengths[1][r]) + 1
        fits &= (means + deviations + slack >= floor[a, None]) & (means - deviations - slack <= ceiling[a, None])
        rest, cut = fits.any(1), fits.any(0)
        a, r, fits = a[rest], r[cut], fits[rest][:, cut]
        if not len(a):
            return
    scores = _product(anchors.vectors[a], rows.vectors[r])
    for j in range(anchors.low.shape[1]):
        inside = fits & (scores >= np.maximum(anchors.low[a, j], least[a, j])[:, None]) & (scores <= anchors.high[a, j, None])
        if len(r) > most:  # the last score that can still be among the best; rows that tie with it stay
            inside &= scores >= np.partition(np.where(inside, scores, NOTHING), len(r) - most, 1)[:, len(r) - most, None]
        x, y = np.nonzero(inside)
        yield a[x] * anchors.low.shape[1] + j, scores[x, y], rows.ids[r[y]]


def _partners(anchors: DataFrame, rows: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(anchor_id, want, place, row_id, score): each anchor's best rows, for each of its score ranges."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, int, Found]] = {}
        for batch in batches:
            for i in range(len(batch)):
                pair = {k: batch[k][i].as_py() for k in batch.schema.names}
                own = Block.read({k.removeprefix("anchor_"): v for k, v in pair.items() if k.startswith("anchor_")})
                wants, key = own.low.shape[1], pair["anchor_block"]
                known = best.get(key, (own.ids, wants, (np.zeros(0, np.int64),) * 3))[2]
                least = np.full(own.low.size, NOTHING)
                full = np.flatnonzero(np.bincount(known[0], minlength=own.low.size) == most)
                least[full] = known[1][np.searchsorted(known[0], full, "right") - 1]
                found = _compare(own, Block.read(pair), same_label, most, least.reshape(own.low.shape))
                best[key] = own.ids, wants, _best([known, *found], most)
        for ids, wants, (want, score, row) in best.values():
            yield pa.RecordBatch.from_arrays([pa.array(ids[want // wants]), pa.array((want % wants).astype(np.int32)), pa.array(row), pa.array(score)], ["anchor_id", "want", "row_id", "score"])

    anchors = keep(anchors, "negatives-anchors").withColumnsRenamed({c: f"anchor_{c}" for c in anchors.columns})
    # Each row here is a whole block, and the anchors are a query set that has to meet all rows.
    pairs = rows.crossJoin(anchors)
    found = pairs.mapInArrow(scan, "anchor_id long, want int, row_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "want").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("place", place).filter(F.col("place") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives for each anchor and positive of ``rows`` (id, label, vector: integers).

    An anchor's positives are the ``positives`` closest other rows of its label.
    For each, the ``negatives`` closest rows of other labels are returned whose
    score is at least ``percent`` of the positive's and not above it:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    whole = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).filter("id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    whole = keep(whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "negatives-rows")
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // SEGMENTS[-1]) * SEGMENTS[-1]
    anything = {"low": F.array(F.lit(NOTHING + 1)), "high": F.array(F.lit(-(NOTHING + 1)))}
    blocks = keep(_pack(whole.withColumns(anything), ROWS, width), "negatives-blocks")
    anchors = whole.filter(is_anchor)
    positive = keep(_partners(_pack(anchors.withColumns(anything), ANCHORS, width), blocks, True, positives), "negatives-positives")

    wants = positive.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("wants"))
    # Scores that an anchor lacks positives for are a range that nothing fits.
    high = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("wants", i)["score"], F.lit(NOTHING + 1)))
    low = F.transform("high", lambda p: F.when(p < 0, F.lit(-(NOTHING + 1))).otherwise(((p * percent + 99 - (p * percent + 99) % 100) / 100).cast("long")))
    ranged = anchors.join(wants, F.col("id") == F.col("anchor_id")).withColumn("high", high).withColumn("low", low)
    negative = _partners(_pack(ranged.select("id", "label", "vector", "low", "high"), ANCHORS, width), blocks, False, negatives)
    chosen = positive.select("anchor_id", (F.col("place") - 1).alias("want"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negative.join(chosen, ["anchor_id", "want"]).select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
