"""Words and word n-grams of whole Arrow text columns as numpy arrays.

Texts stay UTF-8 bytes.  A batch is cut into runs of documents of a few
megabytes, so memory doesn't follow the batch size; only a single text longer
than that makes a larger run.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 4 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of a run of documents: byte bounds in ``data`` and each document's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than documents

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def _byte_table(is_word: Callable[[int], bool]) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


SPACED = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
ALPHANUMERIC = _byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty) and where each begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut where the texts of ``column`` add up to ``size`` bytes."""
    for batch in batches:
        if not len(batch):
            continue
        length = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        run = (np.cumsum(length) - length) // size
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def words(texts: pa.Array, is_word: np.ndarray = SPACED, *, lower: bool = False) -> Words:
    """Maximal runs of word bytes in each text, optionally with A-Z lower-cased first."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    begins, finishes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A text that starts with a word byte right after another text's last word.
    joints = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]
    begins[joints] = finishes[joints] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h ^= h >> np.uint64(29)
    h *= _STEP
    return h ^ (h >> np.uint64(32))


def word_hashes(w: Words) -> np.ndarray:
    """A 64-bit hash of every word, eight bytes at a time."""
    padded = np.concatenate([w.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(w.data) + 1,), "<u8", padded.tobytes(), 0, (1,))
    left = w.ends - w.starts
    h = left.astype(np.uint64) * _STEP
    rows, at = np.arange(len(left)), w.starts
    while len(rows):
        used = np.minimum(left, 8).astype(np.uint64)
        part = eight[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - used * np.uint64(8)))
        h[rows] = mix(h[rows] ^ part)
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return h


def grams(h: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` consecutive word hashes; windows may cross documents."""
    n = len(h) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = h[:n].copy()
    for j in range(1, k):
        out *= _STEP
        out += h[j : n + j]
    return mix(out)


def gram_starts(first: np.ndarray, k: int, total: int) -> np.ndarray:
    """For each of the ``total - k + 1`` windows, whether it stays in one document."""
    ok = np.ones(max(0, total - k + 1), bool)
    for back in range(1, k):
        cut = first[1:-1] - back
        ok[cut[(cut >= 0) & (cut < len(ok))]] = False
    return ok


def sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x = np.minimum(x[: len(x) - step], x[step:]) if len(x) > step else x[:0]
        done += step
    return x


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per document, the sum of its words' values."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column with ``counts[i]`` of the values in row ``i``."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values))


def once_per_worker(name: str, make: Callable[[], object]) -> object:
    """An object that the Python worker keeps for later tasks, until an object of another name is asked for."""
    kept = sys.modules.setdefault("eventlens_worker", types.ModuleType("eventlens_worker"))
    if getattr(kept, "held", (None,))[0] != name:
        kept.held = None
        kept.held = name, make()
    return kept.held[1]
