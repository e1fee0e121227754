"""Token ids of whole texts, encoding each distinct piece of text once per worker.

Made for vocabularies whose pre-tokenizer drops white space, parts letters from
punctuation and lower-cases A-Z, so that a text's ids are those of its pieces
in order.  Pieces are known by a 64-bit hash.  A special token's string in a
text is that token, as when the tokenizer encodes the text.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventlens.llm import text

#: Pieces a Python worker remembers between tasks, some 40 bytes each.
REMEMBERED = 2_000_000

_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
#: ASCII punctuation other than the apostrophe, which can begin a contraction.
_MARK = np.array([0x20 < b < 0x7F and not chr(b).isalnum() and b != 0x27 for b in range(256)])
_LATIN = np.array([0xC3 <= b <= 0xC5 for b in range(256)])  # lead bytes of U+00C0 to U+017F


def pieces(texts: pa.Array) -> text.Words:
    """Words cut between a Latin letter and punctuation, in lower case (A-Z)."""
    w = text.words(texts, lower=True)
    d = w.data
    if len(d) < 3:
        return w
    letter = _LETTER[d]
    # Two-byte Latin letters end here; U+00D7 and U+00F7 are signs.
    letter[1:] |= _LATIN[d[:-1]] & ~((d[:-1] == 0xC3) & ((d[1:] == 0x97) | (d[1:] == 0xB7)))
    mark = _MARK[d]
    cut = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & _LETTER[d[1:]])) + 1
    cut = cut[~np.isin(cut, w.starts[w.starts == np.r_[-1, w.ends[:-1]]], assume_unique=True)]
    starts, ends = np.concatenate([w.starts, cut]), np.concatenate([w.ends, cut])
    starts.sort()
    ends.sort()
    return text.Words(d, starts, ends, np.searchsorted(starts, np.r_[w.starts, len(d)][w.first]))


def gather(flat: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with these beginnings and lengths, one after the other."""
    return flat[np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)]


class PieceEncoder:
    """Encodes pieces with a tokenizer file and remembers their ids as flat arrays."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        # Longer strings first, as one may begin with another.
        self.pattern = "|".join(re.escape(x) for x in sorted(self.special, key=len, reverse=True))
        self.forget()

    def forget(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint16)
        self.begins = self.counts = np.zeros(0, np.int64)

    def find(self, w: text.Words) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece's ids begin in ``self.ids`` and how many they are."""
        keys, first, number = np.unique(text.word_hashes(w), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            data = w.data.tobytes()
            unseen = [data[s:e].decode() for s, e in zip(w.starts[first[new]].tolist(), w.ends[first[new]].tolist())]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(unseen, add_special_tokens=False)]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.uint32, counts.sum())
            flat = flat if flat.max(initial=0) > 0xFFFF else flat.astype(np.uint16)
            begins = np.cumsum(counts) - counts + len(self.ids)
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys, self.ids = merged[order], np.concatenate([self.ids, flat])
            self.begins, self.counts = (np.concatenate(x)[order] for x in ((self.begins, begins), (self.counts, counts)))
            at = np.searchsorted(self.keys, keys)
        return self.begins[at][number], self.counts[at][number]


    def apart(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The texts cut around special tokens, each text's first part, and each part's id if it was such a token, else -1."""
        if not self.special or not pc.any(pc.match_substring_regex(texts, self.pattern)).as_py():
            return texts, np.arange(len(texts) + 1), np.full(len(texts), -1)
        parts = [re.split(f"({self.pattern})", x or "") for x in texts.to_pylist()]
        flat = [x for own in parts for x in own]
        ids = np.array([self.special.get(x, -1) for x in flat])
        return pa.array(["" if x in self.special else x for x in flat], pa.string()), np.cumsum([0, *map(len, parts)]), ids


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in order, and how many each text has (null: none)."""
    encoder = text.once_per_worker(f"encoder {path}", lambda: PieceEncoder(path))
    parts, first, special = encoder.apart(texts)
    w = pieces(parts)
    begins, counts = encoder.find(w)
    ids, counts = gather(encoder.ids, begins, counts).astype(np.uint32), text.sums(counts, w.first)
    at = np.flatnonzero(special >= 0)
    ids = np.insert(ids, np.cumsum(counts)[at], special[at])
    counts[at] = 1
    return ids, text.sums(counts, first)


def count(texts: pa.Array, path: str) -> np.ndarray:
    """How many ids each text has."""
    encoder = text.once_per_worker(f"encoder {path}", lambda: PieceEncoder(path))
    parts, first, special = encoder.apart(texts)
    w = pieces(parts)
    return text.sums(text.sums(encoder.find(w)[1], w.first) + (special >= 0), first)
