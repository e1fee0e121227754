"""Identify languages with unigram piece models summed over all segmentations.

A fixed public vocabulary gives the pieces.  Each language has a probability
for every piece, fitted by expectation maximisation on its words.  A word's
likelihood is the sum over all ways to cut it into pieces, found by a forward
pass, so no single segmentation is chosen.  A text's score is the posterior
of its best language.

Texts are lower-cased and cut at ASCII characters that aren't letters.  A
null text or one without a letter gives ``und`` with score 0, and so does
every text if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlens.llm import text
from eventlens.llm.storage import share

UNDETERMINED = "und"
#: Texts of each language, about, and its most frequent words that the model is fitted on.
SAMPLE_TEXTS = 2000
SAMPLE_WORDS = 20_000
ROUNDS = 4

#: Bytes of the longest piece and of the parts that longer words are cut into.
PIECE = 12
PART = 32
_UNSEEN = 1e-7
_LETTERS = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
#: Words that a worker remembers, some 30 bytes each, and new ones that it scores at a time.
_REMEMBERED = 1_000_000
_AT_ONCE = 20_000


def _piece_hashes(data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the 1, 2, ... ``PIECE`` bytes from each place; ``first`` marks places that begin a word."""
    h = first.astype(np.uint64) + np.uint64(1)
    padded = np.concatenate([data, np.zeros(PIECE, np.uint8)])
    for k in range(PIECE):
        h = text.mix(h ^ (padded[starts + k].astype(np.uint64) + np.uint64(1)))
        yield h


class Lattice:
    """All pieces that occur in a list of words, as edges between places in them."""

    def __init__(self, w: text.Words, keys: np.ndarray, numbers: np.ndarray):
        length = w.ends - w.starts
        places = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        word, left = np.repeat(np.arange(len(length)), length), np.repeat(length, length) - places
        node = np.arange(len(places)) + word
        slots = np.zeros(1 << 20, bool)
        slots[keys >> np.uint64(44)] = True
        edges = []
        for k, h in enumerate(_piece_hashes(w.data, w.starts[word] + places, places == 0), 1):
            maybe = np.flatnonzero(slots[h >> np.uint64(44)] & (left >= k))
            at = np.minimum(np.searchsorted(keys, h[maybe]), len(keys) - 1)
            same = keys[at] == h[maybe]
            found = maybe[same]
            edges.append((places[found], node[found], node[found] + k, numbers[at[same]]))
            if k == 1:  # every byte can stand alone
                alone = np.ones(len(places), bool)
                alone[found] = False
                edges.append((places[alone], node[alone], node[alone] + 1, np.full(alone.sum(), len(keys))))
        place, self.source, self.target, self.piece = (np.concatenate(x) for x in zip(*edges))
        order = np.argsort(place, kind="stable")
        self.source, self.target, self.piece = self.source[order], self.target[order], self.piece[order]
        self.steps = np.searchsorted(place[order], np.arange(length.max(initial=0) + 1)).tolist()
        self.last = np.cumsum(length + 1) - 1
        self.begin = self.last - length

    def forward(self, p: np.ndarray) -> np.ndarray:
        """At every place, per language, the summed probability of all ways to reach it."""
        reach = np.zeros((self.last[-1] + 1, p.shape[1]))
        reach[self.begin] = 1
        for a, b in zip(self.steps, self.steps[1:]):
            # One place can be reached once from each earlier place.
            reach[self.target[a:b]] += reach[self.source[a:b]] * p[self.piece[a:b]]
        return reach

    def expected(self, p: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is used in the weighted words, over all segmentations."""
        reach = self.forward(p[:, None])[:, 0]
        rest = np.zeros(len(reach))
        rest[self.last] = weight / reach[self.last]
        out = np.zeros(len(p))
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1]):
            source, target, piece = self.source[a:b], self.target[a:b], self.piece[a:b]
            used = p[piece] * rest[target]
            rest += np.bincount(source, used, len(rest))
            out += np.bincount(piece, used * reach[source], len(p))
        return out


def _cut(w: text.Words) -> text.Words:
    """The words with those over ``PART`` bytes cut up."""
    parts = -(-(w.ends - w.starts) // PART)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(w.starts, parts) + nth * PART
    return text.Words(w.data, starts, np.minimum(starts + PART, np.repeat(w.ends, parts)), np.concatenate([[0], np.cumsum(parts)])[w.first])


def _words(texts: pa.Array) -> text.Words:
    return _cut(text.words(pc.utf8_lower(texts), _LETTERS))


@dataclass
class LanguageModel:
    """Piece probabilities, one column for each language and a last row for unseen bytes."""

    languages: list[str]
    keys: np.ndarray
    numbers: np.ndarray
    p: np.ndarray
    name: str = field(default_factory=lambda: uuid4().hex)

    def word_scores(self, w: text.Words) -> np.ndarray:
        """Per word and language, its log-likelihood; known words are remembered by the worker."""
        known = text.once_per_worker(f"language scores {self.name}", dict)
        if not known or len(known["keys"]) > _REMEMBERED:
            known.update(keys=np.zeros(0, np.uint64), scores=np.zeros((0, len(self.languages)), np.float32))
        keys, first, number = np.unique(text.word_hashes(w), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(keys, known["keys"], assume_unique=True))
        if len(new):
            scores = [known["scores"]]
            for at in range(0, len(new), _AT_ONCE):
                word = first[new[at : at + _AT_ONCE]]
                lattice = Lattice(text.Words(w.data, w.starts[word], w.ends[word], w.first), self.keys, self.numbers)
                scores.append(np.log(lattice.forward(self.p)[lattice.last]).astype(np.float32))
            merged = np.concatenate([known["keys"], keys[new]])
            order = np.argsort(merged)
            known.update(keys=merged[order], scores=np.concatenate(scores)[order])
        return known["scores"][np.searchsorted(known["keys"], keys)][number]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's best language number and its posterior probability."""
        w = _words(texts)
        scores = self.word_scores(w) if len(w.starts) else np.zeros((0, len(self.languages)))
        total = np.stack([text.sums(scores[:, k].astype(np.float64), w.first) for k in range(len(self.languages))], 1)
        best = total.argmax(1)
        return best, 1 / np.exp(total - total.max(1)[:, None]).sum(1)


def fit(labelled: DataFrame, vocabulary: str, sample_texts: int = SAMPLE_TEXTS, sample_words: int = SAMPLE_WORDS) -> LanguageModel | None:
    """Fit a model on a sample of ``labelled`` (doc_id, text, lang) that its bounds keep small.

    Per language, about ``sample_texts`` texts are chosen by their id's hash;
    of their words, the ``sample_words`` most frequent are used.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            w = _words(run["text"])
            data, doc = w.data.tobytes(), w.doc()
            found = pd.DataFrame({"lang": np.array(run["lang"].to_pylist(), object)[doc], "word": [data[a:b] for a, b in zip(w.starts.tolist(), w.ends.tolist())]})
            yield pa.RecordBatch.from_pandas(found.value_counts().reset_index(name="n"), preserve_index=False)

    labelled = labelled.filter("lang is not null and text is not null")
    # One row a language, so the texts needn't be shuffled.
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(sizes), "lang").filter(share < sample_texts / F.col("texts")).select("text", "lang")
    counted = sample.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    words = counted.withColumn("place", place).filter(F.col("place") <= sample_words).toPandas()
    if words.empty:
        return None

    processor = SentencePieceProcessor(model_file=vocabulary)
    pieces = {processor.id_to_piece(i) for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
    raw = [(x.startswith("▁"), x.removeprefix("▁").encode()) for x in sorted(pieces)]
    # Inside a word, a piece may also stand at its start.
    raw = sorted({(first, x) for begins, x in raw for first in {begins, True} if 0 < len(x) <= PIECE})
    keys = np.empty(len(raw), np.uint64)
    for size in {len(x) for _, x in raw}:
        of = [i for i, (_, x) in enumerate(raw) if len(x) == size]
        data = np.frombuffer(b"".join(raw[i][1] for i in of), np.uint8)
        hashes = list(_piece_hashes(data, np.arange(len(of)) * size, np.array([raw[i][0] for i in of])))
        keys[of] = hashes[size - 1]
    numbers = np.argsort(keys)
    keys = keys[numbers]

    languages, columns = sorted(words["lang"].unique()), []
    for language in languages:
        own = words[words["lang"] == language]
        size = own["word"].map(len).to_numpy()
        ends = np.cumsum(size)
        lattice = Lattice(text.Words(np.frombuffer(b"".join(own["word"]), np.uint8), ends - size, ends, np.array([0, len(own)])), keys, numbers)
        weight = own["n"].to_numpy(np.float64)
        p = np.full(len(keys) + 1, 1 / len(keys))
        for _ in range(ROUNDS):
            p[-1] = _UNSEEN
            used = lattice.expected(p, weight)[:-1] + 0.01
            p[:-1] = np.maximum(used / used.sum(), _UNSEEN)
        columns.append(p)
    return LanguageModel(languages, keys, numbers, np.stack(columns, 1))


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents with a ``text``; only the text is used."""
    carried = [c for c in documents.columns if c not in ("lang_pred", "score")]
    kinds = {f.name: f.dataType.simpleString() for f in documents.schema}
    shared = share(documents.sparkSession, model)  # vocabulary times languages

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        for run in text.runs(batches):
            known = pc.fill_null(pc.match_substring_regex(run["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model is None or not known.any():
                names, score = [UNDETERMINED] * len(run), np.zeros(len(run))
            else:
                best, score = model.predict(run["text"])
                names = np.where(known, np.array(model.languages, object)[best], UNDETERMINED)
            yield pa.RecordBatch.from_arrays([*(run[c] for c in carried), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], [*carried, "lang_pred", "score"])

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in carried), "lang_pred string, score double"])
    return documents.select(*carried).mapInArrow(scan, schema)
