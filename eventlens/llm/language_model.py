"""Score whole texts with a gated recurrent language model and with word counts.

The corpus's word counts, over all training documents, give a smoothed unigram
score, and their head is the recurrent model's vocabulary.  The recurrent model
predicts each word's class, then the word within its class.  It is fitted by
truncated backpropagation: first on a small sample, then on all training
documents in parallel, with the tasks' weights averaged after each round.  It
reads a text window by window with its state carried on, so a score covers the
whole text.

Texts are lower-cased (A-Z) and split at ASCII white space; each ends with an
end token, which is all that a null or empty text has.  Words outside the
vocabulary get their share of such words if training has them, and are else
spelled byte by byte.  Words are known by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import text
from eventlens.llm.storage import keep, share

#: The end token's place among word hashes.
END = np.uint64(0)
CLASSES = 32
VOCABULARY = CLASSES * CLASSES
HIDDEN = 24
#: Steps that gradients go back, and that texts are read at a time.
STEPS = 16
#: Words that scoring predicts at a time, and bytes of text that it reads in parallel.
TOGETHER = 1 << 15
SCORED_BYTES = 8 << 20
#: Documents, about, that the recurrent model starts from, and its updates on them.
SAMPLE = 3000
UPDATES = 400
STREAMS = 64
#: Each round trains on its share of all documents, with so many tokens at a time.
#: These make about ``ROUND_UPDATES`` updates or more, from parallel streams between the two bounds.
ROUNDS = 4
ROUND_UPDATES = 100
ROUND_STREAMS = (8, 256)
ROUND_TOKENS = 1 << 20
#: Adam's rate in the first round; later rounds have a half, a third and so on.
RATE = 0.005
#: Tasks whose weights one task adds up, and sums that the driver takes.
MERGED = 64
#: Most frequent words whose counts every task has; those of others are joined.
COMMON = 200_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, written into ``x``."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The log-probability of each target, and all values' exponentials with their sums."""
    x = states @ weights
    x += bias
    # States lie between -1 and 1, so small weights can't overflow.
    if np.abs(weights).sum(0).max() + np.abs(bias).max() > 80:
        x -= x.max(1, keepdims=True)
    picked = x[np.arange(len(x)), target]
    np.exp(x, out=x)
    total = x @ np.ones(x.shape[1], x.dtype)
    return picked - np.log(total), x, total


class RecurrentModel:
    """A gated recurrent unit with a class-factored softmax over ``VOCABULARY`` word numbers."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        shapes = {"inputs": (VOCABULARY, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN, CLASSES), "words": (CLASSES, HIDDEN, CLASSES)}
        self.weights = {k: rng.normal(0, 0.1, v).astype(np.float32) for k, v in shapes.items()}
        self.weights |= {"class_bias": np.zeros(CLASSES, np.float32), "word_bias": np.zeros((CLASSES, CLASSES), np.float32)}

    def start_from(self, counts: np.ndarray) -> None:
        """Set the biases so that, before fitting, words have the shares of ``counts`` (one more each)."""
        table = counts.reshape(CLASSES, CLASSES) + 1.0
        self.weights["class_bias"] = np.log(table.sum(1) / table.sum()).astype(np.float32)
        self.weights["word_bias"] = np.log(table / table.sum(1, keepdims=True)).astype(np.float32)

    def read(self, ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """States after each row of ``ids`` (steps, texts), and what backpropagation needs."""
        inputs, recurrent = self.weights["inputs"], self.weights["state"]
        states, kept = np.empty((len(ids), *state.shape), state.dtype), []
        for t, now in enumerate(ids):
            x, u = inputs[now], state @ recurrent
            gates = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = reset * u[:, 2 * HIDDEN :]
            new += x[:, 2 * HIDDEN :]
            np.tanh(new, out=new)
            kept.append((state, u[:, 2 * HIDDEN :], hold, reset, new))
            state = np.subtract(state, new, out=states[t])
            state *= hold
            state += new
        return states, kept

    def predict(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None) -> np.ndarray:
        """Natural log-probability of each target; with ``gradients``, also fills these and replaces ``states`` by theirs."""
        w, group, member = self.weights, targets // CLASSES, targets % CLASSES
        out, error, total = _softmax(states, w["classes"], w["class_bias"], group)
        back = None
        if gradients is not None:
            error /= total[:, None]
            error[np.arange(len(targets)), group] -= 1
            gradients["classes"], gradients["class_bias"] = states.T @ error, error.sum(0)
            back = error @ w["classes"].T
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[k] : cuts[k + 1]]
            inside, error, total = _softmax(states[own], w["words"][k], w["word_bias"][k], member[own])
            out[own] += inside
            if back is not None:
                error /= total[:, None]
                error[np.arange(len(own)), member[own]] -= 1
                gradients["words"][k], gradients["word_bias"][k] = states[own].T @ error, error.sum(0)
                back[own] += error @ w["words"][k].T
        if back is not None:
            states[:] = back
        return out

    def gradients(self, ids: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[float, dict, np.ndarray]:
        """Loss and gradients of one window (steps, texts), and the state after it."""
        states, kept = self.read(ids, state)
        last, found = states[-1].copy(), {k: np.zeros_like(v) for k, v in self.weights.items()}
        # ``kept`` refers to the states, which predict replaces by their gradients.
        errors_at = states.copy()
        loss = -float(self.predict(errors_at.reshape(-1, HIDDEN), targets.ravel(), found).sum())
        after, recurrent, errors = np.zeros_like(state), self.weights["state"], []
        for t in range(len(ids) - 1, -1, -1):
            before, u, hold, reset, new = kept[t]
            d = errors_at[t] + after
            d_new = d * (1 - hold) * (1 - new * new)
            error = np.concatenate([d * (before - new) * hold * (1 - hold), d_new * u * reset * (1 - reset), d_new], 1)
            errors.append(error.copy())
            error[:, 2 * HIDDEN :] *= reset
            found["state"] += before.T @ error
            after = d * hold + error @ recurrent.T
        read = ids[::-1].ravel()
        order = np.argsort(read, kind="stable")
        words, begins = np.unique(read[order], return_index=True)
        found["inputs"][words] = np.add.reduceat(np.concatenate(errors)[order], begins)
        return loss, found, last

    def fit(self, stream: np.ndarray, updates: int | None = None, rate: float = 0.01, streams: int = STREAMS) -> None:
        """Adam updates on consecutive windows of parallel streams cut from ``stream``; without ``updates``, one pass over all of it."""
        total = len(stream) - 1
        if total < 1:
            return
        streams = min(streams, max(1, total // STEPS))
        length = -(-total // streams)
        # The last stream is filled up from the beginning.
        ids, targets = (np.resize(x, (streams, length)).T for x in (stream[:-1], stream[1:]))
        updates = updates or -(-length // STEPS)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        state, at = np.zeros((streams, HIDDEN), np.float32), 0
        for step in range(1, updates + 1):
            if at >= length:
                state, at = np.zeros_like(state), 0
            now = ids[at : at + STEPS]
            _, found, state = self.gradients(now, targets[at : at + STEPS], state)
            at += STEPS
            for k, g in found.items():
                g /= now.size / 8
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                self.weights[k] -= rate * (1 - step / (updates + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)

    def score(self, ids: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
        """Natural log-probability of each text; its ids lie between two entries of ``first`` and end with ``end``."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        begins, size = first[:-1][order], size[order]
        previous = np.concatenate([[end], ids[:-1]])
        previous[first[:-1]] = end
        state, out = np.zeros((len(size), HIDDEN), np.float32), np.zeros(len(size))
        held, waiting = [], 0
        longest = int(size.max(initial=0))
        for at in range(0, longest, STEPS):
            live = int(np.searchsorted(-size, -at))
            place = begins[:live] + at + np.arange(STEPS)[:, None]
            real = at + np.arange(STEPS)[:, None] < size[:live]
            place = np.where(real, place, begins[:live])
            states, _ = self.read(previous[place], state[:live])
            state = states[-1]
            held.append((np.broadcast_to(np.arange(live), place.shape)[real], states[real], ids[place[real]]))
            waiting += len(held[-1][0])
            # Late windows have few texts left, so words are predicted from many windows at once.
            if waiting >= TOGETHER or at + STEPS >= longest:
                row, read, targets = (np.concatenate(x) for x in zip(*held))
                out += np.bincount(row, self.predict(read, targets), len(size))
                held, waiting = [], 0
        result = np.empty_like(out)
        result[order] = out
        return result


@dataclass
class CorpusModel:
    """What the scoring tasks share; its size is bounded by ``COMMON`` and ``VOCABULARY``."""

    words: np.ndarray  # sorted hashes of the most frequent words
    counts: np.ndarray
    numbers: np.ndarray  # their numbers in the recurrent model; VOCABULARY - 1 for others
    shares: np.ndarray  # log10 of their shares among tokens outside the vocabulary
    rare: float  # log10 of the share of a word seen once, which is also left for all unseen ones
    spelling: np.ndarray  # log10 of each byte's share, and of a word's end
    recurrent: RecurrentModel

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's place among the frequent words, and whether it is one."""
        at = np.minimum(np.searchsorted(self.words, h), len(self.words) - 1)
        return at, self.words[at] == h


def _tokens(texts: pa.Array) -> tuple[text.Words, np.ndarray, np.ndarray]:
    """Words, all tokens' hashes with ends, and each document's first token."""
    w = text.words(texts, lower=True)
    return w, np.insert(text.word_hashes(w), w.first[1:], END), w.first + np.arange(len(w.first))


def fit(documents: DataFrame, sample: int = SAMPLE) -> tuple[DataFrame, CorpusModel, int, int]:
    """Learn from ``documents`` (doc_id, text): all word counts, the model, the tokens and the distinct ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            w, h, _ = _tokens(run["text"])
            word, n = np.unique(h, return_counts=True)
            letters = np.append(np.bincount(w.data, minlength=256), len(w.starts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(word.view(np.int64), np.arange(257))), pa.array(np.arange(len(word) + 257) >= len(word)), pa.array(np.append(n, letters))],
                ["word", "is_letter", "n"],
            )

    counted = keep(documents.select("text").mapInArrow(count, "word long, is_letter boolean, n long").groupBy("word", "is_letter").agg(F.sum("n").alias("n")), "word-counts")
    counts = counted.filter("NOT is_letter").select("word", "n")
    total, distinct, texts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == 0, F.col("n"))), F.lit(0))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    if END not in words:
        words, n = np.append(END, words), np.append(0, n)
    numbers = np.minimum(np.arange(len(words)), VOCABULARY - 1)
    if numbers[words == END][0] == VOCABULARY - 1:
        numbers[words == END] = 0
    order = np.argsort(words)
    outside = max(1, total - n[numbers < VOCABULARY - 1].sum())
    letters = np.ones(257)
    for letter, _, times in counted.filter("is_letter").collect():
        letters[letter] += times
    model = CorpusModel(words[order], n[order], numbers[order], np.log10(np.maximum(n[order], 1) / (outside + 1)), -math.log10(outside + 1), np.log10(letters / letters.sum()), RecurrentModel())

    own = np.bincount(numbers, n, VOCABULARY)
    own[-1] = outside
    model.recurrent.start_from(own)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            at, known = model.find(_tokens(run["text"])[1])
            ids = np.where(known, model.numbers[at], VOCABULARY - 1).astype(np.int16)
            yield pa.RecordBatch.from_arrays([pa.array(range(ROUNDS), pa.int32()), pa.array([x.tobytes() for x in np.array_split(ids, ROUNDS)], pa.binary())], ["round", "ids"])

    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    rows = documents.filter(share < F.lit(sample / max(1, texts))).select("text").mapInArrow(encode, "round int, ids binary").toPandas()
    stream = np.frombuffer(b"".join(rows["ids"]), np.int16).astype(np.int64)
    if len(stream) > STREAMS * STEPS:
        model.recurrent.fit(stream, UPDATES)
    encoded = keep(documents.select("text").mapInArrow(encode, "round int, ids binary"), "training-tokens")
    for k in range(ROUNDS):
        train_round(model.recurrent, encoded.filter(F.col("round") == k).select("ids"), int(model.numbers[model.words == END][0]), RATE / (k + 1))
    return counts, model, int(total), int(distinct)


def train_round(model: RecurrentModel, encoded: DataFrame, end: int, rate: float) -> None:
    """Train copies of ``model`` on all ``ids``, one in each task, and give it their average, weighted by tokens."""

    def learn(own: RecurrentModel, held: list[np.ndarray], size: int) -> None:
        own.fit(np.concatenate([[end], *held]), rate=rate, streams=int(np.clip(size // (STEPS * ROUND_UPDATES), *ROUND_STREAMS)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, size, seen = deepcopy(model), [], 0, 0
        for ids in (x for batch in batches for x in batch["ids"].to_pylist()):
            held.append(np.frombuffer(ids, np.int16))
            size += len(held[-1])
            if size >= ROUND_TOKENS:
                learn(own, held, size)
                held, size, seen = [], 0, seen + size
        if size:
            learn(own, held, size)
        if seen + size:
            weights = np.concatenate([v.ravel() for v in own.weights.values()]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([seen + size]), pa.array([(weights * (seen + size)).tobytes()])], ["tokens", "weights"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, weights = 0, np.zeros(sum(v.size for v in model.weights.values()))
        for batch in batches:
            for n, more in zip(batch["tokens"].to_pylist(), batch["weights"].to_pylist()):
                tokens += n
                weights += np.frombuffer(more)
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([weights.tobytes()])], ["tokens", "weights"])

    kinds = "tokens long, weights binary"
    trained, parts = encoded.mapInArrow(train, kinds), encoded.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // MERGED)
        trained = trained.repartition(parts).mapInArrow(add, kinds)
        if parts <= MERGED // 8:
            break
    parts = trained.toPandas()
    if len(parts):
        average, at = sum(map(np.frombuffer, parts["weights"])) / parts["tokens"].sum(), 0
        for k, v in model.weights.items():
            model.weights[k] = average[at : at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size


def score_documents(documents: DataFrame, training: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add to ``documents`` (with a ``text``) their tokens and log10 probabilities, learned from ``training``.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigrams) and ``score`` (recurrent model); drops the text.
    """
    counts, model, total, distinct = fit(training, sample)
    shared = share(documents.sparkSession, model)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    carried = [c for c in documents.columns if c not in ("text", "document_row", "common_known", "common_log", "rare", *added)]
    kinds = {f.name: f.dataType.simpleString() for f in documents.schema}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        for run in text.runs(batches, size=SCORED_BYTES):
            w, h, first = _tokens(run["text"])
            at, known = model.find(h)
            n, doc = np.where(known, model.counts[at], 0), np.repeat(np.arange(len(run)), np.diff(first))
            ids = np.where(known, model.numbers[at], VOCABULARY - 1)
            spelled = np.concatenate([[0.0], np.cumsum(model.spelling[w.data])])
            spelled = np.insert(spelled[w.ends] - spelled[w.starts] + model.spelling[256] + model.rare, w.first[1:], 0.0)
            spelled = np.where(known, model.shares[at], spelled)
            # Words that are not among the frequent ones count as unseen until they are joined.
            score = model.recurrent.score(ids, first, int(model.numbers[0])) / math.log(10) + text.sums(np.where(ids == VOCABULARY - 1, spelled, 0.0), first)
            rare = _distinct(doc[~known], h[~known])
            yield pa.RecordBatch.from_arrays(
                [
                    *(run[c] for c in carried),
                    pa.array(np.diff(first)),
                    pa.array(text.sums(n > 0, first)),
                    pa.array(text.sums(np.log10(n + 1.0), first)),
                    pa.array(score),
                    text.lists(pa.StructArray.from_arrays([pa.array(rare[1].view(np.int64)), pa.array(rare[2].astype(np.int32)), pa.array(spelled[~known][rare[3]])], ["word", "times", "spelled"]), np.bincount(rare[0], minlength=len(run))),
                ],
                [*carried, "n_tokens", "common_known", "common_log", "score", "rare"],
            )

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in carried), "n_tokens long, common_known long, common_log double, score double, rare array<struct<word long, times int, spelled double>>"])
    scored = keep(documents.select(*carried, "text").mapInArrow(scan, schema).withColumn("document_row", F.monotonically_increasing_id()), "model-scores")
    rare = (
        scored.select("document_row", F.inline("rare"))
        .join(counts, "word")
        .groupBy("document_row")
        .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_log"), F.sum(F.col("times") * (F.log10("n") + model.rare - F.col("spelled"))).alias("rare_score"))
    )
    return scored.drop("rare").join(rare, "document_row", "left").select(
        *carried,
        "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def _distinct(doc: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Documents, hashes, numbers and first places of each document's distinct hashes."""
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    begins = np.ones(len(h), bool)
    begins[1:] = (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])
    at = np.flatnonzero(begins)
    return doc[at], h[at], np.diff(np.append(at, len(h))), order[at]
