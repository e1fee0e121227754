"""Quality rules whose thresholds follow each language and source.

Per document, one pass measures words, symbols, repeated lines and repeated
three-word windows.  The rates of all documents go into mergeable quantile
sketches per (language, source); groups too small for their own thresholds use
their language's merged sketch, then that of all documents.  A document fails a
rule if its rate lies far outside the group's middle half.

Texts are split at ASCII white space.  Null and empty texts have no words and
fail the base rule.  Null languages and sources form groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import text
from eventlens.llm.storage import keep

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

#: Each rate with the least width its middle half counts as having.
RATES = {"symbol_rate": 0.02, "duplicate_line_rate": 0.05, "repeat_rate": 0.05, "word_length": 0.5}
#: A rate fails beyond so many widths of the middle half from its nearer quartile.
FENCE = 4.0
#: Documents that a group needs for thresholds of its own.
MIN_GROUP = 200

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS = [*MEASURES, "n_lines"]
_SYMBOL = np.array([b in SYMBOLS for b in range(256)])
_FIRST_BYTE = np.array([b & 0xC0 != 0x80 for b in range(256)])
_NOT_NEWLINE = np.array([b != 0x0A for b in range(256)])


def _per_byte(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it equals another and whether it equals an earlier one of its document."""
    mixed = text.mix(keys ^ text.mix(doc.astype(np.uint64)))
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    either = later.copy()
    either[order[:-1][same]] = True
    return either, later


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` for every text; only lines with a word count."""
    w = text.words(texts)
    _, offsets = text.utf8(texts)
    h, doc = text.word_hashes(w), w.doc()
    chars = np.concatenate([[0], np.cumsum(_FIRST_BYTE[w.data])])

    inside = np.flatnonzero(text.gram_starts(w.first, 3, len(h)))
    twice, _ = _repeated(text.grams(h, 3)[inside], doc[inside])
    covered = np.zeros(len(h) + 3, bool)
    for k in range(3):
        covered[inside[twice] + k] = True

    lines = text.words(texts, _NOT_NEWLINE)
    has_word = np.searchsorted(w.starts, lines.ends) > np.searchsorted(w.starts, lines.starts)
    line_doc = lines.doc()[has_word]
    kept = text.Words(lines.data, lines.starts[has_word], lines.ends[has_word], lines.first)
    _, again = _repeated(text.word_hashes(kept), line_doc)

    return {
        "n_words": w.counts(),
        "word_chars": text.sums(chars[w.ends] - chars[w.starts], w.first),
        "n_symbols": _per_byte(_SYMBOL[w.data], offsets),
        "n_dup_lines": np.bincount(line_doc[again], minlength=len(texts)),
        "n_repeat_words": text.sums(covered[: len(h)], w.first),
        "n_lines": np.bincount(line_doc, minlength=len(texts)),
    }


def _rates() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "symbol_rate": F.col("n_symbols") / words,
        "duplicate_line_rate": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_rate": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def thresholds(measured: DataFrame, fence: float = FENCE, min_group: int = MIN_GROUP) -> DataFrame:
    """Lower and upper bound of each rate per (lang, source), from documents that pass the base rule."""
    sketches = (
        measured.filter(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.expr(f"kll_sketch_agg_double({r})").alias(r) for r in RATES))
    )
    merged = [F.sum("n").alias("n"), *(F.expr(f"kll_merge_agg_double({r})").alias(r) for r in RATES)]
    # The sketches are a fixed size; one row for each group, language and all.
    by_lang = sketches.groupBy("lang").agg(*merged)
    overall = by_lang.agg(*merged)

    def bounds(t: DataFrame, prefix: str) -> DataFrame:
        quartile = {(r, q): F.expr(f"kll_sketch_get_quantile_double({r}, {q}D)") for r in RATES for q in (0.25, 0.75)}
        out = []
        for r, least in RATES.items():
            low, high = quartile[r, 0.25], quartile[r, 0.75]
            reach = fence * F.greatest(high - low, F.lit(least))
            out.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(r))
        return t.filter("n > 0").withColumn(f"{prefix}_bounds", F.struct(*out)).drop(*RATES).withColumnRenamed("n", f"{prefix}_n")

    own, lang, every = bounds(sketches, "own"), bounds(by_lang, "lang"), bounds(overall, "all")
    lang = lang.withColumnRenamed("lang", "of_lang")
    chosen = F.when(F.col("own_n") >= min_group, F.col("own_bounds")).when(F.col("lang_n") >= min_group, F.col("lang_bounds")).otherwise(F.col("all_bounds"))
    # ``every`` is a single row.
    return own.join(lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(every)).select("lang", "source", chosen.alias("bounds"))


def judge_quality(documents: DataFrame, fence: float = FENCE, min_group: int = MIN_GROUP) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``documents`` needs ``doc_id``, ``text``, ``lang`` and ``source``.  Returns
    these without the text, plus the measures, ``base_failed``, ``failed_rules``
    and ``kept``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text.runs(batches):
            m = measure(run["text"])
            yield pa.RecordBatch.from_arrays(
                [run["doc_id"], run["lang"], run["source"], *(pa.array(m[k].astype(np.int64)) for k in COUNTS)],
                ["doc_id", "lang", "source", *COUNTS],
            )

    kinds = {f.name: f.dataType.simpleString() for f in documents.schema}
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in ("doc_id", "lang", "source")), *(f"{m} long" for m in COUNTS)])
    measured = documents.select("doc_id", "lang", "source", "text").mapInArrow(scan, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = keep(measured.withColumn("base_failed", failed).withColumns(_rates()), "quality-measures")
    # The sketches choose at random, so thresholds are written for all tasks, repeated ones too, to judge alike.
    limits = keep(thresholds(measured, fence, min_group), "quality-thresholds").withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    outside = F.array_compact(F.array(*(F.when((F.col(r) < F.col(f"bounds.{r}.low")) | (F.col(r) > F.col(f"bounds.{r}.high")), F.lit(r)) for r in RATES)))
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
        .withColumn("failed_rules", F.coalesce(outside, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("of_lang", "of_source", "bounds", "n_lines")
    )
