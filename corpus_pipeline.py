"""Prepare a documents table for training, stage by stage.

Texts without a language go, one document of each near-duplicate class stays,
documents with benchmark passages go, secrets are masked, and what is left is
packed into training sequences.  Each stage's result is written to the shared
folder and read again by the next.

Every stage takes any columns besides those it reads and returns them as they
were.  Null texts and texts without a letter have no language and go with the
first stage; of repeated rows, those with the least doc_id stay, all of them if
they share it.  An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, language_id, near_duplicates, packing, secrets
from eventlens.llm.queries import tokenizer_file
from eventlens.llm.storage import keep
from eventlens.sources.tables import read_table

#: Posterior that a text's best language must reach.
MIN_LANGUAGE_SCORE = 0.5


def _whole(docs: DataFrame) -> DataFrame:
    """The documents' own columns in a struct, so that their names can't clash with those of a stage."""
    return docs.select(F.struct("*").alias("document"))


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in the only column of ``ids``."""
    gone = ids.distinct().toDF("gone")
    return _whole(docs).join(gone, F.col("document.doc_id").eqNullSafe(F.col("gone")), "left_anti").select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents in which no language can be recognised."""
    model = language_id.fit(docs, tokenizer_file("piece_bpe_32k.model"))
    found = language_id.identify_languages(_whole(docs).select("document", "document.text"), model)
    return found.filter((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate class."""
    classes = near_duplicates.join_near_duplicates(docs)
    return _without(docs, classes.filter((F.col("n_links") > 0) & ~F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    found = decontaminate.find_benchmark_passages(docs.select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.filter("contaminated").select("doc_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace leaked credentials in the texts."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of permitted lengths."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
