"""The corpus operators bound to the tables of a folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, hard_negatives, language_id, language_model, manifest, near_duplicates, packing, quality, secrets, sharding, substrings, token_blocks, warc
from eventlens.llm.storage import keep
from eventlens.plans.partitioning import spread
from eventlens.session import run_dir
from eventlens.sources.tables import read_table

#: Ends each document's token ids.
END_ID = 2


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "documents").select(*columns))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many of their words."""
    found = decontaminate.find_benchmark_passages(_documents(spark, tables_dir, "doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and the adaptive verdict of every document."""
    judged = quality.judge_quality(_documents(spark, tables_dir, "doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "failed_rules")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of four permitted lengths."""
    return packing.pack_documents(_documents(spark, tables_dir, "doc_id", "text"), tokenizer_file())


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids, written to block files and read back."""
    documents = _documents(spark, tables_dir, "doc_id", "text")
    manifest = token_blocks.write_token_files(documents, run_dir(spark, "token-files"), tokenizer_file(), END_ID)
    return token_blocks.read_token_files(manifest, with_ids=False).drop("ids")


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to a deduplicated web archive and read back."""
    pages = spread(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    manifest = keep(warc.write_archive(pages, run_dir(spark, "web-archive")), "archive-manifest")
    return warc.read_archive(manifest, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labelled = read_table(spark, tables_dir, "documents").filter(~held_out).select("doc_id", "text", "lang")
    model = language_id.fit(labelled, tokenizer_file("piece_bpe_32k.model"))
    found = language_id.identify_languages(_documents(spark, tables_dir, "doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages that occur elsewhere, and what is left."""
    kept = substrings.remove_repeated_passages(_documents(spark, tables_dir, "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate for a leaked credential in the documents, with the forest's verdict; values are shortened."""
    documents = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("document_key"), "text")
    found = secrets.scan_secrets(documents)
    return found.select(F.col("document_key").alias("doc_id"), "place", F.substring("value", 1, 4).alias("value_start"), *secrets.FEATURES, "score", "is_secret")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return near_duplicates.join_near_duplicates(_documents(spark, tables_dir, "doc_id", "text"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every document, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    training = _documents(spark, tables_dir, "doc_id", "text").filter(~held_out)
    return language_model.score_documents(_documents(spark, tables_dir, "doc_id", "text").withColumn("held_out", held_out), training)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """All documents written to shuffled shards with row counts that differ by one at most, and read back."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    written = sharding.write_shards(documents, run_dir(spark, "shards"), shards)
    text = F.coalesce(F.col("document.text"), F.lit(""))
    return written.select(
        "document.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, whose label every seventh row has shifted by one."""
    label = F.col("label").cast("long")
    label = F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label)
    rows = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), hard_negatives.quantized("embedding", 256).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("id") % 100 == 0)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked against a table in which every third text has lost its capitals."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", letters, letters.lower())).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars"]
    documents = _documents(spark, tables_dir, *columns, "text")
    leaves = documents.select("doc_id", "lang", manifest.digest(*columns, "text").alias("leaf"), manifest.digest(*columns, changed).alias("found"))
    proven = manifest.prove(leaves, group="lang", order="doc_id")
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    folded = proven.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), manifest.fold("row.found", "proof").alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
