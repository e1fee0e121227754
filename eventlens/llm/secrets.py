"""Find leaked credentials, with a random forest that removes false positives.

Candidates are long strings of key characters with a digit.  The forest sees a
candidate's length, how its characters change between kinds, how much of it
the corpus's frequent words cover, whether it belongs to a path or address,
and whether neighbouring words speak of credentials or of digests.  It learns
from labelled findings.  Everything runs as DataFrame operations.

A null or empty text has no candidates.  Repeated rows give each finding once
per row.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import keep
from eventlens.session import run_dir

CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"
SPACE = r"[\x20\x09-\x0D]+"
#: What an address or path ends at, besides a space.
ENCLOSING = r"[\"'`,;<>(){}\[\]|]"
CREDENTIAL = r"(?i)(key|token|secret|passw|pwd|auth|credential|bearer)"
DIGEST = r"(?i)(sha-?\d|md5|hash|digest|checksum|commit|revision|etag|uuid|fingerprint)"
#: An assignment right before the candidate or the parts that dots join to it, with the assigned name.
ASSIGNED = r"([\w.\-]*)[\"'`]?\s{0,3}[=:]\s{0,3}[\"'`]?(?:\w[\w+/\-]*\.){0,2}$"
#: How the credentials of well-known services begin, as these publish it.
ISSUED = r"^(AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abeoprs]-|[prs]k_(live|test)_|npm_|pypi-|dop_v1_|eyJ)"
NEIGHBOURS = 3

#: The forest is fitted on about so many labelled findings.
LABELLED = 20_000
#: Occurrences that make a word of the corpus count as a dictionary word.
FREQUENT = 100
FEATURES = ["length", "transitions", "digits", "distinct_characters", "dictionary_share", "in_path", "credential_words", "digest_words"]
MASK = "<secret>"


def find_candidates(documents: DataFrame) -> DataFrame:
    """One row per candidate of ``documents`` (document_key, text): its word's place, its number in the word, value and context.

    ``before`` is the text before it, back to ``NEIGHBOURS`` words or, within
    its word, as many other matches; ``address`` is what it stands in without
    a space, quote, comma or bracket.
    """
    words = documents.filter(F.col("text").rlike(CANDIDATE)).select("document_key", F.explode(F.array(F.split("text", SPACE))).alias("words"))

    def matches(word: Column, place: Column) -> Column:
        first = F.greatest(place - NEIGHBOURS, F.lit(0))
        before = F.array_join(F.slice("words", first + 1, place - first), " ")
        found = F.struct(place.alias("place"), before.alias("words_before"), F.regexp_extract_all(word, F.lit(CANDIDATE), F.lit(0)).alias("values"), F.split(word, CANDIDATE).alias("gaps"))
        return F.when((F.length(word) >= 16) & word.rlike(CANDIDATE) & word.rlike("[0-9]"), found)

    def candidate(value: Column, part: Column) -> Column:
        first = F.greatest(part - NEIGHBOURS, F.lit(0))
        earlier = F.zip_with(F.slice("gaps", first + 1, part - first), F.slice("values", first + 1, part - first), lambda gap, value: F.concat(gap, value))
        inside = F.concat(F.array_join(earlier, ""), F.get("gaps", part))
        before = F.concat_ws(" ", F.when(first == 0, F.col("words_before")), inside)
        address = F.concat(F.element_at(F.split(inside, ENCLOSING), -1), value, F.element_at(F.split(F.get("gaps", part + 1), ENCLOSING), 1))
        return F.when(value.rlike("[0-9]"), F.struct(part.alias("part"), value.alias("value"), before.alias("before"), address.alias("address")))

    found = words.select("document_key", F.inline(F.array_compact(F.transform("words", matches))))
    return found.select("document_key", "place", F.inline(F.array_compact(F.transform("values", candidate))))


def frequent_words(documents: DataFrame, least: int = FREQUENT) -> DataFrame:
    """Words of four letters or more that occur so often in all texts."""
    words = documents.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("dictionary_word")).filter(F.length("dictionary_word") >= 4)
    return words.groupBy("dictionary_word").count().filter(F.col("count") >= least).select("dictionary_word")


def describe(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the columns in ``FEATURES`` to candidates."""
    value, length = F.col("value"), F.length("value")
    candidates = keep(candidates.withColumn("finding", F.xxhash64("document_key", "place", "part")), "secret-candidates")
    parts = candidates.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{4,})"))).alias("part"))
    covered = parts.join(dictionary, F.col("part") == F.col("dictionary_word")).groupBy("value").agg(F.sum(F.length("part")).alias("covered"))
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    return candidates.join(covered, "value", "left").withColumns(
        {
            "length": length.cast("double"),
            "transitions": F.regexp_count(value, F.lit(changes)) / length,
            "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
            "distinct_characters": F.size(F.array_distinct(F.split(value, ""))).cast("double"),
            "dictionary_share": F.coalesce(F.col("covered") / length, F.lit(0.0)),
            "in_path": F.col("address").rlike(r"://|\.\w{2,4}\b").cast("double"),
            "credential_words": F.regexp_count("before", F.lit(CREDENTIAL)).cast("double"),
            "digest_words": F.regexp_count("before", F.lit(DIGEST)).cast("double"),
        }
    )


def label_by_evidence(findings: DataFrame) -> DataFrame:
    """Label findings for want of reviewed ones, by evidence that is no feature: how a value begins and whether it is assigned.

    A value that begins as a known service's credentials is a secret, and so is
    one assigned to any name but that of a digest.  What stands in running text
    is none, and neither is a number.  An assigned path or address may be either, so it has no label.
    """
    name = F.regexp_extract("before", ASSIGNED, 1)
    assigned = F.col("before").rlike(ASSIGNED)
    label = F.when(F.col("value").rlike(ISSUED), 1.0).when(~assigned | name.rlike(DIGEST) | ~F.col("value").rlike("[A-Za-z]"), 0.0).when(F.col("in_path") == 0, 1.0)
    return findings.withColumn("label", label)


def fit_forest(labelled: DataFrame, bound: int = LABELLED) -> Transformer | float:
    """A forest from findings with ``FEATURES`` and a ``label`` (1: secret); the only label if just one occurs, and 1 if none does.

    Of more than ``bound`` findings, about so many are chosen by their value's hash.
    """
    labelled = labelled.filter("label is not null")
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return min(sizes, default=1.0)
    share = F.pmod(F.xxhash64("value", "finding"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.filter(share < F.lit(float(bound)) / F.greatest(F.lit(bound), F.when(F.col("label") == 1, 2 * sizes.get(1.0, 0)).otherwise(2 * sizes.get(0.0, 0))))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample.select(*FEATURES, "label"))
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7).fit(assembled)
    # A stored forest has no training summary, which would tie the tasks to this session.
    folder = run_dir(labelled.sparkSession, "secret-forest")
    forest.write().save(folder)
    return RandomForestClassificationModel.load(folder)


def judge(findings: DataFrame, forest: Transformer | float, threshold: float = 0.5) -> DataFrame:
    """Add ``score`` and ``is_secret``; in place of a forest, one score may hold for all findings."""
    if isinstance(forest, float):
        return findings.withColumn("score", F.lit(forest)).withColumn("is_secret", F.lit(forest >= threshold))
    scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings))
    return scored.withColumn("score", vector_to_array("probability")[1]).withColumn("is_secret", F.col("score") >= threshold).drop("features", "rawPrediction", "probability", "prediction")


def scan_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All findings of ``documents`` (document_key, text) with their score and verdict.

    ``labelled`` has reviewed findings with ``FEATURES``, ``value``,
    ``finding`` and ``label``; without it, labels come from ``label_by_evidence``.
    """
    findings = keep(describe(find_candidates(documents), frequent_words(documents)), "secret-findings")
    forest = fit_forest(labelled if labelled is not None else label_by_evidence(findings))
    return judge(findings, forest)


def mask_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``MASK``; nothing else changes."""
    # The documents' own columns stay in a struct, so their names can't clash with those used here.
    keyed = documents.select(F.xxhash64("text").alias("document_key"), F.struct("*").alias("document"))
    secrets = scan_secrets(keyed.select("document_key", F.col("document.text").alias("text")), labelled).filter("is_secret")
    # Longer values first, as one may contain another.
    values = secrets.groupBy("document_key").agg(F.collect_set(F.struct(-F.length("value"), "value")).alias("secret_values"))
    masked = F.aggregate(F.array_sort("secret_values"), F.col("document.text"), lambda text, s: F.replace(text, s["value"], F.lit(MASK)))
    text = F.when(F.col("secret_values").isNull(), F.col("document.text")).otherwise(masked)
    return keyed.join(values, "document_key", "left").select(F.col("document").withField("text", text).alias("document")).select("document.*")
