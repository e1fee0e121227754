"""Row-at-a-time transforms: parse, validate, tokenize, tag and route.

Each is a plain ``DataFrame -> DataFrame`` built from Spark expressions, so
one definition serves batch tables and streams.  Operators that reject rows
return the accepted rows; a companion ``*_rejects`` function returns the
rejected rows with a reason, for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import parse_int, parse_long, split_dropping_trailing_empty

POISON_LINE = "pk"  # the whole line that the word-count job refuses
TAG_PREFIX = "pjw-"  # the constant tag prepended by the topic job


def pair_sum(pairs: DataFrame, a: str = "a", b: str = "b", out: str = "total") -> DataFrame:
    """Add two integer columns as 64-bit integers (exact beyond 32 bits; null if either is null)."""
    return pairs.withColumn(out, F.col(a).cast("long") + F.col(b).cast("long"))


def prefix_tag(df: DataFrame, column: str = "value", prefix: str = TAG_PREFIX) -> DataFrame:
    """Prepend a constant text; null stays null."""
    return df.withColumn(column, F.concat(F.lit(prefix), F.col(column)))


def sign_split(df: DataFrame, value: str = "value") -> DataFrame:
    """Tag non-null rows with the branch ``positive`` (> 0) or ``non_positive``."""
    v = F.col(value)
    return df.where(v.isNotNull()).withColumn(
        "branch", F.when(v > 0, F.lit("positive")).otherwise(F.lit("non_positive"))
    )


def branches(df: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """The complementary branches ``value > 0`` and ``value <= 0``."""
    v = F.col(value)
    return df.where(v > 0), df.where(v <= 0)


def labelled_number(value: Column | str = "value") -> Column:
    """The integer after the first ``:`` of ``label : n``, or null.

    The piece is trimmed of spaces and read as a signed 32-bit decimal.
    """
    v = F.col(value) if isinstance(value, str) else value
    return parse_int(F.try_element_at(F.split(v, ":", -1), F.lit(2)))


def labelled_value_parse(lines: DataFrame, seq: str = "seq", value: str = "value") -> DataFrame:
    """Parsed labelled lines: ``seq, line, n``; lines that do not parse are left out."""
    return lines.select(F.col(seq).alias("seq"), F.col(value).alias("line"), labelled_number(value).alias("n")).where(
        F.col("n").isNotNull()
    )


def labelled_value_rejects(lines: DataFrame, seq: str = "seq", value: str = "value") -> DataFrame:
    """Lines that do not parse, with reason ``not_labelled_int``."""
    return lines.where(labelled_number(value).isNull()).select(
        F.col(seq).alias("seq"), F.col(value).alias("line"), F.lit("not_labelled_int").alias("reason")
    )


def odd_filter(parsed: DataFrame, n: str = "n") -> DataFrame:
    """Keep rows whose number leaves remainder 1 (truncating remainder, so negatives drop)."""
    return parsed.where(F.col(n) % 2 == 1)


def is_poison(value: Column | str = "value", poison: str = POISON_LINE) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v == F.lit(poison), F.lit(False))


def poison_guard(lines: DataFrame, value: str = "value", poison: str = POISON_LINE) -> DataFrame:
    """Lines that are not exactly the poison value (null lines pass)."""
    return lines.where(~is_poison(value, poison))


def poison_rejects(lines: DataFrame, value: str = "value", poison: str = POISON_LINE) -> DataFrame:
    """The poison lines, for the quarantine."""
    return lines.where(is_poison(value, poison)).withColumn("reason", F.lit("poison"))


class PoisonLineError(ValueError):
    """Raised by the failing mode of the poison guard."""


def fail_on_poison(lines: DataFrame, seq: str = "seq", value: str = "value", poison: str = POISON_LINE) -> DataFrame:
    """Failing mode: raise naming the first poison line's ``seq``, else return ``lines``."""
    first = lines.where(is_poison(value, poison)).agg(F.min(seq)).first()[0]
    if first is not None:
        raise PoisonLineError(f"poison line {poison!r} at seq {first}")
    return lines


def comma_tokenize(lines: DataFrame, seq: str = "seq", value: str = "value") -> DataFrame:
    """One row per comma-separated token: ``seq, pos, token`` (0-based ``pos``)."""
    return lines.select(
        F.col(seq).alias("seq"), F.posexplode(split_dropping_trailing_empty(value)).alias("pos", "token")
    )


def epoch_text_to_reading(lines: DataFrame, seq: str = "seq", value: str = "value", key: str = "a") -> DataFrame:
    """Readings ``seq, id, count, occurTime`` from epoch-millisecond text lines.

    Lines that are not a (space-padded) signed 64-bit decimal integer give no row.
    """
    t = parse_long(value)
    return lines.where(t.isNotNull()).select(
        F.col(seq).alias("seq"), F.lit(key).alias("id"), F.lit(1).alias("count"), t.alias("occurTime")
    )


def epoch_text_rejects(lines: DataFrame, seq: str = "seq", value: str = "value") -> DataFrame:
    """Lines that are not integers, with reason ``not_integer``."""
    return lines.where(parse_long(value).isNull()).select(
        F.col(seq).alias("seq"), F.col(value).alias("value"), F.lit("not_integer").alias("reason")
    )
