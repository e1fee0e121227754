"""Column expressions for text: integer parsing, splitting and UTF-8 decoding.

All are built-in Spark expressions, so they run inside whole-stage code
generation and behave the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits (leading zeros allowed).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
# The same, with optional spaces around it.
PADDED_SIGNED_DIGITS = r"^ *[+-]?[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text: Column | str) -> Column:
    """Read text as a 64-bit integer after trimming spaces; null when it is not one.

    Only an optionally signed decimal integer is accepted: fractions,
    exponents, hexadecimal, ``NaN`` and values outside 64 bits give null.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))


def parse_int(text: Column | str) -> Column:
    """Read text as a 32-bit integer after trimming spaces; null when it is not one."""
    t = F.trim(_col(text))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))


def split_dropping_trailing_empty(text: Column | str, sep: str = ",") -> Column:
    """Split on a literal one-character separator the way ``String.split`` does.

    Inner empty pieces are kept and empty pieces at the end are dropped; an
    empty text gives one empty piece and a text of only separators gives
    none.  Null stays null.
    """
    t = _col(text)
    esc = "\\" + sep
    return (
        F.when(t.isNull(), F.lit(None))
        .when(t == "", F.array(F.lit("")))
        .when(t.rlike(f"^(?:{esc})+\\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(t, f"(?:{esc})+\\z", ""), esc, -1))
    )


def utf8_text(value: Column | str) -> Column:
    """Decode binary as UTF-8 text; null when the bytes are not valid UTF-8."""
    s = _col(value).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def is_utf8(value: Column | str) -> Column:
    """True when the binary value is null or valid UTF-8."""
    v = _col(value)
    return v.isNull() | F.is_valid_utf8(v.cast("string"))
