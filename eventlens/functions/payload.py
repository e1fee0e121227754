"""Decoding the access-log payload: one JSON object ``{ip, name, occurTime}``.

The decoder is a single struct expression, so it serves batch reads, streams
and ``foreachBatch`` alike.  It classifies every payload with one reason:

``no_payload``  value is null or empty
``not_json``    not valid UTF-8, or not exactly one JSON object
``no_time``     the object has no ``occurTime`` field, or it is null
``bad_time``    ``occurTime`` is neither a JSON integer nor a JSON string
                holding an optionally signed decimal integer (spaces around
                allowed), within 64 bits

Valid payloads get ``ip`` and ``name`` (the JSON string values exactly as
sent, null when missing, null or not a string) and ``occur_ms``.

JSON is parsed with Spark's strict parser (``try_parse_json``), which rejects
single quotes, ``NaN``, comments, leading zeros and raw control characters.  That parser stops after the first complete value, so the text
is parsed wrapped in ``[...]`` and must give a one-element array: content
after the object then either breaks the array or adds elements, unless it
starts with ``]``.  Texts that contain a ``]`` are therefore parsed once more
wrapped in ``{"k": ...}``, which such content cannot close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import PADDED_SIGNED_DIGITS

NO_PAYLOAD = "no_payload"
NOT_JSON = "not_json"
NO_TIME = "no_time"
BAD_TIME = "bad_time"
REASONS = (NO_PAYLOAD, NOT_JSON, NO_TIME, BAD_TIME)

TIME_FIELD = "occurTime"

_JSON_SPACE_THEN_BRACE = r"^[ \t\n\r]*\{"


def _parsed(df: DataFrame, value: str) -> DataFrame:
    """Add the payload in an array (``_arr``) and whether it is text, begins as an object and ends with it."""
    # A repeated extra field is no fault; of a repeated field, the last counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col(value)
    text = raw.cast("string")
    return df.select(
        "*",
        (raw.isNull() | (F.length(raw) == 0)).alias("_empty"),
        (F.is_valid_utf8(text) & text.rlike(_JSON_SPACE_THEN_BRACE)).alias("_opens"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("_arr"),
        F.when(
            F.instr(text, "]") > 0, F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
        ).otherwise(F.lit(True)).alias("_closes"),
    )


def payload_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """One row per top-level field of every payload that is exactly one JSON object.

    Adds ``field`` and ``json_type`` (``string``, ``number``, ``boolean``,
    ``object``, ``array`` or ``null``) to the other columns of ``df``; of a
    repeated field, the last counts.
    """
    one = F.col("_opens") & F.col("_closes") & F.col("_arr").isNotNull() & F.try_variant_get("_arr", "$[1]", "variant").isNull()
    found = _parsed(df, value).where(one)
    found = found.select(*(c for c in df.columns if c != value), F.try_variant_get("_arr", "$[0]", "variant").alias("_object"))
    each = found.lateralJoin(df.sparkSession.tvf.variant_explode(F.col("_object").outer()))
    kind = F.schema_of_variant("value")
    json_type = (
        F.when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )
    return each.select(*(c for c in df.columns if c != value), F.col("key").alias("field"), json_type.alias("json_type"))


def decode_log_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason, ip, name, occur_ms`` decoded from the binary payload column ``value``.

    ``reason`` is null for a valid payload.  The parse results are computed
    in their own projections and referenced by name afterwards, so each
    payload is parsed once per wrapper however often the result is used.
    """
    fields = _parsed(df, value).select(
        "*",
        (F.col("_arr").isNotNull() & F.try_variant_get("_arr", "$[1]", "variant").isNull()).alias("_single"),
        F.try_variant_get("_arr", f"$[0].{TIME_FIELD}", "variant").alias("_t"),
        F.try_variant_get("_arr", "$[0].ip", "variant").alias("_ip"),
        F.try_variant_get("_arr", "$[0].name", "variant").alias("_name"),
    ).drop("_arr")
    typed = fields.select("*", F.schema_of_variant("_t").alias("_t_type"))
    # Only times sent as text are read as text.
    t_type, t_text = F.col("_t_type"), F.variant_get("_t", "$", "string")
    occur = F.when(t_type == "BIGINT", F.variant_get("_t", "$", "bigint")).when(
        (t_type == "STRING") & t_text.rlike(PADDED_SIGNED_DIGITS), F.trim(t_text).try_cast("bigint")
    )
    with_occur = typed.select("*", occur.alias("_occur"))
    one_object = F.coalesce(F.col("_opens") & F.col("_single") & F.col("_closes"), F.lit(False))
    reason = (
        F.when(F.col("_empty"), F.lit(NO_PAYLOAD))
        .when(~one_object, F.lit(NOT_JSON))
        .when(F.col("_t").isNull() | (F.col("_t_type") == "VOID"), F.lit(NO_TIME))
        .when(F.col("_occur").isNull(), F.lit(BAD_TIME))
    )
    decided = with_occur.select("*", reason.alias("reason"))

    def string_field(c: str):
        v = F.col(c)
        return F.when(F.col("reason").isNull() & (F.schema_of_variant(v) == "STRING"), F.variant_get(v, "$", "string"))

    return decided.select(
        *[c for c in df.columns],
        "reason",
        string_field("_ip").alias("ip"),
        string_field("_name").alias("name"),
        F.when(F.col("reason").isNull(), F.col("_occur")).alias("occur_ms"),
    )
