"""Column expressions for the stream payload codecs.

A stream message carries a vehicle record as JSON text, UTF-8 encoded and
then base64 encoded.  Everything here is a native Spark expression, so
decoding, validation and re-encoding stay inside whole-stage code
generation and work the same on batch and streaming frames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F, types as T

from emberlake.functions.frames import evaluate_once
from emberlake.schema import (
    FLOAT_FIELDS, INT_FIELDS, JSON_KEYS, JSON_KEY_ORDER, RECORD_COLUMNS, TEXT_FIELDS,
)

# Standard alphabet with at most two '=' at the end.  Together with a length
# that is a multiple of 4 this is exactly strict padded base64: the last
# 4-character group then holds 4, 3 or 2 data characters.
BASE64_CHARS = r"^[A-Za-z0-9+/]*={0,2}\z"

# Spellings of infinity that Spark's JSON reader accepts besides Infinity and -Infinity.
_ODD_INFINITY = r"INF|\+Infinity"
_JSON_STRING = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"'

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_strict_base64(data) -> Column:
    """True when the text is strict padded base64 (the empty text included)."""
    data = _c(data)
    return (F.length(data) % 4 == 0) & data.rlike(BASE64_CHARS)


def decode_payload(data) -> Column:
    """Struct ``(text, error_type)`` for a base64 payload.

    ``error_type`` is ``'base64'`` if the text is not strict base64, else
    ``'utf8'`` if the bytes are not valid UTF-8, else NULL; ``text`` is the
    decoded text, or NULL exactly when there is an error.
    """
    data = _c(data)
    ok64 = is_strict_base64(data)
    raw = F.when(ok64, F.unbase64(data))
    text = F.try_validate_utf8(raw.cast("string"))
    error = F.when(~ok64 | data.isNull(), F.lit("base64")).when(text.isNull(), F.lit("utf8"))
    return F.struct(F.when(error.isNull(), text).alias("text"), error.alias("error_type"))


def new_sentinel() -> str:
    """A random marker string used to detect text after a JSON value."""
    return "end-" + uuid.uuid4().hex


def json_value(text, sentinel: str) -> Column:
    """The JSON value of ``text`` as a VARIANT, or NULL if ``text`` is not
    exactly one JSON value apart from surrounding white space.  Bare NaN,
    Infinity and -Infinity count as numbers.

    Spark's JSON reader accepts bare NaN and Infinity but ignores text after
    the first value.  Parsing ``[text, "<sentinel>"]`` instead makes trailing
    junk, a second value or an empty text a parse error, or moves the
    sentinel away from position 1.
    """
    text = _c(text)
    wrapped = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')), "variant", {"allowSingleQuotes": "false"}
    )
    odd = F.when(text.rlike(_ODD_INFINITY), F.regexp_replace(text, _JSON_STRING, "").rlike(_ODD_INFINITY)).otherwise(False)
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(sentinel)) & F.variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(ok & ~odd, F.variant_get(wrapped, "$[0]", "variant"))


def json_kind(text) -> Column:
    """Kind of a valid JSON text, told by its first non-blank character."""
    first = F.regexp_extract(_c(text), r"^[ \t\r\n]*(.)", 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )


def _key_path(key: str) -> str:
    return f"$['{key}']"


_NUMERIC_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def variant_kind(sub: Column) -> Column:
    """JSON kind of a VARIANT value: 'string', 'number', 'boolean', 'null',
    'object' or 'array'; NULL when the value is absent.  NaN and Infinity,
    which Spark keeps as doubles, are numbers."""
    return schema_kind(F.schema_of_variant(sub))


def schema_kind(schema: Column) -> Column:
    """JSON kind named by a VARIANT schema string; NULL for no schema."""
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.isin(*_NUMERIC_KINDS) | schema.startswith("DECIMAL"), F.lit("number"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def typed_field(name: str, sub: Column, kind: Column) -> Column:
    """The record field ``name`` from a VARIANT value and its JSON kind."""
    if name in TEXT_FIELDS:
        return F.when(kind == "string", F.variant_get(sub, "$", "string"))
    num = F.when(kind == "number", F.try_variant_get(sub, "$", "double"))
    return typed_number(name, num)


def typed_number(name: str, num: Column) -> Column:
    """The numeric record field ``name`` from a double: NULL for NaN, integers truncated toward zero."""
    num = F.when(~F.isnan(num), num)
    if name in INT_FIELDS:
        # Casting a double to INT truncates toward zero.
        return F.when((num > INT_MIN - 1.0) & (num < INT_MAX + 1.0), num.cast("int"))
    return num


def with_record_fields(df: DataFrame, value: str = "json", prefix: str = "") -> DataFrame:
    """Add the 13 typed record fields read by key from a JSON object VARIANT.

    A text field takes a JSON string, a numeric field a JSON number (integers
    truncated toward zero and NULL outside the INT range).  NaN, another type,
    an absent key or a non-object value give NULL.  Each key is looked up
    once and classified once, in staged projections.
    """
    keys = {name: JSON_KEYS[name] for name in RECORD_COLUMNS}
    subs = evaluate_once(df.select(
        "*", *[F.variant_get(F.col(value), _key_path(k), "variant").alias(f"_v_{n}") for n, k in keys.items()]
    ))
    kinds = evaluate_once(subs.select("*", *[F.schema_of_variant(F.col(f"_v_{n}")).alias(f"_k_{n}") for n in keys]))
    cols = []
    for name in RECORD_COLUMNS:
        col = typed_field(name, F.col(f"_v_{name}"), schema_kind(F.col(f"_k_{name}")))
        cols.append(col.alias(prefix + name))
    drop = [f"_v_{n}" for n in keys] + [f"_k_{n}" for n in keys]
    return kinds.select(*[c for c in kinds.columns if c not in drop], *cols)


def key_drift(df: DataFrame, text: str = "text", value: str = "json") -> DataFrame:
    """Add ``unknown_keys``, ``missing_keys`` and ``wrong_types`` of a JSON
    object against the record's 13 keys (in text order, respectively record
    order); NULL handling of non-objects is left to the caller."""
    keys = F.array_distinct(F.map_keys(F.from_json(F.col(text), T.MapType(T.StringType(), T.StringType()))))
    known = F.array(*[F.lit(k) for k in JSON_KEY_ORDER])
    # The schema of each field is derived once and then only compared.
    staged = evaluate_once(df.select(
        "*", keys.alias("_keys"),
        *[F.schema_of_variant(F.variant_get(F.col(value), _key_path(JSON_KEYS[n]), "variant")).alias(f"_v_{n}")
          for n in RECORD_COLUMNS],
    ))
    kinds = evaluate_once(staged.select("*", *[schema_kind(F.col(f"_v_{n}")).alias(f"_k_{n}") for n in RECORD_COLUMNS]))
    wrong = []
    for name in RECORD_COLUMNS:
        kind = F.col(f"_k_{name}")
        allowed = (kind == "string") if name in TEXT_FIELDS else (kind == "number")
        wrong.append(F.when(kind.isNotNull() & (kind != "null") & ~allowed, F.lit(JSON_KEYS[name])))
    drop = {"_keys"} | {f"_v_{n}" for n in RECORD_COLUMNS} | {f"_k_{n}" for n in RECORD_COLUMNS}
    return kinds.select(
        *[c for c in kinds.columns if c not in drop],
        F.filter("_keys", lambda k: ~F.array_contains(known, k)).alias("unknown_keys"),
        F.filter(known, lambda k: ~F.array_contains(F.col("_keys"), k)).alias("missing_keys"),
        F.filter(F.array(*wrong), lambda k: k.isNotNull()).alias("wrong_types"),
    )


def one_line(text) -> Column:
    """The JSON text on one line.

    Valid JSON cannot hold a raw line break inside a string, so every CR or LF
    is white space between tokens and may become a plain space.
    """
    return F.regexp_replace(_c(text), r"[\r\n]", " ")


def utc_date(ts) -> Column:
    """``YYYY-MM-DD`` of the UTC calendar date of a TIMESTAMP, independent of
    the session time zone (computed from epoch microseconds)."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def encode_text(text) -> Column:
    """UTF-8 then unwrapped standard base64 of a text."""
    return F.regexp_replace(F.base64(F.encode(_c(text), "UTF-8")), r"[\r\n]", "")


def record_json(prefix: str = "") -> Column:
    """The 13 record fields as one JSON object in record order, NULL written
    as JSON null and the two keys with ñ spelled as on the stream."""
    fields = [F.col(prefix + name).alias(JSON_KEYS[name]) for name in RECORD_COLUMNS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def decode_and_validate(df: DataFrame, data: str = "data", sentinel: str | None = None,
                        encoded: bool = True) -> DataFrame:
    """Add ``text``, ``json`` (VARIANT) and ``error_type`` for a payload column.

    ``error_type`` is ``'base64'``, ``'utf8'`` or ``'json'`` for an invalid
    payload and NULL for a valid one.  With ``encoded=False`` the payload is
    JSON text already (as the CSV producer publishes it) and only the JSON
    check applies.  An object may repeat a key; its last value counts, which
    the session's setting for VARIANT values is set to allow.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = sentinel or new_sentinel()
    if encoded:
        dec = decode_payload(data)
    else:
        dec = F.struct(F.col(data).alias("text"), F.lit(None).cast("string").alias("error_type"))
    decoded = evaluate_once(df.select("*", dec.alias("_dec")))
    decoded = evaluate_once(decoded.select(*df.columns, F.col("_dec.text").alias("text"), F.col("_dec.error_type").alias("_err")))
    parsed = evaluate_once(decoded.select("*", json_value(F.col("text"), sentinel).alias("json")))
    error = F.coalesce(F.col("_err"), F.when(F.col("text").isNotNull() & F.col("json").isNull(), F.lit("json")))
    return evaluate_once(parsed.select(*df.columns, "text", "json", error.alias("error_type")))


ERROR_REASONS = {
    "base64": "payload is not strict padded base64",
    "utf8": "decoded payload bytes are not valid UTF-8",
    "json": "decoded payload is not exactly one JSON value",
}


def error_reason(error_type) -> Column:
    """Readable message for an error type."""
    expr = F.lit(None).cast("string")
    for k, v in ERROR_REASONS.items():
        expr = F.when(_c(error_type) == k, F.lit(v)).otherwise(expr)
    return expr
