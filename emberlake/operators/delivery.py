"""The delivery transform: stream messages to raw-zone lines and errors.

Each message is handled alone: its payload is decoded from base64 and
UTF-8, checked to be exactly one JSON value, stamped with the UTC date of
its processing clock and either re-emitted as one JSON line for the raw
zone or routed to the error table with the failing step.  The functions are
plain DataFrame transforms, applied alike to a batch table and to every
micro-batch of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from emberlake.functions import payloads as P


def deliver(messages: DataFrame, clock: Column | str = "arrival_ts", sentinel: str | None = None,
            encoded: bool = True) -> DataFrame:
    """Messages with ``text``, ``json``, ``error_type`` and ``processing_date``.

    ``clock`` is the processing time whose UTC date names the partition; by
    default the time the stream accepted the message.  ``encoded`` says the
    payload is base64 of UTF-8 (as the stream delivers it) rather than text.
    """
    clock_col = F.col(clock) if isinstance(clock, str) else clock
    checked = P.decode_and_validate(messages, "data", sentinel, encoded)
    return checked.withColumn("processing_date", P.utc_date(clock_col))


def landed_records(delivered: DataFrame) -> DataFrame:
    """Typed records of the valid messages: ``record_id``, ``processing_date``
    and the 13 record fields read by key from the JSON object."""
    valid = delivered.where(F.col("error_type").isNull()).select("record_id", "processing_date", "json")
    return P.with_record_fields(valid).drop("json")


def raw_lines(delivered: DataFrame) -> DataFrame:
    """Raw-zone lines of the valid messages: the payload on one line, all
    keys and values kept, with its ``processing_date``."""
    return delivered.where(F.col("error_type").isNull()).select(
        P.one_line(F.col("text")).alias("value"), "processing_date"
    )


def delivery_errors(delivered: DataFrame) -> DataFrame:
    """Error-table rows of the invalid messages."""
    return delivered.where(F.col("error_type").isNotNull()).select(
        "record_id",
        F.col("data").alias("raw"),
        "error_type",
        "processing_date",
        P.error_reason(F.col("error_type")).alias("reason"),
    )


def decoded_payloads(messages: DataFrame) -> DataFrame:
    """``record_id``, decoded ``text`` and the failing ``error_type``."""
    return messages.select("record_id", P.decode_payload(F.col("data")).alias("d")).select(
        "record_id", F.col("d.text").alias("text"), F.col("d.error_type").alias("error_type")
    )


def validated_payloads(messages: DataFrame, sentinel: str | None = None) -> DataFrame:
    """Shape and schema drift of every decodable payload."""
    checked = P.decode_and_validate(messages.select("record_id", "data"), "data", sentinel)
    parsed = checked.where(F.col("text").isNotNull())
    shaped = parsed.select(
        "record_id", "text", "json",
        F.col("json").isNotNull().alias("valid"),
        F.when(F.col("json").isNotNull(), P.json_kind(F.col("text"))).alias("kind"),
    )
    drift = P.key_drift(shaped)
    is_object = F.col("kind") == "object"
    return drift.select(
        "record_id", "valid", "kind",
        *[F.when(is_object, F.col(c)).alias(c) for c in ("unknown_keys", "missing_keys", "wrong_types")],
    )


def normalized_lines(messages: DataFrame, sentinel: str | None = None) -> DataFrame:
    """``record_id`` and the one-line JSON of every valid payload."""
    d = deliver(messages, sentinel=sentinel)
    return d.where(F.col("error_type").isNull()).select("record_id", P.one_line(F.col("text")).alias("line"))


def stamped(messages: DataFrame) -> DataFrame:
    """Messages with the UTC processing date of their arrival time."""
    return messages.select("record_id", "arrival_ts", P.utc_date(F.col("arrival_ts")).alias("processing_date"))


def encoded_records(records: DataFrame) -> DataFrame:
    """Stream payloads of records: key = make, base64 of UTF-8 JSON + newline."""
    line = F.concat(P.record_json(), F.lit("\n"))
    return records.select(F.col("marca").alias("partition_key"), P.encode_text(line).alias("data"))


def keyed_messages(records: DataFrame) -> DataFrame:
    """Topic messages of records: key = make, value = the record as JSON."""
    return records.select(F.col("marca").alias("partition_key"), P.record_json().alias("data"))


def transformed_batches(batches: DataFrame, sentinel: str | None = None) -> DataFrame:
    """One output record per input record of every transform invocation.

    Valid records become base64 of one JSON line plus a newline; failed ones
    keep their input data.  Every record of an invocation takes the UTC date
    of ``invoked_at`` as its partition key.
    """
    flat = batches.select(
        "invocation_id", "invoked_at", F.posexplode("records").alias("position", "r")
    ).select(
        "invocation_id", "invoked_at", F.col("position").cast("int").alias("position"),
        F.col("r.recordId").alias("recordId"), F.col("r.data").alias("data"),
    )
    d = deliver(flat, clock="invoked_at", sentinel=sentinel)
    ok = F.col("error_type").isNull()
    out_data = F.when(ok, P.encode_text(F.concat(P.one_line(F.col("text")), F.lit("\n")))).otherwise(F.col("data"))
    return d.select(
        "invocation_id", "position", "recordId",
        F.when(ok, F.lit("Ok")).otherwise(F.lit("ProcessingFailed")).alias("result"),
        "error_type", "processing_date", out_data.alias("data"),
    )

