"""Structured Streaming delivery: message stream to raw zone and error table.

One streaming query with one checkpoint reads the message topic, applies
the delivery transform to each micro-batch and writes two outputs:

* the raw zone, newline-delimited JSON under ``processing_date=YYYY-MM-DD``;
* the error table, Parquet under ``error_type=…/processing_date=…``.

Below the date, each micro-batch has a ``delivery`` partition of its own.
After a failure Spark hands out the same batch again, and dynamic partition
overwrite then replaces exactly what the first try had written, so nothing is
lost or lands twice.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions.payloads import new_sentinel
from emberlake.operators import delivery as D
from emberlake.schema import RECORD_COLUMNS, RECORD_SCHEMA, STREAM_RECORD_SCHEMA
from emberlake.session import HadoopFS

LANDED_SCHEMA = T.StructType([T.StructField("record_id", T.StringType()), *RECORD_SCHEMA, T.StructField("processing_date", T.StringType())])


def message_stream(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int = 256,
    max_bytes_per_trigger: int | None = None,
    schema=STREAM_RECORD_SCHEMA,
) -> DataFrame:
    """The message topic folder (Parquet files) as a stream.

    ``max_files_per_trigger`` or ``max_bytes_per_trigger`` cap a micro-batch,
    as the delivery buffers cap a batch by size; the trigger interval caps it
    by time.  Spark accepts one of the two caps at a time; bytes win.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    else:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def write_delivery(rows: DataFrame, folder: str, source: str, partitions: list[str], delivery: str) -> None:
    """Write one delivery's rows below ``folder``, replacing what an earlier try of it left there."""
    rows.withColumn("delivery", F.lit(delivery)).write.format(source).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partitions, "delivery").save(folder)


def start_delivery(
    messages: DataFrame,
    raw_dir: str,
    errors_dir: str,
    checkpoint: str,
    clock: Column | str = "arrival_ts",
    trigger: dict | None = None,
    only_dates: tuple[str, str] | None = None,
    query_name: str | None = None,
    encoded: bool = True,
    records_dir: str | None = None,
) -> StreamingQuery:
    """Start delivering a message stream into the raw zone and error table.

    ``trigger`` defaults to ``{"availableNow": True}`` (drain what is there
    and stop); pass ``{"processingTime": "60 seconds"}`` for a continuous
    60-second buffer.  ``clock`` is the processing time column whose UTC date
    names the partition.  With ``records_dir``, the typed records of what
    landed are also kept there, each with its ``record_id``.
    """
    spark, sentinel = messages.sparkSession, new_sentinel()
    offsets = os.path.join(checkpoint, "offsets")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The id stays with the checkpoint, so runs with other checkpoints never share a delivery.
        query = json.loads(HadoopFS(spark).read_text(os.path.join(offsets, "metadata")))["id"]
        delivery = f"{query}-{batch_id:010d}"
        delivered = D.deliver(batch, clock=clock, sentinel=sentinel, encoded=encoded)
        if only_dates is not None:
            delivered = delivered.where(F.col("processing_date").between(*only_dates))
        delivered = delivered.persist()
        try:
            write_delivery(D.raw_lines(delivered), raw_dir, "text", ["processing_date"], delivery)
            write_delivery(D.delivery_errors(delivered), errors_dir, "parquet", ["error_type", "processing_date"], delivery)
            if records_dir:
                write_delivery(D.landed_records(delivered), records_dir, "parquet", ["processing_date"], delivery)
        finally:
            delivered.unpersist()

    writer = messages.writeStream.foreachBatch(publish).option("checkpointLocation", offsets)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_raw_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw zone's JSON lines as text with their partition date."""
    return spark.read.option("basePath", raw_dir).text(os.path.join(raw_dir, "processing_date=*")).select(
        "value", F.col("processing_date").cast("string").alias("processing_date")
    )


def read_records(spark: SparkSession, records_dir: str) -> DataFrame:
    """The typed records of a delivery that kept them: ``record_id``,
    ``processing_date`` and the record fields."""
    return spark.read.schema(LANDED_SCHEMA).parquet(records_dir).select("record_id", "processing_date", *RECORD_COLUMNS)


def read_errors(spark: SparkSession, errors_dir: str) -> DataFrame:
    """The error table: ``record_id, raw, reason, error_type, processing_date``."""
    df = spark.read.option("basePath", errors_dir).parquet(os.path.join(errors_dir, "error_type=*"))
    return df.select(
        "record_id", "raw", "reason", F.col("error_type").cast("string").alias("error_type"),
        F.col("processing_date").cast("string").alias("processing_date"),
    )


def sink_counts(spark: SparkSession, raw_dir: str, errors_dir: str) -> DataFrame:
    """Rows per (sink, processing_date, error_type) in the delivery outputs."""
    fs = HadoopFS(spark)
    parts = []
    if fs.list_files(raw_dir):
        parts.append(
            read_raw_zone(spark, raw_dir).groupBy("processing_date").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("lake").alias("sink"), "processing_date", F.lit(None).cast("string").alias("error_type"), "rows")
        )
    if fs.list_files(errors_dir):
        parts.append(
            read_errors(spark, errors_dir).groupBy("processing_date", "error_type").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("errors").alias("sink"), "processing_date", F.col("error_type").cast("string"), "rows")
        )
    if not parts:
        return spark.createDataFrame([], "sink string, processing_date string, error_type string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
