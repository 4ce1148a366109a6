"""Streaming jobs run to the end of the message topic.

Each job reads ``stream_records`` as a stream (the table may be one file or a
folder of files), runs with ``availableNow`` until the input is drained, and
returns its output read back from the job's folder under the session's
shared checkpoint root.
"""

from __future__ import annotations

import os
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from emberlake.functions.payloads import utc_date
from emberlake.operators import reports as R
from emberlake.plans.lake_reports import conform_lake
from emberlake.schema import DATABASE
from emberlake.session import work_dir
from emberlake.sources import catalog as K
from emberlake.streaming import delivery as SD
from emberlake.streaming import stateful as S

# Braces make the path a pattern, which a stream follows to one file as well as to a folder.
STREAM_TABLE = "{stream_records.parquet}"


def topic_stream(spark: SparkSession, root: str, **caps) -> DataFrame:
    """``stream_records`` of ``root`` as a stream."""
    return SD.message_stream(spark, os.path.join(root, STREAM_TABLE), **caps)


def deliver_to_lake(spark: SparkSession, messages: DataFrame, work: str, **kw) -> dict:
    """Drain a message stream into ``work``'s raw zone and error table."""
    paths = {k: os.path.join(work, k) for k in ("raw", "errors", "checkpoint")}
    q = SD.start_delivery(messages, paths["raw"], paths["errors"], paths["checkpoint"], **kw)
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(str(q.exception()))
    return paths


def deliver_stream_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the stream into a raw zone and an error table, and return the
    typed records of what landed.  Raw-zone lines hold only the message, so
    delivery keeps the records with their ids beside it."""
    work = work_dir(spark, "delivery-lake")
    records = os.path.join(work, "records")
    deliver_to_lake(spark, topic_stream(spark, root), work, records_dir=records)
    return SD.read_records(spark, records)


def report_delivered_zone(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Deliver the stream, register the raw zone it lands, and report on that
    table by make, vehicle class and model year.

    Each report is written as its own Parquet table, replacing an earlier run.
    Returns all of them, one row per ``report`` and group (``grupo``).
    """
    work = work_dir(spark, "delivered-zone")
    paths = deliver_to_lake(spark, topic_stream(spark, root), work)
    zone = K.discover_json_lake(spark, paths["raw"], database, "delivered_fuel_data")
    records = conform_lake(spark.table(zone))
    found = []
    for report, key in (("by_make", "marca"), ("by_vehicle_class", "clase_vehiculo"), ("by_model_year", "anio")):
        out = os.path.join(work, "processed", report)
        R.zone_report(records, key).coalesce(1).write.mode("overwrite").parquet(out)
        name = K.register_table(spark, f"{database}.delivered_{report}", out, "parquet")
        found.append(spark.table(name).select(F.lit(report).alias("report"), "*"))
    return reduce(DataFrame.unionByName, found)


def deliver_stream_to_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Run delivery as a stream and read the raw zone back: one line per
    landed message with the date partition it was written under."""
    paths = deliver_to_lake(spark, topic_stream(spark, root), work_dir(spark, "delivery-raw"))
    return SD.read_raw_zone(spark, paths["raw"])


def route_delivery_errors(spark: SparkSession, root: str) -> DataFrame:
    """Run delivery as a stream and read its error table back."""
    paths = deliver_to_lake(spark, topic_stream(spark, root), work_dir(spark, "delivery"))
    return SD.read_errors(spark, paths["errors"]).select("record_id", "raw", "error_type", "processing_date", "reason")


def restart_delivery(spark: SparkSession, topic_dir: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Stop delivery after its first committed micro-batch, restart it on
    the same checkpoint and folders until the input ends, restart once more
    with no new input, and count the rows of every output slice."""
    raw, errors, ckpt = (os.path.join(work, k) for k in ("raw", "errors", "checkpoint"))
    q = SD.start_delivery(SD.message_stream(spark, topic_dir, max_files_per_trigger=files_per_batch), raw, errors, ckpt)
    while q.isActive and not [p for p in q.recentProgress if p.get("batchId", -1) >= 0 and p.get("numInputRows", 0) > 0]:
        time.sleep(0.05)
    q.stop()
    for _ in range(2):
        q = SD.start_delivery(SD.message_stream(spark, topic_dir, max_files_per_trigger=files_per_batch), raw, errors, ckpt)
        q.awaitTermination()
    return SD.sink_counts(spark, raw, errors)


def streaming_report(spark: SparkSession, root: str, report: str) -> DataFrame:
    work = work_dir(spark, f"stream-{report}")
    key = "marca" if report == "by_make" else "clase_vehiculo"
    q = S.start_streaming_report(topic_stream(spark, root), report, os.path.join(work, "report"), os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return S.read_report(spark, os.path.join(work, "report"), key)


def streaming_report_by_make(spark: SparkSession, root: str) -> DataFrame:
    return streaming_report(spark, root, "by_make")


def streaming_report_by_vehicle_class(spark: SparkSession, root: str) -> DataFrame:
    return streaming_report(spark, root, "by_vehicle_class")


def stream_dedupe_by_record_id(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "dedupe")
    out = os.path.join(work, "out")
    q = S.start_dedupe(topic_stream(spark, root), out, os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(out).select("record_id", "sequence_number", "partition_key", "arrival_ts", "data")


def stream_hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "hourly")
    out = os.path.join(work, "out")
    q = S.start_hourly_arrivals(topic_stream(spark, root), out, os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(out)


def stream_daily_report_with_watermark(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "daily-watermark")
    out = os.path.join(work, "out")
    q = S.start_daily_report_with_watermark(topic_stream(spark, root), out, os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(out).select(
        utc_date("day_start").alias("day"), "marca", "total_modelos",
        "emisiones_promedio", "consumo_promedio",
    )


def approx_top_makes_stream(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "top-makes")
    state = os.path.join(work, "state")
    q = S.start_top_makes(topic_stream(spark, root), state, os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return S.read_top_makes(spark, state)


def upsert_latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    work = work_dir(spark, "latest")
    target = os.path.join(work, "target")
    q = S.start_upsert_latest(topic_stream(spark, root), target, os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return S.read_latest(spark, target)


def micro_batches(spark: SparkSession, topic_dir: str, max_bytes_per_trigger: int = 1 << 20,
                  trigger: dict | None = None) -> DataFrame:
    """Consume a topic folder in micro-batches of about ``max_bytes_per_trigger``
    of input files, one file at least, and return their message counts and
    arrival ranges.  ``trigger`` also cuts by time, such as
    ``{"processingTime": "60 seconds"}``; the default drains the topic and stops.
    """
    work = work_dir(spark, "batches")
    out = os.path.join(work, "out")
    messages = SD.message_stream(spark, topic_dir, max_bytes_per_trigger=max_bytes_per_trigger)
    S.start_batch_accounting(messages, out, os.path.join(work, "checkpoint"), trigger).awaitTermination()
    return S.read_batch_accounting(spark, out)
