"""Batch jobs over stream messages and transform invocations.

These read ``stream_records`` and ``transform_batches`` as tables and apply
the same per-message delivery transform the streaming job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from emberlake.functions import payloads as P
from emberlake.operators import delivery as D
from emberlake.sources.tables import lake_records, stream_records, transform_batches


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    return D.decoded_payloads(stream_records(spark, root))


def validate_json_payloads(spark: SparkSession, root: str) -> DataFrame:
    return D.validated_payloads(stream_records(spark, root))


def normalize_ndjson(spark: SparkSession, root: str) -> DataFrame:
    return D.normalized_lines(stream_records(spark, root))


def processing_date_stamp(spark: SparkSession, root: str) -> DataFrame:
    return D.stamped(stream_records(spark, root))


def encode_records_for_stream(spark: SparkSession, root: str) -> DataFrame:
    return D.encoded_records(lake_records(spark, root))


def keyed_publish(spark: SparkSession, root: str) -> DataFrame:
    return D.keyed_messages(lake_records(spark, root))


def publish_keyed(records: DataFrame, topic_dir: str, partitions: int = 16) -> None:
    """Append records as keyed JSON messages to the topic folder.

    A hash of the key names the ``partition`` folder, so all messages of one
    make are in the same partition, as in a keyed topic.  Every task writes its
    own file there, so no task has to take all messages of a frequent make.
    """
    partition = F.pmod(F.hash("partition_key"), F.lit(partitions)).alias("partition")
    D.keyed_messages(records).select("*", partition).write.mode("append").partitionBy("partition").parquet(topic_dir)


def transform_record_batches(spark: SparkSession, root: str) -> DataFrame:
    return D.transformed_batches(transform_batches(spark, root))


def transform_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per invocation: records processed, succeeded and failed."""
    batches = transform_batches(spark, root)
    outcomes = D.transformed_batches(batches).groupBy("invocation_id").agg(
        F.count_if(F.col("result") == "Ok").alias("ok"),
        F.count_if(F.col("result") != "Ok").alias("failed"),
    )
    base = batches.select(
        "invocation_id", "invoked_at", P.utc_date(F.col("invoked_at")).alias("processing_date"),
        F.size("records").cast("int").alias("records"),
    )
    out = base.join(outcomes, "invocation_id", "left")
    return out.select(
        "invocation_id", "invoked_at", "processing_date", "records",
        F.coalesce("ok", F.lit(0)).cast("int").alias("ok"),
        F.coalesce("failed", F.lit(0)).cast("int").alias("failed"),
    )


def transform_buffer_delay(spark: SparkSession, root: str, interval_ms: int = 60_000) -> DataFrame:
    """Per invocation, how long its records waited in the buffer.

    Computed with array functions on each batch row, so no shuffle is needed.
    """
    b = transform_batches(spark, root)
    arrivals = F.transform("records", lambda r: r["approximateArrivalTimestamp"])
    first_ms = F.array_min(arrivals)
    last_ms = F.array_max(arrivals)
    chars = F.aggregate(
        "records", F.lit(0).cast("bigint"),
        lambda acc, r: acc + F.coalesce(F.length(r["data"]), F.lit(0)).cast("bigint"),
    )
    invoked_ms = F.floor(F.unix_micros("invoked_at") / F.lit(1000)).cast("bigint")
    wait = (invoked_ms - first_ms).cast("bigint")
    return b.select(
        "invocation_id", "delivery_stream",
        F.size("records").cast("bigint").alias("records"),
        F.timestamp_millis(first_ms).alias("first_arrival"),
        F.timestamp_millis(last_ms).alias("last_arrival"),
        chars.alias("data_chars"),
        wait.alias("max_wait_ms"),
        F.coalesce(wait > interval_ms, F.lit(False)).alias("over_interval"),
    )


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival date: messages, distinct ids, landed and failed."""
    d = D.deliver(stream_records(spark, root))
    return d.groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("record_id").alias("distinct_records"),
        F.count_if(F.col("error_type").isNull()).alias("landed"),
        F.count_if(F.col("error_type").isNotNull()).alias("failed"),
    )


def error_counts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Failed messages per error type with their arrival time range."""
    d = D.deliver(stream_records(spark, root)).where(F.col("error_type").isNotNull())
    return d.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("failed"),
        F.countDistinct("record_id").alias("distinct_records"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def stream_key_skew(spark: SparkSession, root: str) -> DataFrame:
    """Messages, payload characters and share of all messages per key."""
    per_key = stream_records(spark, root).groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.length("data")).cast("bigint").alias("bytes"),
    )
    # The window runs over one row per key, after aggregation.
    total = F.sum("messages").over(Window.partitionBy())
    return per_key.withColumn("share", (F.col("messages") / total).cast("double"))


def late_arrivals(messages: DataFrame, lag_seconds: float = 3600.0, rows_per_bucket: int = 200_000) -> DataFrame:
    """Messages that arrived well behind stream order.

    ``high`` is the latest arrival among rows with a smaller sequence number.
    A single ordered window over the whole stream would run in one task, so
    rows are cut into sequence-number ranges: the latest arrival of every
    earlier range comes from a running max over the (few) range maxima, and
    only rows of one range share a window partition.
    """
    bounds = messages.agg(
        F.min("sequence_number").alias("lo"), F.max("sequence_number").alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if bounds is None or bounds["n"] == 0:
        return messages.limit(0).select(
            "record_id", "sequence_number", "arrival_ts",
            F.col("arrival_ts").alias("high"), F.lit(0.0).alias("delay_seconds"), F.lit(False).alias("earlier_date"),
        )
    buckets = max(1, -(-bounds["n"] // rows_per_bucket))
    width = max(1, -(-(bounds["hi"] - bounds["lo"] + 1) // buckets))
    rows = messages.select(
        "record_id", "sequence_number", "arrival_ts",
        F.floor((F.col("sequence_number") - F.lit(bounds["lo"])) / F.lit(width)).cast("bigint").alias("bucket"),
    )
    bucket_max = rows.groupBy("bucket").agg(F.max("arrival_ts").alias("bmax"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = bucket_max.select("bucket", F.max("bmax").over(before).alias("prior_high"))
    inside = Window.partitionBy("bucket").orderBy("sequence_number").rangeBetween(Window.unboundedPreceding, -1)
    with_high = rows.withColumn("in_high", F.max("arrival_ts").over(inside)).join(prior, "bucket", "left")
    high = F.greatest(F.col("in_high"), F.col("prior_high"))
    late = with_high.withColumn("high", high).where(
        F.col("high").isNotNull()
        & (F.unix_micros("arrival_ts") < F.unix_micros("high") - F.lit(int(lag_seconds * 1_000_000)))
    )
    return late.dropDuplicates(["record_id"]).select(
        "record_id", "sequence_number", "arrival_ts", "high",
        ((F.unix_micros("high") - F.unix_micros("arrival_ts")) / F.lit(1_000_000.0)).alias("delay_seconds"),
        (P.utc_date(F.col("arrival_ts")) < P.utc_date(F.col("high"))).alias("earlier_date"),
    )


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(stream_records(spark, root))


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row of hand-off counts: CSV records read, sent and rejected, and
    stream messages read, landed and failed."""
    from emberlake.operators import csv_records as C
    from emberlake.sources.tables import csv_lines

    judged = C.judge_records(C.scan_csv_lines(csv_lines(spark, root)))
    csv = judged.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("records_sent"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("records_rejected"),
    )
    msgs = D.deliver(stream_records(spark, root)).agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(F.col("error_type").isNull()).alias("messages_landed"),
        F.count_if(F.col("error_type").isNotNull()).alias("messages_failed"),
    )
    # Each side is one row; stacking them and taking each column's one
    # value gives the combined row without a join.
    both = csv.unionByName(msgs, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in csv.columns + msgs.columns])


def keyed_publish_job(spark: SparkSession, root: str, partitions: int = 16) -> DataFrame:
    """Append the landed records to a topic folder as keyed messages and
    return the topic read back."""
    import os

    from emberlake.session import work_dir

    topic = os.path.join(work_dir(spark, "topic"), "messages")
    publish_keyed(lake_records(spark, root), topic, partitions)
    return spark.read.parquet(topic).select("partition_key", "data")
