"""The keyed topic holds every record once, and one partition for each key."""

import json
import os

from pyspark.sql import functions as F

from emberlake.plans.stream_payloads import keyed_publish_job, publish_keyed
from emberlake.schema import JSON_KEYS, RECORD_COLUMNS

from conftest import data_dir


def test_published_messages_hold_every_record_under_its_make(spark):
    root = data_dir("sf0.01")
    messages = keyed_publish_job(spark, root)
    records = spark.read.parquet(f"{root}/vehicle_fuel_data.parquet").select(*RECORD_COLUMNS).collect()
    found = [(r["partition_key"], json.dumps(json.loads(r["data"]), sort_keys=True)) for r in messages.collect()]
    want = [(r["marca"], json.dumps({JSON_KEYS[c]: r[c] for c in RECORD_COLUMNS}, sort_keys=True)) for r in records]
    assert sorted(found) == sorted(want)


def test_messages_of_a_key_share_a_partition(spark, scratch):
    topic = os.path.join(scratch, "topic")
    publish_keyed(spark.read.parquet(f"{data_dir('sf0.01')}/vehicle_fuel_data.parquet"), topic, partitions=5)
    files = spark.read.parquet(topic).select("partition_key", F.col("_metadata.file_path").alias("file"))
    per_key = files.groupBy("partition_key").agg(F.count_distinct("file").alias("n"))
    assert {r["n"] for r in per_key.collect()} == {1}
    assert 1 < files.select("file").distinct().count() <= 5


def test_a_frequent_key_is_written_by_many_tasks_into_one_partition(spark, scratch):
    topic = os.path.join(scratch, "topic")
    records = spark.read.parquet(f"{data_dir('sf0.001')}/vehicle_fuel_data.parquet").withColumn("marca", F.lit("one make"))
    publish_keyed(records.repartition(3), topic, partitions=5)
    files = spark.read.parquet(topic).select("partition", F.col("_metadata.file_path").alias("file")).distinct().collect()
    assert len(files) == 3 and len({r["partition"] for r in files}) == 1
