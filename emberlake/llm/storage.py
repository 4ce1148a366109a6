"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from emberlake.session import work_dir


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive any executor, and the work
    behind them is done once.  Spark reads thousands of a file's rows at a time;
    ``rows_per_file`` keeps this small where each row holds megabytes.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_blocks(df: DataFrame, *order) -> DataFrame:
    """Store ``df`` in range-partitioned blocks, numbered in ``order`` by a new column ``block``.

    The table is bucketed by block, so later steps that group by block read it
    without moving the rows again.  There are as many blocks as shuffle
    partitions; size that setting so that a block fits in a task's memory.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"blocks_{uuid.uuid4().hex}"
    (
        df.repartitionByRange(n, *order).withColumn("block", F.spark_partition_id())
        .write.bucketBy(n, "block").option("path", work_dir(spark, "blocks")).saveAsTable(name)
    )
    return spark.table(name)
