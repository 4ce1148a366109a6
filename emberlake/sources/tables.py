"""Readers for the tables the lake works on, stored as Parquet under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; column pruning and filters reach the
    Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def lake_records(spark: SparkSession, root: str) -> DataFrame:
    """The landed raw zone ``vehicle_fuel_data``."""
    return read_table(spark, root, "vehicle_fuel_data")


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Incoming CSV files in line form ``(file_name, line_no, line)``."""
    return read_table(spark, root, "csv_lines").select("file_name", "line_no", "line")


def stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Messages on the stream, one row per delivery."""
    return read_table(spark, root, "stream_records")


def transform_batches(spark: SparkSession, root: str) -> DataFrame:
    """Invocations of the delivery transform with their record batches."""
    return read_table(spark, root, "transform_batches")
