"""Catalog registration of the lake's folders.

The raw zone and the processed reports live in plain folders.  These
helpers register them as external tables in the session catalog, so jobs
read them by database and table name.  Registration is safe to repeat and
to run in every new session: it re-declares the table over the same folder
and re-discovers its partitions, and never touches the data files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from emberlake.functions.payloads import json_value, new_sentinel
from emberlake.schema import BY_MAKE_SCHEMA, BY_VEHICLE_CLASS_SCHEMA, DATABASE, WHOLE_RECORD
from emberlake.session import HadoopFS

REPORT_SCHEMAS = {"by_make": BY_MAKE_SCHEMA, "by_vehicle_class": BY_VEHICLE_CLASS_SCHEMA}
ERROR_SCHEMA = T.StructType([
    T.StructField(c, T.StringType()) for c in ("record_id", "raw", "reason", "error_type", "processing_date", "delivery")
])


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


def ensure_database(spark: SparkSession, database: str = DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def register_table(spark: SparkSession, name: str, path: str, source: str, schema: T.StructType | None = None,
                   partition_cols: list[str] | None = None, options: dict[str, str] | None = None) -> str:
    """Declare (or re-declare) an external table over ``path``.

    Dropping an external table removes only its catalog entry; the files
    stay where they are.
    """
    database, table = name.split(".")
    ensure_database(spark, database)
    full = f"`{database}`.`{table}`"
    if schema is None and partition_cols:
        found = spark.read.format(source).load(path).schema
        schema = T.StructType(
            [f for f in found.fields if f.name not in partition_cols]
            + [T.StructField(c, T.StringType()) for c in partition_cols]
        )
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    cols = f"({_ddl(schema)})" if schema is not None else ""
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
    given = f"OPTIONS ({', '.join(f'{k} {v!r}' for k, v in options.items())})" if options else ""
    spark.sql(f"CREATE TABLE {full} {cols} USING {source} {given} {parts} LOCATION '{_quote(path)}'")
    if partition_cols:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    spark.catalog.refreshTable(f"{database}.{table}")
    return f"{database}.{table}"


def _column_type(found: T.DataType) -> T.DataType:
    """The column type for values of a discovered kind."""
    if isinstance(found, (T.DecimalType, T.FloatType)):
        return T.DoubleType()
    if isinstance(found, T.NullType):
        return T.StringType()
    return T.VariantType() if isinstance(found, (T.StructType, T.ArrayType)) else found


def json_columns(lines: DataFrame) -> T.StructType:
    """The columns of JSON lines (``value``), from all of them in one aggregate.

    A key whose values are all text, all numbers or all booleans gets that
    type.  A key that mixes them, or holds objects or arrays, becomes VARIANT,
    which keeps every value as written.  If any line is no object, the whole
    record is one VARIANT column.
    """
    values = lines.select(json_value("value", new_sentinel()).alias("v"))
    found = values.agg(F.schema_of_variant_agg("v")).first()[0]
    if found == "VOID":
        return T.StructType([])
    if not found.startswith("OBJECT<"):
        return T.StructType([T.StructField(WHOLE_RECORD, T.VariantType())])
    fields = T.DataType.fromDDL(found.replace("OBJECT<", "STRUCT<"))
    return T.StructType([T.StructField(f.name, _column_type(f.dataType)) for f in fields])


def discover_json_lake(spark: SparkSession, path: str, database: str = DATABASE, table: str = "vehicle_fuel_data") -> str:
    """Find the raw zone's columns and partitions and register it.

    The data columns come from every landed line (:func:`json_columns`); the
    partition columns are declared as text, as their folder names are.
    """
    lines = spark.read.text(path)
    partitions = [c for c in lines.columns if c != "value"]
    columns = [f for f in json_columns(lines) if f.name not in partitions]
    schema = T.StructType(columns + [T.StructField(c, T.StringType()) for c in partitions])
    options = {"singleVariantColumn": WHOLE_RECORD} if [f.name for f in columns] == [WHOLE_RECORD] else {}
    return register_table(spark, f"{database}.{table}", path, "json", schema, partitions, options)


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Pick up partitions landed since the table was registered."""
    database, table = name.split(".")
    spark.sql(f"ALTER TABLE `{database}`.`{table}` RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """``column_name, data_type, is_partition`` of a registered table."""
    database, table = name.split(".")
    cols = spark.catalog.listColumns(f"{database}.{table}")
    rows = [(c.name, c.dataType, bool(c.isPartition)) for c in cols]
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean")


def describe_ordinals(spark: SparkSession, names: list[str]) -> DataFrame:
    """``table_name, ordinal, column_name, data_type`` of registered tables."""
    rows = []
    for name in names:
        database, table = name.split(".")
        for i, c in enumerate(spark.catalog.listColumns(f"{database}.{table}"), start=1):
            rows.append((table, i, c.name, c.dataType))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def register_parquet_children(spark: SparkSession, root: str, database: str = DATABASE) -> list[str]:
    """Register every child folder of ``root`` as a Parquet table of its name.

    The two report folders get their fixed report schemas; any other child
    is registered with the schema its files carry.
    """
    fs = HadoopFS(spark)
    names = []
    for child in fs.list_dirs(root):
        table = child.rstrip("/").rsplit("/", 1)[-1]
        if table.startswith(("_", ".")):
            continue
        names.append(register_table(spark, f"{database}.{table}", child, "parquet", REPORT_SCHEMAS.get(table)))
    return names
