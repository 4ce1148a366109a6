"""Catalog registration, report jobs and lake maintenance."""

import math
import os

from pyspark.sql import DataFrameWriter, functions as F

from emberlake.operators import reports as R
from emberlake.plans import lake_jobs as J
from emberlake.plans.lake_reports import conform_lake
from emberlake.schema import RECORD_COLUMNS
from emberlake.session import HadoopFS
from emberlake.sources import catalog as K

from compare import rows_of
from conftest import data_dir


def _land(spark, scratch, rows_per_file=None, sf="sf0.01"):
    raw = os.path.join(scratch, "raw")
    w = spark.read.parquet(f"{data_dir(sf)}/vehicle_fuel_data.parquet").write.option("ignoreNullFields", "false")
    if rows_per_file:
        w = w.option("maxRecordsPerFile", rows_per_file)
    w.partitionBy("processing_date").json(raw)
    return raw


def test_discovery_registers_all_partitions(spark, scratch):
    lake = spark.read.parquet(f"{data_dir('sf0.01')}/vehicle_fuel_data.parquet")
    early = lake.where("processing_date <= '2026-11-15'")
    raw = os.path.join(scratch, "raw")
    early.write.option("ignoreNullFields", "false").partitionBy("processing_date").json(raw)
    name = K.discover_json_lake(spark, raw, "fuel_consumption_db", "vehicle_fuel_data")
    cols = {r.column_name: (r.data_type, r.is_partition) for r in K.describe_columns(spark, name).collect()}
    assert cols["processing_date"] == ("string", True)
    assert cols["anio"] == ("bigint", False) and cols["tamano_motor"] == ("double", False)
    assert spark.table(name).count() == early.count()
    lake.where("processing_date > '2026-11-15'").write.mode("append").option("ignoreNullFields", "false").partitionBy("processing_date").json(raw)
    K.refresh_partitions(spark, name)
    assert spark.table(name).count() == lake.count()
    assert rows_of(conform_lake(spark.table(name))) == rows_of(conform_lake(lake))


def test_report_jobs_overwrite_and_register(spark, scratch):
    root = data_dir("sf0.01")
    J.register_given_lake(spark, root)
    out = os.path.join(scratch, "by_make")
    for _ in range(2):
        counts = J.run_report_job(spark, "by_make", out)
    lake = spark.read.parquet(f"{root}/vehicle_fuel_data.parquet")
    assert counts["rows_read"] == lake.count()
    want = rows_of(R.report_by_make(lake))
    assert rows_of(spark.read.parquet(out)) == want
    assert rows_of(spark.table("fuel_consumption_db.by_make")) == want
    assert counts["groups_written"] == len(want)
    J.run_report_job(spark, "by_make", out, mode="append")
    assert spark.read.parquet(out).count() == 2 * len(want)


def test_compaction_keeps_rows_and_bounds_files(spark, scratch):
    raw = _land(spark, scratch, rows_per_file=100)
    name = K.discover_json_lake(spark, raw, "fuel_consumption_db", "vehicle_fuel_compact")
    before = rows_of(spark.table(name))
    sizes = HadoopFS(spark).sizes(raw)
    out = J.compact_partitions(spark, name, os.path.join(scratch, "compacted"), target_bytes=20_000)
    assert rows_of(spark.table(name)) == before
    for r in out.collect():
        used = sum(v for k, v in sizes.items() if f"/processing_date={r.processing_date}/" in k)
        assert 1 <= r.files <= max(1, math.ceil(used / 20_000))


def test_incremental_report_equals_full(spark, scratch):
    lake = spark.read.parquet(f"{data_dir('odd')}/vehicle_fuel_data.parquet")
    lake_dir, state = os.path.join(scratch, "lake"), os.path.join(scratch, "state")
    lake.where("processing_date <= '2026-11-15'").write.partitionBy("processing_date").parquet(lake_dir)
    for report, build in (("by_make", R.report_by_make), ("by_vehicle_class", R.report_by_vehicle_class)):
        J.update_incremental_report(spark, lake_dir, os.path.join(state, report), report).count()
    lake.where("processing_date > '2026-11-15'").write.mode("append").partitionBy("processing_date").parquet(lake_dir)
    for report, build in (("by_make", R.report_by_make), ("by_vehicle_class", R.report_by_vehicle_class)):
        s = os.path.join(state, report)
        first = J.update_incremental_report(spark, lake_dir, s, report)
        versions = HadoopFS(spark).list_dirs(s)
        again = J.update_incremental_report(spark, lake_dir, s, report)
        assert HadoopFS(spark).list_dirs(s) == versions
        want = rows_of(build(conform_lake(lake)))
        assert rows_of(first) == want and rows_of(again) == want
        assert [r[0] for r in first.collect()] == [r[0] for r in build(conform_lake(lake)).collect()]


def test_convert_to_parquet(spark, scratch):
    raw = _land(spark, scratch)
    name = K.discover_json_lake(spark, raw, "fuel_consumption_db", "vehicle_fuel_convert")
    out = J.convert_lake_to_parquet(spark, name, os.path.join(scratch, "parquet"), table="vehicle_fuel_convert_pq")
    lake = spark.read.parquet(f"{data_dir('sf0.01')}/vehicle_fuel_data.parquet")
    assert rows_of(conform_lake(spark.table(out))) == rows_of(conform_lake(lake))


def test_compaction_keeps_a_gzipped_table_gzipped(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "compacted")
    rows = spark.range(300).selectExpr("id", "concat('2026-11-0', 1 + id % 3) AS processing_date")
    rows.repartition(4).write.partitionBy("processing_date").json(raw, compression="gzip")
    name = K.discover_json_lake(spark, raw, "fuel_consumption_db", "gzipped_compact")
    assert {(r.records, r.files) for r in J.compact_partitions(spark, name, out).collect()} == {(100, 1)}
    assert all(path.endswith(".gz") for path in HadoopFS(spark).list_files(out))
    assert rows_of(spark.table(name)) == rows_of(rows)


def test_conversion_writes_dates_without_sorting_rows(spark, scratch, monkeypatch):
    name = K.discover_json_lake(spark, _land(spark, scratch), "fuel_consumption_db", "vehicle_fuel_unsorted")
    most, write = [], DataFrameWriter.parquet

    def parquet(writer, *args, **options):
        most.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    out = J.convert_lake_to_parquet(spark, name, os.path.join(scratch, "parquet"), table="vehicle_fuel_unsorted_pq")
    # Spark sorts the rows of a task once it meets more dates than files it may keep open.
    assert most[0] >= spark.table(out).select("processing_date").distinct().count() > 1
