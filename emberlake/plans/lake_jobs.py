"""Jobs that write and register lake tables.

* report jobs: read the lake table by name, write a report as Parquet and
  register it;
* lake maintenance: convert the raw JSON zone to typed Parquet, compact a
  zone's partitions, merge new partitions into incremental report state,
  and re-deliver chosen dates;
* the end-to-end run from CSV files to registered reports.
"""

from __future__ import annotations

import logging
import math
import os
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from emberlake.functions.payloads import ERROR_REASONS
from emberlake.operators import reports as R
from emberlake.operators import delivery as D
from emberlake.plans.lake_reports import conform_lake
from emberlake.schema import DATABASE, LAKE_TABLE
from emberlake.session import HadoopFS, open_files, work_dir
from emberlake.sources import catalog as K
from emberlake.sources.tables import csv_lines, stream_records, table_path

log = logging.getLogger("emberlake")

REPORTS = {
    "by_make": ("marca", R.report_by_make),
    "by_vehicle_class": ("clase_vehiculo", R.report_by_vehicle_class),
}


def write_report(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a report as unpartitioned Parquet.

    Each report is a full recompute, so the default replaces an earlier run;
    ``mode="append"`` keeps earlier results (and so holds rows repeatedly).
    The report holds one row per group, so it is written as one file.
    """
    report.coalesce(1).write.mode(mode).parquet(path)


def run_report_job(spark: SparkSession, report: str, output_path: str, database: str = DATABASE,
                   table: str = LAKE_TABLE, mode: str = "overwrite", register: bool = True) -> dict:
    """Read the lake table by name, write ``report`` and register it.

    Rows read and groups written are counted by observations attached to the
    one job that writes the report (the group count after the sort, where
    each group passes once).
    """
    key, build = REPORTS[report]
    records = conform_lake(spark.table(f"{database}.{table}"))
    read = Observation(f"{report}-read")
    records = records.observe(read, F.count(F.lit(1)).alias("rows_read"))
    written = Observation(f"{report}-groups")
    out = build(records).observe(written, F.count(F.lit(1)).alias("groups_written"))
    write_report(out, output_path, mode)
    counts = {**read.get, **written.get}
    log.info("report %s: %d rows read, %d groups written", report, counts["rows_read"], counts["groups_written"])
    if register:
        K.register_table(spark, f"{database}.{report}", output_path, "parquet", K.REPORT_SCHEMAS[report])
    return counts


def register_given_lake(spark: SparkSession, root: str, database: str = DATABASE) -> str:
    """Register the landed lake table of ``root`` under its catalog name."""
    return K.register_table(spark, f"{database}.{LAKE_TABLE}", table_path(root, LAKE_TABLE), "parquet")


def register_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write both reports under one processed root, register each child
    folder as a table, and describe the registered columns."""
    register_given_lake(spark, root)
    processed = work_dir(spark, "processed")
    for report in REPORTS:
        run_report_job(spark, report, os.path.join(processed, report), register=False)
    names = K.register_parquet_children(spark, processed)
    return K.describe_ordinals(spark, names)


def rewrite_report_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Run the manufacturer report twice to one path and read it back."""
    register_given_lake(spark, root)
    out = os.path.join(work_dir(spark, "report"), "by_make")
    for _ in range(2):
        run_report_job(spark, "by_make", out)
    return R.by_mean_emissions(spark.read.parquet(out), "marca")


# Raw zone to Parquet ------------------------------------------------------------

def convert_lake_to_parquet(spark: SparkSession, source_table: str, out_dir: str, database: str = DATABASE,
                            table: str = "vehicle_fuel_data_parquet") -> str:
    """Rewrite the (JSON) lake table as typed Parquet partitioned by date.

    The rows are conformed to the record schema; a rerun replaces the output.
    """
    with open_files(spark):
        conform_lake(spark.table(source_table)).write.mode("overwrite").partitionBy("processing_date").parquet(out_dir)
    return K.register_table(spark, f"{database}.{table}", out_dir, "parquet", None, ["processing_date"])


# Compaction ----------------------------------------------------------------------------

def compact_partitions(spark: SparkSession, name: str, out_root: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite each partition of a registered text-line (JSON) table into
    ``ceil(bytes / target_bytes)`` files and swap it in.

    Lines are copied as text, so every record stays byte-for-byte, and a
    gzipped table stays gzipped.  Each
    partition is written to a new folder and the catalog entry of the
    partition is then pointed at it, a metadata change, so readers of the
    table see the old files or the new ones, never both.
    """
    fs = HadoopFS(spark)
    database, table = name.split(".")
    parts = spark.sql(f"SHOW PARTITIONS `{database}`.`{table}`").collect()
    location = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`").where("col_name = 'Location'").first()[1]
    version = uuid.uuid4().hex[:12]
    plan = {}
    for row in parts:
        spec = row[0]
        date = spec.split("=", 1)[1]
        plan[date] = max(1, math.ceil(fs.size(os.path.join(location, spec)) / target_bytes))
    files = spark.read.option("basePath", location).text(os.path.join(location, "processing_date=*"))
    compression = "gzip" if files.select("_metadata.file_name").first()[0].endswith(".gz") else "none"
    lines = files.select(
        "value", F.col("processing_date").cast("string").alias("processing_date")
    )
    n_files = F.element_at(F.create_map(*[x for d, n in plan.items() for x in (F.lit(d), F.lit(n))]), F.col("processing_date"))
    bucket = F.pmod(F.xxhash64("value", F.monotonically_increasing_id()), n_files)
    target = os.path.join(out_root, f"v={version}")
    with open_files(spark):
        lines.repartition("processing_date", bucket).write.partitionBy("processing_date").text(target, compression=compression)
    for date in plan:
        new = os.path.join(target, f"processing_date={date}")
        spark.sql(
            f"ALTER TABLE `{database}`.`{table}` PARTITION (processing_date='{date}') SET LOCATION '{K._quote(new)}'"
        )
    spark.catalog.refreshTable(name)
    files = [(d, len(fs.list_files(os.path.join(target, f"processing_date={d}")))) for d in plan]
    file_counts = spark.createDataFrame(files, "processing_date string, files bigint")
    records = spark.table(name).groupBy(F.col("processing_date").cast("string").alias("processing_date")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return records.join(file_counts, "processing_date")


# Incremental reports -------------------------------------------------------------------

def _partials(report: str):
    # Built on call: column expressions need an active session.
    key = "marca" if report == "by_make" else "clase_vehiculo"
    return key, _PARTIAL_SPECS[report]()


_PARTIAL_SPECS = {}


def _make_specs():
    return [
        ("n", F.count(F.lit(1)), "sum"),
        ("s_co2", F.sum("emisiones_co2").cast("double"), "sum"), ("c_co2", F.count("emisiones_co2"), "sum"),
        ("s_comb", F.sum("consumo_combinado"), "sum"), ("c_comb", F.count("consumo_combinado"), "sum"),
        ("s_eng", F.sum("tamano_motor"), "sum"), ("c_eng", F.count("tamano_motor"), "sum"),
        ("mn", F.min("emisiones_co2"), "min"), ("mx", F.max("emisiones_co2"), "max"),
    ]


def _class_specs():
    return [
        ("n", F.count(F.lit(1)), "sum"),
        ("s_co2", F.sum("emisiones_co2").cast("double"), "sum"), ("c_co2", F.count("emisiones_co2"), "sum"),
        ("s_city", F.sum("consumo_ciudad"), "sum"), ("c_city", F.count("consumo_ciudad"), "sum"),
        ("s_hwy", F.sum("consumo_carretera"), "sum"), ("c_hwy", F.count("consumo_carretera"), "sum"),
        ("s_cyl", F.sum("cilindros").cast("double"), "sum"), ("c_cyl", F.count("cilindros"), "sum"),
    ]


_PARTIAL_SPECS.update({"by_make": _make_specs, "by_vehicle_class": _class_specs})


def _report_from_state(state: DataFrame, report: str) -> DataFrame:
    def mean(s, c):
        return F.when(F.col(c) > 0, F.col(s) / F.col(c)).cast("double")

    if report == "by_make":
        out = state.select(
            "marca", F.col("n").cast("bigint").alias("total_modelos"),
            mean("s_co2", "c_co2").alias("emisiones_promedio"), mean("s_comb", "c_comb").alias("consumo_promedio"),
            F.col("mn").cast("int").alias("emisiones_minimas"), F.col("mx").cast("int").alias("emisiones_maximas"),
            mean("s_eng", "c_eng").alias("tamano_motor_promedio"),
        )
        return R.by_mean_emissions(out, "marca")
    out = state.select(
        "clase_vehiculo", F.col("n").cast("bigint").alias("total_vehiculos"),
        mean("s_co2", "c_co2").alias("emisiones_promedio"), mean("s_city", "c_city").alias("consumo_ciudad_promedio"),
        mean("s_hwy", "c_hwy").alias("consumo_carretera_promedio"), mean("s_cyl", "c_cyl").alias("cilindros_promedio"),
    )
    return R.by_mean_emissions(out, "clase_vehiculo")


def update_incremental_report(spark: SparkSession, lake_dir: str, state_dir: str, report: str = "by_make") -> DataFrame:
    """Merge date partitions not yet merged into per-group state; return the
    report computed from the state.

    State versions are written to ``state_dir/v=<n>`` together with the list
    of dates they cover and a commit marker; a run reads the newest committed
    version, scans only the partition folders missing from its list (a
    partition filter, so no other folder is read), merges by summing counts
    and sums and taking extremes, and commits the next version.  A run with no
    new partition changes nothing.
    """
    fs = HadoopFS(spark)
    key, specs = _partials(report)
    versions = {
        int(d.rstrip("/").rsplit("=", 1)[1]): d for d in fs.list_dirs(state_dir)
        if d.rstrip("/").rsplit("/", 1)[-1].startswith("v=")
    }
    committed = sorted(v for v, d in versions.items() if fs.exists(os.path.join(d, "_COMMITTED")))
    merged_dates: set[str] = set()
    state = None
    if committed:
        current = os.path.join(state_dir, f"v={committed[-1]}")
        merged_dates = set(filter(None, (fs.read_text(os.path.join(current, "_DATES")) or "").split("\n")))
        state = spark.read.parquet(os.path.join(current, "state"))
    available = {d.rstrip("/").rsplit("processing_date=", 1)[1] for d in fs.list_dirs(lake_dir) if "processing_date=" in d}
    new_dates = sorted(available - merged_dates)
    if new_dates:
        lake = conform_lake(spark.read.parquet(lake_dir)).where(F.col("processing_date").isin(new_dates))
        partial = lake.groupBy(key).agg(*[expr.alias(name) for name, expr, _ in specs])
        if state is not None:
            combine = {"sum": F.sum, "min": F.min, "max": F.max}
            partial = partial.unionByName(state).groupBy(key).agg(
                *[combine[how](name).alias(name) for name, _, how in specs]
            )
        version = max(versions, default=-1) + 1  # past any version that a stopped run left unfinished
        target = os.path.join(state_dir, f"v={version}")
        partial.write.mode("errorifexists").parquet(os.path.join(target, "state"))
        fs.write_text(os.path.join(target, "_DATES"), "\n".join(sorted(merged_dates | set(new_dates))) + "\n")
        fs.write_text(os.path.join(target, "_COMMITTED"), "ok\n")
        state = spark.read.parquet(os.path.join(target, "state"))
    if state is None:
        return _report_from_state(spark.createDataFrame([], _empty_state_schema(report)), report)
    return _report_from_state(state, report)


def _empty_state_schema(report: str) -> str:
    key, specs = _partials(report)
    types = {"n": "bigint", "mn": "int", "mx": "int"}
    cols = [f"{key} string"] + [f"{n} {types.get(n, 'bigint' if n.startswith('c_') else 'double')}" for n, _, _ in specs]
    return ", ".join(cols)


# Re-delivery of chosen dates -------------------------------------------------------------

def reprocess_dates(spark: SparkSession, messages: DataFrame, raw_dir: str, errors_dir: str,
                    first: str, last: str) -> None:
    """Re-deliver the messages whose processing date lies in first..last and
    replace exactly those partitions of the raw zone and the error table.

    Each date is one overwrite of its own folder, so every other date keeps its
    files, and a date that no longer gets a row ends empty.
    """
    start = datetime.fromisoformat(first).replace(tzinfo=timezone.utc)
    stop = datetime.fromisoformat(last).replace(tzinfo=timezone.utc) + timedelta(days=1)
    delivered = D.deliver(messages.where((F.col("arrival_ts") >= F.lit(start)) & (F.col("arrival_ts") < F.lit(stop))))
    delivered, delivery = delivered.persist(), F.lit(f"again-{uuid.uuid4()}")
    dates = [str((start + timedelta(days=k)).date()) for k in range((stop - start).days)]

    def replace(rows: DataFrame, folder: str, source: str) -> None:
        for date in dates:
            of_date = rows.where(F.col("processing_date") == date).drop("processing_date").withColumn("delivery", delivery)
            of_date.write.mode("overwrite").partitionBy("delivery").format(source).save(os.path.join(folder, f"processing_date={date}"))

    try:
        replace(D.raw_lines(delivered), raw_dir, "text")
        failed = D.delivery_errors(delivered)
        for error_type in ERROR_REASONS:
            folder = os.path.join(errors_dir, f"error_type={error_type}")
            replace(failed.where(F.col("error_type") == error_type).drop("error_type"), folder, "parquet")
    finally:
        delivered.unpersist()


def reprocess_lake_dates(spark: SparkSession, root: str, first: str = "2026-11-01", last: str = "2026-11-07") -> DataFrame:
    """Deliver the stream, re-deliver one date range, count every slice."""
    from emberlake.plans.stream_jobs import deliver_to_lake, topic_stream
    from emberlake.streaming.delivery import sink_counts

    paths = deliver_to_lake(spark, topic_stream(spark, root), work_dir(spark, "reprocess"))
    reprocess_dates(spark, stream_records(spark, root), paths["raw"], paths["errors"], first, last)
    return sink_counts(spark, paths["raw"], paths["errors"])


# End to end ----------------------------------------------------------------------------

def run_lake_end_to_end(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """CSV files to stream, stream to raw zone and error table, catalog,
    both reports written and registered; a failing step stops the run.

    Returns one row per produced table with its row count.
    """
    from emberlake.plans.csv_ingest import ingest_csv
    from emberlake.streaming.delivery import message_stream, start_delivery

    work = work_dir(spark, "lake")
    p = {k: os.path.join(work, k) for k in ("topic", "rejects", "raw", "errors", "checkpoint", "processed")}
    counts = ingest_csv(csv_lines(spark, root), p["topic"], p["rejects"])
    log.info("ingest: %s", counts)
    topic = message_stream(spark, p["topic"], schema="partition_key string, data string").select(
        F.lit(None).cast("string").alias("record_id"), "partition_key", "data",
        F.current_timestamp().alias("arrival_ts"),
    )
    q = start_delivery(topic, p["raw"], p["errors"], p["checkpoint"], clock=F.col("arrival_ts"), encoded=False)
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(f"delivery failed: {q.exception()}")
    lake = K.discover_json_lake(spark, p["raw"], database, LAKE_TABLE)
    for report in REPORTS:
        run_report_job(spark, report, os.path.join(p["processed"], report), database)
    K.register_parquet_children(spark, p["processed"], database)
    K.register_table(spark, f"{database}.rejects", p["rejects"], "parquet")
    HadoopFS(spark).mkdirs(p["errors"])  # a run without errors has written none
    K.register_table(spark, f"{database}.errors", p["errors"], "parquet", K.ERROR_SCHEMA, ["error_type", "processing_date", "delivery"])
    tables = [("rejects", f"{database}.rejects"), ("vehicle_fuel_data", lake), ("errors", f"{database}.errors")]
    tables += [("by_make", f"{database}.by_make"), ("by_vehicle_class", f"{database}.by_vehicle_class")]
    out = None
    for label, name in tables:
        part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


# Report jobs as run in production -------------------------------------------------------

def _report_job(spark: SparkSession, root: str, report: str) -> DataFrame:
    key = REPORTS[report][0]
    register_given_lake(spark, root)
    out = os.path.join(work_dir(spark, "processed"), report)
    run_report_job(spark, report, out)
    return R.by_mean_emissions(spark.table(f"{DATABASE}.{report}"), key)


def report_by_make_job(spark: SparkSession, root: str) -> DataFrame:
    """Read the lake by name, write ``by_make`` as Parquet (replacing an
    earlier run), register it, log the counts, and return it read back."""
    return _report_job(spark, root, "by_make")


def report_by_vehicle_class_job(spark: SparkSession, root: str) -> DataFrame:
    """The same job for ``by_vehicle_class``."""
    return _report_job(spark, root, "by_vehicle_class")


def catalog_scan_conformed(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed table by database and table name, conformed to the
    record schema."""
    return conform_lake(spark.table(register_given_lake(spark, root)))


def daily_report_by_make_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-date manufacturer report partitioned by date and read it
    back (each date folder holds that day's makes)."""
    out = os.path.join(work_dir(spark, "daily"), "by_make_daily")
    R.daily_report_by_make(conform_lake(spark.table(register_given_lake(spark, root)))).write.mode(
        "overwrite"
    ).partitionBy("processing_date").parquet(out)
    df = spark.read.parquet(out)
    return df.select(F.col("processing_date").cast("string").alias("processing_date"),
                     *[c for c in df.columns if c != "processing_date"])


def dedupe_lake_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the duplicate-free lake, partitioned by date, and read it back."""
    from emberlake.sources.tables import lake_records

    out = os.path.join(work_dir(spark, "dedupe"), "vehicle_fuel_data_unique")
    R.dedupe_lake_records(lake_records(spark, root)).write.mode("overwrite").partitionBy("processing_date").parquet(out)
    df = spark.read.parquet(out)
    cols = [c for c in df.columns if c not in ("processing_date", "copies")]
    return df.select(*cols, F.col("processing_date").cast("string").alias("processing_date"), "copies")
