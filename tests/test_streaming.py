"""Streaming jobs equal their batch counterparts and survive restarts."""

import base64
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from emberlake.functions.payloads import with_record_fields
from emberlake.operators import delivery as D
from emberlake.plans.lake_jobs import reprocess_dates
from emberlake.plans.lake_reports import conform_lake
from emberlake.plans.stream_jobs import deliver_stream_to_raw_zone, micro_batches, report_delivered_zone, restart_delivery
from emberlake.schema import RECORD_COLUMNS
from emberlake.sources import catalog as K
from emberlake.streaming import delivery as SD

from compare import rows_of
from conftest import data_dir


def _topic(spark, scratch, files=6, sf="sf0.01"):
    path = os.path.join(scratch, "topic")
    spark.read.parquet(f"{data_dir(sf)}/stream_records.parquet").repartitionByRange(files, "sequence_number").write.parquet(path)
    return path


def _batch_delivery(spark, sf="sf0.01"):
    return D.deliver(spark.read.parquet(f"{data_dir(sf)}/stream_records.parquet"))


def test_delivery_lands_every_row_once_across_restarts(spark, scratch):
    topic = _topic(spark, scratch)
    raw, errors, ckpt = (os.path.join(scratch, k) for k in ("raw", "errors", "ckpt"))
    for _ in range(2):
        q = SD.start_delivery(SD.message_stream(spark, topic, max_files_per_trigger=2), raw, errors, ckpt)
        q.awaitTermination()
    d = _batch_delivery(spark)
    want_lines = rows_of(D.raw_lines(d))
    got_lines = rows_of(SD.read_raw_zone(spark, raw))
    assert got_lines == want_lines
    want_err = rows_of(D.delivery_errors(d).select("record_id", "raw", "reason", "error_type", "processing_date"))
    assert rows_of(SD.read_errors(spark, errors)) == want_err
    total = spark.read.parquet(topic).count()
    assert sum(want_lines.values()) + sum(want_err.values()) == total


def test_restart_midway_equals_one_run(spark, scratch):
    topic = _topic(spark, scratch, files=8)
    counts = rows_of(restart_delivery(spark, topic, os.path.join(scratch, "restart")))
    d = _batch_delivery(spark)
    lake = d.where("error_type IS NULL").groupBy("processing_date").count().select(
        F.lit("lake"), "processing_date", F.lit(None).cast("string"), "count")
    errs = d.where("error_type IS NOT NULL").groupBy("processing_date", "error_type").count().select(
        F.lit("errors"), "processing_date", "error_type", "count")
    assert counts == rows_of(lake.union(errs))


def test_stream_job_raw_zone_equals_batch_lines(spark):
    got = rows_of(deliver_stream_to_raw_zone(spark, data_dir("sf0.01")))
    assert got == rows_of(D.raw_lines(_batch_delivery(spark)))


@pytest.mark.parametrize("written", [0, 1, 2])
def test_delivery_stopped_while_writing_lands_every_row_once(spark, scratch, monkeypatch, written):
    topic = _topic(spark, scratch, files=2)
    raw, errors, ckpt = (os.path.join(scratch, k) for k in ("raw", "errors", "ckpt"))
    start = lambda: SD.start_delivery(SD.message_stream(spark, topic), raw, errors, ckpt)
    write, calls = SD.write_delivery, []

    def fail_later(*args):
        calls.append(args)
        if len(calls) > written:
            raise OSError("storage is gone")
        write(*args)
        if len(calls) == 2:  # both outputs are there, but the batch is not committed
            raise OSError("storage is gone")

    with monkeypatch.context() as broken:
        broken.setattr(SD, "write_delivery", fail_later)
        with pytest.raises(Exception, match="storage is gone"):
            start().awaitTermination()
    spark.conf.set("spark.sql.files.minPartitionNum", "13")
    try:
        start().awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    d = _batch_delivery(spark)
    assert rows_of(SD.read_raw_zone(spark, raw)) == rows_of(D.raw_lines(d))
    assert SD.read_errors(spark, errors).count() == D.delivery_errors(d).count()


def test_deliveries_with_own_checkpoints_keep_each_others_rows(spark, scratch):
    topic = _topic(spark, scratch, files=2)
    raw, errors = os.path.join(scratch, "raw"), os.path.join(scratch, "errors")
    for run in ("first", "second"):
        SD.start_delivery(SD.message_stream(spark, topic), raw, errors, os.path.join(scratch, run)).awaitTermination()
    assert SD.read_raw_zone(spark, raw).count() == 2 * D.raw_lines(_batch_delivery(spark)).count()


def test_delivered_records_and_discovered_zone_equal_typed_rows(spark, scratch):
    topic = _topic(spark, scratch, files=2)
    # Made-up messages that are valid JSON but no objects, or hold odd values.
    odd = ["5", "[]", '[{"marca": "A"}]', '"text"', "null", '{"marca": 7, "modelo": "M", "año": "2019", "cilindros": 4.9}', '{"marca": {"a": 1}}']
    extra = spark.createDataFrame(
        [(f"odd-{k}", k, "x", datetime(2026, 11, 2), base64.b64encode(m.encode()).decode()) for k, m in enumerate(odd)], SD.STREAM_RECORD_SCHEMA)
    for number, messages in enumerate(([], [extra])):
        for df in messages:
            df.write.mode("append").parquet(topic)
        want = D.landed_records(D.deliver(spark.read.parquet(topic)))
        paths = {k: os.path.join(scratch, f"{k}{number}") for k in ("raw", "errors", "ckpt", "records")}
        SD.start_delivery(SD.message_stream(spark, topic), paths["raw"], paths["errors"], paths["ckpt"], records_dir=paths["records"]).awaitTermination()
        assert rows_of(SD.read_records(spark, paths["records"])) == rows_of(want)
        zone = K.discover_json_lake(spark, paths["raw"], "fuel_consumption_db", "delivered_zone")
        assert rows_of(conform_lake(spark.table(zone))) == rows_of(want.select(*RECORD_COLUMNS, "processing_date"))


def test_reports_on_the_delivered_zone(spark):
    found = report_delivered_zone(spark, data_dir("sf0.01"))
    landed = D.landed_records(_batch_delivery(spark))
    landed.createOrReplaceTempView("landed")
    want = " UNION ALL ".join(f"""
        SELECT '{report}', CAST({key} AS STRING), COUNT(*), AVG(emisiones_co2), AVG(consumo_combinado), MIN(emisiones_co2),
               MAX(emisiones_co2), AVG(tamano_motor), AVG(consumo_ciudad), AVG(consumo_carretera), AVG(cilindros)
        FROM landed GROUP BY {key}""" for report, key in (("by_make", "marca"), ("by_vehicle_class", "clase_vehiculo"), ("by_model_year", "anio")))
    assert rows_of(found) == rows_of(spark.sql(want))


def test_reprocessing_moves_a_corrected_message_out_of_the_errors(spark, scratch):
    # Made-up messages: the second one is broken at first.
    def messages(second):
        rows = [("1", "{}", datetime(2026, 11, 1, 12)), ("2", second, datetime(2026, 11, 2, 12)), ("3", "{", datetime(2026, 11, 5, 12))]
        return spark.createDataFrame(
            [(i, 0, "x", t, base64.b64encode(m.encode()).decode()) for i, m, t in rows],
            "record_id string, sequence_number long, partition_key string, arrival_ts timestamp, data string")

    topic, raw, errors = (os.path.join(scratch, k) for k in ("topic", "raw", "errors"))
    messages("{oops").write.parquet(topic)
    SD.start_delivery(SD.message_stream(spark, topic), raw, errors, os.path.join(scratch, "ckpt")).awaitTermination()
    assert {r.record_id for r in SD.read_errors(spark, errors).collect()} == {"2", "3"}
    reprocess_dates(spark, messages('{"a": 1}'), raw, errors, "2026-11-02", "2026-11-03")
    assert {r.record_id for r in SD.read_errors(spark, errors).collect()} == {"3"}
    assert sorted(r.value for r in SD.read_raw_zone(spark, raw).collect()) == ['{"a": 1}', "{}"]


def test_smaller_byte_caps_give_more_batches(spark, scratch):
    topic = _topic(spark, scratch)
    total = spark.read.parquet(topic).count()
    sizes = []
    for cap in (1, 1 << 40):
        got = micro_batches(spark, topic, max_bytes_per_trigger=cap).collect()
        assert sum(r.messages for r in got) == total
        sizes.append(len(got))
    assert sizes == [6, 1]
