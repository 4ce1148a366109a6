"""Stream jobs read a table alike whether it is one file or a folder of files."""

import base64
import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberlake.plans import stream_jobs as J
from emberlake.schema import JSON_KEYS

from compare import rows_of

JOBS = [
    J.deliver_stream_to_lake,
    J.report_delivered_zone,
    J.route_delivery_errors,
    J.stream_daily_report_with_watermark,
    J.stream_dedupe_by_record_id,
    J.stream_hourly_arrivals,
    J.deliver_stream_to_raw_zone,
    J.streaming_report_by_make,
    J.streaming_report_by_vehicle_class,
    J.upsert_latest_ratings,
    J.approx_top_makes_stream,
]


def _messages() -> pa.Table:
    """Messages made up for the test: ratings of three makes, every seventh one damaged, every ninth one sent twice."""
    rows = []
    for i in range(120):
        record = {"marca": f"Make {i % 3}", "modelo": f"Model {i % 5}", "clase_vehiculo": f"Class {i % 2}", "anio": 2020 + i % 4, "emisiones_co2": 150 + i}
        data = base64.b64encode(json.dumps({JSON_KEYS[k]: v for k, v in record.items()}).encode()).decode()
        row = {"record_id": f"r{i}", "sequence_number": i, "partition_key": record["marca"],
               "arrival_ts": datetime(2026, 11, 1, tzinfo=timezone.utc) + timedelta(hours=i), "data": "?" if i % 7 == 0 else data}
        rows += [row] * (2 if i % 9 == 0 else 1)
    return pa.Table.from_pylist(rows)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    one, many = (str(tmp_path_factory.mktemp(name)) for name in ("one", "many"))
    messages = _messages()
    pq.write_table(messages, os.path.join(one, "stream_records.parquet"))
    os.mkdir(os.path.join(many, "stream_records.parquet"))
    for k in range(3):
        pq.write_table(messages.slice(k * 50, 50), os.path.join(many, "stream_records.parquet", f"part-{k}.parquet"))
    return one, many


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_file_and_a_folder_give_the_same_rows(spark, tables, job):
    one, many = (rows_of(job(spark, root)) for root in tables)
    assert one and many == one
