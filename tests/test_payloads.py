"""Payload decoding, validation and re-encoding checked against Python's
base64 and json modules, which accept NaN and Infinity as numbers."""

import base64
import binascii
import json
import math
import re

import pytest

from emberlake.operators import delivery as D
from emberlake.schema import FLOAT_FIELDS, INT_FIELDS, JSON_KEYS, JSON_KEY_ORDER, RECORD_COLUMNS, TEXT_FIELDS

from conftest import data_dir

STRICT = re.compile(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")


def python_decode(data):
    if data is None or not STRICT.match(data):
        return None, "base64"
    try:
        raw = base64.b64decode(data, validate=True)
    except binascii.Error:
        return None, "base64"
    try:
        return raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "utf8"


def python_parse(text):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def python_fields(value):
    out = {}
    for name in RECORD_COLUMNS:
        v = value.get(JSON_KEYS[name]) if isinstance(value, dict) else None
        if name in TEXT_FIELDS:
            out[name] = v if isinstance(v, str) else None
        else:
            num = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            if num is not None and math.isnan(num):
                num = None
            if name in INT_FIELDS and num is not None:
                num = math.trunc(num) if -(2**31) - 1 < num < 2**31 else None
            out[name] = num
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_delivery_matches_python(spark, sf):
    root = data_dir(sf)
    messages = spark.read.parquet(f"{root}/stream_records.parquet")
    delivered = D.deliver(messages)
    got = {}
    for r in delivered.select("record_id", "data", "error_type").collect():
        got.setdefault(r.record_id, set()).add(r.error_type)
    landed = {r.record_id: r.asDict() for r in D.landed_records(delivered).collect()}
    for r in messages.select("record_id", "data").collect():
        text, err = python_decode(r.data)
        if err is None:
            ok, value = python_parse(text)
            err = None if ok else "json"
        assert got[r.record_id] == {err}, (r.record_id, r.data[:80])
        if err is None:
            want = python_fields(value)
            row = landed[r.record_id]
            for name in RECORD_COLUMNS:
                assert row[name] == want[name] or (
                    name in FLOAT_FIELDS and want[name] is not None and math.isclose(row[name], want[name])
                ), (name, row[name], want[name])


def test_validation_shape_and_drift(spark):
    root = data_dir("odd")
    messages = spark.read.parquet(f"{root}/stream_records.parquet")
    texts = {r.record_id: r.text for r in D.decoded_payloads(messages).collect() if r.text is not None}
    for r in D.validated_payloads(messages).collect():
        ok, value = python_parse(texts[r.record_id])
        assert r.valid == ok
        if not ok:
            assert r.kind is None
            continue
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        assert r.kind == kind
        if kind != "object":
            assert r.unknown_keys is None and r.missing_keys is None and r.wrong_types is None
            continue
        assert r.unknown_keys == [k for k in value if k not in JSON_KEY_ORDER]
        assert r.missing_keys == [k for k in JSON_KEY_ORDER if k not in value]
        wrong = []
        for name in RECORD_COLUMNS:
            key = JSON_KEYS[name]
            if key not in value or value[key] is None:
                continue
            v = value[key]
            good = isinstance(v, str) if name in TEXT_FIELDS else isinstance(v, (int, float)) and not isinstance(v, bool)
            if not good:
                wrong.append(key)
        assert r.wrong_types == wrong


def test_normalized_lines_keep_the_value(spark):
    root = data_dir("odd")
    messages = spark.read.parquet(f"{root}/stream_records.parquet")
    texts = {r.record_id: r.text for r in D.decoded_payloads(messages).collect()}
    for r in D.normalized_lines(messages).collect():
        assert "\n" not in r.line and "\r" not in r.line
        a, b = json.loads(r.line), json.loads(texts[r.record_id])
        assert list(a) == list(b)
        assert json.dumps(a, sort_keys=False) == json.dumps(b, sort_keys=False)


def test_encoded_records_round_trip(spark):
    root = data_dir("odd")
    lake = spark.read.parquet(f"{root}/vehicle_fuel_data.parquet")
    rows = lake.select(*RECORD_COLUMNS).collect()
    enc = D.encoded_records(lake).collect()
    assert len(rows) == len(enc)
    for row, e in zip(rows, enc):
        assert e.partition_key == row.marca
        assert "\n" not in e.data
        text = base64.b64decode(e.data, validate=True).decode("utf-8")
        assert text.endswith("\n") and text.count("\n") == 1
        value = json.loads(text)
        assert list(value) == JSON_KEY_ORDER
        for name in RECORD_COLUMNS:
            assert value[JSON_KEYS[name]] == row[name]


def test_transform_batches(spark):
    root = data_dir("sf0.01")
    batches = spark.read.parquet(f"{root}/transform_batches.parquet")
    out = {(r.invocation_id, r.position): r for r in D.transformed_batches(batches).collect()}
    for b in batches.collect():
        for i, rec in enumerate(b.records):
            r = out[(b.invocation_id, i)]
            assert r.recordId == rec.recordId
            text, err = python_decode(rec.data)
            if err is None and not python_parse(text)[0]:
                err = "json"
            assert r.error_type == err
            assert r.result == ("Ok" if err is None else "ProcessingFailed")
            if err is None:
                line = base64.b64decode(r.data).decode("utf-8")
                assert line.endswith("\n") and "\n" not in line[:-1]
                assert list(json.loads(line)) == list(json.loads(text))
            else:
                assert r.data == rec.data
    assert len(out) == sum(len(b.records) for b in batches.collect())


def test_processing_date_ignores_session_time_zone(spark):
    # 2026-10-01 23:59:59.999999 UTC and 2026-10-02 00:00:00 UTC as epoch microseconds.
    rows = [("a", 1790899199999999), ("b", 1790899200000000)]
    df = spark.createDataFrame(rows, "record_id string, us bigint").selectExpr(
        "record_id", "timestamp_micros(us) as arrival_ts"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = {r.record_id: r.processing_date for r in D.stamped(df).collect()}
            assert got == {"a": "2026-10-01", "b": "2026-10-02"}, tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unusual_payloads_match_python(spark):
    # Made-up payloads at the edges of the two formats.
    texts = ["{'a': 1}", '[-INF]', '[+Infinity]', '[INF]', '[-Infinity, NaN, Infinity]', '{"a": 1, "a": "x"}', '["INF \\" +Infinity"]',
             '{"INF": [1]}', '[1] 2', '"a\tb"']
    encoded = [base64.b64encode(t.encode()).decode() for t in texts] + ["MTI\n", "MTIz\n", "MTIz"]
    rows = [(str(k), data, None) for k, data in enumerate(encoded)]
    messages = spark.createDataFrame(rows, "record_id string, data string, arrival_ts timestamp")
    got = {r.record_id: r.error_type for r in D.deliver(messages).collect()}
    want = {str(k): None if python_parse(t)[0] else "json" for k, t in enumerate(texts)}
    assert got == want | {"10": "base64", "11": "base64", "12": None}
