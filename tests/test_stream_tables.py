"""Stream-table audits checked against plain Python over the same rows."""

import datetime as dt

from emberlake.plans import stream_payloads as S

from conftest import data_dir

UTC = dt.timezone.utc


def _utc(ts):
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def test_late_arrivals_match_python(spark):
    root = data_dir("odd")
    rows = sorted(spark.read.parquet(f"{root}/stream_records.parquet").collect(), key=lambda r: r.sequence_number)
    want = {}
    high = None
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j].sequence_number == rows[i].sequence_number:
            j += 1
        for r in rows[i:j]:
            if high is not None and r.arrival_ts < high - dt.timedelta(hours=1):
                want[r.record_id] = (r.sequence_number, high)
        for r in rows[i:j]:
            high = r.arrival_ts if high is None else max(high, r.arrival_ts)
        i = j
    got = {r.record_id: r for r in S.late_arrivals(spark.read.parquet(f"{root}/stream_records.parquet"), rows_per_bucket=500).collect()}
    assert set(got) == set(want)
    for rid, (seq, high) in want.items():
        g = got[rid]
        assert g.sequence_number == seq and g.high == high
        assert abs(g.delay_seconds - (high - g.arrival_ts).total_seconds()) < 1e-6
        assert g.earlier_date == (_utc(g.arrival_ts).date() < _utc(high).date())


def test_buffer_delay_and_batch_summary(spark):
    root = data_dir("odd")
    batches = {b.invocation_id: b for b in spark.read.parquet(f"{root}/transform_batches.parquet").collect()}
    for r in S.transform_buffer_delay(spark, root).collect():
        b = batches[r.invocation_id]
        arr = [x.approximateArrivalTimestamp for x in b.records if x.approximateArrivalTimestamp is not None]
        assert r.records == len(b.records)
        assert r.data_chars == sum(len(x.data or "") for x in b.records)
        if not arr:
            assert r.first_arrival is None and r.max_wait_ms is None and r.over_interval is False
            continue
        invoked_ms = int(_utc(b.invoked_at).timestamp() * 1_000_000) // 1000
        assert r.max_wait_ms == invoked_ms - min(arr)
        assert r.over_interval == (r.max_wait_ms > 60_000)
        assert int(_utc(r.first_arrival).timestamp() * 1000) == min(arr)
    summary = S.transform_batch_summary(spark, root).collect()
    assert len(summary) == len(batches)
    for r in summary:
        assert r.records == len(batches[r.invocation_id].records) == r.ok + r.failed
        assert r.processing_date == _utc(batches[r.invocation_id].invoked_at).date().isoformat()


def test_record_counts_and_reconciliation_laws(spark):
    root = data_dir("odd")
    c = S.record_counts(spark, root).first()
    assert c.records_read == c.records_sent + c.records_rejected
    assert c.messages_read == c.messages_landed + c.messages_failed
    assert c.messages_read == spark.read.parquet(f"{root}/stream_records.parquet").count()
    rec = S.delivery_reconciliation(spark, root).collect()
    assert sum(r.messages for r in rec) == c.messages_read
    assert all(r.messages == r.landed + r.failed and r.distinct_records <= r.messages for r in rec)
    skew = S.stream_key_skew(spark, root).collect()
    assert abs(sum(r.share for r in skew) - 1) < 1e-9
    errors = S.error_counts_by_type(spark, root).collect()
    assert sum(r.failed for r in errors) == c.messages_failed
