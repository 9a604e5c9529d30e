"""Stream jobs on made-up records, compared with direct computations of the rules."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.streaming import landing, readings
from vitalake.streaming.records import parse_records
from vitalake.streaming.replay import file_stream, spool

T0 = datetime(2025, 3, 1, 10, 0, 0)


def _payload(account, metric, start, qty, device="watch-1", **extra):
    body = {"account_id": account, "device": device, "metric": metric, "unit": "x", "start": start, "qty": qty}
    body.update(extra)
    return json.dumps(body, separators=(",", ":"))


# Made-up stream records: valid readings, an exact redelivery, a re-send under a new
# sequence number, a late arrival, and one record for each reject reason.
def _records():
    p1 = _payload(1, "heart_rate", "2025-03-01T10:00:00Z", 80)
    p2 = _payload(1, "heart_rate", "2025-03-01T07:30:00-03:00", 95.5)
    p3 = _payload(1, "step_count", "2025-03-01T10:05:00+00:00", 100)
    p4 = _payload(2, "active_energy", "2025-03-01T09:10:00Z", 12.25)
    return [
        (1, 0, T0 + timedelta(minutes=1), p1),
        (1, 0, T0 + timedelta(minutes=1), p1),
        (7, 1, T0 + timedelta(minutes=2), p1),
        (2, 0, T0 + timedelta(minutes=31), p2),
        (3, 2, T0 + timedelta(minutes=6), p3),
        (4, 3, T0 + timedelta(hours=5), p4),
        (5, 0, T0, '{"account_id":1,"metric":"heart_rate"'),
        (6, 0, T0, ""),
        (8, 1, T0, _payload(None, "heart_rate", "2025-03-01T10:00:00Z", 1)),
        (9, 1, T0, _payload(1, "HEART_RATE", "2025-03-01T10:00:00Z", 1)),
        (10, 1, T0, _payload(1, "heart_rate", "2025-03-01 10:00:00", 1)),
        (11, 1, T0, _payload(1, "heart_rate", "2025-03-01T10:00:00Z", "NaN")),
        (12, 1, T0, '{"account_id":1,"metric":"heart_rate","start":"2025-03-01T10:00:00Z"}'),
        (13, 1, T0, "[1,2]"),
        (14, 1, T0, _payload(1.5, "heart_rate", "2025-03-01T10:00:00Z", 1)),
    ]


def _df(spark):
    return spark.createDataFrame(_records(), schemas.STREAM_RECORDS)


def test_reject_reasons(spark):
    got = {r.sequence_no: r.reason for r in parse_records(_df(spark)).collect()}
    assert got[1] is None and got[2] is None and got[3] is None and got[4] is None
    assert got[5] == "not_json" and got[6] == "not_json" and got[13] == "not_json"
    assert got[8] == "account_id" and got[14] == "account_id"
    assert got[9] == "metric" and got[10] == "start"
    assert got[11] == "qty" and got[12] == "qty"


def test_start_converted_to_utc(spark):
    r = {x.sequence_no: x for x in parse_records(_df(spark)).collect()}
    assert r[2].start_utc == datetime(2025, 3, 1, 10, 30)
    assert r[2].start_local == datetime(2025, 3, 1, 7, 30)


def test_routes_partition_every_record(spark, work_dir):
    spool(_df(spark), f"{work_dir}/spool", "arrived_at", 2)
    for q in landing.route_rejects(file_stream(spark, f"{work_dir}/spool", schemas.STREAM_RECORDS, 1), f"{work_dir}/raw", f"{work_dir}/ck", None):
        q.awaitTermination()
    data = spark.read.parquet(f"{work_dir}/raw/data").count()
    errors = spark.read.parquet(f"{work_dir}/raw/errors").count()
    assert (data, errors) == (6, 9)


def _run_store(spark, work_dir):
    spool(_df(spark), f"{work_dir}/spool", "arrived_at", 3)
    store = readings.ReadingStore(spark, f"{work_dir}/readings")
    store.start(file_stream(spark, f"{work_dir}/spool", schemas.STREAM_RECORDS, 1), f"{work_dir}/ck", None).awaitTermination()
    return store


def test_reading_store_matches_direct_aggregation(spark, work_dir):
    store = _run_store(spark, work_dir)
    got = {r.payload: (r.copies, r.first_arrived_at) for r in store.readings().collect()}
    assert len(got) == 4
    p1 = _records()[0][3]
    assert got[p1] == (3, T0 + timedelta(minutes=1))
    totals = {(r.account_id, str(r.day)): r for r in store.daily_totals().collect()}
    a1 = totals[(1, "2025-03-01")]
    assert (a1.steps, a1.hr_min, a1.hr_max, a1.readings) == (100.0, 80.0, 95.5, 3)
    latest = {(r.account_id, r.metric): r for r in store.latest().collect()}
    assert latest[(1, "heart_rate")].qty == 95.5
    assert latest[(2, "active_energy")].first_arrived_at == T0 + timedelta(hours=5)


def test_hourly_summary_drops_late_readings(spark, work_dir):
    spool(_df(spark), f"{work_dir}/spool", "arrived_at", 3)
    table = readings.HourlySummaryTable(spark, f"{work_dir}/hourly")
    table.start(file_stream(spark, f"{work_dir}/spool", schemas.STREAM_RECORDS, 1), f"{work_dir}/ck", None).awaitTermination()
    got = {(r.account_id, r.metric, r.window_start): (r.readings, r.qty_sum) for r in table.read().collect()}
    # account 2's 09:10 reading first arrived at 15:00, more than two hours after 10:00
    assert got == {
        (1, "heart_rate", datetime(2025, 3, 1, 10)): (2, 175.5),
        (1, "step_count", datetime(2025, 3, 1, 10)): (1, 100.0),
    }


def test_hourly_summary_does_not_depend_on_batches(spark, work_dir):
    """Made-up readings, one of them dated 8 days ahead, split into batches in and out of
    arrival order."""
    rows = []
    for i in range(20):
        at = T0 + timedelta(minutes=50 * i)
        rows.append((i, 0, at + timedelta(minutes=1), _payload(1 + i % 2, "heart_rate", at.strftime("%Y-%m-%dT%H:%M:%SZ"), 60 + i)))
    ahead = T0 + timedelta(days=8)
    rows.insert(3, (99, 0, rows[3][2], _payload(3, "heart_rate", ahead.strftime("%Y-%m-%dT%H:%M:%SZ"), 70)))
    want = {}
    for _, _, _, payload in rows:
        body = json.loads(payload)
        hour = datetime.strptime(body["start"][:13], "%Y-%m-%dT%H")
        n, total = want.get((body["account_id"], hour), (0, 0))
        want[(body["account_id"], hour)] = (n + 1, total + body["qty"])
    for name, batches in {"one": [rows], "five": [rows[i : i + 5] for i in range(0, 21, 5)], "reversed": [rows[14:], rows[7:14], rows[:7]]}.items():
        table = readings.HourlySummaryTable(spark, f"{work_dir}/{name}")
        for i, batch in enumerate(batches):
            table.add_batch(spark.createDataFrame(batch, schemas.STREAM_RECORDS), i)
        table.add_batch(spark.createDataFrame(batches[-1], schemas.STREAM_RECORDS), len(batches) - 1)  # a retried batch
        found = table.read().collect()
        assert len(found) == len(want) and {(r.account_id, r.window_start): (r.readings, r.qty_sum) for r in found} == want, name
        closed = {r.window_start for r in table.closed().collect()}
        assert T0 in closed and ahead not in closed


def _bag(df):
    from collections import Counter

    return Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_stream_jobs_equal_batch_results(spark, tables_small):
    from vitalake.jobs import streams
    from vitalake.sources.raw_zone import read_table

    records = read_table(spark, tables_small, "stream_records")
    batch_readings = readings.combine_increments(readings.batch_increment(records))
    cols = ["account_id", "metric", "start_utc", "qty", "payload", "first_arrived_at", "copies"]
    assert _bag(streams.stream_dedupe_redeliveries(spark, tables_small)) == _bag(batch_readings.select(*cols))
    hourly = readings.summarize_hours(readings.in_time_readings(records))
    assert _bag(streams.stream_hourly_metric_summary(spark, tables_small)) == _bag(hourly)
    totals = readings.daily_totals(batch_readings).select("account_id", "day", "steps", "active_kj", "hr_min", "hr_max", "readings")
    assert _bag(streams.stream_daily_metric_totals(spark, tables_small)) == _bag(totals)
    latest = readings.latest_readings(batch_readings).select("account_id", "metric", "start_utc", "qty", "device", "first_arrived_at")
    assert _bag(streams.stream_latest_metric_snapshot(spark, tables_small)) == _bag(latest)


def test_device_activity(spark):
    distinct = readings.combine_increments(readings.batch_increment(_df(spark)))
    got = {(r.device, str(r.day)): (r.readings, r.metrics, r.accounts) for r in readings.device_activity(distinct).collect()}
    seen = {}
    for seq, shard, arrived, payload in _records():
        try:
            body = json.loads(payload)
        except ValueError:
            continue
        if seq in (1, 2, 3, 4, 7):
            seen[payload] = body
    want = {}
    for body in seen.values():
        k = (body["device"], body["start"][:10])
        r, m, a = want.get(k, (0, set(), set()))
        want[k] = (r + 1, m | {body["metric"]}, a | {body["account_id"]})
    assert got == {k: (r, len(m), len(a)) for k, (r, m, a) in want.items()}
