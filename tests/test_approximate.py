"""Approximate reports held to their stated tolerances against exact computations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vitalake.jobs import reports, streams
from vitalake.operators.merge import upsert_workout_sessions
from vitalake.sources.raw_zone import daily_exports, read_table
from vitalake.streaming.records import valid_readings


def test_active_accounts_within_five_percent(spark, tables_small):
    got = {r.day: r.accounts for r in streams.approx_active_accounts_daily(spark, tables_small).collect()}
    records = read_table(spark, tables_small, "stream_records")
    files = read_table(spark, tables_small, "export_files")
    a = valid_readings(records).select("account_id", F.to_date("start_utc").alias("day"))
    b = files.select("account_id", F.to_date("created_at").alias("day"))
    exact = {r.day: r.n for r in a.unionByName(b).groupBy("day").agg(F.count_distinct("account_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _rank_ok(values, value, q):
    """``value`` is a member whose ascending rank is within 1% of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def test_heart_rate_percentiles_are_ranked_members(spark, tables_small):
    got = reports.heart_rate_percentiles_by_type(spark, tables_small).collect()
    sessions = upsert_workout_sessions(read_table(spark, tables_small, "export_files"), read_table(spark, tables_small, "export_lines"))
    groups = {}
    for r in sessions.where(F.col("avg_heart_rate_bpm").isNotNull()).select("workout_type", "avg_heart_rate_bpm").collect():
        groups.setdefault(r.workout_type, []).append(r.avg_heart_rate_bpm)
    assert {r.workout_type for r in got} == set(groups)
    for r in got:
        vals = groups[r.workout_type]
        assert r.sessions == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_latency_percentiles_are_ranked_members(spark, tables_small):
    got = reports.export_latency_percentiles(spark, tables_small).collect()
    versions = daily_exports(read_table(spark, tables_small, "export_files"), current=False)
    due = F.date_add("name_day", 1).cast("timestamp_ntz")
    delays = versions.select(
        F.trunc("name_day", "month").alias("month"), "dataset",
        (F.timestamp_diff("MICROSECOND", due, F.col("created_at")).cast("double") / 3.6e9).alias("d"),
    ).collect()
    groups = {}
    for r in delays:
        groups.setdefault((r.month, r.dataset), []).append(r.d)
    assert {(r.month, r.dataset) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.month, r.dataset)]
        assert r.uploads == len(vals) and r.max_delay_hours == max(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)
