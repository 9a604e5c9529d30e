"""Activity reports on made-up merged rows, against plain-Python computations."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import types as T

from vitalake.operators import activity

HEALTH = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        *[T.StructField(c, T.DoubleType()) for c in (
            "dietary_energy_kj", "resting_energy_kj", "active_energy_kj", "heart_rate_max_bpm",
            "heart_rate_min_bpm", "walking__running_distance_km", "walking_speed_kmhr", "apple_stand_hour_hours")],
    ]
)
SESSIONS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("start", T.TimestampNTZType()),
        T.StructField("workout_type", T.StringType()),
        T.StructField("duration", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in (
            "active_energy_kcal", "intensity_kcalhrkg", "max_heart_rate_bpm", "avg_heart_rate_bpm", "step_count", "distance_km")],
    ]
)


def r2(x):
    return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _health_rows():
    # Made-up hourly health rows with gaps, NULLs and a rounding tie.
    rows = []
    for i in range(40):
        t = datetime(2025, 3, 1) + timedelta(hours=7 * i)
        act = None if i % 5 == 0 else 100.0 + i
        rows.append((1 + i % 2, t, 1000.0 + i, 300.0, act, 150.0, 50.0 + i % 3, 0.125 * i, 4.0, float(i % 2)))
    return rows


def _session_rows():
    # Made-up sessions: consecutive days with a gap, invalid durations, zero distance.
    rows = []
    days = [0, 1, 2, 4, 5, 6, 7, 9]
    for k, d in enumerate(days):
        start = datetime(2025, 3, 3) + timedelta(days=d, hours=k % 3)
        dur = "24:00:00" if k == 2 else f"00:{10 + k:02d}:00"
        rows.append((7, start, "Run" if k % 2 else "Walk", dur, 50.0 * k, 5.0, 160.0, 120.0 + k, 1000.0, 0.0 if k == 3 else 1.5 * k))
    return rows


def test_daily_energy_balance(spark):
    df = spark.createDataFrame(_health_rows(), HEALTH)
    got = {(r.account_id, r.day): r for r in activity.daily_energy_balance(df).collect()}
    want = defaultdict(lambda: [Decimal(0), Decimal(0), Decimal(0), None, 0])
    for a, t, diet, rest, act, *_ in _health_rows():
        w = want[(a, t.date())]
        w[0] += Decimal(repr(diet * 0.239))
        w[1] += Decimal(repr(rest * 0.239))
        if act is not None:
            w[2] += Decimal(repr(act * 0.239))
            w[3] = (w[3] or Decimal(0)) + Decimal(repr((rest + act) * 0.239))
        w[4] += 1
    assert set(got) == set(want)
    for k, (c, rs, ac, b, n) in want.items():
        g = got[k]
        assert (g.kcal_consumed, g.kcal_resting, g.rows) == (r2(float(c)), r2(float(rs)), n)
        assert g.kcal_burned == (None if b is None else r2(float(b)))
        assert g.balance == (None if b is None else r2(float(c - b)))


def test_rolling_seven_days(spark):
    df = spark.createDataFrame(_health_rows(), HEALTH)
    got = {(r.account_id, r.day): (r.active_7d, r.days_with_data) for r in activity.rolling_7day_active_energy(df).collect()}
    daily = {(r.account_id, r.day): r.kcal_active for r in activity.daily_energy_unrounded(df).collect()}
    for (a, d), _ in daily.items():
        window = [daily[(a, d - timedelta(days=k))] for k in range(7) if (a, d - timedelta(days=k)) in daily]
        vals = [Decimal(repr(v)) for v in window if v is not None]
        assert got[(a, d)] == ((r2(float(sum(vals))) if vals else None), len(window))


def test_streaks_top_sessions_and_efficiency(spark):
    df = spark.createDataFrame(_session_rows(), SESSIONS)
    s = activity.workout_day_streaks(df).collect()[0]
    assert (s.streak_start, s.streak_end, s.streak_days, s.workout_days, s.streaks) == (date(2025, 3, 7), date(2025, 3, 10), 4, 8, 3)
    top = {(r.workout_type, r.rank): (r.distance_km, r.minutes) for r in activity.top_sessions_by_distance(df).collect()}
    runs = sorted([r for r in _session_rows() if r[2] == "Run"], key=lambda r: (-r[9], r[1]))[:3]
    assert [top[("Run", i + 1)][0] for i in range(3)] == [r[9] for r in runs]
    eff = {r.workout_type: r for r in activity.workout_efficiency_by_type(df).collect()}
    walk = [r for r in _session_rows() if r[2] == "Walk"]
    km = [r for r in walk if r[9] > 0]
    assert eff["Walk"].kcal_per_km == r2(sum(r[4] for r in km) / sum(r[9] for r in km))
    valid = [r for r in walk if r[3] != "24:00:00"]
    secs = sum(int(r[3][3:5]) * 60 for r in valid)
    assert eff["Walk"].kcal_per_hour == r2(sum(r[4] for r in valid) / secs * 3600)


def test_heart_rate_zones(spark):
    """Made-up sessions at and between the bounds, without a heart rate and without a valid duration."""
    rates = [99.9, 100.0, 120.0, 139.0, 160.0, None]
    rows = [(1, datetime(2025, 3, 9, 12), str(i), "x" if r == 160.0 else "00:10:00", 1.0, 1.0, 1.0, r, 1.0, 1.0) for i, r in enumerate(rates)]
    got = {(r.week_start, r.zone): (r.sessions, r.minutes) for r in activity.workout_heart_rate_zones(spark.createDataFrame(rows, SESSIONS)).collect()}
    monday = date(2025, 3, 3)
    assert got == {(monday, 0): (1, 10.0), (monday, 1): (1, 10.0), (monday, 2): (2, 20.0), (monday, 4): (1, None), (monday, -1): (1, 10.0)}
