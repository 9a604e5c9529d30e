"""Blocks, streamed heart rates and estimated energy of sessions, against plain Python."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from vitalake import schemas
from vitalake.operators import sessions

COLUMNS = "account_id long, start timestamp_ntz, workout_type string, duration string, active_energy_kcal double, avg_heart_rate_bpm double"
DAY = datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def made() -> dict[tuple, tuple]:
    """Made-up sessions, most of one account: ties, touching ends, sessions past midnight, a
    long one that covers several short ones, and durations that are no time of day."""
    rng = random.Random(7)
    rows = {}
    for _ in range(300):
        account = rng.choice([1, 1, 1, 1, 2, 3])
        start = DAY + timedelta(minutes=rng.randrange(0, 20 * 1440, 5 if account > 1 else 30))
        text = rng.choice(["00:10:00", "00:30:00", "01:00:00", "00:00:00", "02:15:30", "24:00:00", "1:00:00", None])
        energy = rng.choice([None, None, float("nan"), 1e12, 50.0, 120.5, 300.25, 77.0])
        rows[account, start, rng.choice(["Run", "run", "Ioga", "Natação"])] = (text, energy, rng.choice([None, 100.0]))
    rows[2, DAY + timedelta(hours=500), "Hike"] = ("23:59:59", 10.0, None)
    for i in range(4):
        rows[2, DAY + timedelta(hours=501 + 5 * i), "Walk"] = ("00:20:00", None, 90.0)
    rows[2, DAY + timedelta(hours=523, minutes=59, seconds=59), "Run"] = ("00:00:10", None, None)
    return rows


@pytest.fixture(scope="module")
def table(spark, made):
    return spark.createDataFrame([(*k, *v) for k, v in made.items()], COLUMNS).repartition(4)


def timed(made) -> list[tuple]:
    out = []
    for (account, start, kind), (text, energy, rate) in made.items():
        if text and len(text) == 8 and text[:2] < "24":
            h, m, s = map(int, text.split(":"))
            out.append((account, start, kind, h * 3600 + m * 60 + s, energy, rate))
    return sorted(out, key=lambda r: r[:3])


def test_blocks(made, table):
    blocks: list[list] = []
    for account, start, kind, seconds, *_ in timed(made):
        end = start + timedelta(seconds=seconds)
        if blocks and blocks[-1][0] == account and start <= blocks[-1][2]:
            blocks[-1][2] = max(blocks[-1][2], end)
        else:
            blocks.append([account, start, end, 0, set(), 0])
        blocks[-1][3] += 1
        blocks[-1][4].add(kind)
        blocks[-1][5] += seconds
    expected = {(a, s, e, n, tuple(sorted(kinds)), secs / 60, (e - s).total_seconds() / 60) for a, s, e, n, kinds, secs in blocks}
    found = {(*r[:4], tuple(r[4]), *r[5:]) for r in sessions.merge_overlapping(table).collect()}
    assert found == expected and len(found) > 50


def test_heart_rates(spark, made, table):
    rng = random.Random(3)
    edges = [start + timedelta(seconds=s) for _, start, _, seconds, *_ in timed(made) for s in (-1, 0, seconds - 1, seconds)]
    readings = [(rng.choice([1, 1, 2, 9]), at, 60 + rng.randrange(90) / 2) for at in rng.sample(edges, 600)]
    payloads = [json.dumps({"account_id": a, "metric": "heart_rate", "start": f"{t:%Y-%m-%dT%H:%M:%S}-03:00", "qty": q}) for a, t, q in readings]
    payloads += payloads[:20] + ["", payloads[0].replace("heart_rate", "step_count")]
    records = spark.createDataFrame([(i, 0, DAY, p) for i, p in enumerate(payloads)], schemas.STREAM_RECORDS)
    expected = {}
    for account, start, kind, seconds, _, rate in timed(made):
        got = [q for a, t, q in set(readings) if a == account and start <= t < start + timedelta(seconds=seconds)]
        expected[account, start, kind] = (rate, len(got), min(got, default=None), max(got, default=None), pytest.approx(sum(got) / len(got)) if got else None)
    found = {tuple(r[:3]): tuple(r[3:]) for r in sessions.attach_heart_rates(table, records).collect()}
    assert found == expected and sum(v[1] for v in found.values()) > 100


def test_energy(made, table):
    rows = timed(made)
    known = [(kind, seconds / 60, energy) for _, _, kind, seconds, energy, _ in rows if energy is not None and np.isfinite(energy)]
    expected = {}
    for account, start, kind, seconds, energy, _ in rows:
        if energy is None:
            own = [(x, y) for k, x, y in known if k == kind]
            model = "type" if len({x for x, _ in own}) > 1 else "all"
            points = np.array(own if model == "type" else [(x, y) for _, x, y in known])
            slope, intercept = np.polyfit(points[:, 0], points[:, 1], 1)
            expected[account, start, kind] = (seconds / 60, pytest.approx(intercept + slope * seconds / 60, rel=1e-6), model, len(points))
    found = {tuple(r[:3]): tuple(r[3:]) for r in sessions.estimate_energy(table).collect()}
    assert found == expected and {v[2] for v in found.values()} == {"type", "all"}


def test_energy_without_two_durations(spark):
    rows = [(1, DAY, "Run", "00:10:00", 50.0, None), (1, DAY, "Walk", "00:20:00", None, None)]
    found = [tuple(r) for r in sessions.estimate_energy(spark.createDataFrame(rows, COLUMNS)).collect()]
    assert found == [(1, DAY, "Walk", 20.0, None, "all", 1)]
