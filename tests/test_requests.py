"""The set-based replay of run requests against a literal, request-by-request
simulation of the same rules."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import types as T

from tests.rawzone import raw_tables
from vitalake.operators.exports import parse_daily_exports
from vitalake.plans.requests import final_row_counts
from vitalake.sources.raw_zone import HEALTH, WORKOUTS, daily_exports

REQUESTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("mode", T.StringType()),
        T.StructField("trigger_file_id", T.LongType()),
    ]
)

H = "Date,Dietary Energy (kJ),Resting Energy (kJ),Active Energy (kJ),Heart Rate [Max] (bpm),Heart Rate [Min] (bpm),Walking + Running Distance (km),Walking Speed (km/hr),Apple Stand Hour (hours)"
W = "Workout Type,Start,Duration,Active Energy (kcal),Intensity (kcal/hr·kg),Max. Heart Rate (bpm),Avg. Heart Rate (bpm),Step Count,Distance (km)"


def _health(day: date, hours, spill=False):
    rows = [f"{day} {h:02d}:00:00,1,2,3,4,5,6,7,8" for h in hours]
    if spill:
        rows.append(f"{day + timedelta(days=1)} 00:00:00,1,2,3,4,5,6,7,8")
    rows.append(",1,2,3,4,5,6,7,8")
    return "\n".join([H, *rows])


def _workouts(day: date, types, spill=False):
    rows = [f"{t},{day} 0{i}:00,00:10:00,1,2,3,4,5,6" for i, t in enumerate(types)]
    if spill:
        rows.append(f"Run,{day + timedelta(days=1)} 00:30,00:10:00,1,2,3,4,5,6")
    return "\n".join([W, *rows])


def _objects():
    # Made-up uploads: re-exports of one day, next-day rows and two accounts.
    d1, d2 = date(2025, 3, 1), date(2025, 3, 2)
    hk = lambda a, d: f"raw/{a}/HealthAutoExport-{d}-{d}.csv"
    wk = lambda a, d: f"raw/{a}/Workouts-{d:%Y%m%d}_000000-{d:%Y%m%d}_235959.csv"
    return [
        (1, 1, hk(1, d1), "2025-03-02 01:00:00", _health(d1, [1, 2], spill=True)),
        (2, 1, wk(1, d1), "2025-03-02 01:00:00", _workouts(d1, ["Run", "Walk", "Run"], spill=True)),
        (3, 1, hk(1, d1), "2025-03-03 05:00:00", _health(d1, [1, 2, 3])),
        (4, 1, hk(1, d2), "2025-03-03 01:00:00", _health(d2, [4])),
        (5, 1, wk(1, d2), "2025-03-03 01:00:00", _workouts(d2, ["Yoga"])),
        (6, 2, hk(2, d1), "2025-03-02 03:00:00", _health(d1, [5, 6, 7])),
        (7, 2, wk(2, d2), "2025-03-03 02:00:00", _workouts(d2, ["Swim", "Swim"])),
    ]


def _requests():
    # Made-up run log: appends, replaces, an all-accounts run, a reversed range and
    # two requests at the same moment ordered by run id.
    d1, d2 = date(2025, 3, 1), date(2025, 3, 2)
    t = lambda s: datetime.fromisoformat(s)
    return [
        (10, t("2025-03-02 02:00:00"), 1, d1, d1, "append", 1),
        (11, t("2025-03-02 04:00:00"), None, d1, d1, None, 6),
        (12, t("2025-03-03 03:00:00"), 1, d2, d2, "append", 4),
        (13, t("2025-03-03 04:00:00"), None, d1, d2, "append", None),
        (14, t("2025-03-03 06:00:00"), 1, d1, d1, "replace", 3),
        (15, t("2025-03-03 06:00:00"), 2, d2, d1, "replace", None),
        (16, t("2025-03-03 07:00:00"), None, d2, d2, "append", None),
        (9, t("2025-03-03 06:00:00"), 2, d2, d2, "replace", None),
    ]


def simulate(spark, files, lines, requests):
    versions = daily_exports(files, current=False).collect()
    cleaned = {}
    for ds in (HEALTH, WORKOUTS):
        for r in parse_daily_exports(files, lines, ds, current=False).cleaned.collect():
            t = r.date if ds == HEALTH else r.start
            cleaned.setdefault(r.file_id, []).append((ds, t.date() if t else None, None if ds == HEALTH else r.workout_type))
    accounts = {v.account_id for v in versions}
    store = defaultdict(list)  # (dataset, account, day) -> list of types (None for health)
    curated = Counter()
    for req in sorted(requests, key=lambda r: (r[1], r[0])):
        run_id, at, account, first, last, mode, _ = req
        mode = mode or "append"
        days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
        who = [account] if account is not None else sorted(accounts)
        for d in days:
            for a in who:
                for ds in (HEALTH, WORKOUTS):
                    cands = [v for v in versions if v.account_id == a and v.dataset == ds and v.name_day == d and v.created_at <= at]
                    best = max(cands, key=lambda v: (v.created_at, v.file_id), default=None)
                    rows = [] if best is None else [c for c in cleaned.get(best.file_id, []) if c[0] == ds]
                    if mode == "replace":
                        store[(ds, a, d)] = [c[2] for c in rows if c[1] == d]
                    else:
                        for c in rows:
                            store[(ds, a, c[1])].append(c[2])
            for a in who:
                h = len(store[(HEALTH, a, d)])
                w = len({x for x in store[(WORKOUTS, a, d)] if x is not None})
                if mode == "replace":
                    curated[("curated_health", a, d)] = h
                    curated[("curated_workouts", a, d)] = w
                else:
                    curated[("curated_health", a, d)] += h
                    curated[("curated_workouts", a, d)] += w
    out = Counter()
    for (ds, a, d), rows in store.items():
        if rows:
            out[("cleaned_" + ("health" if ds == HEALTH else "workouts"), a, d)] = len(rows)
    for k, v in curated.items():
        if v:
            out[k] = v
    return out


def _counts(df):
    return Counter({(r.table_name, r.account_id, date(r.year, r.month, r.day) if r.year else None): r.rows for r in df.collect()})


def test_replay_matches_literal_simulation(spark):
    files, lines = raw_tables(spark, _objects())
    requests = spark.createDataFrame(_requests(), REQUESTS)
    got = _counts(final_row_counts(requests, files, lines))
    want = simulate(spark, files, lines, _requests())
    assert got == want
    assert got[("curated_workouts", 1, date(2025, 3, 1))] > 0


def test_replay_of_many_requests_and_uploads(spark):
    # Made-up uploads and runs within a few hours, so that many happen at the same moment.
    rng = random.Random(1)
    days = [date(2025, 3, d) for d in (1, 2, 3)]
    moment = lambda: datetime(2025, 3, 5, rng.randrange(24))
    objects = []
    for i in range(40):
        account, day, spill = rng.randint(1, 3), rng.choice(days), rng.random() < 0.4
        if rng.random() < 0.5:
            key, text = f"HealthAutoExport-{day}-{day}.csv", _health(day, range(rng.randint(0, 3)), spill)
        else:
            types = rng.choices(["Run", "Walk", "Yoga", "NA"], k=rng.randint(0, 3))
            key, text = f"Workouts-{day:%Y%m%d}_000000-{day:%Y%m%d}_235959.csv", _workouts(day, types, spill)
        objects.append((i, account, f"raw/{account}/{key}", moment(), text))
    requests = [
        (i, moment(), rng.choice([None, 1, 2, 3]), rng.choice(days), rng.choice(days), rng.choice(["append"] * 6 + ["replace", None]), None)
        for i in range(40)
    ]
    files, lines = raw_tables(spark, objects)
    got = _counts(final_row_counts(spark.createDataFrame(requests, REQUESTS), files, lines))
    assert got == simulate(spark, files, lines, requests)


def _most_rows(node) -> int:
    """The most rows that any step of an executed plan gave."""
    name = node.getClass().getSimpleName()
    inner = [node.executedPlan()] if name == "AdaptiveSparkPlanExec" else [node.plan()] if name.endswith("QueryStageExec") else []
    children = node.children()
    inner += [children.apply(i) for i in range(children.size())]
    rows = node.metrics().get("numOutputRows")
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, inner)])


def test_requests_for_all_accounts_are_not_paired_with_uploads(spark):
    # Made-up: 300 accounts with one export each, and 300 runs over that day for all of them.
    day, n = date(2025, 3, 1), 300
    key = f"HealthAutoExport-{day}-{day}.csv"
    files, lines = raw_tables(spark, [(i, i, f"raw/{i}/{key}", "2025-03-02 01:00:00", _health(day, [1])) for i in range(n)])
    requests = [(i, datetime(2025, 3, 3), None, day, day, "append", None) for i in range(n)]
    df = final_row_counts(spark.createDataFrame(requests, REQUESTS), files, lines)
    got = {tuple(r) for r in df.select("table_name", "day", "rows").distinct().collect()}
    assert got == {("cleaned_health", 1, n), ("cleaned_health", None, n), ("curated_health", 1, n * (n + 1) // 2)}
    df.collect()
    assert 0 < _most_rows(df._jdf.queryExecution().executedPlan()) < 20 * n
