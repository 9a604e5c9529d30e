"""Stored tables follow re-exported days, and only their partitions are written."""

from __future__ import annotations

import os
from datetime import date

from tests.rawzone import HEALTH_CSV, HEALTH_KEY, WORKOUTS_CSV, WORKOUTS_KEY, raw_tables
from vitalake.jobs.runs import build_curated_lake
from vitalake.plans.restate import restate
from vitalake.sources.lake import TABLES, Zones, read_zone, table_path, table_schema
from vitalake.sources.raw_zone import first_versions

OTHER = "raw/2/Workouts-20250205_000000-20250205_235959.csv"
GONE = "raw/3/Workouts-20250210_000000-20250210_235959.csv"
REJECTED = "raw/3/Workouts-20250212_000000-20250212_235959.csv"


def _on(text: str, day: str, next_day: str) -> str:
    return text.replace("2025-01-30", day).replace("2025-01-31", next_day)


def _rows(spark, zones: Zones) -> dict[str, list]:
    return {t: sorted(map(repr, read_zone(spark, table_path(zones, t), table_schema(t)).collect())) for t in TABLES}


def _files(root: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_restated_days(spark, work_dir):
    """Made-up uploads: account 1 corrects its day, 2 never re-exports, 3 sends an empty
    and a broken file for days that were complete."""
    changed = WORKOUTS_CSV.replace("Yoga,2025-01-30 06:00,00:45:00", "Pilates,2025-01-30 06:00,00:45:00").replace("01:15:30", "01:15:00")
    files, lines = raw_tables(spark, [
        (1, 1, HEALTH_KEY, "2025-01-31 02:00:00", HEALTH_CSV),
        (2, 1, HEALTH_KEY, "2025-02-01 02:00:00", HEALTH_CSV.replace("8000,7000", ",7000").replace("2025-01-31 00:00:00", "")),
        (3, 1, WORKOUTS_KEY, "2025-01-31 02:05:00", WORKOUTS_CSV),
        (4, 1, WORKOUTS_KEY, "2025-02-03 09:00:00", changed),
        (5, 2, OTHER, "2025-02-06 03:00:00", _on(WORKOUTS_CSV, "2025-02-05", "2025-02-06")),
        (6, 3, GONE, "2025-02-11 03:00:00", _on(WORKOUTS_CSV, "2025-02-10", "2025-02-10")),
        (7, 3, GONE, "2025-02-12 03:00:00", None),
        (8, 3, REJECTED, "2025-02-13 03:00:00", _on(WORKOUTS_CSV, "2025-02-12", "2025-02-12")),
        (9, 3, REJECTED, "2025-02-14 03:00:00", "Workout Type,Start\nRun,2025-02-12 07:00"),
    ])
    zones, fresh = Zones(f"{work_dir}/lake"), Zones(f"{work_dir}/fresh")
    build_curated_lake(spark, first_versions(files), lines, zones)
    build_curated_lake(spark, files, lines, fresh)
    before = _files(zones.root)
    changes = {(r["account_id"], r["day"], r["tipo_de_exercicio"]): tuple(r[3:]) for r in restate(spark, files, lines, zones, None).collect()}

    day = date(2025, 1, 30)
    assert {k: v for k, v in changes.items() if k[0] == 1} == {
        (1, day, "Run"): ("changed", 2, 2, 105.5, 105.0),
        (1, day, "Yoga"): ("removed", 1, None, 45.0, None),
        (1, day, "Pilates"): ("added", None, 1, None, 45.0),
    }
    assert {(k[1], v[0]) for k, v in changes.items() if k[0] == 3} == {(date(2025, 2, 10), "removed"), (date(2025, 2, 12), "removed")}
    assert not any(k[0] == 2 for k in changes)
    assert _rows(spark, zones) == _rows(spark, fresh)

    after = _files(zones.root)
    untouched = {f for f in before if "month=2/day=5" in f or "month=2/day=6" in f}
    assert untouched and untouched <= after
    assert restate(spark, files, lines, zones, None).count() == 0
    assert _files(zones.root) == after
