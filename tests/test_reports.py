"""Every report over a few hand-made exports, against rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.rawzone import HEALTH_CSV, HEALTH_KEY, WORKOUTS_CSV, WORKOUTS_KEY, raw_tables, sample_day
from vitalake.jobs import reports
from vitalake.jobs.runs import build_curated_lake
from vitalake.operators.merge import upsert_health_by_timestamp, upsert_workout_sessions
from vitalake.plans.audit import zone_row_counts
from vitalake.sources.lake import Zones

HEALTH_HEADER, WORKOUTS_HEADER = HEALTH_CSV.split("\n")[0], WORKOUTS_CSV.split("\n")[0]
REPEATED = "2025-02-03 08:00,4000,3000,-1000,60,70,-0.5,4,1,9"

# Made-up exports: the sample day of account 1; of account 2 a repeated line with
# negative values and a pulse range upside down, a header without required columns,
# a session with a junk and a missing cell, and one whose start is no time.
OBJECTS = [
    (10, 1, HEALTH_KEY, "2025-01-31 02:00:00", HEALTH_CSV),
    (11, 1, WORKOUTS_KEY, "2025-01-31 02:05:00", WORKOUTS_CSV),
    (20, 2, "raw/2/HealthAutoExport-2025-02-03-2025-02-03.csv", "2025-02-04 02:00:00", f"{HEALTH_HEADER}\n{REPEATED}\n{REPEATED}"),
    (21, 2, "raw/2/HealthAutoExport-2025-02-04-2025-02-04.csv", "2025-02-05 02:00:00", "Date,Nope,nope!\n2025-02-04,1,2"),
    (22, 2, "raw/2/Workouts-20250204_000000-20250204_235959.csv", "2025-02-05 02:00:00",
     f"{WORKOUTS_HEADER}\nRUN,2025-02-04 07:00,01:00:00,-10,junk,150,140,1000,NA,1"),
    (23, 2, "raw/2/Workouts-20250205_000000-20250205_235959.csv", "2025-02-06 02:00:00",
     f"{WORKOUTS_HEADER}\nRun,yesterday,00:10:00,1,1,1,1,1,1,1"),
]

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
D30, D31, D3, D4 = date(2025, 1, 30), date(2025, 1, 31), date(2025, 2, 3), date(2025, 2, 4)
TYPE_TOTALS = [
    (1, JAN, "Run", 3, 115.5, 1090.75, 18500.0, 19.25),
    (1, JAN, "Walk", 2, 20.33, 80.0, 2400.0, 1.6),
    (1, JAN, "Yoga", 1, 45.0, 120.0, None, None),
    (2, FEB, "RUN", 1, 60.0, -10.0, 1000.0, None),
]
WEEKS = {JAN: date(2025, 1, 27), FEB: D3}

EXPECTED = {
    "rejection_rate_by_account": [(1, 2, 0, 0, 0, 0, 0, 0.0), (2, 4, 2, 0, 1, 0, 1, 0.5)],
    "time_format_profile": [
        (1, "9999-99-99 99:99", 7, True), (1, "9999-99-99 99:99:99", 3, True),
        (2, "9999-99-99 99:99", 3, True), (2, "yesterday", 1, False),
    ],
    "negative_measure_rows": [
        (20, "active_energy_kj", 2, -1000.0), (20, "walking__running_distance_km", 2, -0.5), (22, "active_energy_kcal", 1, -10.0),
    ],
    "off_day_rows": [(10, "health", D30, D31, 1), (11, "workouts", D30, D31, 1)],
    "heart_rate_inconsistent_rows": [(20, n, 2, datetime(2025, 2, 3, 8), 60.0, 70.0) for n in (2, 3)],
    "invalid_duration_sessions": [(11, 5, 1, "Walk", datetime(2025, 1, 30, 23, 50), "25:10:00")],
    "null_type_sessions": [(11, 7, 1, datetime(2025, 1, 30, 9), "00:10:00", 50.0)],
    "dedupe_cleaned_health": [
        (1, datetime(2025, 1, 30), 8000.0, 7000.0, 2000.0, 150.0, 55.0, 6.789, 4.555, 12.0, 1),
        (1, datetime(2025, 1, 30, 12), None, 7015.0, None, 121.0, 60.0, 0.125, None, 9.0, 1),
        (1, datetime(2025, 1, 31), 15.0, 6500.5, 1500.25, None, 50.0, 1.005, 5.0, 0.0, 1),
        (2, datetime(2025, 2, 3, 8), 4000.0, 3000.0, -1000.0, 60.0, 70.0, -0.5, 4.0, 1.0, 2),
    ],
    "workout_type_variants": [("run", ["RUN", "Run"], 4), ("walk", ["Walk"], 2), ("yoga", ["Yoga"], 1)],
    "daily_heart_rate_range": [(1, D30, 150.0, 55.0, 102.5, 2), (1, D31, None, 50.0, None, 1), (2, D3, 60.0, 70.0, 65.0, 1)],
    "daily_walking_summary": [(1, D30, 6.91, 4.56, 1), (1, D31, 1.01, 5.0, 1), (2, D3, -0.5, 4.0, 1)],
    "monthly_workout_summary": TYPE_TOTALS,
    "weekly_workout_summary": [(a, WEEKS[m], *rest) for a, m, *rest in TYPE_TOTALS],
    "workout_type_monthly_trend": [
        (JAN, "Run", 3, 1, 38.5, 8.83), (JAN, "Walk", 2, 1, 20.33, 3.2), (JAN, "Yoga", 1, 1, 45.0, 2.5), (FEB, "RUN", 1, 1, 60.0, None),
    ],
    "daily_activity_overview": [
        (1, D30, 478.0, 21.0, 6.91, 5, 170.83, 19400.0), (1, D31, 358.56, 0.0, 1.01, 1, 10.0, 1500.0),
        (2, D3, -239.0, 1.0, -0.5, 0, None, None), (2, D4, None, None, None, 1, 60.0, 1000.0),
    ],
    "workout_weekday_profile": [
        ("RUN", 2, 1, 1.0, 60.0), ("Run", 4, 2, 2 / 3, 105.5), ("Run", 5, 1, 1 / 3, 10.0), ("Walk", 4, 2, 1.0, 20.33), ("Yoga", 4, 1, 1.0, 45.0),
    ],
    "zone_row_count_audit": [(D30, 2, 2, 6, 5, 3, 5), (D31, 1, 1, 1, 1, 1, 1), (D3, 2, 2, 0, 0, 0, 0), (D4, 0, 0, 1, 1, 1, 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    for name, table in zip(("export_files", "export_lines"), raw_tables(spark, OBJECTS)):
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_rows(spark, folder, name):
    assert ordered(getattr(reports, name)(spark, folder).collect()) == ordered(EXPECTED[name])


def test_header_names(spark, folder):
    rows = {r[0]: tuple(r[1:]) for r in reports.header_name_normalization(spark, folder).collect()}
    assert len(rows) == 9 + 9 + 1 + 2  # both exports' columns, the unused one, two others
    assert rows["Date"] == ("date", 3, False)
    assert rows["Unused (x)"] == ("unused_x", 5, False)
    assert rows["Walking + Running Distance (km)"] == ("walking__running_distance_km", 2, False)
    assert rows["Nope"] == rows["nope!"] == ("nope", 1, True)


def test_cell_typing(spark, folder):
    rows = {r[:2]: r[2:] for r in map(tuple, reports.cell_typing_report(spark, folder).collect())}
    assert len(rows) == 8 + 6
    assert rows["health", "Dietary Energy (kJ)"] == (5, 1, 0, 4, 0)
    assert rows["health", "Walking Speed (km/hr)"] == (5, 0, 1, 4, 0)
    assert rows["workouts", "Distance (km)"] == (8, 2, 1, 5, 0)
    assert [v for k, v in rows.items() if k[1].startswith("Intensity")] == [(8, 1, 0, 6, 1)]


def test_dedupe_workouts_counts_equal_sessions(spark, folder):
    rows = reports.dedupe_cleaned_workouts(spark, folder).collect()
    assert len(rows) == 8 and {r["copies"] for r in rows} == {1}


def test_merges_keep_the_latest_upload(spark):
    """A made-up second upload changes one row of each export and leaves cells blank."""
    health = f"{HEALTH_HEADER}\n2025-01-30 12:00,1,,,,,,,,"
    workouts = f"{WORKOUTS_HEADER}\nYoga,2025-01-30 06:00,00:50:00,,,,,,,\nYoga,2025-01-30 20:00,00:05:00,,,,,,,"
    again = [(1, 1, HEALTH_KEY, "2025-02-01 00:00:00", health), (2, 1, WORKOUTS_KEY, "2025-02-01 00:00:00", workouts)]
    files, lines = raw_tables(spark, OBJECTS[:2] + again)
    merged = {r["date"]: tuple(r)[2:] for r in upsert_health_by_timestamp(files, lines).collect()}
    assert len(merged) == 3
    assert merged[datetime(2025, 1, 30, 12)] == (1.0, *[None] * 7)
    assert merged[datetime(2025, 1, 30)] == (8000.0, 7000.0, 2000.0, 150.0, 55.0, 6.789, 4.555, 12.0)
    sessions = {(r["start"].hour, r["workout_type"]): r for r in upsert_workout_sessions(files, lines).collect()}
    assert len(sessions) == 7
    assert (sessions[6, "Yoga"]["duration"], sessions[6, "Yoga"]["active_energy_kcal"]) == ("00:50:00", None)
    assert sessions[20, "Yoga"]["duration"] == "00:05:00"


def test_audit_fails_on_a_damaged_zone(spark, work_dir):
    files, lines = sample_day(spark)
    zones = Zones(work_dir)
    build_curated_lake(spark, files, lines, zones)
    assert zone_row_counts(spark, zones).count() == 2
    day = f"{zones.curated_health}/year=2025/month=1/day=31"
    spark.read.parquet(day).limit(1).write.mode("append").parquet(day)
    with pytest.raises(PySparkException, match="curated_health differs from cleaned_health on 2025-01-31"):
        zone_row_counts(spark, zones).collect()
