"""Builds small raw-zone tables (listing rows and object lines) from CSV texts."""

from __future__ import annotations

from datetime import datetime

from vitalake import schemas

# Made-up sample exports of one account and one day, with NULLs, a missing-value
# token, rounding ties, an invalid duration, a session without a type and rows that
# fall on the next day.
HEALTH_CSV = """Date,Dietary Energy (kJ),Resting Energy (kJ),Active Energy (kJ),Heart Rate [Max] (bpm),Heart Rate [Min] (bpm),Walking + Running Distance (km),Walking Speed (km/hr),Apple Stand Hour (hours),Unused (x)
2025-01-30 00:00:00,8000,7000,2000,150,55,6.789,4.555,12,1
2025-01-30 12:00:00,,7015,,121,60,0.125,N/A,9,2
2025-01-31 00:00:00,15,6500.5,1500.25,,50,1.005,5,0,3"""

WORKOUTS_CSV = """Workout Type,Start,Duration,Active Energy (kcal),Intensity (kcal/hr·kg),Max. Heart Rate (bpm),Avg. Heart Rate (bpm),Step Count,Distance (km),Unused (x)
Run,2025-01-30 07:00,00:30:00,300.5,9.1,170,150,5000,5.25,1
Run,2025-01-30 18:00,01:15:30,700.25,9.4,181,155,12000,12.5,2
Walk,2025-01-30 12:00,00:20:20,80,,110,95,2400,1.6,3
Walk,2025-01-30 23:50,25:10:00,,3.2,,,,,4
Yoga,2025-01-30 06:00,00:45:00,120,2.5,100,80,,,5
,2025-01-30 09:00,00:10:00,50,4,120,100,900,0.7,6
Run,2025-01-31 00:10,00:10:00,90,8,160,140,1500,1.5,7"""

HEALTH_KEY = "raw/1/HealthAutoExport-2025-01-30-2025-01-30.csv"
WORKOUTS_KEY = "raw/1/Workouts-20250130_000000-20250130_235959.csv"


def raw_tables(spark, objects):
    """``objects``: (file_id, account_id, object_key, created_at, text or None).

    Returns (export_files, export_lines) DataFrames; ``None`` text is an object with
    no lines.
    """
    files, lines = [], []
    for file_id, account_id, key, created, text in objects:
        created = created if isinstance(created, datetime) else datetime.fromisoformat(created)
        files.append((file_id, account_id, key, created))
        if text is not None:
            for i, line in enumerate(text.split("\n"), start=1):
                lines.append((file_id, account_id, i, line))
    return (
        spark.createDataFrame(files, schemas.EXPORT_FILES),
        spark.createDataFrame(lines, schemas.EXPORT_LINES),
    )


def sample_day(spark):
    """The two sample exports of one account for 2025-01-30."""
    return raw_tables(
        spark,
        [
            (10, 1, HEALTH_KEY, "2025-01-31 02:00:00", HEALTH_CSV),
            (11, 1, WORKOUTS_KEY, "2025-01-31 02:05:00", WORKOUTS_CSV),
        ],
    )
