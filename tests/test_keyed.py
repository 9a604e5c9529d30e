"""Keyed tables after several uploads, and days filled from the stream, on made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vitalake.jobs.reports import upsert_health_by_timestamp
from vitalake.operators.activity import fill_days_from_stream
from vitalake.plans.keyed import health_table, sessions_table
from vitalake.sources.lake import folder_names

from .rawzone import HEALTH_CSV, HEALTH_KEY, raw_tables

DAY = datetime(2025, 3, 1)
MEASURES = 8


def uploads(rng: random.Random, number: int, first_file: int) -> list[tuple]:
    """Health rows of a hot account and some others, with repeated keys and equal upload times."""
    return [
        (rng.choice([1, 1, 1, 2, 3]), DAY + timedelta(hours=rng.randrange(60)), *[rng.choice([None, 1.5, 2.0]) for _ in range(MEASURES)],
         DAY + timedelta(days=rng.randrange(4)), first_file + rng.randrange(3), line)
        for line in range(2, number)
    ]


def test_merges_equal_the_latest_rows(spark, work_dir):
    rng = random.Random(3)
    table, latest = health_table(spark, work_dir, buckets=5), {}
    assert table.read().count() == 0
    for rows in (uploads(rng, 150, 10), uploads(rng, 90, 5), [], uploads(rng, 60, 20)):
        table.merge(spark.createDataFrame(rows, table.schema).repartition(3))
        for r in rows:
            latest[r[:2]] = max(latest.get(r[:2], r), r, key=lambda x: x[-3:])
        assert {tuple(r) for r in table.read().collect()} == set(latest.values())
        assert table.read().count() == len(latest)
    table.merge(table.read())
    assert {tuple(r) for r in table.read().collect()} == set(latest.values())


def test_a_merge_rewrites_only_touched_buckets(spark, work_dir):
    table = sessions_table(spark, work_dir, buckets=8)
    rows = [(1, "Run", DAY + timedelta(hours=i), "00:10:00", *[None] * 6, DAY, 1, i) for i in range(100)]
    table.merge(spark.createDataFrame(rows, table.schema))
    before = set(table.read().inputFiles())
    table.merge(spark.createDataFrame([(1, "Run", DAY, "00:20:00", *[None] * 6, DAY, 2, 2)], table.schema))
    after = set(table.read().inputFiles())
    assert len({f.rsplit("/", 2)[1] for f in before - after}) == 1
    assert table.read().where("duration = '00:20:00'").count() == 1 and table.read().count() == 100


def test_a_stopped_merge_changes_nothing(spark, work_dir, monkeypatch):
    table = health_table(spark, work_dir)
    first, second = ((1, DAY, *[x] * MEASURES, DAY, int(x), 2) for x in (1.0, 2.0))
    table.merge(spark.createDataFrame([first], table.schema))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr("vitalake.plans.keyed.merge_keyed", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            table.merge(spark.createDataFrame([second], table.schema))
    assert [tuple(r) for r in table.read().collect()] == [first]
    table.merge(spark.createDataFrame([second], table.schema))
    assert [tuple(r) for r in table.read().collect()] == [second]
    assert len(folder_names(spark, f"{work_dir}/rows")) == 3


def test_a_second_upload_updates_the_stored_table(spark, tmp_path):
    again = HEALTH_CSV.splitlines()[0] + "\n2025-01-30 12:00:00,1,,,,,,,,\n2025-01-30 18:00:00,2,,,,,,,,"
    for name, upload in (("one", (1, 1, HEALTH_KEY, "2025-01-31 02:00:00", HEALTH_CSV)), ("two", (2, 1, HEALTH_KEY, "2025-02-01 00:00:00", again))):
        for table, df in zip(("export_files", "export_lines"), raw_tables(spark, [upload])):
            df.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    stored = f"{tmp_path}/merged"
    assert upsert_health_by_timestamp(spark, f"{tmp_path}/one", stored).count() == 3
    merged = {r["date"].day * 100 + r["date"].hour: r["dietary_energy_kj"] for r in upsert_health_by_timestamp(spark, f"{tmp_path}/two", stored).collect()}
    assert merged == {3000: 8000.0, 3012: 1.0, 3018: 2.0, 3100: 15.0}


def test_days_come_from_one_source(spark):
    health = spark.createDataFrame(
        [(1, DAY, 100.0, 150.0, None, None), (1, DAY + timedelta(hours=5), None, 160.0, None, None), (2, DAY, None, None, 50.0, 3.0)],
        "account_id long, date timestamp_ntz, active_energy_kj double, heart_rate_max_bpm double, heart_rate_min_bpm double, apple_stand_hour_hours double",
    )
    first, second = DAY.date(), date(2025, 3, 2)
    readings = spark.createDataFrame(
        [(1, first, "stand_hour", 1.0), (1, second, "stand_hour", 1.0), (1, second, "stand_hour", 0.5), (1, second, "active_energy", 10.0),
         (2, first, "heart_rate", 40.0), (3, first, "heart_rate", 60.0), (3, first, "heart_rate", 90.0), (4, first, "step_count", 9.0)],
        "account_id long, local_day date, metric string, qty double",
    )
    rows = {tuple(r) for r in fill_days_from_stream(health, readings).collect()}
    assert rows == {
        (1, first, "export", 100 * 0.239, 160.0, None, None),
        (1, second, "stream", 10 * 0.239, None, None, 1.5),
        (2, first, "export", None, None, 50.0, 3.0),
        (3, first, "stream", None, 90.0, 60.0, None),
        (4, first, "stream", None, None, None, None),
    }
    assert fill_days_from_stream(health.limit(0), readings.where(F.lit(False))).count() == 0
