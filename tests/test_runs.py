"""The daily run in append and replace mode, backfills and catalog publication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tests.rawzone import HEALTH_CSV, HEALTH_KEY, raw_tables, sample_day
from vitalake import schemas
from vitalake.jobs.runs import build_curated_lake
from vitalake.plans.daily import run_daily, stored_partition_rows
from vitalake.sources import catalog
from vitalake.sources.lake import Zones, read_zone

D = date(2025, 1, 30)


def stored(spark, zones):
    return {(r.table_name, r.day): r.rows for r in stored_partition_rows(spark, zones).collect()}


def test_append_twice_duplicates(spark, work_dir):
    files, lines = sample_day(spark)
    zones = Zones(work_dir)
    first = {(r.table_name, r.day): r.rows for r in run_daily(spark, files, lines, zones, [D], "append", None).collect()}
    assert first == {
        ("cleaned_health", 30): 2, ("cleaned_health", 31): 1,
        ("cleaned_workouts", 30): 6, ("cleaned_workouts", 31): 1,
        ("curated_health", 30): 2, ("curated_workouts", 30): 3,
    }
    run_daily(spark, files, lines, zones, [D], "append", None)
    s = stored(spark, zones)
    assert s[("curated_health", 30)] == 6 and s[("curated_workouts", 30)] == 6
    assert s[("cleaned_health", 31)] == 2
    runs = read_zone(spark, zones.curated_workouts, schemas.CURATED_WORKOUTS).where(F.col("tipo_de_exercicio") == "Run")
    assert sorted(r.quantidade_no_dia for r in runs.collect()) == [2, 4]


def test_replace_keeps_one_run_and_leaves_other_days(spark, work_dir):
    files, lines = sample_day(spark)
    zones = Zones(work_dir)
    for mode in ("append", "append", "replace"):
        run_daily(spark, files, lines, zones, [D], mode, None)
    after = stored(spark, zones)
    assert after == {
        ("cleaned_health", 30): 2, ("cleaned_health", 31): 2,
        ("cleaned_workouts", 30): 6, ("cleaned_workouts", 31): 2,
        ("curated_health", 30): 2, ("curated_workouts", 30): 3,
    }
    run_daily(spark, files, lines, zones, [D], "replace", None)
    assert stored(spark, zones) == after


def test_replace_empties_a_day_whose_files_are_now_rejected(spark, work_dir):
    files, lines = sample_day(spark)
    zones = Zones(work_dir)
    run_daily(spark, files, lines, zones, [D], "append", None)
    report = run_daily(spark, files, lines.where("line_no > 1"), zones, [D], "replace", None)
    assert report.count() == 0
    assert stored(spark, zones) == {("cleaned_health", 31): 1, ("cleaned_workouts", 31): 1}


def test_catalog_sees_days_written_after_registration(spark, work_dir):
    files, lines = sample_day(spark)
    zones = Zones(work_dir)
    tables = catalog.register_tables(spark, zones, "vitalake_test_db", replace=True)
    assert spark.table(tables["healthdata"]).count() == 0
    run_daily(spark, files, lines, zones, [D], "append", None)
    for full in tables.values():
        catalog.refresh_partitions(spark, full)
    counts = {(r.table_name, r.day): r.rows for r in catalog.partition_rows_by_name(spark, tables).collect()}
    assert counts == {("healthdata", 30): 2, ("workouts", 30): 3}


def test_results_ignore_session_time_zone(spark, work_dir):
    files, lines = sample_day(spark)
    utc = stored_after_one_run(spark, files, lines, f"{work_dir}/utc")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = stored_after_one_run(spark, files, lines, f"{work_dir}/tokyo")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == tokyo


def stored_after_one_run(spark, files, lines, root):
    zones = Zones(root)
    run_daily(spark, files, lines, zones, [D], "append", None)
    curated = read_zone(spark, zones.curated_workouts, schemas.CURATED_WORKOUTS)
    return sorted(tuple(r) for r in curated.drop("account_id").collect())


def test_a_skipped_day_leaves_out_every_version_of_its_exports(spark, work_dir):
    uploads = [(10, 1, HEALTH_KEY, "2025-01-31 02:00:00", HEALTH_CSV), (12, 1, HEALTH_KEY, "2025-02-01 02:00:00", HEALTH_CSV)]
    files, lines = raw_tables(spark, uploads)
    zones = Zones(work_dir)
    build_curated_lake(spark, files, lines, zones, skip_day=D)
    assert stored(spark, zones) == {}
