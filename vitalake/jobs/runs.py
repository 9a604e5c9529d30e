"""Daily runs, replace re-runs, backfills and catalog publication over the raw zone.

Every job works on a fresh lake under the shared folder, so its report describes only
what that job wrote.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.jobs.common import RawTables
from vitalake.operators.curate import curate_health, curate_workouts
from vitalake.plans.daily import all_exports, days_between, run_daily, stored_partition_rows
from vitalake.plans.requests import final_row_counts
from vitalake.plans.restate import restate
from vitalake.session import new_work_folder
from vitalake.sources import catalog
from vitalake.sources.lake import (
    Zones,
    day_filter,
    day_range_filter,
    read_zone,
    write_cleaned,
    write_curated,
)
from vitalake.sources.raw_zone import first_versions

DEFAULT_DAY = date(2025, 6, 15)
DEFAULT_RANGE = (date(2025, 3, 1), date(2025, 3, 31))


def run_daily_append(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """One append run for ``day`` on an empty lake: rows written per table and partition."""
    raw = RawTables(spark, folder)
    zones = Zones(new_work_folder(spark, "run_daily_append"))
    return run_daily(spark, raw.files, raw.lines, zones, [day], "append")


def run_daily_replace(spark: SparkSession, folder: str, day: date = DEFAULT_DAY) -> DataFrame:
    """Two append runs for ``day`` followed by a replace run: rows stored at the end."""
    raw = RawTables(spark, folder)
    zones = Zones(new_work_folder(spark, "run_daily_replace"))
    for mode in ("append", "append", "replace"):
        run_daily(spark, raw.files, raw.lines, zones, [day], mode)
    return stored_partition_rows(spark, zones)


def backfill(
    spark: SparkSession, files: DataFrame, lines: DataFrame, zones: Zones, first: date, last: date,
    database: str | None = schemas.CATALOG_DATABASE,
) -> DataFrame:
    """Re-processes days ``first`` .. ``last`` for all accounts in replace mode and
    returns the curated Workouts rows of those days.

    Cleaning reads the current exports named for a day in the range and keeps rows
    dated in the range; only the range's partitions of the four tables are replaced.
    """
    days = days_between(first, last)
    if not days:
        return read_zone(spark, zones.curated_workouts, schemas.CURATED_WORKOUTS).where(F.lit(False))
    run_daily(spark, files, lines, zones, days, "replace", database)
    curated = read_zone(spark, zones.curated_workouts, schemas.CURATED_WORKOUTS)
    return curated.where(day_range_filter(first, last))


def backfill_day_range(
    spark: SparkSession, folder: str, first: date = DEFAULT_RANGE[0], last: date = DEFAULT_RANGE[1]
) -> DataFrame:
    """The curated daily workout summary of a day range, re-processed in replace mode."""
    raw = RawTables(spark, folder)
    zones = Zones(new_work_folder(spark, "backfill_day_range"))
    return backfill(spark, raw.files, raw.lines, zones, first, last)


def build_curated_lake(spark: SparkSession, files: DataFrame, lines: DataFrame, zones: Zones, skip_day: date | None = None) -> None:
    """Cleans every current export and curates every day, optionally leaving out the
    exports named for ``skip_day`` and the curated partition of that day."""
    health, workouts = all_exports(files, lines, skip_day)
    write_cleaned(health, zones.cleaned_health, "append")
    write_cleaned(workouts, zones.cleaned_workouts, "append")
    for source, schema, curate, target in (
        (zones.cleaned_health, schemas.CLEANED_HEALTH, curate_health, zones.curated_health),
        (zones.cleaned_workouts, schemas.CLEANED_WORKOUTS, curate_workouts, zones.curated_workouts),
    ):
        cleaned = read_zone(spark, source, schema)
        if skip_day is not None:
            cleaned = cleaned.where(~day_filter([skip_day]))
        write_curated(curate(cleaned), target, "append")


def register_curated_tables(spark: SparkSession, folder: str, database: str = schemas.CATALOG_DATABASE) -> DataFrame:
    """Both curated tables for all days, registered by name; rows per partition as
    counted through the table names."""
    raw = RawTables(spark, folder)
    zones = Zones(new_work_folder(spark, "register_curated_tables"))
    build_curated_lake(spark, raw.files, raw.lines, zones)
    tables = catalog.register_tables(spark, zones, database, replace=True)
    return catalog.partition_rows_by_name(spark, tables)


def refresh_curated_partitions(
    spark: SparkSession, folder: str, day: date = DEFAULT_DAY, database: str = schemas.CATALOG_DATABASE
) -> DataFrame:
    """Registers the curated tables over every day but ``day``, writes ``day`` with the
    daily append run, refreshes, and reports the partitions visible by name."""
    raw = RawTables(spark, folder)
    zones = Zones(new_work_folder(spark, "refresh_curated_partitions"))
    build_curated_lake(spark, raw.files, raw.lines, zones, skip_day=day)
    tables = catalog.register_tables(spark, zones, database, replace=True)
    run_daily(spark, raw.files, raw.lines, zones, [day], "append", database=None)
    for full in tables.values():
        catalog.refresh_partitions(spark, full)
    return catalog.partition_rows_by_name(spark, tables)


def apply_run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Final rows per table, account and day after replaying every logged run request."""
    raw = RawTables(spark, folder)
    return final_row_counts(raw.run_requests, raw.files, raw.lines)


def restate_reexported_days(spark: SparkSession, folder: str, database: str = f"{schemas.CATALOG_DATABASE}_restated") -> DataFrame:
    """Corrects a lake made from the first version of every export to the current ones and
    lists the daily workout summaries that changed."""
    raw = RawTables(spark, folder)
    zones = Zones(new_work_folder(spark, "restate_reexported_days"))
    build_curated_lake(spark, first_versions(raw.files), raw.lines, zones)
    return restate(spark, raw.files, raw.lines, zones, database)
