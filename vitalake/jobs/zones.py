"""Cleaning and curating the whole raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalake import schemas
from vitalake.jobs.common import RawTables
from vitalake.operators.curate import curate_health, curate_workouts
from vitalake.operators.exports import clean_exports
from vitalake.session import new_work_folder
from vitalake.sources import raw_zone
from vitalake.sources.lake import Zones, read_zone, write_cleaned, write_curated


def current_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw-zone object key once, in its current version, with its version count."""
    return raw_zone.current_objects(RawTables(spark, folder).files)


def _cleaned_zone(spark: SparkSession, folder: str, dataset: str, job: str) -> tuple[Zones, DataFrame]:
    raw = RawTables(spark, folder)
    zones = Zones(new_work_folder(spark, job))
    if dataset == raw_zone.HEALTH:
        path, schema = zones.cleaned_health, schemas.CLEANED_HEALTH
    else:
        path, schema = zones.cleaned_workouts, schemas.CLEANED_WORKOUTS
    write_cleaned(clean_exports(raw.files, raw.lines, dataset), path, "append")
    return zones, read_zone(spark, path, schema)


def clean_health_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every current single-day health export cleaned into the cleaned zone, read back."""
    return _cleaned_zone(spark, folder, raw_zone.HEALTH, "clean_health_exports")[1]


def clean_workout_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Every current single-day workout export cleaned into the cleaned zone, read back."""
    return _cleaned_zone(spark, folder, raw_zone.WORKOUTS, "clean_workout_exports")[1]


def curate_health_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Curated HealthData for every cleaned health row with a date."""
    zones, cleaned = _cleaned_zone(spark, folder, raw_zone.HEALTH, "curate_health_metrics")
    write_curated(curate_health(cleaned), zones.curated_health, "append")
    return read_zone(spark, zones.curated_health, schemas.CURATED_HEALTH)


def curate_daily_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Curated Workouts: the daily summary per account and workout type."""
    zones, cleaned = _cleaned_zone(spark, folder, raw_zone.WORKOUTS, "curate_daily_workouts")
    write_curated(curate_workouts(cleaned), zones.curated_workouts, "append")
    return read_zone(spark, zones.curated_workouts, schemas.CURATED_WORKOUTS)


# DuckDB SQL over the ``export_files`` view stating what ``current_objects`` returns.
CURRENT_OBJECTS_SQL = """
SELECT object_key,
       arg_max(file_id, (created_at, file_id)) AS file_id,
       arg_max(account_id, (created_at, file_id)) AS account_id,
       max(created_at) AS created_at,
       count(*) AS versions,
       min(created_at) AS first_created_at
FROM export_files
GROUP BY object_key
"""
