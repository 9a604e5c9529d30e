"""Quality, upload and activity reports over the raw tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.jobs.common import RawTables
from vitalake.jobs.runs import build_curated_lake
from vitalake.operators import activity, merge, quality, sessions, uploads
from vitalake.operators.exports import FORMATS, parse_daily_exports
from vitalake.plans import keyed
from vitalake.plans.audit import zone_row_counts
from vitalake.session import new_work_folder
from vitalake.sources.lake import Zones
from vitalake.sources.raw_zone import HEALTH, WORKOUTS
from vitalake.streaming.readings import batch_increment

OBJECTS_PER_BUCKET = 200_000  # of a new merged table


def _write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Stores ``df`` as a Parquet table in a fresh work folder and reads it back."""
    path = new_work_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _parsed(spark: SparkSession, folder: str):
    raw = RawTables(spark, folder)
    return raw, quality.parsed_current(raw.files, raw.lines)


# Header and file checks ------------------------------------------------------------


def header_name_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct header cell of current exports with its normalised column name,
    how many objects carry it, and whether two raw names collide."""
    raw = RawTables(spark, folder)
    return quality.header_name_normalization(raw.files, raw.lines)


def export_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header verdict of every current export: missing and repeated required columns, extra cells, acceptance."""
    raw = RawTables(spark, folder)
    return quality.export_header_check(raw.files, raw.lines)


def rejected_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine list, stored under the quarantine location and read back."""
    return _write_table(spark, quality.rejected_export_files(_parsed(spark, folder)[1]), "quarantine-rejected-files")


def rejection_rate_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: current exports, how many cleaning rejects and why, and the rejected share."""
    return quality.rejection_rate_by_account(_parsed(spark, folder)[1])


def cell_typing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and measure column of accepted files: blank, token, number and junk cells."""
    return quality.cell_typing_report(_parsed(spark, folder)[1])


def time_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: the digit shapes of Date and Start cells, to see which time formats arrive."""
    return quality.time_format_profile(_parsed(spark, folder)[1])


def negative_measure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file and measure: how many cleaned values are negative, and the least."""
    return quality.negative_measure_rows(_parsed(spark, folder)[1])


def off_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: cleaned rows dated on another day than the file's name."""
    return quality.off_day_rows(_parsed(spark, folder)[1])


def duplicate_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines repeated verbatim inside one current export."""
    raw = RawTables(spark, folder)
    return quality.duplicate_export_lines(raw.files, raw.lines)


def reexport_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Export keys uploaded more than once, and whether their versions' data lines differ."""
    raw = RawTables(spark, folder)
    return quality.reexport_conflicts(raw.files, raw.lines)


def _current(spark: SparkSession, folder: str, dataset: str):
    raw = RawTables(spark, folder)
    return parse_daily_exports(raw.files, raw.lines, dataset)


def heart_rate_inconsistent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned health rows whose minimum heart rate exceeds the maximum."""
    return quality.heart_rate_inconsistent_rows(_current(spark, folder, HEALTH))


def invalid_duration_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sessions whose duration is not a valid time of day and so adds no minutes."""
    return quality.invalid_duration_sessions(_current(spark, folder, WORKOUTS))


def null_type_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions without a type, stored as a quarantine table and read back."""
    return _write_table(spark, quality.null_type_sessions(_current(spark, folder, WORKOUTS)), "quarantine-null-type")


def dedupe_cleaned_health(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned health rows with exact repeats collapsed into one row with a copy count."""
    cols = ["account_id", *FORMATS[HEALTH].columns]
    return quality.dedupe_rows(_current(spark, folder, HEALTH).cleaned, cols)


def dedupe_cleaned_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sessions with exact repeats collapsed into one row with a copy count."""
    cols = ["account_id", *FORMATS[WORKOUTS].columns]
    return quality.dedupe_rows(_current(spark, folder, WORKOUTS).cleaned, cols)


def workout_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw workout-type spellings grouped by their case- and space-folded form."""
    return quality.workout_type_variants(_current(spark, folder, WORKOUTS).cleaned)


def zone_row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stores both zones of every export, then counts the stored rows per day; reading
    the result fails when a pair of counts that must be equal differs."""
    raw = RawTables(spark, folder)
    zones = Zones(new_work_folder(spark, "zone_row_count_audit"))
    build_curated_lake(spark, raw.files, raw.lines, zones)
    return zone_row_counts(spark, zones)


# Upload reports --------------------------------------------------------------------


def non_export_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Current raw-zone objects that are not single-day exports and so are never cleaned."""
    return uploads.non_export_objects(RawTables(spark, folder).files)


def late_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads of single-day exports that arrived more than a day after their day ended."""
    return uploads.late_export_files(RawTables(spark, folder).files)


def export_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate upload-delay percentiles and the exact maximum per month and dataset."""
    return uploads.export_latency_percentiles(RawTables(spark, folder).files)


def accounts_without_recent_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose latest export upload is absent or older than two weeks before the reference date."""
    raw = RawTables(spark, folder)
    return uploads.accounts_without_recent_exports(raw.accounts, raw.files)


def missing_export_days(spark: SparkSession, folder: str) -> DataFrame:
    """Account-days with only one of the two daily exports."""
    return uploads.missing_export_days(RawTables(spark, folder).files)


def export_volume_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and upload month: object versions, distinct keys, lines and characters."""
    raw = RawTables(spark, folder)
    return uploads.export_volume_by_account(raw.files, raw.lines)


def account_export_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and month: days with a health export and with a workout export."""
    raw = RawTables(spark, folder)
    return uploads.account_export_coverage(raw.accounts, raw.files)


# Merged tables and activity --------------------------------------------------------


def _health(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return merge.upsert_health_by_timestamp(raw.files, raw.lines)


def _sessions(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return merge.upsert_workout_sessions(raw.files, raw.lines)


def _buckets(files: DataFrame) -> int:
    """Enough buckets for a new table that a merge of few uploads rewrites little of it."""
    return math.ceil((1 + files.count()) / OBJECTS_PER_BUCKET)


def upsert_health_by_timestamp(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merges every uploaded health row into the table stored at ``table``, keyed by account
    and timestamp, and returns that table. Without a path the table is a new one."""
    raw = RawTables(spark, folder)
    merged = keyed.health_table(spark, table or new_work_folder(spark, "merged-health"), _buckets(raw.files))
    merged.merge(merge.health_versions(raw.files, raw.lines))
    return merged.read().select(*merge.merged_columns(HEALTH, merge.HEALTH_KEY))


def upsert_workout_sessions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merges every uploaded workout into the table stored at ``table``, keyed by account,
    start and type, and returns that table. Without a path the table is a new one."""
    raw = RawTables(spark, folder)
    merged = keyed.sessions_table(spark, table or new_work_folder(spark, "merged-sessions"), _buckets(raw.files))
    merged.merge(merge.session_versions(raw.files, raw.lines))
    return merged.read().select(*merge.merged_columns(WORKOUTS, merge.SESSION_KEY))


def daily_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and day: energy consumed, resting, active and burned, and the balance, in kcal."""
    return activity.daily_energy_balance(_health(spark, folder))


def daily_heart_rate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and day: highest and lowest heart rate and their midrange."""
    return activity.daily_heart_rate_range(_health(spark, folder))


def daily_walking_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and day: walking and running distance and mean walking speed."""
    return activity.daily_walking_summary(_health(spark, folder))


def rolling_7day_active_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and day: active energy over that day and the six before it."""
    return activity.rolling_7day_active_energy(_health(spark, folder))


def monthly_energy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and month: energy totals and the mean daily balance."""
    return activity.monthly_energy_summary(_health(spark, folder))


def weekly_workout_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, week and workout type: sessions, minutes, energy, steps and distance."""
    return activity.weekly_workout_summary(_sessions(spark, folder))


def monthly_workout_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, month and workout type: sessions, minutes, energy, steps and distance."""
    return activity.monthly_workout_summary(_sessions(spark, folder))


def workout_heart_rate_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, week and heart-rate zone: sessions and minutes, to show how hard accounts train."""
    return activity.workout_heart_rate_zones(_sessions(spark, folder))


def workout_type_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and workout type: sessions, active accounts, mean minutes and intensity."""
    return activity.workout_type_monthly_trend(_sessions(spark, folder))


def daily_activity_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and day: active energy, stand hours and distance next to workout minutes, sessions and steps."""
    return activity.daily_activity_overview(_health(spark, folder), _sessions(spark, folder))


def workout_day_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: the longest run of consecutive workout days."""
    return activity.workout_day_streaks(_sessions(spark, folder))


def top_sessions_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's three longest sessions by distance per workout type."""
    return activity.top_sessions_by_distance(_sessions(spark, folder))


def heart_rate_percentiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session heart rate per workout type."""
    return activity.heart_rate_percentiles_by_type(_sessions(spark, folder))


def workout_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per workout type: how sessions spread over the days of the week."""
    return activity.workout_weekday_profile(_sessions(spark, folder))


def workout_efficiency_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and workout type: active energy per kilometre and per hour."""
    return activity.workout_efficiency_by_type(_sessions(spark, folder))


def merge_overlapping_workouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: blocks of workouts that overlap or touch, so that shared time counts once."""
    return sessions.merge_overlapping(_sessions(spark, folder))


def workout_stream_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Every workout with the heart rates streamed while it lasted, next to its own mean."""
    return sessions.attach_heart_rates(_sessions(spark, folder), RawTables(spark, folder).stream_records)


def estimate_missing_workout_energy(spark: SparkSession, folder: str) -> DataFrame:
    """The active energy of workouts that lack it, estimated from their duration."""
    return sessions.estimate_energy(upsert_workout_sessions(spark, folder))


def fill_health_gaps_from_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Active energy, heart rates and stand hours per account and day: from the export where
    the day has one, otherwise from the stream."""
    readings = batch_increment(RawTables(spark, folder).stream_records)
    return activity.fill_days_from_stream(_health(spark, folder), readings)
