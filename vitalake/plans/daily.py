"""The daily run: clean a day's exports, curate that day, publish the tables.

One Spark application does what used to be separate steps: both exports are planned
before either write, cleaned rows are stored in their own date partitions (a next-day
row lands in the next day), curation reads back exactly the requested day partitions,
and the catalog is refreshed last. Any failing step raises and stops the run.

Each written DataFrame is stored once in the shared folder, so the write and the per-partition report read the same materialised rows instead of
re-running the cleaning.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators.curate import curate_health, curate_workouts
from vitalake.operators.exports import FORMATS, clean_exports, cleaned_columns, parse_daily_exports
from vitalake.sources import catalog
from vitalake.sources.lake import (
    Zones,
    day_filter,
    empty_days,
    partition_counts,
    read_zone,
    scan_day_partition,
    stored,
    table_path,
    table_schema,
    write_cleaned,
    write_curated,
)
from vitalake.sources.raw_zone import HEALTH, WORKOUTS, daily_exports

MODES = ("append", "replace")
TABLE_NAMES = ("cleaned_health", "cleaned_workouts", "curated_health", "curated_workouts")


def days_between(first: date, last: date) -> list[date]:
    """Every day from ``first`` to ``last`` inclusive; none when reversed."""
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def exports_for_days(files: DataFrame, lines: DataFrame, days: Iterable[date]) -> tuple[DataFrame, DataFrame]:
    """Cleaned health and workout rows of the current exports named for ``days``.

    The objects of those days are stored first. Spark then knows how few they are and sends
    their ids to the lines, instead of shuffling every line of the raw zone.
    """
    wanted = sorted(set(days))
    named = stored(daily_exports(files).where(F.col("name_day").isin(wanted)).select("file_id"), "wanted-exports")
    lines = stored(lines.join(named, "file_id", "left_semi"), "wanted-lines")
    return clean_exports(files, lines, HEALTH, days=wanted), clean_exports(files, lines, WORKOUTS, days=wanted)


def clean_both_kinds(files: DataFrame, lines: DataFrame, skip_day: date | None = None) -> DataFrame:
    """Rows of all current health and workout exports, with their ``dataset``, optionally
    without the exports named for ``skip_day``. Columns of the other kind are null.

    Planned as one table, both kinds share one shuffle of the raw zone's lines. The rows no
    longer carry the file they were dealt by, so each kind keeps tasks of its own.
    """
    kinds = []
    for dataset, fmt in FORMATS.items():
        rows = parse_daily_exports(files, lines, dataset).cleaned
        if skip_day is not None:
            rows = rows.where(F.col("name_day") != F.lit(skip_day))
        kinds.append(rows.select(F.lit(dataset).alias("dataset"), *cleaned_columns(fmt)))
    health, workouts = kinds
    return health.unionByName(workouts, allowMissingColumns=True)


def all_exports(files: DataFrame, lines: DataFrame, skip_day: date | None = None) -> tuple[DataFrame, DataFrame]:
    """Cleaned health and workout rows of all current exports, stored in one step."""
    both = stored(clean_both_kinds(files, lines, skip_day), "cleaned-exports")
    health, workouts = (both.where(F.col("dataset") == d).select(*cleaned_columns(FORMATS[d])) for d in (HEALTH, WORKOUTS))
    return health, workouts


def run_cleaned_days(
    spark: SparkSession,
    zones: Zones,
    health: DataFrame,
    workouts: DataFrame,
    days: Iterable[date],
    mode: str = "append",
    database: str | None = schemas.CATALOG_DATABASE,
    keys: tuple[str, ...] = ("account_id",),
) -> DataFrame:
    """Stores already-cleaned rows, curates ``days`` and refreshes the catalog.

    Returns ``table_name, year, month, day, rows``: the rows this run wrote to each
    partition of the four tables.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    days = sorted(set(days))
    if mode == "replace":
        health = health.where(day_filter(days))
        workouts = workouts.where(day_filter(days))
    written = {}
    for table, df in (("cleaned_health", health), ("cleaned_workouts", workouts)):
        df = stored(df, table)
        write_cleaned(df, table_path(zones, table), mode)
        if mode == "replace":
            empty_days(df, table_path(zones, table), days)
        written[table] = df
    for table, source, curate in (
        ("curated_health", "cleaned_health", curate_health),
        ("curated_workouts", "cleaned_workouts", curate_workouts),
    ):
        cleaned = scan_day_partition(spark, table_path(zones, source), table_schema(source), days)
        df = stored(curate(cleaned, keys), table)
        write_curated(df, table_path(zones, table), mode)
        if mode == "replace":
            empty_days(df, table_path(zones, table), days)
        written[table] = df
    if database is not None:
        catalog.register_tables(spark, zones, database, replace=True)
    report = None
    for table in TABLE_NAMES:
        counts = partition_counts(written[table], table)
        report = counts if report is None else report.unionByName(counts)
    return report


def run_daily(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    zones: Zones,
    days: Iterable[date],
    mode: str = "append",
    database: str | None = schemas.CATALOG_DATABASE,
) -> DataFrame:
    """The daily run over the raw zone for ``days`` (usually one day)."""
    health, workouts = exports_for_days(files, lines, days)
    return run_cleaned_days(spark, zones, health, workouts, days, mode, database)


def stored_partition_rows(spark: SparkSession, zones: Zones) -> DataFrame:
    """``table_name, year, month, day, rows`` for every partition stored in the lake."""
    out = None
    for table in TABLE_NAMES:
        counts = partition_counts(read_zone(spark, table_path(zones, table), table_schema(table)), table)
        out = counts if out is None else out.unionByName(counts)
    return out
