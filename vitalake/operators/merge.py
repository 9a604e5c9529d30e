"""Keyed merges: one row per key, the most recently uploaded source winning.

The winner of each key is chosen by a grouped ``max`` over a struct that starts with
the ordering columns, so the merge is one aggregate with partial (map-side)
combining; a key re-uploaded many times, such as the hot account's days, is reduced
in every task before the shuffle instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.exports import FORMATS, parse_daily_exports
from vitalake.sources.raw_zone import HEALTH, WORKOUTS

LINEAGE_ORDER = ("created_at", "file_id", "line_no")
HEALTH_KEY = ("account_id", "date")
SESSION_KEY = ("account_id", "start", "workout_type")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row greatest in ``order``."""
    best = F.max(F.struct(*dict.fromkeys([*order, *values])))
    return df.groupBy(*keys).agg(best.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])


def merge_keyed(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Upsert: rows of ``updates`` replace ``target`` rows with the same key when they
    are greater in ``order``; new keys are inserted. Returns keys and values."""
    return latest_per_key(target.unionByName(updates), keys, order, values)


def merged_columns(dataset: str, key: Sequence[str]) -> list[str]:
    """The columns of a merged table: its key, then the measures."""
    return [*key, *_values(dataset, key)]


def _values(dataset: str, key: Sequence[str]) -> list[str]:
    return [c for c in FORMATS[dataset].columns if c not in key]


def health_versions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleaned health rows with a date from every accepted version, with lineage."""
    rows = parse_daily_exports(files, lines, HEALTH, current=False).cleaned
    return rows.where(F.col("date").isNotNull())


def session_versions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleaned sessions with a start and a type from every accepted version, with lineage."""
    rows = parse_daily_exports(files, lines, WORKOUTS, current=False).cleaned
    return rows.where(F.col("start").isNotNull() & F.col("workout_type").isNotNull())


def upsert_health_by_timestamp(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Health rows merged to one row per account and timestamp, latest upload winning."""
    values = _values(HEALTH, HEALTH_KEY)
    merged = latest_per_key(health_versions(files, lines), HEALTH_KEY, LINEAGE_ORDER, values)
    return merged.select(*merged_columns(HEALTH, HEALTH_KEY))


def upsert_workout_sessions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Sessions merged to one row per account, start and type, latest upload winning."""
    values = _values(WORKOUTS, SESSION_KEY)
    merged = latest_per_key(session_versions(files, lines), SESSION_KEY, LINEAGE_ORDER, values)
    return merged.select(*merged_columns(WORKOUTS, SESSION_KEY))
