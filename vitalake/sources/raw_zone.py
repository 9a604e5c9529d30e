"""The raw zone: the object listing (``export_files``) and object lines (``export_lines``).

Object names decide what an object is. A single-day health export is named
``HealthAutoExport-D-D.csv`` and a single-day workout export
``Workouts-YYYYMMDD_000000-YYYYMMDD_235959.csv``, with one valid calendar date
repeated. Keys are re-uploaded; the version with the latest ``created_at`` (ties: the
larger ``file_id``) is the current object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_HEALTH_NAME = r"^HealthAutoExport-([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"
_WORKOUT_NAME = r"^Workouts-([0-9]{8})_000000-([0-9]{8})_235959\.csv$"

HEALTH = "health"
WORKOUTS = "workouts"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def object_name(object_key) -> F.Column:
    """The text after the last ``/`` of an object key."""
    return F.substring_index(object_key, "/", -1)


def classify_objects(files: DataFrame) -> DataFrame:
    """Adds ``name``, ``dataset`` ('health', 'workouts' or NULL), the ``first_day`` and
    ``last_day`` the name covers, and ``name_day`` (the day of a single-day export)."""
    name = object_name(F.col("object_key"))
    # Only text of the right shape is parsed: a failed parse costs far more than the match.
    named_health, named_workout = name.rlike(_HEALTH_NAME), name.rlike(_WORKOUT_NAME)
    h1, h2 = (F.when(named_health, F.try_to_date(F.regexp_extract(name, _HEALTH_NAME, i), "yyyy-MM-dd")) for i in (1, 2))
    w1, w2 = (F.when(named_workout, F.try_to_date(F.regexp_extract(name, _WORKOUT_NAME, i), "yyyyMMdd")) for i in (1, 2))
    is_health = h1.isNotNull() & h2.isNotNull()
    is_workout = w1.isNotNull() & w2.isNotNull()
    first_day = F.when(is_health, h1).when(is_workout, w1)
    last_day = F.when(is_health, h2).when(is_workout, w2)
    return files.withColumns(
        {
            "name": name,
            "dataset": F.when(is_health, F.lit(HEALTH)).when(is_workout, F.lit(WORKOUTS)),
            "first_day": first_day,
            "last_day": last_day,
            "name_day": F.when(first_day == last_day, first_day),
        }
    )


def current_objects(files: DataFrame) -> DataFrame:
    """One row per object key: the current version and how many versions exist.

    A grouped aggregate (partial per task, then final) rather than a window, so a key
    re-uploaded millions of times is combined map-side instead of landing in one task.
    """
    latest = F.max(F.struct("created_at", "file_id", "account_id"))
    return (
        files.groupBy("object_key")
        .agg(
            latest.alias("_cur"),
            F.count(F.lit(1)).alias("versions"),
            F.min("created_at").alias("first_created_at"),
        )
        .select(
            "object_key",
            F.col("_cur.file_id").alias("file_id"),
            F.col("_cur.account_id").alias("account_id"),
            F.col("_cur.created_at").alias("created_at"),
            "versions",
            "first_created_at",
        )
    )


def first_versions(files: DataFrame) -> DataFrame:
    """The listing with each object key once, in the version uploaded first."""
    first = files.groupBy("object_key").agg(F.min(F.struct("created_at", "file_id")).alias("_first"))
    return files.join(first.select(F.col("_first.file_id").alias("file_id")), "file_id", "left_semi")


def daily_exports(files: DataFrame, dataset: str | None = None, current: bool = True) -> DataFrame:
    """Single-day export objects (``file_id, account_id, object_key, created_at,
    dataset, name_day``), by default only current versions, optionally of one dataset."""
    objects = current_objects(files) if current else files
    classified = classify_objects(objects).where(F.col("name_day").isNotNull())
    if dataset is not None:
        classified = classified.where(F.col("dataset") == dataset)
    return classified.select("file_id", "account_id", "object_key", "created_at", "dataset", "name_day")
