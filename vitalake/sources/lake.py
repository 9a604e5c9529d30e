"""The cleaned and curated zones: day-partitioned Parquet folders.

Writes are ``append`` (every run adds files, as the daily pipeline always did) or
``replace`` (dynamic partition overwrite: only the day partitions present in the
output are replaced, every other partition is left alone). Callers restrict rows to
the requested days before a replace so that a stray row cannot wipe a neighbouring day,
and overwrite requested days that got no rows with ``empty_days``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas
from vitalake.session import new_work_folder

PARTS = list(schemas.PARTITION_COLUMNS)


@dataclass(frozen=True)
class Zones:
    """Root folders of one lake."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def cleaned_health(self) -> str:
        return f"{self.root}/cleaned/HealthAutoExport"

    @property
    def cleaned_workouts(self) -> str:
        return f"{self.root}/cleaned/Workouts"

    @property
    def curated_health(self) -> str:
        return f"{self.root}/curated/HealthData"

    @property
    def curated_workouts(self) -> str:
        return f"{self.root}/curated/Workouts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"


TABLES = {
    "cleaned_health": ("cleaned_health", schemas.CLEANED_HEALTH),
    "cleaned_workouts": ("cleaned_workouts", schemas.CLEANED_WORKOUTS),
    "curated_health": ("curated_health", schemas.CURATED_HEALTH),
    "curated_workouts": ("curated_workouts", schemas.CURATED_WORKOUTS),
}


def table_path(zones: Zones, table: str) -> str:
    return getattr(zones, TABLES[table][0])


def table_schema(table: str) -> T.StructType:
    return TABLES[table][1]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what a folder holds; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return [f.getPath().getName() for f in found]


def make_folder(spark: SparkSession, path: str) -> None:
    """Creates an empty folder (and its parents), for a table that has no rows yet."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to a fresh shared folder and read from there.

    Unlike a checkpoint, this computes the rows once and keeps them compressed, and Spark
    knows their size when it plans the next step."""
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, mode: str = "append") -> None:
    """Writes day-partitioned Parquet.

    Rows are rebalanced on the partition columns first, so each day folder gets few
    files and adaptive execution splits a day that holds far more rows than others.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    writer = df.hint("rebalance", *PARTS).write.partitionBy(*PARTS)
    if mode == "append":
        writer.mode("append").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def _partition_folder(path: str, values: Iterable[int | None]) -> str:
    names = ("__HIVE_DEFAULT_PARTITION__" if v is None else v for v in values)
    return "/".join([path, *(f"{part}={name}" for part, name in zip(PARTS, names))])


def _empty_partitions(written: DataFrame, path: str, partitions: Iterable[tuple]) -> None:
    """Overwrites those stored ``partitions`` that ``written`` has no rows for with an empty table."""
    spark = written.sparkSession
    present = {tuple(r) for r in written.select(*PARTS).distinct().collect()}
    for values in partitions:
        folder = _partition_folder(path, values)
        if values not in present and path_exists(spark, folder):
            written.drop(*PARTS).limit(0).write.mode("overwrite").parquet(folder)


def empty_days(written: DataFrame, path: str, days: Iterable[date]) -> None:
    """Overwrites the stored partitions of those ``days`` that ``written`` has no rows
    for with an empty table, so that a replaced day never keeps rows of an earlier run."""
    _empty_partitions(written, path, [(d.year, d.month, d.day) for d in days])


def replace_partitions(df: DataFrame, path: str, partitions: list[tuple]) -> None:
    """Makes the given partitions (``year, month, day``, null for rows without a date) hold
    exactly the rows that ``df`` has for them. All other partitions keep their files."""
    wanted = df.sparkSession.createDataFrame(partitions, "_y int, _m int, _d int")
    same = F.col("year").eqNullSafe(F.col("_y")) & F.col("month").eqNullSafe(F.col("_m")) & F.col("day").eqNullSafe(F.col("_d"))
    rows = df.join(F.broadcast(wanted), same, "left_semi")
    write_partitioned(rows, path, "replace")
    _empty_partitions(rows, path, partitions)


def write_cleaned(df: DataFrame, path: str, mode: str = "append") -> None:
    write_partitioned(df, path, mode)


def write_curated(df: DataFrame, path: str, mode: str = "append") -> None:
    write_partitioned(df, path, mode)


def read_zone(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A zone folder with a declared schema; an absent folder reads as no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def day_filter(days: Iterable[date]) -> Column:
    """A predicate on the partition columns selecting the given calendar days; rows
    of the NULL partition are never selected."""
    wanted = sorted(set(days))
    d = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    return F.coalesce(d.isin(*[F.lit(x) for x in wanted]), F.lit(False))


def day_range_filter(first: date, last: date) -> Column:
    """A predicate on the partition columns selecting days ``first`` .. ``last``."""
    d = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    return F.coalesce(d.between(F.lit(first), F.lit(last)), F.lit(False))


def scan_day_partition(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[date]) -> DataFrame:
    """Every row of the given days of a zone folder; partition-pruned at planning."""
    return read_zone(spark, path, schema).where(day_filter(days))


def partition_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, year, month, day, rows`` for each partition present in ``df``."""
    return df.groupBy(*PARTS).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), *PARTS, "rows"
    )
