"""Publishing the curated folders as catalog tables.

Both curated folders become external, day-partitioned Parquet tables in one database
(by default ``heath_data``, the name the published tables have always had). A
partitioned table registered over existing folders lists no partition until they
are recovered, so registration always ends with a partition refresh, and every run
that writes a new day refreshes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas
from vitalake.sources.lake import PARTS, Zones, make_folder, path_exists


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _norm(location: str) -> str:
    loc = location.rstrip("/")
    for prefix in ("file://", "file:"):
        if loc.startswith(prefix):
            loc = loc[len(prefix):]
    return loc


def _location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def curated_tables(zones: Zones) -> list[tuple[str, str, T.StructType]]:
    return [
        (schemas.HEALTH_TABLE, zones.curated_health, schemas.CURATED_HEALTH),
        (schemas.WORKOUTS_TABLE, zones.curated_workouts, schemas.CURATED_WORKOUTS),
    ]


def register_table(
    spark: SparkSession, database: str, table: str, path: str, schema: T.StructType, replace: bool = False
) -> str:
    """Registers one day-partitioned Parquet folder as ``database.table``.

    An existing table over the same folder is kept; one over another folder is an
    error unless ``replace`` is set, in which case only its catalog entry is replaced
    (external tables own no files, so nothing is deleted).
    """
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        loc = _location(spark, name)
        if loc is not None and _norm(loc) == _norm(path):
            refresh_partitions(spark, name)
            return name
        if not replace:
            raise ValueError(f"{database}.{table} already points at {loc}, not {path}")
        spark.sql(f"DROP TABLE {name}")
    if not path_exists(spark, path):
        make_folder(spark, path)
    parts = ", ".join(PARTS)
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet PARTITIONED BY ({parts}) LOCATION '{path}'")
    refresh_partitions(spark, name)
    return name


def register_tables(
    spark: SparkSession, zones: Zones, database: str = schemas.CATALOG_DATABASE, replace: bool = False
) -> dict[str, str]:
    """Creates the database if absent and registers both curated tables over their
    folders, with every existing partition visible. Returns table name -> full name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{zones.catalog}/{database}.db'")
    return {t: register_table(spark, database, t, p, s, replace) for t, p, s in curated_tables(zones)}


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Makes partitions written since registration visible through the table name."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def partition_rows_by_name(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """``table_name, year, month, day, rows`` as counted by querying each table by name."""
    out = None
    for short, full in tables.items():
        counts = spark.table(full).groupBy(*PARTS).agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.select(F.lit(short).alias("table_name"), *PARTS, "rows")
        out = counts if out is None else out.unionByName(counts)
    return out
