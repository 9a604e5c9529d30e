"""Bringing the stored tables to the current exports after days were exported again.

For each of the four tables the rows that should be stored are compared with those that
are, counting repeated rows and taking nulls as equal. Only day partitions that differ
are written, those that lost all their rows become empty, and a run that finds nothing to
correct writes nothing. Each table is compared on its own, so a run that was stopped
halfway is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.operators.curate import curate_health, curate_workouts
from vitalake.plans.daily import all_exports
from vitalake.sources import catalog
from vitalake.sources.lake import PARTS, Zones, read_zone, replace_partitions, stored, table_path, table_schema

_SUMMARY_KEY = ("account_id", "tipo_de_exercicio", *PARTS)


def differing_partitions(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """The day partitions in which the two tables do not hold the same rows equally often."""
    columns = wanted.columns
    both = stored.select(*columns, F.lit(1).alias("_side")).unionAll(wanted.select(*columns, F.lit(-1).alias("_side")))
    return both.groupBy(*columns).agg(F.sum("_side").alias("_left_over")).where("_left_over <> 0").select(*PARTS).distinct()


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per daily workout summary that was added, removed or changed."""
    values = F.struct("quantidade_no_dia", *schemas.CURATED_WORKOUT_MEASURES)
    sides = before.select(*_SUMMARY_KEY, values.alias("before"), F.lit(None).alias("after")).unionAll(
        after.select(*_SUMMARY_KEY, F.lit(None).alias("before"), values.alias("after"))
    )
    both = sides.groupBy(*_SUMMARY_KEY).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        "account_id", F.make_date(*PARTS).alias("day"), "tipo_de_exercicio", change.alias("change"),
        F.col("before.quantidade_no_dia").alias("sessions_before"), F.col("after.quantidade_no_dia").alias("sessions_after"),
        F.col("before.duracao_min").alias("minutes_before"), F.col("after.duracao_min").alias("minutes_after"),
    )


def _correct(spark: SparkSession, zones: Zones, table: str, wanted: DataFrame) -> None:
    path = table_path(zones, table)
    # A bounded set of calendar days.
    days = [tuple(r) for r in differing_partitions(read_zone(spark, path, table_schema(table)), wanted).collect()]
    if days:
        replace_partitions(wanted, path, days)


def restate(spark: SparkSession, files: DataFrame, lines: DataFrame, zones: Zones, database: str | None = schemas.CATALOG_DATABASE) -> DataFrame:
    """Corrects the tables of ``zones`` to what the current version of every export gives,
    and returns the daily workout summaries that changed."""
    for table, wanted in zip(("cleaned_health", "cleaned_workouts"), all_exports(files, lines)):
        _correct(spark, zones, table, wanted)
    cleaned = {t: read_zone(spark, table_path(zones, t), table_schema(t)) for t in ("cleaned_health", "cleaned_workouts")}
    health, workouts = stored(curate_health(cleaned["cleaned_health"]), "wanted-health"), stored(curate_workouts(cleaned["cleaned_workouts"]), "wanted-workouts")
    before = read_zone(spark, zones.curated_workouts, schemas.CURATED_WORKOUTS)
    changes = stored(summary_changes(before, workouts), "summary-changes")  # before the stored state goes
    _correct(spark, zones, "curated_health", health)
    _correct(spark, zones, "curated_workouts", workouts)
    if database is not None:
        catalog.register_tables(spark, zones, database, replace=True)
    return changes
