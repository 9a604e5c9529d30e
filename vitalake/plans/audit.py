"""Reconciling the stored cleaned and curated zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.sources.lake import PARTS, Zones, read_zone, table_path, table_schema

COUNTS = ("cleaned_health", "curated_health", "cleaned_sessions", "typed_sessions", "curated_groups", "session_total")


def zone_row_counts(spark: SparkSession, zones: Zones) -> DataFrame:
    """Rows per calendar day in the four stored tables of a lake.

    Every cleaned health row has one curated row, and every session with a type is
    counted in one curated group. Reading the result fails on a day where a stored
    table breaks either rule. Rows without a date are not counted.
    """
    n = F.count(F.lit(1))
    found = None
    for table, counts in (
        ("cleaned_health", [n.alias("cleaned_health")]),
        ("curated_health", [n.alias("curated_health")]),
        ("cleaned_workouts", [n.alias("cleaned_sessions"), F.count("workout_type").alias("typed_sessions")]),
        ("curated_workouts", [n.alias("curated_groups"), F.sum("quantidade_no_dia").alias("session_total")]),
    ):
        rows = read_zone(spark, table_path(zones, table), table_schema(table)).where(F.col("year").isNotNull())
        by_day = rows.groupBy(*PARTS).agg(*counts)
        found = by_day if found is None else found.join(by_day, PARTS, "full")
    counted = found.select(F.make_date(*PARTS).alias("day"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS])

    def equal_to(count: str, other: str) -> Column:
        message = F.concat(F.lit(f"{count} differs from {other} on "), F.col("day").cast("string"))
        return F.when(F.col(count) == F.col(other), F.col(count)).otherwise(F.raise_error(message).cast("bigint"))

    return counted.withColumns(
        {"curated_health": equal_to("curated_health", "cleaned_health"), "session_total": equal_to("session_total", "typed_sessions")}
    )
