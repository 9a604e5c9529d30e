"""Curated tables: health rows in kilocalories and the daily workout summary.

``curate_health`` is one projection (no shuffle). ``curate_workouts`` is one grouped
aggregate over account, day and workout type (one shuffle, with partial aggregation
absorbing skewed keys such as the most common workout types). The separate
``workout_totals``/``workout_means``/``workout_counts`` + ``join_workout_counts``
operators give the same rows as the fused aggregate once NULL types are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.functions import (
    add_date_parts,
    duration_seconds,
    exact_sum,
    heart_rate_midrange,
    kj_to_kcal,
    mean_of,
    r2,
    seconds_to_minutes,
    total_energy_kcal,
)
from vitalake.schemas import WORKOUT_RENAMES

PARTS = ("year", "month", "day")


def project_health_curated(cleaned: DataFrame, keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """Selects and names the eleven curated health columns (unrounded)."""
    c = F.col
    return cleaned.select(
        *keys,
        c("date").alias("data"),
        kj_to_kcal(c("dietary_energy_kj")).alias("calorias_consumidas"),
        total_energy_kcal(c("resting_energy_kj"), c("active_energy_kj")).alias("calorias_gastas"),
        kj_to_kcal(c("resting_energy_kj")).alias("calorias_repouso_kcal"),
        kj_to_kcal(c("active_energy_kj")).alias("calorias_ativas_kcal"),
        c("walking__running_distance_km").alias("distancia_km"),
        c("walking_speed_kmhr").alias("velocidade_caminhada_km_hr"),
        c("heart_rate_max_bpm").alias("batimentos_max_bpm"),
        c("heart_rate_min_bpm").alias("batimentos_min_bpm"),
        heart_rate_midrange(c("heart_rate_max_bpm"), c("heart_rate_min_bpm")).alias("batimentos_media_bpm"),
        c("apple_stand_hour_hours").alias("tempo_em_pe_horas"),
    )


def round_numeric(df: DataFrame, scale: int = 2) -> DataFrame:
    """Rounds every fractional numeric column; names, order and other columns unchanged.

    Integer columns (such as partition parts and counts) are left as they are.
    """
    frac = (T.FloatType, T.DoubleType, T.DecimalType)
    return df.select(
        *[
            F.round(F.col(f.name), scale).alias(f.name) if isinstance(f.dataType, frac) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def stamp_run_date(df: DataFrame, year: int, month: int, day: int) -> DataFrame:
    """Adds constant integer partition columns, for input that carries no date."""
    return df.withColumns({"year": F.lit(year).cast("int"), "month": F.lit(month).cast("int"), "day": F.lit(day).cast("int")})


def curate_health(cleaned: DataFrame, keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """Curated HealthData rows: one per cleaned row with a date, repeats kept."""
    dated = cleaned.where(F.col("date").isNotNull())
    projected = round_numeric(project_health_curated(dated, keys))
    return add_date_parts(projected, "data")


def project_workouts(cleaned: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return cleaned.select(*keys, *WORKOUT_RENAMES.keys(), *[p for p in PARTS if p in cleaned.columns])


def rename_workouts(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(WORKOUT_RENAMES)


def _typed_sessions(cleaned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sessions with a start and a type, in curated names, with duration seconds."""
    kept = cleaned.where(F.col("start").isNotNull() & F.col("workout_type").isNotNull())
    return rename_workouts(project_workouts(kept, keys)).withColumn("_secs", duration_seconds(F.col("duracao")))


def _group_keys(keys: Sequence[str]) -> list[str]:
    return [*keys, "tipo_de_exercicio", *PARTS]


def workout_totals(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Duration minutes, energy, steps and distance summed per group."""
    return sessions.groupBy(*keys).agg(
        seconds_to_minutes(F.sum("_secs")).alias("duracao_min"),
        r2(exact_sum(F.col("energia_ativa_kcal"))).alias("energia_ativa_kcal"),
        r2(exact_sum(F.col("quantidade_de_passos"))).alias("quantidade_de_passos"),
        r2(exact_sum(F.col("distancia_km"))).alias("distancia_km"),
    )


def workout_means(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unweighted means of intensity and the two heart rates per group."""
    return sessions.groupBy(*keys).agg(
        r2(mean_of(F.col("intensidade_kcal_hr_kg"))).alias("intensidade_kcal_hr_kg"),
        r2(mean_of(F.col("batimento_maximo_bpm"))).alias("batimento_maximo_bpm"),
        r2(mean_of(F.col("batimento_medio_bpm"))).alias("batimento_medio_bpm"),
    )


def workout_counts(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sessions per group, including sessions whose measures are all NULL."""
    return sessions.groupBy(*keys).agg(F.count(F.lit(1)).alias("quantidade_no_dia"))


def join_workout_counts(summary: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-to-one inner equi-join of two aggregates; a NULL key matches nothing."""
    return summary.join(counts, list(keys), "inner")


_CURATED_WORKOUT_ORDER = (
    "tipo_de_exercicio", "duracao_min", "energia_ativa_kcal", "intensidade_kcal_hr_kg",
    "batimento_maximo_bpm", "batimento_medio_bpm", "quantidade_de_passos", "distancia_km",
    "quantidade_no_dia",
)


def curate_workouts(cleaned: DataFrame, keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """Curated Workouts: one row per key, day and workout type, as one aggregate."""
    sessions = _typed_sessions(cleaned, keys)
    agg = sessions.groupBy(*_group_keys(keys)).agg(
        seconds_to_minutes(F.sum("_secs")).alias("duracao_min"),
        r2(exact_sum(F.col("energia_ativa_kcal"))).alias("energia_ativa_kcal"),
        r2(mean_of(F.col("intensidade_kcal_hr_kg"))).alias("intensidade_kcal_hr_kg"),
        r2(mean_of(F.col("batimento_maximo_bpm"))).alias("batimento_maximo_bpm"),
        r2(mean_of(F.col("batimento_medio_bpm"))).alias("batimento_medio_bpm"),
        r2(exact_sum(F.col("quantidade_de_passos"))).alias("quantidade_de_passos"),
        r2(exact_sum(F.col("distancia_km"))).alias("distancia_km"),
        F.count(F.lit(1)).alias("quantidade_no_dia"),
    )
    return agg.select(*keys, *_CURATED_WORKOUT_ORDER, *PARTS)


def curate_workouts_joined(cleaned: DataFrame, keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """The same table built as totals + means joined to counts, keeping NULL types
    until the join drops them."""
    kept = cleaned.where(F.col("start").isNotNull())
    sessions = rename_workouts(project_workouts(kept, keys)).withColumn("_secs", duration_seconds(F.col("duracao")))
    gk = _group_keys(keys)
    summary = workout_totals(sessions, gk).join(workout_means(sessions, gk), gk)
    joined = join_workout_counts(summary, workout_counts(sessions, gk), gk)
    return joined.select(*keys, *_CURATED_WORKOUT_ORDER, *PARTS)
