"""Activity analytics over merged health rows and merged workout sessions.

All sums are exact (order-independent) and every reported measure is rounded half
away from zero at two decimals; intermediate daily values stay unrounded where a
later report aggregates them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions import (
    duration_seconds,
    exact_difference,
    exact_sum,
    kj_to_kcal,
    mean_of,
    month_start,
    r2,
    total_energy_kcal,
    week_start,
)

_c = F.col


def daily_energy_unrounded(health: DataFrame) -> DataFrame:
    """Per account and calendar day: unrounded kcal consumed, resting, active, burned,
    balance, and the number of rows."""
    consumed, burned = kj_to_kcal(_c("dietary_energy_kj")), total_energy_kcal(_c("resting_energy_kj"), _c("active_energy_kj"))
    return health.groupBy("account_id", F.to_date("date").alias("day")).agg(
        exact_sum(consumed).alias("kcal_consumed"),
        exact_sum(kj_to_kcal(_c("resting_energy_kj"))).alias("kcal_resting"),
        exact_sum(kj_to_kcal(_c("active_energy_kj"))).alias("kcal_active"),
        exact_sum(burned).alias("kcal_burned"),
        F.count(F.lit(1)).alias("rows"),
        exact_difference(consumed, burned).alias("balance"),
    )


def daily_energy_balance(health: DataFrame) -> DataFrame:
    d = daily_energy_unrounded(health)
    return d.select(
        "account_id", "day",
        *[r2(_c(x)).alias(x) for x in ("kcal_consumed", "kcal_resting", "kcal_active", "kcal_burned", "balance")],
        "rows",
    )


def daily_heart_rate_range(health: DataFrame) -> DataFrame:
    d = health.groupBy("account_id", F.to_date("date").alias("day")).agg(
        F.max("heart_rate_max_bpm").alias("hr_max"),
        F.min("heart_rate_min_bpm").alias("hr_min"),
        F.count(F.lit(1)).alias("rows"),
    )
    return d.select("account_id", "day", "hr_max", "hr_min", ((_c("hr_max") + _c("hr_min")) / 2.0).alias("hr_midrange"), "rows")


def fill_days_from_stream(health: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per account and day with exported health rows or streamed ``readings``.

    A day with exported rows takes all its values from them, even those that are null
    there; the stream fills only days without any. ``readings`` are distinct and carry
    ``account_id, local_day, metric, qty``.
    """
    day = ["account_id", "day"]
    exported = health.groupBy("account_id", F.to_date("date").alias("day")).agg(
        exact_sum(kj_to_kcal(_c("active_energy_kj"))).alias("active_kcal"),
        F.max("heart_rate_max_bpm").alias("hr_max"),
        F.min("heart_rate_min_bpm").alias("hr_min"),
        exact_sum(_c("apple_stand_hour_hours")).alias("stand_hours"),
    )

    def of(metric: str) -> F.Column:
        return F.when(_c("metric") == metric, _c("qty"))

    streamed = readings.groupBy("account_id", _c("local_day").alias("day")).agg(
        kj_to_kcal(exact_sum(of("active_energy"))).alias("active_kcal"),
        F.max(of("heart_rate")).alias("hr_max"),
        F.min(of("heart_rate")).alias("hr_min"),
        exact_sum(of("stand_hour")).alias("stand_hours"),
    )
    values = F.struct("source", "active_kcal", "hr_max", "hr_min", "stand_hours")
    both = exported.withColumn("source", F.lit("export")).unionByName(streamed.withColumn("source", F.lit("stream")))
    return both.groupBy(*day).agg(F.min_by(values, "source").alias("_day")).select(*day, "_day.*")  # "export" comes first


def daily_walking_summary(health: DataFrame) -> DataFrame:
    return health.groupBy("account_id", F.to_date("date").alias("day")).agg(
        r2(exact_sum(_c("walking__running_distance_km"))).alias("distance_km"),
        r2(mean_of(_c("walking_speed_kmhr"))).alias("avg_speed_kmhr"),
        F.count("walking_speed_kmhr").alias("speed_rows"),
    )


def rolling_7day_active_energy(health: DataFrame) -> DataFrame:
    """Per account and day with health data: active kcal over that day and the six
    before it. The window holds one row per account-day, so even the busiest account
    contributes at most one row per calendar day to its partition."""
    d = daily_energy_unrounded(health).select("account_id", "day", "kcal_active")
    w = Window.partitionBy("account_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return d.select(
        "account_id", "day",
        r2(exact_sum(_c("kcal_active"), w)).alias("active_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_data"),
    )


def monthly_energy_summary(health: DataFrame) -> DataFrame:
    d = daily_energy_unrounded(health)
    return d.groupBy("account_id", month_start(_c("day")).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        r2(exact_sum(_c("kcal_consumed"))).alias("kcal_consumed"),
        r2(exact_sum(_c("kcal_burned"))).alias("kcal_burned"),
        r2(exact_sum(_c("kcal_active"))).alias("kcal_active"),
        r2(mean_of(_c("balance"))).alias("avg_balance"),
    )


def _with_seconds(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("_secs", duration_seconds(_c("duration")))


def _period_summary(sessions: DataFrame, period: F.Column, name: str) -> DataFrame:
    s = _with_seconds(sessions)
    return s.groupBy("account_id", period.alias(name), "workout_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        r2(F.sum("_secs") / 60.0).alias("minutes"),
        r2(exact_sum(_c("active_energy_kcal"))).alias("kcal"),
        r2(exact_sum(_c("step_count"))).alias("steps"),
        r2(exact_sum(_c("distance_km"))).alias("distance_km"),
    )


def weekly_workout_summary(sessions: DataFrame) -> DataFrame:
    return _period_summary(sessions, week_start(_c("start")), "week_start")


def monthly_workout_summary(sessions: DataFrame) -> DataFrame:
    return _period_summary(sessions, month_start(_c("start")), "month")


def workout_heart_rate_zones(sessions: DataFrame, bounds: tuple[float, ...] = (100, 120, 140, 160)) -> DataFrame:
    """Sessions and minutes per account, week and heart-rate zone. The zone is how many of
    ``bounds`` the average heart rate reaches, -1 for sessions without one."""
    reached = sum(((_c("avg_heart_rate_bpm") >= b).cast("int") for b in bounds), F.lit(0))
    zone = F.when(_c("avg_heart_rate_bpm").isNull(), F.lit(-1)).otherwise(reached)
    return _with_seconds(sessions).groupBy("account_id", week_start(_c("start")).alias("week_start"), zone.alias("zone")).agg(
        F.count(F.lit(1)).alias("sessions"), r2(F.sum("_secs") / 60.0).alias("minutes")
    )


def workout_type_monthly_trend(sessions: DataFrame) -> DataFrame:
    s = _with_seconds(sessions)
    agg = s.groupBy(month_start(_c("start")).alias("month"), "workout_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("_secs").alias("_secs"),
        F.count("_secs").alias("_valid"),
        r2(mean_of(_c("intensity_kcalhrkg"))).alias("avg_intensity"),
    )
    avg = r2(_c("_secs").cast("double") / _c("_valid") / 60.0)
    return agg.select("month", "workout_type", "sessions", "accounts", avg.alias("avg_minutes"), "avg_intensity")


def daily_activity_overview(health: DataFrame, sessions: DataFrame) -> DataFrame:
    """One line per account and day present in either source (full outer join of the
    two daily aggregates, each already one row per account-day)."""
    h = health.groupBy("account_id", F.to_date("date").alias("day")).agg(
        r2(exact_sum(kj_to_kcal(_c("active_energy_kj")))).alias("active_kcal"),
        r2(exact_sum(_c("apple_stand_hour_hours"))).alias("stand_hours"),
        r2(exact_sum(_c("walking__running_distance_km"))).alias("distance_walked_km"),
    )
    w = _with_seconds(sessions).groupBy("account_id", F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        r2(F.sum("_secs") / 60.0).alias("workout_minutes"),
        r2(exact_sum(_c("step_count"))).alias("workout_steps"),
    )
    j = h.join(w, ["account_id", "day"], "full")
    return j.select(
        "account_id", "day", "active_kcal", "stand_hours", "distance_walked_km",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"), "workout_minutes", "workout_steps",
    )


def workout_day_streaks(sessions: DataFrame) -> DataFrame:
    """Longest run of consecutive workout days per account (gaps and islands: a day's
    number minus its rank among the account's days is constant along a run)."""
    days = sessions.select("account_id", F.to_date("start").alias("d")).distinct()
    w = Window.partitionBy("account_id").orderBy("d")
    runs = days.withColumn("_grp", F.unix_date("d") - F.row_number().over(w))
    islands = runs.groupBy("account_id", "_grp").agg(F.min("d").alias("s"), F.max("d").alias("e"), F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-_c("n")).alias("neg"), _c("s"), _c("e")))
    per = islands.groupBy("account_id").agg(best.alias("_b"), F.sum("n").alias("workout_days"), F.count(F.lit(1)).alias("streaks"))
    return per.select(
        "account_id",
        _c("_b.s").alias("streak_start"),
        _c("_b.e").alias("streak_end"),
        (-_c("_b.neg")).cast("int").alias("streak_days"),
        _c("workout_days").cast("int").alias("workout_days"),
        _c("streaks").cast("int").alias("streaks"),
    )


def top_sessions_by_distance(sessions: DataFrame, k: int = 3) -> DataFrame:
    """Each account's ``k`` longest sessions by distance per workout type.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the
    shuffle, so at most ``k`` rows per group leave each task.
    """
    s = sessions.where(_c("distance_km").isNotNull())
    w = Window.partitionBy("account_id", "workout_type").orderBy(_c("distance_km").desc(), _c("start").asc())
    ranked = s.withColumn("rank", F.row_number().over(w)).where(_c("rank") <= k)
    return ranked.select(
        "account_id", "workout_type", _c("rank").cast("int").alias("rank"), "start", "distance_km",
        r2(duration_seconds(_c("duration")) / 60.0).alias("minutes"),
    )


def heart_rate_percentiles_by_type(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of session average heart rate per workout type, from
    mergeable quantile summaries (rank error at most 1/``accuracy``)."""
    s = sessions.where(_c("avg_heart_rate_bpm").isNotNull())
    agg = s.groupBy("workout_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("avg_heart_rate_bpm", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select("workout_type", "sessions", *[_c("_p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def workout_weekday_profile(sessions: DataFrame) -> DataFrame:
    s = _with_seconds(sessions)
    agg = s.groupBy("workout_type", (F.weekday(F.to_date("start")) + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("sessions"), r2(F.sum("_secs") / 60.0).alias("minutes")
    )
    total = F.sum("sessions").over(Window.partitionBy("workout_type"))
    return agg.select("workout_type", "weekday", "sessions", (_c("sessions") / total).alias("share"), "minutes")


def workout_efficiency_by_type(sessions: DataFrame) -> DataFrame:
    s = _with_seconds(sessions)
    e = _c("active_energy_kcal")
    km_ok = e.isNotNull() & (_c("distance_km") > 0)
    hr_ok = e.isNotNull() & _c("_secs").isNotNull()
    agg = s.groupBy("account_id", "workout_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        exact_sum(F.when(km_ok, e)).alias("_e_km"),
        exact_sum(F.when(km_ok, _c("distance_km"))).alias("_km"),
        exact_sum(F.when(hr_ok, e)).alias("_e_hr"),
        F.sum(F.when(hr_ok, _c("_secs"))).alias("_sec"),
    )
    per_km = F.when(_c("_km") != 0, _c("_e_km") / _c("_km"))
    per_hr = F.when(_c("_sec") != 0, _c("_e_hr") / _c("_sec") * 3600.0)
    return agg.select("account_id", "workout_type", "sessions", r2(per_km).alias("kcal_per_km"), r2(per_hr).alias("kcal_per_hour"))
