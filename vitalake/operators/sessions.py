"""Workout sessions in time: blocks of activity, heart rates taken during them, and the
energy of sessions that did not record it.

All functions take the merged sessions (one row per account, start and type) and leave out
those whose duration is not a valid time of day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions import duration_seconds, mean_of
from vitalake.streaming.records import hour_start, valid_readings

_c = F.col


def timed_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with a valid duration, with their ``seconds`` and ``end``."""
    timed = sessions.withColumn("seconds", duration_seconds(_c("duration"))).where("seconds is not null")
    return timed.withColumn("end", F.timestamp_add("SECOND", _c("seconds"), _c("start")))


def _greatest_before(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Adds the greatest ``value`` among an account's rows of earlier hours. An account's
    hours are summed up first, so its rows need not pass through one task."""
    hours = rows.groupBy("account_id", "hour").agg(F.max(value).alias("_greatest"))
    earlier = Window.partitionBy("account_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(hours.select("account_id", "hour", F.max("_greatest").over(earlier).alias(name)), ["account_id", "hour"])


def merge_overlapping(sessions: DataFrame) -> DataFrame:
    """One row per block of sessions of an account that overlap or touch, directly or
    through others: its start and end, sessions, types, and minutes with and without
    counting shared time twice.

    A session opens a block when it starts after the latest end of all that start before
    it, so a long session keeps several short ones together.
    """
    timed = timed_sessions(sessions).select("account_id", "workout_type", "start", "end", "seconds").withColumn("hour", hour_start(_c("start")))
    in_hour = Window.partitionBy("account_id", "hour").orderBy("start", _c("end").desc(), "workout_type")
    before, so_far = in_hour.rowsBetween(Window.unboundedPreceding, -1), in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = _greatest_before(timed, _c("end"), "earlier_end").withColumn("latest_end", F.greatest("earlier_end", F.max("end").over(before)))
    opened = carried.withColumn("opened", F.when(_c("latest_end").isNull() | (_c("start") > _c("latest_end")), _c("start")))
    placed = _greatest_before(opened, _c("opened"), "earlier_block").withColumn("block_start", F.coalesce(F.max("opened").over(so_far), "earlier_block"))
    blocks = placed.groupBy("account_id", "block_start").agg(
        F.max("end").alias("block_end"),
        F.count(F.lit(1)).alias("sessions"),
        F.array_sort(F.collect_set("workout_type")).alias("workout_types"),
        (F.sum("seconds") / 60.0).alias("session_minutes"),
    )
    return blocks.withColumn("active_minutes", F.timestamp_diff("SECOND", _c("block_start"), _c("block_end")) / 60.0)


def attach_heart_rates(sessions: DataFrame, records: DataFrame) -> DataFrame:
    """Each session with the heart-rate readings streamed while it lasted: their number,
    extremes and mean. Sessions without readings stay.

    Sessions and readings meet by account and hour, which spreads a busy account; a session
    stands in every hour that it touches.
    """
    readings = valid_readings(records).where(_c("metric") == "heart_rate").dropDuplicates(["payload"]).select(
        _c("account_id").alias("of_account"), hour_start(_c("start_local")).alias("of_hour"), _c("start_local").alias("taken_at"), "qty"
    )
    hours = F.sequence(hour_start(_c("start")), hour_start(_c("end")), F.expr("interval 1 hour"))
    spread = timed_sessions(sessions).select("account_id", "start", "end", "workout_type", "avg_heart_rate_bpm", F.explode(hours).alias("hour"))
    during = (_c("taken_at") >= _c("start")) & (_c("taken_at") < _c("end"))
    met = spread.join(readings, (_c("account_id") == _c("of_account")) & (_c("hour") == _c("of_hour")) & during, "left")
    return met.groupBy("account_id", "start", "workout_type").agg(
        F.any_value("avg_heart_rate_bpm").alias("avg_heart_rate_bpm"),
        F.count("taken_at").alias("readings"),
        F.min("qty").alias("stream_hr_min"),
        F.max("qty").alias("stream_hr_max"),
        mean_of(_c("qty")).alias("stream_hr_avg"),
    )


def _line(known: DataFrame, *keys: str) -> DataFrame:
    """The least-squares line of energy over minutes; null without two durations."""
    energy, minutes = _c("active_energy_kcal"), _c("minutes")
    two = F.min(minutes) < F.max(minutes)
    return known.groupBy(*keys).agg(
        F.when(two, F.regr_slope(energy, minutes)).alias("slope"),
        F.when(two, F.regr_intercept(energy, minutes)).alias("intercept"),
        F.count(F.lit(1)).alias("fitted_on"),
    )


def estimate_energy(sessions: DataFrame) -> DataFrame:
    """Energy of the sessions that lack it, from a line over their minutes.

    The line is fitted on the sessions of the same type that have an energy. Types without
    two different durations among those use one line over the sessions of all types, and
    have no estimate if even that lacks them. ``sessions`` is read twice.
    """
    timed = timed_sessions(sessions).withColumn("minutes", _c("seconds") / 60.0)
    energy = _c("active_energy_kcal")
    known = timed.where(energy.isNotNull() & ~F.isnan(energy) & (F.abs(energy) < float("inf")))
    common = _line(known).first()
    own = _line(known, "workout_type").where("slope is not null").withColumn("model", F.lit("type"))
    found = timed.where(energy.isNull()).select("account_id", "start", "workout_type", "minutes").join(own, "workout_type", "left")
    line = {c: F.when(_c("model").isNotNull(), _c(c)).otherwise(F.lit(common[c])) for c in ("slope", "intercept", "fitted_on")}
    return found.select(
        "account_id", "start", "workout_type", "minutes",
        (line["intercept"] + line["slope"] * _c("minutes")).cast("double").alias("estimated_kcal"),
        F.coalesce("model", F.lit("all")).alias("model"),
        line["fitted_on"].cast("long").alias("fitted_on"),
    )
