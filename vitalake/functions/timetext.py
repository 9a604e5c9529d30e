"""Event times and durations written as text in the exports.

Accepted event-time text is ``YYYY-MM-DD``, optionally followed by a space or ``T``
and ``HH:MM`` or ``HH:MM:SS``, optionally followed by a space and a ``+HHMM`` /
``-HH:MM`` offset. The offset is ignored: the wall clock is what the phone recorded.
Results are ``TIMESTAMP_NTZ``, so nothing depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WALL_CLOCK = r"([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?)"
_OFFSET = r"(?: [+-][0-9]{2}:?[0-9]{2})?"
_TIME_TEXT = "^" + _WALL_CLOCK + _OFFSET + "$"

# The accepted event-time shapes, as a regular expression over the text.
TIME_TEXT_PATTERN = _TIME_TEXT

# A duration that is a valid time of day: hours 00-23, minutes and seconds 00-59.
_DURATION = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def parse_event_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Accepted time text as ``TIMESTAMP_NTZ``; NULL for anything else.

    ``formats`` adds datetime patterns (for example ``dd/MM/yyyy HH:mm``) tried after
    the accepted shapes; each is guarded so that a failed parse gives NULL even when
    ANSI mode is on.
    """
    wall = F.regexp_extract(text, _TIME_TEXT, 1)
    parsed = F.when(wall != "", wall.try_cast("timestamp_ntz"))
    for fmt in formats:
        guard = F.try_to_timestamp(text, F.lit(fmt))
        parsed = F.coalesce(parsed, F.when(guard.isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt))))
    return parsed


def is_time_text(text: Column) -> Column:
    """True when the text is an accepted event time that names a real instant."""
    return F.coalesce(text.rlike(_TIME_TEXT) & parse_event_time(text).isNotNull(), F.lit(False))


def duration_seconds(text: Column) -> Column:
    """Seconds of an ``HH:MM:SS`` duration, as BIGINT; NULL when not a valid time of day."""
    valid = F.coalesce(text.rlike(_DURATION), F.lit(False))
    h = F.regexp_extract(text, _DURATION, 1).try_cast("bigint")
    m = F.regexp_extract(text, _DURATION, 2).try_cast("bigint")
    s = F.regexp_extract(text, _DURATION, 3).try_cast("bigint")
    return F.when(valid, h * 3600 + m * 60 + s)


def time_shape(text: Column) -> Column:
    """The text with every ASCII digit replaced by 9; blank or NULL gives ''."""
    return F.coalesce(F.regexp_replace(text, "[0-9]", "9"), F.lit(""))


def add_date_parts(df: DataFrame, ts_col: str) -> DataFrame:
    """Adds integer ``year``, ``month`` and ``day`` partition columns from a timestamp."""
    ts = F.col(ts_col)
    return df.withColumns(
        {
            "year": F.year(ts).cast("int"),
            "month": F.month(ts).cast("int"),
            "day": F.dayofmonth(ts).cast("int"),
        }
    )


def week_start(ts: Column) -> Column:
    """The Monday on or before the calendar date of ``ts``."""
    return F.trunc(F.to_date(ts), "week")


def month_start(ts: Column) -> Column:
    """The first day of the calendar month of ``ts``."""
    return F.trunc(F.to_date(ts), "month")
