"""Column expressions: CSV cells, time text, names and energy arithmetic.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own functions,
so it runs inside whole-stage code generation on the executors.
"""

from vitalake.functions.cells import (
    bind_cell,
    csv_cells,
    is_blank_or_token,
    is_decimal_text,
    is_token,
    decimal_or_null,
    text_or_null,
    unquote,
)
from vitalake.functions.measures import (
    KJ_TO_KCAL,
    exact_difference,
    exact_sum,
    heart_rate_midrange,
    kj_to_kcal,
    mean_of,
    r2,
    seconds_to_minutes,
    total_energy_kcal,
)
from vitalake.functions.names import normalize_header, normalize_header_col
from vitalake.functions.timetext import (
    add_date_parts,
    duration_seconds,
    is_time_text,
    month_start,
    parse_event_time,
    time_shape,
    week_start,
)

__all__ = [
    "KJ_TO_KCAL",
    "add_date_parts",
    "bind_cell",
    "csv_cells",
    "decimal_or_null",
    "duration_seconds",
    "exact_difference",
    "exact_sum",
    "heart_rate_midrange",
    "is_blank_or_token",
    "is_decimal_text",
    "is_time_text",
    "is_token",
    "kj_to_kcal",
    "mean_of",
    "month_start",
    "normalize_header",
    "normalize_header_col",
    "parse_event_time",
    "r2",
    "seconds_to_minutes",
    "text_or_null",
    "time_shape",
    "total_energy_kcal",
    "unquote",
    "week_start",
]
