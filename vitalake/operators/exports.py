"""Cleaning raw export lines into typed rows.

Each export object is a CSV text stored one line per row. Line 1 is the header and
cells bind to the required columns by exact header name, so files with different
column orders, extra columns or trailing commas all clean the same way.

Plan shape: a run over some days keeps the lines of those days' objects before anything
is shuffled. The header of each file is reduced to the 1-based position of every required
column where it is read, then joined to the file's data lines by ``file_id``. The per-file
time check is a grouped aggregate joined back with an anti join. All these steps read the
same shuffled lines, which are hashed against the files and never sorted; adaptive
execution merges small partitions of that shuffle and splits one with a giant file.

A file is rejected whole when it has no lines, a required header is missing or
repeated, or a time cell is neither blank, a missing-value token nor an accepted time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions import (
    add_date_parts,
    bind_cell,
    csv_cells,
    decimal_or_null,
    is_blank_or_token,
    normalize_header,
    parse_event_time,
    text_or_null,
)
from vitalake.schemas import HEALTH_HEADERS, WORKOUT_HEADERS
from vitalake.sources.raw_zone import HEALTH, WORKOUTS, daily_exports


@dataclass(frozen=True)
class ExportFormat:
    """What one kind of export looks like and how its cells are typed."""

    dataset: str
    headers: tuple[str, ...]
    time_header: str
    text_headers: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """Cleaned column names, in header order."""
        return tuple(normalize_header(h) for h in self.headers)

    @property
    def time_column(self) -> str:
        return normalize_header(self.time_header)

    @property
    def measure_headers(self) -> tuple[str, ...]:
        return tuple(h for h in self.headers if h != self.time_header and h not in self.text_headers)

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(normalize_header(h) for h in self.measure_headers)


HEALTH_FORMAT = ExportFormat(HEALTH, HEALTH_HEADERS, "Date")
WORKOUT_FORMAT = ExportFormat(WORKOUTS, WORKOUT_HEADERS, "Start", ("Workout Type", "Duration"))
FORMATS = {HEALTH: HEALTH_FORMAT, WORKOUTS: WORKOUT_FORMAT}


def _pos(i: int) -> str:
    return f"_pos{i}"


def header_info(objects: DataFrame, lines: DataFrame, fmt: ExportFormat) -> DataFrame:
    """One row per export object with its header verdict.

    ``objects`` carries ``file_id, account_id, object_key, created_at, name_day``.
    Adds ``has_lines``, ``missing_columns``, ``repeated_columns`` (sorted required
    names), ``extra_columns``, ``header_ok`` and one ``_pos<i>`` column (1-based
    position, 0 when absent) per required header.

    The header line is reduced to numbers in the task that reads it, so no header text is
    shuffled.
    """
    headers = lines.where((F.col("line_no") == 1) & F.col("line").isNotNull()).select(
        "file_id", "line_no", csv_cells(F.col("line")).alias("_names")
    )
    names = F.col("_names")
    per_file = headers.groupBy("file_id").agg(
        F.max("line_no").alias("_header_line"),
        F.sum(F.size(names)).alias("_cells"),
        *[F.sum(F.size(names) - F.size(F.array_remove(names, name))).alias(f"_n{i}") for i, name in enumerate(fmt.headers)],
        *[F.min(F.nullif(F.array_position(names, name), F.lit(0))).alias(_pos(i)) for i, name in enumerate(fmt.headers)],
    )
    info = objects.join(per_file, "file_id", "left")
    has_lines = F.col("_cells").isNotNull()
    counts = [F.col(f"_n{i}") for i in range(len(fmt.headers))]

    def names_where(pred) -> Column:
        picked = F.array(*[F.when(pred(c), F.lit(name)) for c, name in zip(counts, fmt.headers)])
        present = F.array_except(picked, F.array(F.lit(None).cast("string")))
        return F.when(has_lines, F.array_sort(present))

    required_cells = counts[0]
    for c in counts[1:]:
        required_cells = required_cells + c
    cols = {
        "has_lines": has_lines,
        "missing_columns": names_where(lambda c: c == 0),
        "repeated_columns": names_where(lambda c: c > 1),
        "extra_columns": F.when(has_lines, F.col("_cells") - required_cells).otherwise(F.lit(0)).cast("int"),
    }
    cols.update({_pos(i): F.coalesce(F.col(_pos(i)).cast("int"), F.lit(0)) for i in range(len(fmt.headers))})
    info = info.withColumns(cols).drop("_cells", *[f"_n{i}" for i in range(len(fmt.headers))])
    return info.withColumn(
        "header_ok",
        F.col("has_lines") & (F.size("missing_columns") == 0) & (F.size("repeated_columns") == 0),
    )


def bound_cells(info: DataFrame, lines: DataFrame, fmt: ExportFormat) -> DataFrame:
    """Data lines of header-valid objects with the raw text of each required cell.

    Output: ``file_id, line_no, account_id, object_key, created_at, name_day`` and one
    string column per required header, named by its cleaned name with a ``_raw`` suffix.

    The per-file side is hashed into each partition of the lines; the lines are never the
    side that is copied. Every reader of the result needs ``line_no`` for the join, so all
    of them share one shuffle of the lines.
    """
    keep = [F.col("file_id").alias("_of_file"), "_header_line", "account_id", "object_key", "created_at", "name_day"] + [_pos(i) for i in range(len(fmt.headers))]
    files = info.where("header_ok").select(*keep)
    body = lines.where(F.col("line_no") > 1).select("file_id", "line_no", "line")
    follows = (F.col("file_id") == F.col("_of_file")) & (F.col("line_no") > F.col("_header_line"))
    joined = body.join(files.hint("shuffle_hash"), follows).withColumn("_cells", csv_cells(F.col("line")))
    raw = {f"{c}_raw": bind_cell(F.col("_cells"), F.col(_pos(i))) for i, c in enumerate(fmt.columns)}
    return joined.select(
        "file_id", "line_no", "account_id", "object_key", "created_at", "name_day",
        *[v.alias(k) for k, v in raw.items()],
    )


def type_cells(bound: DataFrame, fmt: ExportFormat) -> DataFrame:
    """Types the ``<column>_raw`` cells of ``bound``: event time, verbatim text, DOUBLE
    measures; adds ``time_ok`` (the cell is blank, a token or an accepted time) and the
    partition columns of the event time. The raw columns are kept alongside."""
    typed = {}
    for h, c in zip(fmt.headers, fmt.columns):
        cell = F.col(f"{c}_raw")
        if h == fmt.time_header:
            typed[c] = parse_event_time(cell)
        elif h in fmt.text_headers:
            typed[c] = text_or_null(cell)
        else:
            typed[c] = decimal_or_null(cell)
    time_raw = F.col(f"{fmt.time_column}_raw")
    typed["time_ok"] = is_blank_or_token(time_raw) | typed[fmt.time_column].isNotNull()
    out = bound.select(*bound.columns, *[v.alias(k) for k, v in typed.items()])
    return add_date_parts(out, fmt.time_column)


@dataclass(frozen=True)
class ParsedExports:
    """The lazily planned stages of cleaning one kind of export."""

    fmt: ExportFormat
    info: DataFrame
    rows: DataFrame

    def _accepted_rows(self) -> DataFrame:
        """Rows of files without offending time cells. The anti join runs on the file,
        by which the rows are dealt already."""
        return self.rows.join(self.bad_time_files.select("file_id").hint("shuffle_hash"), "file_id", "left_anti")

    @property
    def bad_time_files(self) -> DataFrame:
        """``file_id, bad_cells`` of header-valid files with offending time cells."""
        return (
            self.rows.groupBy("file_id")
            .agg(F.count_if(~F.col("time_ok")).alias("bad_cells"))
            .where(F.col("bad_cells") > 0)
        )

    @property
    def verdicts(self) -> DataFrame:
        """One row per object: header checks, ``bad_cells``, ``reason`` and ``accepted``."""
        bad = self.bad_time_files
        v = self.info.join(bad, "file_id", "left")
        reason = (
            F.when(~F.col("has_lines"), F.lit("empty"))
            .when(F.size("missing_columns") > 0, F.lit("missing_column"))
            .when(F.size("repeated_columns") > 0, F.lit("repeated_column"))
            .when(F.col("bad_cells") > 0, F.lit("bad_time"))
        )
        return v.select(
            "file_id", "account_id", "object_key", "created_at", "name_day",
            F.lit(self.fmt.dataset).alias("dataset"),
            "missing_columns", "repeated_columns", "extra_columns", "header_ok",
            reason.alias("reason"),
            F.when(reason == "bad_time", F.col("bad_cells")).otherwise(F.lit(0)).cast("bigint").alias("bad_cells"),
            reason.isNull().alias("accepted"),
        )

    @property
    def cleaned(self) -> DataFrame:
        """Typed rows of accepted files, with lineage columns ``file_id, line_no,
        object_key, created_at, name_day`` kept alongside the cleaned columns."""
        kept = self._accepted_rows()
        return kept.drop("time_ok", *[c for c in kept.columns if c.endswith("_raw")])

    @property
    def accepted_raw(self) -> DataFrame:
        """Raw ``<column>_raw`` cells of the data lines of accepted files."""
        kept = self._accepted_rows()
        return kept.select("file_id", "line_no", "account_id", *[c for c in kept.columns if c.endswith("_raw")])


def parse_exports(objects: DataFrame, lines: DataFrame, fmt: ExportFormat) -> ParsedExports:
    """Plans the cleaning of the given export objects of one format."""
    info = header_info(objects, lines, fmt)
    return ParsedExports(fmt, info, type_cells(bound_cells(info, lines, fmt), fmt))


def parse_daily_exports(
    files: DataFrame, lines: DataFrame, dataset: str, current: bool = True, days=None
) -> ParsedExports:
    """Plans cleaning of every single-day export of ``dataset`` (current versions by
    default; every version when ``current`` is false), optionally only those named
    for one of ``days``."""
    objects = daily_exports(files, dataset, current)
    if days is not None:
        objects = objects.where(F.col("name_day").isin(sorted(set(days))))
        lines = lines.join(objects.select("file_id"), "file_id", "left_semi")
    return parse_exports(objects, lines, FORMATS[dataset])


def cleaned_columns(fmt: ExportFormat, with_account: bool = True) -> list[str]:
    keys = ["account_id"] if with_account else []
    return keys + list(fmt.columns) + ["year", "month", "day"]


def clean_exports(files: DataFrame, lines: DataFrame, dataset: str, current: bool = True, days=None) -> DataFrame:
    """The cleaned table of one dataset: contract columns only."""
    parsed = parse_daily_exports(files, lines, dataset, current, days)
    return parsed.cleaned.select(*cleaned_columns(parsed.fmt))
