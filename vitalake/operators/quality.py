"""Data-quality reports over raw exports and cleaned rows.

Each report is a grouped aggregate or a filter over the cleaning stages of
``operators.exports``; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions import (
    csv_cells,
    duration_seconds,
    is_decimal_text,
    is_token,
    normalize_header_col,
    time_shape,
)
from vitalake.operators.exports import FORMATS, ParsedExports, parse_daily_exports
from vitalake.functions.timetext import TIME_TEXT_PATTERN
from vitalake.schemas import NA_TOKENS
from vitalake.sources.raw_zone import daily_exports

REASONS = ("empty", "missing_column", "repeated_column", "bad_time")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _union_found(frames: list[DataFrame], *keys: str) -> DataFrame:
    """The rows found in each kind of export, as one table dealt by ``keys``.

    They are few, so they are shuffled once more. Cleaning deals every kind by file alone;
    Spark would unite such kinds task by task, and one task would hold the memory of
    cleaning all of them.
    """
    return _union_all([f.repartition(*keys) for f in frames])


def header_name_normalization(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct header cell of current export objects, its normalised name, how
    many objects carry it, and whether another raw name normalises the same way."""
    objects = daily_exports(files).select("file_id")
    headers = lines.where(F.col("line_no") == 1).join(objects, "file_id", "left_semi")
    cells = headers.select("file_id", F.explode(csv_cells(F.col("line"))).alias("raw_name"))
    names = cells.groupBy("raw_name").agg(F.count_distinct("file_id").alias("files"))
    names = names.withColumn("normalized", normalize_header_col(F.col("raw_name")))
    per_norm = names.groupBy("normalized").agg(F.count(F.lit(1)).alias("_n"))
    out = names.join(per_norm, "normalized")
    return out.select("raw_name", "normalized", "files", (F.col("_n") > 1).alias("collides"))


def export_header_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per current export object: missing and repeated required headers,
    extra header cells, and whether the header is acceptable.

    Both kinds of exports are checked in one pass: each header line is reduced to two
    numbers for each kind where it is read, and the object's name tells which ones count.
    """
    headers = lines.where((F.col("line_no") == 1) & F.col("line").isNotNull()).select("file_id", csv_cells(F.col("line")).alias("_names"))
    names = F.col("_names")
    facts = [F.count(F.lit(1)).alias("_copies")]
    for dataset, fmt in FORMATS.items():
        # Bit i is set for a required name that is there, and the same bit of the upper half if it repeats.
        found, required = F.lit(0), F.lit(0)
        for i, name in enumerate(fmt.headers):
            cells = F.size(names) - F.size(F.array_remove(names, name))
            once, again = 1 << i, 1 << (i + len(fmt.headers))
            found = found + F.when(cells > 1, F.lit(once + again)).when(cells == 1, F.lit(once)).otherwise(F.lit(0))
            required = required + cells
        facts += [F.bit_or(found).alias(f"_found_{dataset}"), F.sum(F.size(names) - required).alias(f"_extra_{dataset}")]
    checked = daily_exports(files).select("file_id", "dataset").join(headers.groupBy("file_id").agg(*facts), "file_id", "left")

    def of_dataset(value) -> Column:
        return F.coalesce(*[F.when(F.col("dataset") == dataset, value(dataset, fmt)) for dataset, fmt in FORMATS.items()])

    def names_where(pred) -> Column:
        def picked(dataset, fmt) -> Column:
            has = lambda bit: F.col(f"_found_{dataset}").bitwiseAND(F.lit(1 << bit)) != 0
            chosen = [F.when(pred(has(i), has(i + len(fmt.headers))), F.lit(name)) for i, name in enumerate(fmt.headers)]
            return F.array_sort(F.array_compact(F.array(*chosen)))

        return F.when(F.col("_copies").isNotNull(), of_dataset(picked))

    checked = checked.select(
        "file_id",
        "dataset",
        names_where(lambda once, again: ~once).alias("missing_columns"),
        # A header line that is stored twice repeats each of its names.
        names_where(lambda once, again: again | (once & (F.col("_copies") > 1))).alias("repeated_columns"),
        F.coalesce(of_dataset(lambda dataset, fmt: F.col(f"_extra_{dataset}")), F.lit(0)).cast("int").alias("extra_columns"),
    )
    accepted = (F.size("missing_columns") == 0) & (F.size("repeated_columns") == 0)
    return checked.withColumn("accepted", F.col("missing_columns").isNotNull() & accepted)


def rejected_export_files(parsed: list[ParsedExports]) -> DataFrame:
    """Objects that cleaning rejects whole, with the first failing reason."""
    frames = [
        p.verdicts.where(F.col("reason").isNotNull()).select("file_id", "account_id", "object_key", "reason", "bad_cells")
        for p in parsed
    ]
    return _union_found(frames, "file_id", "reason")


def rejection_rate_by_account(parsed: list[ParsedExports]) -> DataFrame:
    """Per account: export objects, rejected ones by reason, and the rejected share."""
    verdicts = _union_all([p.verdicts.select("account_id", "reason") for p in parsed])
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    agg = verdicts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("files"), F.count("reason").alias("rejected"), *counts
    )
    return agg.select(
        "account_id", "files", "rejected", *REASONS,
        (F.col("rejected").cast("double") / F.col("files").cast("double")).alias("rejected_share"),
    )


def _cell_class(cell: Column) -> Column:
    return (
        F.when(cell.isNull() | (cell == ""), F.lit("blank"))
        .when(is_token(cell), F.lit("token"))
        .when(is_decimal_text(cell), F.lit("number"))
        .otherwise(F.lit("junk"))
    )


def cell_typing_report(parsed: list[ParsedExports]) -> DataFrame:
    """Per dataset and required measure column: blank, token, number and junk cells of
    accepted files' data lines."""
    frames = []
    for p in parsed:
        raw = p.accepted_raw
        pairs = [
            F.struct(F.lit(h).alias("column_name"), _cell_class(F.col(f"{c}_raw")).alias("kind"))
            for h, c in zip(p.fmt.measure_headers, p.fmt.measures)
        ]
        cells = raw.select(F.lit(p.fmt.dataset).alias("dataset"), F.explode(F.array(*pairs)).alias("_c"))
        frames.append(cells.select("dataset", "_c.column_name", "_c.kind"))
    cells = _union_all(frames)
    kinds = ("blank", "token", "number", "junk")
    agg = cells.groupBy("dataset", "column_name").agg(
        F.count(F.lit(1)).alias("cells"), *[F.count_if(F.col("kind") == k).alias(k) for k in kinds]
    )
    return agg


def _token_shapes() -> list[str]:
    return sorted({"".join("9" if ch.isdigit() and ch.isascii() else ch for ch in t) for t in NA_TOKENS})


def time_format_profile(parsed: list[ParsedExports]) -> DataFrame:
    """Shapes of the Date and Start cells of header-valid current exports, per account."""
    frames = []
    for p in parsed:
        cell = F.col(f"{p.fmt.time_column}_raw")
        frames.append(p.rows.select("account_id", time_shape(cell).alias("shape")))
    shapes = _union_all(frames).groupBy("account_id", "shape").agg(F.count(F.lit(1)).alias("cells"))
    s = F.col("shape")
    accepted = (s == "") | s.rlike(TIME_TEXT_PATTERN) | s.isin(*_token_shapes())
    return shapes.select("account_id", "shape", "cells", accepted.alias("accepted"))


def negative_measure_rows(parsed: list[ParsedExports]) -> DataFrame:
    """Per file and cleaned measure column: how many values are below zero, and the least."""
    frames = []
    for p in parsed:
        pairs = [F.struct(F.lit(m).alias("column_name"), F.col(m).alias("value")) for m in p.fmt.measures]
        values = p.cleaned.select("file_id", F.explode(F.array(*pairs)).alias("_m")).select("file_id", "_m.*")
        frames.append(values.where(F.col("value") < 0))
    negatives = _union_found(frames, "file_id", "column_name")
    return negatives.groupBy("file_id", "column_name").agg(
        F.count(F.lit(1)).alias("negatives"), F.min("value").alias("min_value")
    )


def off_day_rows(parsed: list[ParsedExports]) -> DataFrame:
    """Cleaned rows dated on another day than their file's name, per file and row day."""
    frames = []
    for p in parsed:
        t = F.col(p.fmt.time_column)
        frames.append(
            p.cleaned.where(F.to_date(t) != F.col("name_day")).select(
                "file_id", F.lit(p.fmt.dataset).alias("dataset"), "name_day", F.to_date(t).alias("row_day")
            )
        )
    off = _union_found(frames, "file_id", "row_day")
    return off.groupBy("file_id", "dataset", "name_day", "row_day").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_export_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines repeated verbatim inside one current export object."""
    objects = daily_exports(files).select("file_id")
    body = lines.where(F.col("line_no") > 1).join(objects, "file_id", "left_semi")
    agg = body.groupBy("file_id", "line").agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
    return agg.where(F.col("copies") > 1)


def reexport_conflicts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Single-day export keys uploaded more than once, and whether versions differ.

    Each version's data lines are summarised by an order-independent multiset
    fingerprint (line count, total length and two sums of 64-bit line hashes), so
    versions are compared without gathering their lines in one place.
    """
    versions = daily_exports(files, current=False).select("file_id", "account_id", "object_key", "created_at")
    body = lines.where(F.col("line_no") > 1).select("file_id", "line")
    h1 = F.xxhash64("line")
    h2 = F.xxhash64(F.lit("salt"), "line")
    prints = body.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.length("line").cast("bigint")).alias("_len"),
        F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
    )
    fp = F.struct(
        F.coalesce("_n", F.lit(0)), F.coalesce("_len", F.lit(0)), F.coalesce("_h1", F.lit(0)), F.coalesce("_h2", F.lit(0))
    )
    v = versions.join(prints, "file_id", "left").withColumn("_fp", F.xxhash64(fp))
    agg = v.groupBy("object_key").agg(
        F.max("account_id").alias("account_id"),
        F.count(F.lit(1)).alias("versions"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        (F.min("_fp") != F.max("_fp")).alias("differs"),
    )
    return agg.where(F.col("versions") >= 2)


def heart_rate_inconsistent_rows(health: ParsedExports) -> DataFrame:
    """Cleaned health rows whose minimum heart rate is above the maximum."""
    c = health.cleaned
    bad = c.where(F.col("heart_rate_min_bpm") > F.col("heart_rate_max_bpm"))
    return bad.select("file_id", "line_no", "account_id", "date", "heart_rate_max_bpm", "heart_rate_min_bpm")


def invalid_duration_sessions(workouts: ParsedExports) -> DataFrame:
    """Cleaned sessions whose duration is not a valid time of day."""
    c = workouts.cleaned
    bad = c.where(duration_seconds(F.col("duration")).isNull())
    return bad.select("file_id", "line_no", "account_id", "workout_type", "start", "duration")


def null_type_sessions(workouts: ParsedExports) -> DataFrame:
    """Cleaned sessions without a workout type, which the curated summary drops."""
    c = workouts.cleaned
    return c.where(F.col("workout_type").isNull()).select(
        "file_id", "line_no", "account_id", "start", "duration", "active_energy_kcal"
    )


def dedupe_rows(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """Collapses rows equal in ``columns`` (NULL equals NULL) into one with ``copies``."""
    return cleaned.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def workout_type_variants(cleaned_workouts: DataFrame) -> DataFrame:
    """Raw workout-type spellings grouped by their case- and outer-space-folded form."""
    t = F.col("workout_type")
    folded = F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))
    typed = cleaned_workouts.where(t.isNotNull()).select(folded.alias("folded"), t)
    return typed.groupBy("folded").agg(
        F.array_sort(F.collect_set("workout_type")).alias("variants"), F.count(F.lit(1)).alias("sessions")
    )


def parsed_current(files: DataFrame, lines: DataFrame) -> list[ParsedExports]:
    """Cleaning plans of the current health and workout exports."""
    return [parse_daily_exports(files, lines, ds) for ds in FORMATS]
