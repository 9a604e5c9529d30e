from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitalake.functions import (
    csv_cells,
    decimal_or_null,
    duration_seconds,
    is_time_text,
    normalize_header,
    normalize_header_col,
    parse_event_time,
    r2,
    text_or_null,
)


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "line,cells",
    [
        ('a,"b,c",d', ["a", "b,c", "d"]),
        ('x,"he said ""hi""",', ["x", 'he said "hi"', ""]),
        ("", [""]),
        (",", ["", ""]),
        ('"q",,z', ["q", "", "z"]),
        ('"Dance, Social",2025-01-01 10:00', ["Dance, Social", "2025-01-01 10:00"]),
    ],
)
def test_csv_cells(spark, line, cells):
    assert one(spark, csv_cells, line) == cells


@pytest.mark.parametrize(
    "cell,value",
    [("12", 12.0), (" 3.5 ", 3.5), ("-0.125", -0.125), ("1e3", 1000.0), (".5", 0.5), ("1.", 1.0),
     ("NaN", None), ("abc", None), ("--", None), ("∞", None), ("", None), ("Infinity", None), ("1.0d", None)],
)
def test_decimal_rule(spark, cell, value):
    assert one(spark, decimal_or_null, cell) == value


@pytest.mark.parametrize("cell", ["", "NA", "N/A", "#N/A", "-1.#IND", "null", "None"])
def test_tokens_are_null_text(spark, cell):
    assert one(spark, text_or_null, cell) is None


def test_text_kept_verbatim(spark):
    assert one(spark, text_or_null, " Run ") == " Run "


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-01-30", "2025-01-30 00:00:00"),
        ("2025-01-30 07:00", "2025-01-30 07:00:00"),
        ("2025-01-30T07:00:05", "2025-01-30 07:00:05"),
        ("2025-01-30 23:30:00 -0300", "2025-01-30 23:30:00"),
        ("2025-01-30 23:30:00 +05:30", "2025-01-30 23:30:00"),
        ("30/01/2025 10:00", None),
        ("not a date", None),
        ("2025-02-30 10:00", None),
    ],
)
def test_event_time(spark, text, expected):
    got = one(spark, parse_event_time, text)
    assert (None if got is None else str(got)) == expected
    assert one(spark, is_time_text, text) is (expected is not None)


@pytest.mark.parametrize(
    "text,secs",
    [("00:00:00", 0), ("23:59:59", 86399), ("01:15:30", 4530), ("24:00:00", None), ("1:05:00", None),
     ("45:10", None), ("00:30:00.5", None), ("", None)],
)
def test_duration_seconds(spark, text, secs):
    assert one(spark, duration_seconds, text) == secs


@pytest.mark.parametrize("value,rounded", [(1.005, 1.01), (0.285, 0.29), (-0.125, -0.13), (6.789, 6.79), (2.675, 2.68)])
def test_r2_half_away_from_zero(spark, value, rounded):
    assert one(spark, r2, value, "double") == rounded


@pytest.mark.parametrize(
    "raw,norm",
    [("a_b", "ab"), ("Duração (min)", "durao_min"), ("A + B", "a__b"),
     ("Walking + Running Distance (km)", "walking__running_distance_km"),
     ("Intensity (kcal/hr·kg)", "intensity_kcalhrkg"), ("Heart Rate [Max] (bpm) ", "heart_rate_max_bpm_")],
)
def test_header_normalisation(spark, raw, norm):
    assert normalize_header(raw) == norm
    assert one(spark, normalize_header_col, raw) == norm


def test_durations_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert one(spark, duration_seconds, "23:59:59") == 86399
        assert str(one(spark, parse_event_time, "2025-01-30 23:30:00 -0300")) == "2025-01-30 23:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
