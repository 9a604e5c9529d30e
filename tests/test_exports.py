from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tests.rawzone import HEALTH_CSV, HEALTH_KEY, WORKOUTS_CSV, WORKOUTS_KEY, raw_tables, sample_day
from vitalake.operators.curate import curate_health, curate_workouts, curate_workouts_joined
from vitalake.operators.exports import clean_exports, parse_daily_exports
from vitalake.operators.quality import export_header_check, invalid_duration_sessions, rejected_export_files
from vitalake.sources.raw_zone import HEALTH, WORKOUTS, current_objects


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_clean_health_sample(spark):
    files, lines = sample_day(spark)
    cleaned = clean_exports(files, lines, HEALTH)
    got = rows(cleaned.drop("account_id"))
    assert got == rows(
        spark.createDataFrame(
            [
                (datetime(2025, 1, 30, 0, 0), 8000.0, 7000.0, 2000.0, 150.0, 55.0, 6.789, 4.555, 12.0, 2025, 1, 30),
                (datetime(2025, 1, 30, 12, 0), None, 7015.0, None, 121.0, 60.0, 0.125, None, 9.0, 2025, 1, 30),
                (datetime(2025, 1, 31, 0, 0), 15.0, 6500.5, 1500.25, None, 50.0, 1.005, 5.0, 0.0, 2025, 1, 31),
            ],
            cleaned.drop("account_id").schema,
        )
    )


def test_curated_outputs_match_the_sample(spark):
    files, lines = sample_day(spark)
    health = curate_health(clean_exports(files, lines, HEALTH)).drop("account_id", "data")
    assert rows(health) == sorted(
        [
            (1912.0, 2151.0, 1673.0, 478.0, 6.79, 4.56, 150.0, 55.0, 102.5, 12.0, 2025, 1, 30),
            (None, None, 1676.59, None, 0.13, None, 121.0, 60.0, 90.5, 9.0, 2025, 1, 30),
            (3.59, 1912.18, 1553.62, 358.56, 1.01, 5.0, None, 50.0, None, 0.0, 2025, 1, 31),
        ],
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    workouts = curate_workouts(clean_exports(files, lines, WORKOUTS)).drop("account_id")
    expected = [
        ("Run", 105.5, 1000.75, 9.25, 175.5, 152.5, 17000.0, 17.75, 2, 2025, 1, 30),
        ("Walk", 20.33, 80.0, 3.2, 110.0, 95.0, 2400.0, 1.6, 2, 2025, 1, 30),
        ("Yoga", 45.0, 120.0, 2.5, 100.0, 80.0, None, None, 1, 2025, 1, 30),
        ("Run", 10.0, 90.0, 8.0, 160.0, 140.0, 1500.0, 1.5, 1, 2025, 1, 31),
    ]
    assert rows(workouts) == sorted(expected, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_fused_summary_equals_joined_aggregates(spark):
    files, lines = sample_day(spark)
    cleaned = clean_exports(files, lines, WORKOUTS)
    assert rows(curate_workouts(cleaned)) == rows(curate_workouts_joined(cleaned))


def test_columns_bind_by_name_not_position(spark):
    header, *body = WORKOUTS_CSV.split("\n")
    names = header.split(",")
    order = list(reversed(range(len(names))))
    reordered = "\n".join(",".join(line.split(",")[i] for i in order) for line in [header, *body])
    f1, l1 = sample_day(spark)
    f2, l2 = raw_tables(spark, [(11, 1, WORKOUTS_KEY, "2025-01-31 02:05:00", reordered)])
    assert rows(clean_exports(f1, l1, WORKOUTS)) == rows(clean_exports(f2, l2, WORKOUTS))


# Made-up objects for the rejection rules: a missing column, a repeated column, a bad
# time cell, an empty object, and one with quoted cells and a trailing comma.
def _odd_objects(spark):
    h = HEALTH_CSV.split("\n")
    missing = "\n".join([h[0].replace("Date,", "When,"), *h[1:]])
    repeated = "\n".join([h[0] + ",Date", *[line + ",x" for line in h[1:]]])
    bad_time = "\n".join([h[0], h[1], "30/01/2025 10:00,1,2,3,4,5,6,7,8,9", h[2]])
    quoted = "\n".join(
        [
            "Workout Type,Start,Duration,Active Energy (kcal),Intensity (kcal/hr·kg),Max. Heart Rate (bpm),Avg. Heart Rate (bpm),Step Count,Distance (km),",
            '"Dance, Social",2025-02-01 10:00:00 -0300,00:10:00,"1,5",NA, 7 ,1e2,,,',
            "NA,2025-02-01T11:00,00:05:00",
        ]
    )
    return raw_tables(
        spark,
        [
            (1, 5, "raw/5/HealthAutoExport-2025-02-01-2025-02-01.csv", "2025-02-02 01:00:00", missing),
            (2, 5, "raw/5/HealthAutoExport-2025-02-02-2025-02-02.csv", "2025-02-03 01:00:00", repeated),
            (3, 5, "raw/5/HealthAutoExport-2025-02-03-2025-02-03.csv", "2025-02-04 01:00:00", bad_time),
            (4, 5, "raw/5/HealthAutoExport-2025-02-04-2025-02-04.csv", "2025-02-05 01:00:00", None),
            (5, 5, "raw/5/Workouts-20250201_000000-20250201_235959.csv", "2025-02-02 01:00:00", quoted),
            (6, 5, "raw/5/notes-2025-02-01.txt", "2025-02-02 01:00:00", "hello"),
        ],
    )


def test_rejections_and_reasons(spark):
    files, lines = _odd_objects(spark)
    parsed = [parse_daily_exports(files, lines, ds) for ds in (HEALTH, WORKOUTS)]
    rejected = {r.file_id: (r.reason, r.bad_cells) for r in rejected_export_files(parsed).collect()}
    assert rejected == {1: ("missing_column", 0), 2: ("repeated_column", 0), 3: ("bad_time", 1), 4: ("empty", 0)}
    checks = {r.file_id: r for r in export_header_check(files, lines).collect()}
    assert checks[1].missing_columns == ["Date"] and not checks[1].accepted
    assert checks[2].repeated_columns == ["Date"]
    assert checks[4].missing_columns is None and checks[4].extra_columns == 0
    assert checks[5].accepted and checks[5].extra_columns == 1
    assert set(checks) == {1, 2, 3, 4, 5}


def test_quoted_cells_tokens_and_short_lines(spark):
    files, lines = _odd_objects(spark)
    got = rows(clean_exports(files, lines, WORKOUTS).drop("account_id"))
    assert got == [
        ("Dance, Social", datetime(2025, 2, 1, 10, 0), "00:10:00", None, None, 7.0, 100.0, None, None, 2025, 2, 1),
        (None, datetime(2025, 2, 1, 11, 0), "00:05:00", None, None, None, None, None, None, 2025, 2, 1),
    ]


def test_current_object_is_latest_version(spark):
    files, _ = raw_tables(
        spark,
        [
            (1, 7, "raw/7/a.csv", "2025-01-01 00:00:00", None),
            (3, 7, "raw/7/a.csv", "2025-01-02 00:00:00", None),
            (2, 7, "raw/7/a.csv", "2025-01-02 00:00:00", None),
            (4, 7, "raw/7/b.csv", "2025-01-01 00:00:00", None),
        ],
    )
    got = {r.object_key: (r.file_id, r.versions, str(r.first_created_at)) for r in current_objects(files).collect()}
    assert got == {"raw/7/a.csv": (3, 3, "2025-01-01 00:00:00"), "raw/7/b.csv": (4, 1, "2025-01-01 00:00:00")}


def test_null_type_is_dropped_from_the_summary(spark):
    files, lines = sample_day(spark)
    cleaned = clean_exports(files, lines, WORKOUTS)
    assert cleaned.where(F.col("workout_type").isNull()).count() == 1
    assert curate_workouts(cleaned).where(F.col("tipo_de_exercicio").isNull()).count() == 0
    assert HEALTH_KEY != WORKOUTS_KEY


def test_lines_with_very_many_quoted_cells(spark):
    from vitalake.functions import csv_cells

    cells = [f"a,{i}" for i in range(50_000)]
    line = ",".join(f'"{c}"' for c in cells)
    odd = 'x,"a ""b"", c",,"'  # made-up line that ends inside a quote
    df = spark.createDataFrame([(line,), (odd,), ('"",b',)], "line string").select(csv_cells(F.col("line")).alias("cells"))
    found = [r["cells"] for r in df.collect()]
    assert found[0] == cells
    assert found[2] == ["", "b"]
    assert len(found[1]) > 1


def test_cells_of_any_size_do_not_stop_the_job(spark):
    from vitalake.operators.curate import curate_workouts

    files, lines = sample_day(spark)
    # made-up cells far beyond anything a body measures
    for value, ok in (("1e21", lambda v: v >= 1e21), ("1e999", lambda v: v == float("inf"))):
        header = 'Workout Type,Start,Duration,Active Energy (kcal),Intensity (kcal/hr·kg),Max. Heart Rate (bpm),Avg. Heart Rate (bpm),Step Count,Distance (km)'
        body = f"Run,2025-01-30 10:00:00,00:10:00,{value},1,1,1,1,1"
        text = F.when(F.col("line_no") == 1, header).otherwise(body)
        cleaned = clean_exports(files, lines.where("line_no <= 2").withColumn("line", text), WORKOUTS)
        curated = curate_workouts(cleaned, ("account_id",)).collect()
        assert len(curated) == 1 and ok(curated[0]["energia_ativa_kcal"])


def test_all_checks_of_a_report_share_one_shuffle_of_the_lines(spark, tmp_path):
    files, lines = sample_day(spark)
    files.write.parquet(str(tmp_path / "files"))
    lines.write.parquet(str(tmp_path / "lines"))
    files, lines = spark.read.parquet(str(tmp_path / "files")), spark.read.parquet(str(tmp_path / "lines"))
    before = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any real size
    try:
        found = invalid_duration_sessions(parse_daily_exports(files, lines, WORKOUTS))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before[0])
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[1])
    reads = [part for part in plan.split("FileScan parquet")[1:] if "GreaterThan(line_no,1)" in part.splitlines()[0]]
    assert len(reads) == 1, plan
