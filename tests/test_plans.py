"""Physical plan shapes: where shuffles happen, what is pruned, and that no Python
runs per row."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.rawzone import sample_day
from vitalake.jobs.common import RawTables
from vitalake.jobs.reports import export_header_check
from vitalake.operators import quality
from vitalake.operators.curate import curate_health, curate_workouts
from vitalake.operators.exports import clean_exports
from vitalake.plans.daily import clean_both_kinds, run_daily
from vitalake.sources.lake import Zones, scan_day_partition
from vitalake import schemas
from vitalake.sources.raw_zone import HEALTH, WORKOUTS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df) -> int:
    return plan(df).count("Exchange hashpartitioning")


def _lake(spark, work_dir):
    files, lines = sample_day(spark)
    zones = Zones(work_dir)
    run_daily(spark, files, lines, zones, [date(2025, 1, 30)], "append", None)
    return zones


def test_curation_shuffles(spark, work_dir):
    zones = _lake(spark, work_dir)
    health = scan_day_partition(spark, zones.cleaned_health, schemas.CLEANED_HEALTH, [date(2025, 1, 30)])
    workouts = scan_day_partition(spark, zones.cleaned_workouts, schemas.CLEANED_WORKOUTS, [date(2025, 1, 30)])
    assert exchanges(curate_health(health)) == 0
    assert exchanges(curate_workouts(workouts)) == 1


def test_day_scan_prunes_partitions(spark, work_dir):
    zones = _lake(spark, work_dir)
    df = scan_day_partition(spark, zones.cleaned_health, schemas.CLEANED_HEALTH, [date(2025, 1, 30)])
    p = plan(df)
    assert "PartitionFilters: [" in p and "make_date" in p
    assert sorted(r.day for r in df.select("day").distinct().collect()) == [30]


def test_no_python_in_any_plan(spark, tables_small):
    raw = RawTables(spark, tables_small)
    for dataset in (HEALTH, WORKOUTS):
        p = plan(clean_exports(raw.files, raw.lines, dataset))
        assert "Python" not in p and "ArrowEval" not in p


def test_cleaning_drops_unwanted_lines_before_the_parse(spark, tables_small):
    raw = RawTables(spark, tables_small)
    p = plan(clean_exports(raw.files, raw.lines, HEALTH, days=[date(2025, 3, 4)]))
    assert "LeftSemi" in p and "REPARTITION_BY_NUM" not in p
    assert "ShuffledHashJoin" in p


def test_header_check_reads_each_table_once(spark, tables_small):
    p = plan(export_header_check(spark, tables_small))
    assert p.count("FileScan parquet") == 2 and "Union" not in p


def _joins_in_tasks_of_union(df) -> int:
    """How many joins run in the same tasks as the union, i.e. with no shuffle in between."""
    lines = plan(df).splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    top = next(i for i, line in enumerate(lines) if "Union" in line)
    found, shuffled_at = 0, None
    for line in lines[top + 1:]:
        if depth(line) <= depth(lines[top]):
            break
        if shuffled_at is not None and depth(line) > shuffled_at:
            continue
        shuffled_at = depth(line) if "Exchange" in line else None
        found += "Join" in line
    return found


@pytest.mark.parametrize("report", [quality.off_day_rows, quality.negative_measure_rows, quality.rejected_export_files])
def test_kinds_of_exports_are_cleaned_in_tasks_of_their_own(spark, report):
    assert _joins_in_tasks_of_union(report(quality.parsed_current(*sample_day(spark)))) == 0


def test_both_kinds_share_one_shuffle_of_the_lines(spark, work_dir):
    files, lines = sample_day(spark)
    files.write.parquet(f"{work_dir}/files")
    lines.write.parquet(f"{work_dir}/lines")
    both = clean_both_kinds(spark.read.parquet(f"{work_dir}/files"), spark.read.parquet(f"{work_dir}/lines"))
    assert both.count() == 10
    both.collect()
    final = plan(both).split("== Initial Plan ==")[0]
    # A shuffle that is used again is shown without the scan below it.
    assert len(re.findall(r"FileScan.*line_no#\d+ > 1\)", final)) == 1
