"""Arrival-driven ingest: each key once in its earliest version, restartable."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.rawzone import HEALTH_CSV, HEALTH_KEY, WORKOUTS_CSV, WORKOUTS_KEY, raw_tables
from vitalake import schemas
from vitalake.jobs.streams import _Arrivals
from vitalake.operators.curate import curate_workouts
from vitalake.operators.exports import clean_exports
from vitalake.sources.lake import Zones, read_zone
from vitalake.sources.raw_zone import WORKOUTS
from vitalake.streaming.ingest import ExportIngest
from vitalake.streaming.replay import file_stream, spool

LATER = WORKOUTS_CSV.replace("Yoga", "Pilates")
OTHER = "raw/2/Workouts-20250131_000000-20250131_235959.csv"


def _objects():
    # Made-up uploads: the sample pair, a later re-upload of the workout key with new
    # content (to be ignored), another account's export, and a note.
    return [
        (10, 1, HEALTH_KEY, "2025-01-31 02:00:00", HEALTH_CSV),
        (11, 1, WORKOUTS_KEY, "2025-01-31 02:05:00", WORKOUTS_CSV),
        (12, 1, WORKOUTS_KEY, "2025-02-03 09:00:00", LATER),
        (13, 2, OTHER, "2025-02-01 03:00:00", WORKOUTS_CSV.replace("2025-01-30", "2025-01-31")),
        (14, 2, "raw/2/notes.txt", "2025-02-01 04:00:00", "hello"),
    ]


def _ingest(spark, work_dir, lines):
    zones = Zones(f"{work_dir}/lake")
    return zones, ExportIngest(spark, zones, lines)


def _run(spark, work_dir, ing):
    stream = file_stream(spark, f"{work_dir}/listing", schemas.EXPORT_FILES, 1)
    ing.start(stream, f"{work_dir}/ck", None).awaitTermination()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_ingest_keeps_first_versions_and_resumes(spark, work_dir):
    files, lines = raw_tables(spark, _objects())
    zones, ing = _ingest(spark, work_dir, lines)
    cutoff = F.lit("2025-02-01 00:00:00").cast("timestamp_ntz")
    spool(files.where(F.col("created_at") < cutoff), f"{work_dir}/listing", "created_at", 2)
    _run(spark, work_dir, ing)
    last = ing.ingested_keys().agg(F.max("batch_id")).first()[0]
    spool(files.where(F.col("created_at") >= cutoff), f"{work_dir}/listing", "created_at", 2)
    _run(spark, work_dir, ing)

    first_versions = files.where(F.col("file_id") != 12)
    expected = curate_workouts(clean_exports(first_versions, lines, WORKOUTS, current=False))
    assert _rows(read_zone(spark, zones.curated_workouts, schemas.CURATED_WORKOUTS)) == _rows(expected)

    added = ing.cleaned(WORKOUTS).where(F.col("batch_id") > last).drop("batch_id")
    later = clean_exports(files.where(F.col("file_id") == 13), lines, WORKOUTS, current=False)
    assert _rows(added) == _rows(later)
    assert ing.ingested_keys().groupBy("object_key").count().where("count > 1").count() == 0


def test_earlier_version_in_a_later_batch_takes_over(spark, work_dir):
    # The re-upload moves every session to February, a day that no other object has.
    moved = LATER.replace("2025-01-30", "2025-02-10").replace("2025-01-31", "2025-02-11")
    objects = [(12, 1, WORKOUTS_KEY, "2025-02-03 09:00:00", moved), (11, 1, WORKOUTS_KEY, "2025-01-31 02:05:00", WORKOUTS_CSV)]
    files, lines = raw_tables(spark, objects)
    zones, ing = _ingest(spark, work_dir, lines)
    for batch_id, file_id in enumerate((12, 11, 12)):
        ing.add_batch(files.where(F.col("file_id") == file_id), batch_id)
    rows = read_zone(spark, zones.curated_workouts, schemas.CURATED_WORKOUTS)
    counts = {(r["month"], r["day"], r["tipo_de_exercicio"]): r["quantidade_no_dia"] for r in rows.collect()}
    assert counts == {(1, 30, "Run"): 2, (1, 30, "Walk"): 2, (1, 30, "Yoga"): 1, (1, 31, "Run"): 1}


def test_a_small_listing_arrives_as_one_batch(spark, tables_small):
    arrivals, seen = _Arrivals(spark, tables_small, "one-batch"), []
    arrivals.ingest.add_batch = lambda files, batch_id: seen.append((batch_id, files.count()))
    arrivals.arrive(arrivals.files)
    assert seen == [(0, arrivals.files.count())]
