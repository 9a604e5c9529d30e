"""Stream jobs: the stored ``stream_records`` table read as an arriving stream.

Each job runs its streaming query over the table's files where they lie until everything
available is processed. Its checkpoint and tables stand in a fresh work folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake import schemas
from vitalake.jobs.common import RawTables
from vitalake.session import new_work_folder
from vitalake.sources.lake import Zones, read_zone
from vitalake.sources.raw_zone import WORKOUTS
from vitalake.streaming import ingest, landing, readings
from vitalake.streaming.delivery import StreamDelivery
from vitalake.streaming.records import hour_start
from vitalake.streaming.replay import file_stream, spool, table_stream

BYTES_PER_BATCH = 64 << 30  # of stored files, enough to keep a large cluster busy


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return RawTables(spark, folder).stream_records.select(*schemas.STREAM_RECORDS.names)


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, f"{folder}/stream_records.parquet", schemas.STREAM_RECORDS, BYTES_PER_BATCH)


def _delivery(spark: SparkSession, folder: str, job: str) -> StreamDelivery:
    work = new_work_folder(spark, job)
    delivery = StreamDelivery(spark, f"{work}/raw")
    delivery.start(_stream(spark, folder), f"{work}/checkpoints/delivery", None).awaitTermination()
    delivery.deliver_waiting()
    return delivery


def land_stream_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record landed unchanged under the raw zone's data folder, in batches of
    120 seconds or 2 MB."""
    landed = _delivery(spark, folder, "land_stream_records").records()
    return landed.select(*schemas.STREAM_RECORDS.names, hour_start(F.col("arrived_at")).alias("arrival_hour"))


def deliver_stream_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batches in which the stream is delivered to the raw zone, with their size."""
    return _delivery(spark, folder, "deliver_stream_batches").batches()


def route_stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every record routed to data/ (valid readings) or errors/ (with the reason)."""
    work = new_work_folder(spark, "route_stream_rejects")
    for q in landing.route_rejects(_stream(spark, folder), f"{work}/raw", f"{work}/checkpoints/route", None):
        q.awaitTermination()
    cols = ["sequence_no", "shard", "arrived_at", "route", "reason"]
    data = spark.read.parquet(f"{work}/raw/data").select(*cols)
    errors = spark.read.parquet(f"{work}/raw/errors").select(*cols)
    return data.unionByName(errors)


def _store(spark: SparkSession, folder: str, job: str, totals: bool = False, latest: bool = False) -> readings.ReadingStore:
    work = new_work_folder(spark, job)
    store = readings.ReadingStore(spark, f"{work}/readings", daily_totals=totals, latest=latest)
    store.start(_stream(spark, folder), f"{work}/checkpoints/readings", None).awaitTermination()
    return store


def stream_dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct valid payload, with its first arrival and copy count."""
    r = _store(spark, folder, "stream_dedupe_redeliveries").readings()
    return r.select("account_id", "metric", "start_utc", "qty", "payload", "first_arrived_at", "copies")


def stream_latest_metric_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted snapshot of the latest reading per account and metric."""
    s = _store(spark, folder, "stream_latest_metric_snapshot", latest=True).latest()
    return s.select("account_id", "metric", "start_utc", "qty", "device", "first_arrived_at")


def stream_daily_metric_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per account, updated batch by batch from distinct readings."""
    return _store(spark, folder, "stream_daily_metric_totals", totals=True).daily_totals()


def stream_device_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per device and local day from the distinct readings of the stream."""
    store = _store(spark, folder, "stream_device_activity")
    return readings.device_activity(readings.combine_increments(store.increments()))


def stream_hourly_metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event-time summary per account and metric, appended as hours close."""
    work = new_work_folder(spark, "stream_hourly_metric_summary")
    table = readings.HourlySummaryTable(spark, f"{work}/hourly")
    table.start(_stream(spark, folder), f"{work}/checkpoints/hourly", None).awaitTermination()
    return table.read()


def stream_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records that arrived more than an hour after their start."""
    return readings.late_records(_records(spark, folder))


def approx_active_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active accounts per day from readings and uploads."""
    raw = RawTables(spark, folder)
    return readings.approx_active_accounts_daily(_records(spark, folder), raw.files)


OBJECTS_PER_BATCH = 10_000_000  # each batch reads the stored lines and rewrites the days it touches
DEFAULT_CUTOFF = "2025-07-01 00:00:00"


class _Arrivals:
    """The stored listing replayed to an ingest, part by part."""

    def __init__(self, spark: SparkSession, folder: str, job: str):
        raw = RawTables(spark, folder)
        self.spark, self.files, self.work = spark, raw.files, new_work_folder(spark, job)
        self.zones = Zones(f"{self.work}/lake")
        self.ingest = ingest.ExportIngest(spark, self.zones, raw.lines)

    def arrive(self, files: DataFrame) -> None:
        """Lists ``files`` by upload time and ingests them from the checkpoint on."""
        spool(files, f"{self.work}/listing", "created_at", max(1, math.ceil(files.count() / OBJECTS_PER_BATCH)))
        stream = file_stream(self.spark, f"{self.work}/listing", schemas.EXPORT_FILES, 1)
        self.ingest.start(stream, f"{self.work}/checkpoints/ingest", None).awaitTermination()


def ingest_new_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The curated Workouts table after ingesting the whole listing as a stream."""
    arrivals = _Arrivals(spark, folder, "ingest_new_exports")
    arrivals.arrive(arrivals.files)
    return read_zone(spark, arrivals.zones.curated_workouts, schemas.CURATED_WORKOUTS)


def resume_ingest_after_stop(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Ingests objects uploaded before ``cutoff``, stops, resumes from the checkpoint
    with every object, and returns the cleaned sessions the resumed run added."""
    arrivals = _Arrivals(spark, folder, "resume_ingest_after_stop")
    before = F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz")
    arrivals.arrive(arrivals.files.where(before))
    done = arrivals.ingest.ingested_keys().agg(F.max("batch_id")).first()[0]
    arrivals.arrive(arrivals.files.where(~before))
    added = F.col("batch_id") > (-1 if done is None else int(done))
    return arrivals.ingest.cleaned(WORKOUTS).where(added).drop("batch_id")
