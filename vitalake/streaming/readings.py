"""Distinct readings from the stream and the tables kept up to date from them.

Redelivered records (the same payload text, under the same or a new sequence
number) are one reading. Each micro-batch writes its per-payload partial aggregate
(first arrival, copies) as an increment folder named by the batch id, partitioned
by the reading's local day. Rewriting a batch's folder on retry makes the step
idempotent, and the distinct-readings table is the grouped aggregate of all
increments, so results do not depend on how records were split into batches.

After storing its increment, a batch updates the derived tables for what it
touched only: the daily totals of the touched local days (dynamic partition
overwrite) and the latest reading of the touched account-metric pairs (a keyed
merge into a small snapshot table).

The hourly summary groups readings by the UTC hour of their start; a reading counts
when it first arrived at most two hours after its hour ended. Hours close by the clock
of arrivals, never by the readings' own times, so one reading dated in the future closes
nothing. Closed hours are appended to a table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalake.functions import exact_sum
from vitalake.sources.lake import path_exists
from vitalake.streaming.records import hour_start, valid_readings

READING_FIELDS = ("account_id", "metric", "start_utc", "qty", "device")

READINGS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("start_utc", T.TimestampNTZType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("payload", T.StringType()),
        T.StructField("first_arrived_at", T.TimestampNTZType()),
        T.StructField("copies", T.LongType()),
    ]
)

_INCREMENT = T.StructType(
    [
        T.StructField("payload", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("start_utc", T.TimestampNTZType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("device", T.StringType()),
        T.StructField("first_arrived_at", T.TimestampNTZType()),
        T.StructField("copies", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("local_day", T.DateType()),
    ]
)

SNAPSHOT = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("start_utc", T.TimestampNTZType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("device", T.StringType()),
        T.StructField("first_arrived_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

DAILY_TOTALS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("steps", T.DoubleType()),
        T.StructField("active_kj", T.DoubleType()),
        T.StructField("hr_min", T.DoubleType()),
        T.StructField("hr_max", T.DoubleType()),
        T.StructField("readings", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def batch_increment(records: DataFrame) -> DataFrame:
    """Per-payload partial aggregate of the valid records of one batch."""
    valid = valid_readings(records)
    return valid.groupBy("payload").agg(
        *[F.any_value(c).alias(c) for c in READING_FIELDS],
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("copies"),
        F.any_value(F.to_date("start_local")).alias("local_day"),
    )


def combine_increments(increments: DataFrame) -> DataFrame:
    """Distinct readings from any set of increments: first arrival and total copies."""
    agg = increments.groupBy("payload").agg(
        *[F.any_value(c).alias(c) for c in READING_FIELDS],
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.sum("copies").alias("copies"),
        F.any_value("local_day").alias("local_day"),
    )
    return agg


def daily_totals(readings: DataFrame) -> DataFrame:
    """Per account and local day: steps, active energy, heart-rate extremes, readings."""
    m = F.col("metric")
    q = F.col("qty")
    return readings.groupBy("account_id", F.col("local_day").alias("day")).agg(
        exact_sum(F.when(m == "step_count", q)).alias("steps"),
        exact_sum(F.when(m == "active_energy", q)).alias("active_kj"),
        F.min(F.when(m == "heart_rate", q)).alias("hr_min"),
        F.max(F.when(m == "heart_rate", q)).alias("hr_max"),
        F.count(F.lit(1)).alias("readings"),
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Per account and metric, the reading with the latest start (ties: later first
    arrival, then the greater payload text)."""
    best = F.max(F.struct("start_utc", "first_arrived_at", "payload", "qty", "device"))
    agg = readings.groupBy("account_id", "metric").agg(best.alias("_b"))
    return agg.select(
        "account_id", "metric",
        *[F.col(f"_b.{c}").alias(c) for c in ("start_utc", "qty", "device", "first_arrived_at", "payload")],
    )


class ReadingStore:
    """Distinct readings kept in a folder of per-batch increments, plus the daily
    totals and latest-reading snapshot derived from them.

    ``daily_totals`` and ``latest`` choose which derived tables each batch keeps up to
    date; a store that only serves the distinct readings skips both.
    """

    def __init__(self, spark: SparkSession, root: str, daily_totals: bool = True, latest: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_totals = daily_totals
        self.keep_latest = latest

    @property
    def increments_path(self) -> str:
        return f"{self.root}/increments"

    @property
    def totals_path(self) -> str:
        return f"{self.root}/daily_totals"

    @property
    def snapshot_path(self) -> str:
        return f"{self.root}/latest"

    def increments(self) -> DataFrame:
        if not path_exists(self.spark, self.increments_path):
            return self.spark.createDataFrame([], _INCREMENT)
        return self.spark.read.schema(_INCREMENT).option("basePath", self.increments_path).parquet(self.increments_path)

    def readings(self) -> DataFrame:
        """The distinct readings: one row per payload."""
        r = combine_increments(self.increments())
        return r.select(*[f.name for f in READINGS.fields])

    def daily_totals(self) -> DataFrame:
        if not path_exists(self.spark, self.totals_path):
            return self.spark.createDataFrame([], DAILY_TOTALS)
        t = self.spark.read.schema(DAILY_TOTALS).option("basePath", self.totals_path).parquet(self.totals_path)
        return t.select("account_id", "day", "steps", "active_kj", "hr_min", "hr_max", "readings")

    def _snapshot_versions(self) -> list[int]:
        if not path_exists(self.spark, self.snapshot_path):
            return []
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.snapshot_path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(int(n[2:]) for n in names if n.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.snapshot_path}/{n}/_SUCCESS")))

    def latest(self) -> DataFrame:
        """The current snapshot: one row per account and metric."""
        versions = self._snapshot_versions()
        if not versions:
            return self.spark.createDataFrame([], SNAPSHOT)
        return self.spark.read.schema(SNAPSHOT).parquet(f"{self.snapshot_path}/v={versions[-1]}")

    def add_batch(self, records: DataFrame, batch_id: int) -> None:
        """Stores one micro-batch and updates the derived tables it touches."""
        inc = batch_increment(records)
        inc.write.mode("overwrite").partitionBy("local_day").parquet(f"{self.increments_path}/batch_id={batch_id}")
        one_batch = T.StructType([f for f in _INCREMENT.fields if f.name != "batch_id"])
        mine = self.spark.read.schema(one_batch).parquet(f"{self.increments_path}/batch_id={batch_id}")
        if not (self.keep_totals or self.keep_latest):
            return
        days = mine.select("local_day").distinct()
        payloads = mine.select("payload")
        touched = self.increments().join(days, "local_day", "left_semi")
        readings = combine_increments(touched)
        if self.keep_totals:
            (
                daily_totals(readings).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day")
                .parquet(self.totals_path)
            )
        if not self.keep_latest:
            return
        candidates = readings.join(payloads, "payload", "left_semi")
        old = self.latest().join(payloads, "payload", "left_anti")
        merged = latest_readings(old.unionByName(candidates.select(*[f.name for f in SNAPSHOT.fields])))
        merged.select(*[f.name for f in SNAPSHOT.fields]).write.mode("overwrite").parquet(f"{self.snapshot_path}/v={batch_id}")

    def start(self, stream: DataFrame, checkpoint: str, interval: str | None = "120 seconds") -> StreamingQuery:
        """Starts a query that feeds every micro-batch of ``stream`` to the store."""
        writer = stream.writeStream.foreachBatch(lambda df, bid: self.add_batch(df, bid)).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
        return writer.start()


def in_time_readings(records: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Distinct readings that first arrived at most ``lateness`` after their hour ended,
    with the hour's ``window_start`` and the time ``closes_at`` until which it takes more."""
    hour = hour_start(F.col("start_utc"))
    timed = valid_readings(records).withColumn("window_start", hour)
    timed = timed.withColumn("closes_at", F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {lateness}"))
    in_time = timed.where(F.col("arrived_at") <= F.col("closes_at"))
    return in_time.groupBy("payload").agg(*[F.any_value(c).alias(c) for c in ("account_id", "metric", "qty", "window_start", "closes_at")])


def summarize_hours(readings: DataFrame) -> DataFrame:
    """Count, sum, least, greatest and mean value per account, metric and hour."""
    agg = readings.groupBy("account_id", "metric", "window_start").agg(
        F.count(F.lit(1)).alias("readings"),
        exact_sum(F.col("qty")).alias("qty_sum"),
        F.min("qty").alias("qty_min"),
        F.max("qty").alias("qty_max"),
    )
    return agg.withColumn("qty_avg", F.col("qty_sum") / F.col("readings"))


def late_records(records: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Valid records that arrived more than ``threshold_seconds`` after their start;
    every copy of a redelivered record counts."""
    valid = valid_readings(records)
    lag = F.timestamp_diff("SECOND", F.col("start_utc"), F.col("arrived_at")).cast("bigint")
    return valid.select("sequence_no", "shard", "arrived_at", "account_id", "metric", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > threshold_seconds
    )


def approx_active_accounts_daily(records: DataFrame, files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active accounts per day from valid readings (UTC start
    date) and export uploads (upload date), with HyperLogLog++ sketches merged
    across tasks (relative standard deviation ``rsd``)."""
    readings = valid_readings(records).select("account_id", F.to_date("start_utc").alias("day"))
    uploads = files.select("account_id", F.to_date("created_at").alias("day"))
    both = readings.unionByName(uploads).where(F.col("account_id").isNotNull() & F.col("day").isNotNull())
    return both.groupBy("day").agg(F.approx_count_distinct("account_id", rsd).alias("accounts"))


_IN_TIME = T.StructType(
    [
        T.StructField("payload", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("closes_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("closing_day", T.DateType()),
    ]
)

_CLOCK = T.StructType([T.StructField("arrived_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])

HOURLY = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("readings", T.LongType()),
        T.StructField("qty_sum", T.DoubleType()),
        T.StructField("qty_min", T.DoubleType()),
        T.StructField("qty_max", T.DoubleType()),
        T.StructField("qty_avg", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

_HOURLY_KEY = ["account_id", "metric", "window_start"]


class HourlySummaryTable:
    """The hourly summary of a stream, appended to a table as hours close.

    An hour closes when a record arrives after the last moment at which the hour takes
    readings. Should a later batch still bring a record that had arrived before, the
    hour is appended again and its newest row counts, so the split into batches does not
    change the result. Every batch writes folders named by its id and reads those of
    earlier ones, so a retried batch writes the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, lateness: str = "2 hours"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.lateness = lateness

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.path}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def _clock(self, before_batch: int | None = None) -> datetime | None:
        """The latest arrival so far, or before a batch."""
        clocks = self._read("clock", _CLOCK)
        if before_batch is not None:
            clocks = clocks.where(F.col("batch_id") < before_batch)
        return clocks.agg(F.max("arrived_at")).first()[0]

    def add_batch(self, records: DataFrame, batch_id: int) -> None:
        """Stores the batch's readings and appends the hours that its arrivals close."""
        readings = in_time_readings(records, self.lateness).withColumn("closing_day", F.to_date("closes_at"))
        readings.write.mode("overwrite").partitionBy("closing_day").parquet(f"{self.path}/readings/batch_id={batch_id}")
        records.agg(F.max("arrived_at").alias("arrived_at")).write.mode("overwrite").parquet(f"{self.path}/clock/batch_id={batch_id}")
        before, now = self._clock(batch_id), self._clock(batch_id + 1)
        if now is None:
            return
        known = self._read("readings", _IN_TIME).where(F.col("batch_id") <= batch_id)
        closing = known.where((F.col("closes_at") < F.lit(now)) & (F.col("closing_day") <= F.lit(now.date())))
        if before is not None:
            late = known.where((F.col("batch_id") == batch_id) & (F.col("closes_at") < F.lit(before)))
            again = closing.where(F.col("closes_at") < F.lit(before)).join(
                late.select("closing_day", *_HOURLY_KEY).distinct(), ["closing_day", *_HOURLY_KEY], "left_semi"
            )
            closing = closing.where((F.col("closes_at") >= F.lit(before)) & (F.col("closing_day") >= F.lit(before.date())))
            closing = closing.unionByName(again.select(*closing.columns))
        summarize_hours(closing.dropDuplicates(["payload"])).write.mode("overwrite").parquet(f"{self.path}/closed/batch_id={batch_id}")

    def closed(self) -> DataFrame:
        """The hours that have closed."""
        values = [f.name for f in HOURLY.fields if f.name not in (*_HOURLY_KEY, "batch_id")]
        newest = F.max_by(F.struct(*values), "batch_id").alias("_row")
        return self._read("closed", HOURLY).groupBy(*_HOURLY_KEY).agg(newest).select(*_HOURLY_KEY, "_row.*")

    def read(self) -> DataFrame:
        """All hours: the closed ones, and those still open with their readings so far."""
        now = self._clock()
        if now is None:
            return self.closed()
        still_open = (F.col("closes_at") >= F.lit(now)) & (F.col("closing_day") >= F.lit(now.date()))
        return self.closed().unionByName(summarize_hours(self._read("readings", _IN_TIME).where(still_open).dropDuplicates(["payload"])))

    def start(self, stream: DataFrame, checkpoint: str, interval: str | None = "120 seconds") -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(lambda df, bid: self.add_batch(df, bid)).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
        return writer.start()


def device_activity(readings: DataFrame) -> DataFrame:
    """Per device and local day of distinct readings: how many readings, of how many
    metrics, for how many accounts, and the first and last reading time (UTC). A
    device that stops reporting shows as days without a row."""
    with_device = readings.where(F.col("device").isNotNull())
    return with_device.groupBy("device", F.col("local_day").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("metric").alias("metrics"),
        F.count_distinct("account_id").alias("accounts"),
        F.min("start_utc").alias("first_start_utc"),
        F.max("start_utc").alias("last_start_utc"),
    )
