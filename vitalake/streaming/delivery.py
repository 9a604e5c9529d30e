"""Delivering the ingestion stream in batches buffered for a time or up to a size.

Arrivals are cut into intervals of 120 seconds, and an interval into parts of 2 MB of
payload. Which part a record falls into depends on all records before it in its interval,
so an interval is delivered once the clock of arrivals has passed its end; until then its
records wait. Should a record come for an interval that is already out, the interval is
delivered again as a whole and its new version counts.

Every micro-batch writes its own version folders: ``data`` holds the payloads as they came,
marked with interval and part, ``batches`` lists the delivered batches, and ``waiting``
the records of open intervals. A micro-batch reads what the ones before it left, so one that
is repeated after a stop writes the same again. When the stream pauses, waiting records are
delivered too, but stay waiting: if their interval goes on, it is delivered again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalake.schemas import STREAM_RECORDS
from vitalake.sources.lake import folder_names, path_exists

INTERVAL_SECONDS = 120
PART_BYTES = 2 * 1024 * 1024
ORDER = ("arrived_at", "shard", "sequence_no", "payload")

_INTERVAL = T.StructField("interval_start", T.TimestampNTZType())
_VERSION = T.StructField("version", T.LongType())
_DATA = T.StructType([*STREAM_RECORDS.fields, _INTERVAL, T.StructField("part", T.IntegerType()), _VERSION])
_WAITING = T.StructType([*STREAM_RECORDS.fields, _INTERVAL])
_BATCHES = T.StructType(
    [
        _INTERVAL,
        T.StructField("part", T.IntegerType()),
        T.StructField("records", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("first_arrived_at", T.TimestampNTZType()),
        T.StructField("last_arrived_at", T.TimestampNTZType()),
        _VERSION,
    ]
)


def interval_start(arrived_at: Column, seconds: int = INTERVAL_SECONDS) -> Column:
    """The start of the interval that holds ``arrived_at``; intervals count from 1970 on."""
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), arrived_at)
    return F.timestamp_add("MICROSECOND", -F.pmod(since, F.lit(seconds * 1_000_000)), arrived_at)


def with_parts(records: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Adds the ``part`` of each record by the payload bytes before it in its interval.

    Bytes are summed up over tenths of a second and then within each, so the records of a
    busy interval are spread over many tasks.
    """
    tenth = F.floor(F.timestamp_diff("MICROSECOND", F.col("interval_start"), F.col("arrived_at")) / 100_000)
    sized = records.withColumns({"_bytes": F.octet_length("payload").cast("long"), "_tenth": tenth})
    earlier = Window.partitionBy("interval_start").orderBy("_tenth").rowsBetween(Window.unboundedPreceding, -1)
    tenths = sized.groupBy("interval_start", "_tenth").agg(F.sum("_bytes").alias("_sum"))
    before = tenths.select("interval_start", "_tenth", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("interval_start", "_tenth").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("_before") + F.coalesce(F.sum("_bytes").over(within), F.lit(0))
    placed = sized.join(before, ["interval_start", "_tenth"]).withColumn("part", F.floor(ahead / part_bytes).cast("int"))
    return placed.select(*records.columns, "part")


class StreamDelivery:
    """The delivered batches of one stream in the raw zone folder ``raw``."""

    def __init__(self, spark: SparkSession, raw: str, seconds: int = INTERVAL_SECONDS, part_bytes: int = PART_BYTES):
        self.spark, self.raw, self.seconds, self.part_bytes = spark, raw, seconds, part_bytes

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.raw}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def _write(self, df: DataFrame, name: str, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.raw}/{name}/version={version}")

    @staticmethod
    def _latest(rows: DataFrame, batches: DataFrame) -> DataFrame:
        """The rows of the version in which their interval was last delivered."""
        last = batches.groupBy("interval_start").agg(F.max("version").alias("version"))
        return rows.join(last, ["interval_start", "version"], "left_semi")

    def records(self) -> DataFrame:
        """Every delivered record, unchanged, with its ``interval_start`` and ``part``."""
        return self._latest(self._read("data", _DATA), self._read("batches", _BATCHES)).drop("version")

    def batches(self) -> DataFrame:
        """Every delivered batch with its number of records and bytes and its arrivals."""
        found = self._read("batches", _BATCHES)
        return self._latest(found, found).select(*_BATCHES.names[:-1])

    def _deliver(self, records: DataFrame, version: int) -> None:
        self._write(with_parts(records, self.part_bytes), "data", version)
        written = self.spark.read.schema(T.StructType(_DATA.fields[:-1])).parquet(f"{self.raw}/data/version={version}")
        listed = written.groupBy("interval_start", "part").agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.octet_length("payload")).alias("bytes"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        self._write(listed, "batches", version)

    def _waiting(self, batch_id: int) -> DataFrame:
        """The records that micro-batch ``batch_id`` left in open intervals."""
        path = f"{self.raw}/waiting/version={2 * batch_id}"
        return self.spark.read.schema(_WAITING).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], _WAITING)

    def _with_delivered(self, records: DataFrame, version: int) -> DataFrame:
        """Adds the records already delivered for the same intervals. Versions with odd
        numbers hold records that were still waiting."""
        before = self._read("batches", _BATCHES).where((F.col("version") < version) & (F.col("version") % 2 == 0))
        again = before.join(records.select("interval_start").distinct(), "interval_start", "left_semi")
        if again.isEmpty():
            return records
        return records.unionByName(self._latest(self._read("data", _DATA), again).drop("part", "version"))

    def add_batch(self, records: DataFrame, batch_id: int) -> None:
        """Takes in a micro-batch and delivers the intervals that have ended."""
        new = records.select(*STREAM_RECORDS.names).withColumn("interval_start", interval_start(F.col("arrived_at"), self.seconds))
        held = new.unionByName(self._waiting(batch_id - 1)).checkpoint()
        clock = F.lit(str(held.agg(F.max("arrived_at")).first()[0])).try_cast("timestamp_ntz")
        ended = F.coalesce(F.timestamp_add("SECOND", F.lit(self.seconds), F.col("interval_start")) <= clock, F.lit(False))
        self._deliver(self._with_delivered(held.where(ended), 2 * batch_id), 2 * batch_id)
        self._write(held.where(~ended), "waiting", 2 * batch_id)

    def deliver_waiting(self) -> None:
        """Delivers what the last micro-batch left waiting, for a stream that has paused or ended."""
        versions = [int(name.split("=")[1]) for name in folder_names(self.spark, f"{self.raw}/waiting") if "=" in name]
        if versions:
            last = max(versions)
            self._deliver(self._with_delivered(self._waiting(last // 2), last + 1), last + 1)

    def start(self, stream: DataFrame, checkpoint: str, interval: str | None = f"{INTERVAL_SECONDS} seconds") -> StreamingQuery:
        """Starts delivering; without an ``interval`` it takes in what is there and stops."""
        writer = stream.writeStream.foreachBatch(self.add_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
        return writer.start()
