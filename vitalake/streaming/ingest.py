"""Arrival-driven ingest of export objects.

A stream of raw-zone listing rows (``export_files``) drives cleaning and curation.
Each single-day export key counts once, in its earliest version. A micro-batch ingests
the earliest version of each key among its rows unless an earlier batch holds one at
least as early; should a later batch bring an even earlier version, that one takes the
place of the ingested one. The result so does not depend on how objects are batched.
Other objects are never cleaned. Cleaning follows the same rules as the batch jobs.

Every batch writes its ingested keys and cleaned rows into folders named by the
batch id, so a retried batch rewrites exactly its own output. The cleaned tables
are the union of those folders (partitioned by ``batch_id`` and day), and each batch
then recomputes the curated partitions of the days it touched with a dynamic
partition overwrite, leaving every other day alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalake import schemas
from vitalake.operators.curate import curate_health, curate_workouts
from vitalake.operators.exports import FORMATS, cleaned_columns, parse_exports
from vitalake.sources.lake import PARTS, Zones, day_filter, empty_days, path_exists, write_curated
from vitalake.sources.raw_zone import HEALTH, WORKOUTS, classify_objects

_KEYS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("replaced_file_id", T.LongType()),
        T.StructField("replaced_batch_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("name_day", T.DateType()),
    ]
)


def _stored_schema(schema: T.StructType) -> T.StructType:
    data = [f for f in schema.fields if f.name not in PARTS]
    parts = [f for f in schema.fields if f.name in PARTS]
    return T.StructType([*data, T.StructField("file_id", T.LongType()), T.StructField("batch_id", T.LongType()), *parts])


class ExportIngest:
    """Cleaned and curated zones kept up to date from a stream of new objects.

    ``lines`` holds the object lines. A batch reads those in its range of ``file_id``,
    so a table written in that order is read only where the batch's objects lie.
    """

    def __init__(self, spark: SparkSession, zones: Zones, lines: DataFrame):
        self.spark = spark
        self.zones = zones
        self.lines = lines

    @property
    def keys_path(self) -> str:
        return f"{self.zones.root}/ingest/keys"

    def cleaned_path(self, dataset: str) -> str:
        return f"{self.zones.root}/ingest/cleaned/{dataset}"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def ingested_keys(self) -> DataFrame:
        return self._read(self.keys_path, _KEYS)

    def _stored(self, dataset: str) -> DataFrame:
        schema = schemas.CLEANED_HEALTH if dataset == HEALTH else schemas.CLEANED_WORKOUTS
        return self._read(self.cleaned_path(dataset), _stored_schema(schema))

    def cleaned(self, dataset: str) -> DataFrame:
        """Every cleaned row of the versions that count so far, with the ``batch_id``
        that added it."""
        replaced = self.ingested_keys().select(F.col("replaced_file_id").alias("file_id")).where("file_id is not null")
        return self._stored(dataset).join(replaced, "file_id", "left_anti").drop("file_id")

    def add_batch(self, files: DataFrame, batch_id: int) -> None:
        exports = classify_objects(files).where(F.col("name_day").isNotNull())
        first = exports.groupBy("object_key", "name_day").agg(F.min(F.struct("created_at", "file_id")).alias("version"))
        # Keys are indexed by the day their name carries, so the check against earlier
        # batches reads only the index partitions of this batch's days (a bounded set
        # of calendar days, broadcast for dynamic partition pruning).
        days = first.select("name_day").distinct()
        earlier = self.ingested_keys().where(F.col("batch_id") < batch_id).join(F.broadcast(days), "name_day", "left_semi")
        known = earlier.groupBy("object_key").agg(F.min(F.struct("created_at", "file_id", "batch_id")).alias("known"))
        is_first = F.col("known").isNull() | (F.col("version") < F.struct("known.created_at", "known.file_id"))
        new = first.join(known, "object_key", "left").where(is_first).select(
            "object_key", "version.file_id", "version.created_at",
            F.col("known.file_id").alias("replaced_file_id"), F.col("known.batch_id").alias("replaced_batch_id"), "name_day",
        )
        new.hint("rebalance", "name_day").write.mode("overwrite").partitionBy("name_day").parquet(f"{self.keys_path}/batch_id={batch_id}")
        one_batch = T.StructType([f for f in _KEYS.fields if f.name != "batch_id"])
        mine = self.spark.read.schema(one_batch).parquet(f"{self.keys_path}/batch_id={batch_id}")
        objects = exports.join(mine.select("file_id"), "file_id", "left_semi")
        ids = mine.agg(F.min("file_id").alias("least"), F.max("file_id").alias("greatest")).first()
        lines = self.lines.where(F.col("file_id").between(F.lit(ids["least"]), F.lit(ids["greatest"])))
        replaced = mine.where("replaced_file_id is not null").select(
            F.col("replaced_file_id").alias("file_id"), F.col("replaced_batch_id").alias("batch_id")
        )
        touched = None
        for dataset in (HEALTH, WORKOUTS):
            fmt = FORMATS[dataset]
            picked = objects.where(F.col("dataset") == dataset).select("file_id", "account_id", "object_key", "created_at", "name_day")
            rows = parse_exports(picked, lines, fmt).cleaned.select("file_id", *cleaned_columns(fmt))
            rows.hint("rebalance", *PARTS).write.mode("overwrite").partitionBy(*PARTS).parquet(f"{self.cleaned_path(dataset)}/batch_id={batch_id}")
            written = self._stored(dataset).where(F.col("batch_id") == batch_id)
            withdrawn = self._stored(dataset).join(replaced, ["batch_id", "file_id"], "left_semi")
            days = written.select(*PARTS).union(withdrawn.select(*PARTS)).where(F.col("year").isNotNull()).distinct()
            touched = days if touched is None else touched.unionByName(days).distinct()
        # A bounded set of calendar days.
        touched_days = [date(*r) for r in touched.collect()]
        for dataset, curate, target in (
            (HEALTH, curate_health, self.zones.curated_health),
            (WORKOUTS, curate_workouts, self.zones.curated_workouts),
        ):
            rows = curate(self.cleaned(dataset).where(day_filter(touched_days)).drop("batch_id"))
            write_curated(rows, target, "replace")
            if not replaced.isEmpty():
                empty_days(rows, target, touched_days)

    def start(self, files_stream: DataFrame, checkpoint: str, interval: str | None = "120 seconds") -> StreamingQuery:
        writer = files_stream.writeStream.foreachBatch(lambda df, bid: self.add_batch(df, bid)).option(
            "checkpointLocation", checkpoint
        )
        writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
        return writer.start()
