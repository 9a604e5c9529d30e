"""Presenting a stored table as an arriving file stream.

A batch of rows is spooled into a folder as Parquet files, range-partitioned by the
arrival column; a Structured Streaming file source over that folder then sees the
files as they land. Spooling more rows later (for example the rows that arrived
after a stop) adds new files that only the next run of the stream picks up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def spool(df: DataFrame, folder: str, order_col: str, files: int = 4) -> None:
    """Appends ``df`` to ``folder`` as ``files`` Parquet files, each holding a range
    of ``order_col``."""
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).write.mode("append").parquet(folder)


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, schema: T.StructType, bytes_per_batch: int) -> DataFrame:
    """A streaming DataFrame over a stored table, read where it lies. Each micro-batch takes
    as many of its files as ``bytes_per_batch`` allows, one at least."""
    # A plain path must be a folder; as a pattern, it may also be a single file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", str(bytes_per_batch)).parquet(pattern)
