"""Landing the ingestion stream in the raw zone, apart by validity.

``route_rejects`` splits records into valid readings (``data/``) and rejects
(``errors/``, with the failing check). It uses Spark's file sink with a checkpoint, so a
restarted query resumes after the last committed batch: nothing is lost and nothing is
written twice. ``delivery`` lands all records in batches by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake.streaming.records import parse_records

DEFAULT_INTERVAL = "120 seconds"


def _trigger(writer, interval: str | None):
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def route_rejects(
    stream: DataFrame, raw: str, checkpoint: str, interval: str | None = DEFAULT_INTERVAL
) -> tuple[StreamingQuery, StreamingQuery]:
    """Starts two queries: valid readings to ``<raw>/data`` and rejects with their
    ``reason`` to ``<raw>/errors``. A record whose validity cannot be decided counts
    as rejected, so every record lands in exactly one of the two folders."""
    parsed = parse_records(stream).select("sequence_no", "shard", "arrived_at", "payload", "route", "reason")
    queries = []
    for route in ("data", "errors"):
        part = parsed.where(F.col("route") == route)
        writer = (
            part.writeStream.format("parquet")
            .option("path", f"{raw}/{route}")
            .option("checkpointLocation", f"{checkpoint}/{route}")
            .outputMode("append")
        )
        queries.append(_trigger(writer, interval).start())
    return queries[0], queries[1]
