"""Stream records: validation, routing and reading extraction.

A record is a valid reading when its payload is a JSON object whose ``account_id``
is a non-null integer, ``metric`` is one of the known metrics (exact case),
``start`` is ``YYYY-MM-DDTHH:MM:SS`` followed by ``Z`` or ``+HH:MM``/``-HH:MM``,
and ``qty`` is a JSON number. The first failing check names the reject reason.
JSON is parsed into Spark's ``VARIANT`` so field types are checked on the executors
without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.schemas import STREAM_METRICS

_START = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(Z|([+-])([0-9]{2}):([0-9]{2}))$"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

REJECT_REASONS = ("not_json", "account_id", "metric", "start", "qty")


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def start_local(start: Column) -> Column:
    """The wall clock of a start text, as ``TIMESTAMP_NTZ`` (offset ignored)."""
    return F.regexp_extract(start, _START, 1).try_cast("timestamp_ntz")


def offset_seconds(start: Column) -> Column:
    """Seconds east of UTC of a start text's offset."""
    sign = F.when(F.regexp_extract(start, _START, 3) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.regexp_extract(start, _START, 4).try_cast("int")
    mm = F.regexp_extract(start, _START, 5).try_cast("int")
    return F.when(F.regexp_extract(start, _START, 2) == "Z", F.lit(0)).otherwise(sign * (hh * 3600 + mm * 60))


def parse_records(records: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL for a valid reading), ``route`` and the reading fields
    ``account_id, metric, device, start_text, start_local, start_utc, qty``."""
    v = F.try_parse_json(F.col("payload"))
    with_v = records.withColumn("_v", v)
    v = F.col("_v")
    is_object = v.isNotNull() & F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    account_ok = _kind(v, "account_id").isin(*_INTEGER_TYPES)
    metric = F.try_variant_get(v, "$.metric", "string")
    metric_ok = (_kind(v, "metric") == "STRING") & metric.isin(*STREAM_METRICS)
    start = F.try_variant_get(v, "$.start", "string")
    start_ok = (_kind(v, "start") == "STRING") & start.rlike(_START) & start_local(start).isNotNull()
    qty_kind = _kind(v, "qty")
    qty_ok = qty_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | qty_kind.startswith("DECIMAL")
    reason = (
        F.when(~is_object, F.lit("not_json"))
        .when(~F.coalesce(account_ok, F.lit(False)), F.lit("account_id"))
        .when(~F.coalesce(metric_ok, F.lit(False)), F.lit("metric"))
        .when(~F.coalesce(start_ok, F.lit(False)), F.lit("start"))
        .when(~F.coalesce(qty_ok, F.lit(False)), F.lit("qty"))
    )
    local = start_local(start)
    out = with_v.select(
        *records.columns,
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("data")).otherwise(F.lit("errors")).alias("route"),
        F.try_variant_get(v, "$.account_id", "bigint").alias("account_id"),
        metric.alias("metric"),
        F.try_variant_get(v, "$.device", "string").alias("device"),
        start.alias("start_text"),
        local.alias("start_local"),
        F.timestamp_add("SECOND", -offset_seconds(start), local).alias("start_utc"),
        F.try_variant_get(v, "$.qty", "double").alias("qty"),
    )
    return out


def valid_readings(records: DataFrame) -> DataFrame:
    """Valid readings only, with their parsed fields."""
    return parse_records(records).where(F.col("reason").isNull())


def hour_start(ts: Column) -> Column:
    """The start of the hour containing ``ts`` (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
