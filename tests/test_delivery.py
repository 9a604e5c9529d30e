"""Delivery of the stream in batches, against a plain-Python version of the rules."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from vitalake import schemas
from vitalake.streaming.delivery import StreamDelivery
from vitalake.streaming.replay import file_stream

PART_BYTES = 1000


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Made-up records with one busy interval, ties, redeliveries, and long and empty payloads."""
    rng = random.Random(2)
    start = datetime(2025, 3, 1, 9, 58)
    made = [(i, i % 4, start + timedelta(seconds=rng.randrange(3600)), "é" * rng.randrange(40)) for i in range(150)]
    made += [(1000 + i, i % 4, start + timedelta(seconds=600, milliseconds=rng.randrange(300)), "x" * rng.randrange(90)) for i in range(200)]
    made += [(2000, 0, start + timedelta(seconds=840), "y" * 2500), (2001, 0, start + timedelta(seconds=839.999999), ""), (2002, 1, start, "")]
    return made + made[10:15]


def plain_batches(records: list[tuple]) -> set[tuple]:
    found: dict[tuple, list] = {}
    ahead: dict[datetime, int] = {}
    epoch = datetime(1970, 1, 1)
    for seq, shard, at, payload in sorted(records, key=lambda r: (r[2], r[1], r[0])):
        start = epoch + (at - epoch) // timedelta(seconds=120) * timedelta(seconds=120)
        before = ahead.get(start, 0)
        ahead[start] = before + len(payload.encode())
        found.setdefault((start, before // PART_BYTES), []).append((at, len(payload.encode())))
    return {(*key, len(rows), sum(b for _, b in rows), rows[0][0], rows[-1][0]) for key, rows in found.items()}


@pytest.mark.parametrize("in_order", [True, False])
def test_batches_do_not_depend_on_stops_or_order(spark, work_dir, records, in_order):
    """Three files arrive in two runs. They cut intervals apart, or each covers all intervals."""
    arriving = sorted(records, key=lambda r: r[2]) if in_order else random.Random(1).sample(records, len(records))
    cuts = [0, 120, 230, len(records)]
    for run in ([0, 1], [2]):
        for i in run:
            rows = spark.createDataFrame(arriving[cuts[i] : cuts[i + 1]], schemas.STREAM_RECORDS)
            rows.coalesce(1).write.mode("append").parquet(f"{work_dir}/stream")
        delivery = StreamDelivery(spark, f"{work_dir}/raw", part_bytes=PART_BYTES)
        delivery.start(file_stream(spark, f"{work_dir}/stream", schemas.STREAM_RECORDS, 1), f"{work_dir}/checkpoint", None).awaitTermination()
        delivery.deliver_waiting()
        arrived = arriving[: cuts[run[-1] + 1]]
        assert {tuple(r) for r in delivery.batches().collect()} == plain_batches(arrived)
        assert sorted(tuple(r) for r in delivery.records().select(*schemas.STREAM_RECORDS.names).collect()) == sorted(arrived)


def test_a_repeated_batch_changes_nothing(spark, work_dir, records):
    delivery = StreamDelivery(spark, f"{work_dir}/raw", part_bytes=PART_BYTES)
    parts = [spark.createDataFrame(part, schemas.STREAM_RECORDS) for part in (records[:200], records[200:])]
    for batch_id in (0, 1, 1):
        delivery.add_batch(parts[batch_id], batch_id)
    delivery.deliver_waiting()
    delivery.deliver_waiting()
    assert {tuple(r) for r in delivery.batches().collect()} == plain_batches(records)
