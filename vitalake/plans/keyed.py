"""Stored tables with one row per key that uploads are merged into.

Rows lie in a fixed number of buckets by the hash of their key. A merge writes the upload
once, by bucket, then rewrites only those buckets that it touches; all others keep their
files. New files never take the place of old ones: each merge writes its own folder and
ends with a list of every bucket's folder. A merge that was stopped halfway has no such list
and changes nothing, and readers that began before a merge go on with the files they know.

Rows keep the columns that order them (upload time, file, line), so uploads may be merged
in any order and more than once. Only one merge at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake import schemas
from vitalake.operators.merge import HEALTH_KEY, LINEAGE_ORDER, SESSION_KEY, latest_per_key, merge_keyed
from vitalake.sources.lake import folder_names, path_exists

_LINEAGE = [T.StructField("created_at", T.TimestampNTZType()), T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
_STATE = "bucket int, buckets int, folder string"


def _with_lineage(cleaned: T.StructType) -> T.StructType:
    return T.StructType([f for f in cleaned.fields if f.name not in schemas.PARTITION_COLUMNS] + _LINEAGE)


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path``. ``buckets`` counts only when its first upload is merged."""

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: Sequence[str]
    order: Sequence[str] = LINEAGE_ORDER
    buckets: int = 1

    def _state(self) -> dict[int, tuple[int, str]]:
        """For each bucket with rows: the table's number of buckets and the bucket's folder."""
        lists = f"{self.path}/buckets"
        done = [n for n in folder_names(self.spark, lists) if path_exists(self.spark, f"{lists}/{n}/_SUCCESS")]
        if not done:
            return {}
        rows = self.spark.read.schema(_STATE).parquet(f"{lists}/{max(done, key=int)}").collect()
        return {r["bucket"]: (r["buckets"], r["folder"]) for r in rows}

    def _read(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/rows/{f}/bucket={b}" for b, f in sorted(folders.items())])

    def _write(self, rows: DataFrame, folder: str, buckets: int) -> dict[int, str]:
        """Writes ``rows`` by bucket and returns the folder of each bucket that got any."""
        path = f"{self.path}/rows/{folder}"
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        rows.select(*self.schema.names, bucket.alias("bucket")).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        return {int(n.removeprefix("bucket=")): folder for n in folder_names(self.spark, path) if n.startswith("bucket=")}

    def read(self) -> DataFrame:
        return self._read({b: folder for b, (_, folder) in self._state().items()})

    def merge(self, updates: DataFrame) -> None:
        """Inserts rows with new keys and updates stored ones where the upload's row is
        greater in ``order``. Keys must not be null."""
        state = self._state()
        buckets = next((n for n, _ in state.values()), self.buckets)
        number = 1 + max((int(n) for n in folder_names(self.spark, f"{self.path}/rows")), default=0)
        values = [c for c in self.schema.names if c not in self.keys]
        incoming = self._write(latest_per_key(updates, self.keys, self.order, values), f"{number}/incoming", buckets)
        stored = {b: state[b][1] for b in incoming if b in state}
        folders = {b: folder for b, (_, folder) in state.items()} | incoming
        if stored:
            both = merge_keyed(self._read(stored), self._read({b: incoming[b] for b in stored}), self.keys, self.order, values)
            folders |= self._write(both, f"{number}/merged", buckets)
        listed = self.spark.createDataFrame([(b, buckets, f) for b, f in folders.items()], _STATE)
        listed.coalesce(1).write.parquet(f"{self.path}/buckets/{number}")


def health_table(spark: SparkSession, path: str, buckets: int = 1) -> KeyedTable:
    """Health rows, one per account and timestamp."""
    return KeyedTable(spark, path, _with_lineage(schemas.CLEANED_HEALTH), HEALTH_KEY, buckets=buckets)


def sessions_table(spark: SparkSession, path: str, buckets: int = 1) -> KeyedTable:
    """Workout sessions, one per account, start and type."""
    return KeyedTable(spark, path, _with_lineage(schemas.CLEANED_WORKOUTS), SESSION_KEY, buckets=buckets)
