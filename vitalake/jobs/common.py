"""Table access shared by the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitalake.sources.raw_zone import read_table


@dataclass(frozen=True)
class RawTables:
    """The raw-zone tables of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def files(self) -> DataFrame:
        return self.table("export_files")

    @property
    def lines(self) -> DataFrame:
        return self.table("export_lines")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def stream_records(self) -> DataFrame:
        return self.table("stream_records")

    @property
    def run_requests(self) -> DataFrame:
        return self.table("run_requests")
