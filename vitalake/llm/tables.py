"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.session import new_work_folder

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
ROW = "_row"

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def let_workers_import(spark: SparkSession) -> None:
    """Put this package on the import path of the session's Python workers, for workers
    that see the same disk; on a cluster, ship it with ``--py-files``."""
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if PACKAGE_ROOT not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, PACKAGE_ROOT])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the folder that all executors share.

    Later steps read the files, so a lost executor costs no earlier work, and values
    that depend on the partitioning (row numbers, random order) stay as written.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """The stored rows, each as one ``document`` with a unique number, ``ROW``. Decisions
    about rows are joined back on it, as ``doc_id`` may be null or repeated. The columns of
    a document lie apart, so they may have any names."""
    return stored(docs.select(F.monotonically_increasing_id().alias(ROW), F.struct("*").alias("document")), "numbered-rows")


def fields(rows: DataFrame, *names: str) -> DataFrame:
    """``ROW`` and some columns of numbered documents."""
    return rows.select(ROW, *[F.col("document")[name].alias(name) for name in names])


def documents(rows: DataFrame) -> DataFrame:
    """Numbered documents with their own columns again."""
    return rows.select("document.*")


def whole_text(column: str = "text") -> Column:
    """The text, a null one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
