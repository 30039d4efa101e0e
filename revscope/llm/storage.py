"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from revscope.session import scratch_path


# Folders that ``stored`` has written for the result under way, if it is to stand alone.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of a query as soon as that query ends.

    Otherwise they stay on the executors' disks until the driver happens to collect
    garbage, and a job of many steps holds the files of all of them. Nothing reads
    them again once a step's result is written.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _most_files(spark: SparkSession) -> int:
    """How many files a step may write: some for each core, and more for larger jobs.

    A small result of many partitions would else become as many tiny files. On a local
    file system, Hadoop starts a process for each to set its permissions.
    """
    return max(8 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage: what follows re-reads the files after the loss of an
    executor, and every branch built on the result sees the same rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with shuffles_removed(spark):
        df.coalesce(_most_files(spark)).write.parquet(path)
    steps = _steps.get()
    if steps is not None:
        steps.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``build`` returns, then delete the tables that it stored on the way.

    Only the result may be used afterwards. Without this, the tables of all steps
    stay on disk while later steps need the room.
    """
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        result = build()
        spark = result.sparkSession
        kept = stored(result, name)
    finally:
        _steps.reset(outer)
    for path in steps[:-1]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    outer_steps = _steps.get()
    if outer_steps is not None:
        outer_steps.append(steps[-1])
    return kept


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder or file URI, for use in tasks."""
    if "://" in uri or uri.startswith("file:"):
        if uri.startswith("file:"):
            return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), os.path.abspath(uri)
