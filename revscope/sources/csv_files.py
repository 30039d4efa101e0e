"""CSV files as physical lines, read by many tasks even where one file is large.

A quoted value may hold newlines, so a reader that starts in the middle of a file
can't know whether a line begins a record. Spark's own multi-line reader
gives each file to one task for that reason. Here files are read as plain lines,
in splits; lines are numbered by file, split and order in the split, and the record
parser of :mod:`revscope.sources.csv_export` carries the quotes that are still open
from one chunk of lines to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from revscope.sources.csv_export import parse_export


def read_csv_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The lines of CSV files: file_name (the whole path), line_no from 1, line_text.

    ``path`` is a file, a folder, a pattern or a list of them. Lines end at a newline;
    a carriage return before it stays. How many tasks read a file follows
    from ``spark.sql.files.maxPartitionBytes``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line_text"),
    )
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "split").agg(F.count("*").alias("n"))
    splits = splits.select("file_name", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("file_name", "split").orderBy("at")
    numbered = lines.withColumn("number", F.row_number().over(within)).join(splits, ["file_name", "split"])
    return numbered.select("file_name", (F.col("before") + F.col("number")).alias("line_no"), "line_text")


def read_csv_records(spark: SparkSession, path: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """The records of CSV files that have the fields of ``schema`` and parse; headers are skipped."""
    parsed = parse_export(read_csv_lines(spark, path), "", schema.names, schema)
    return parsed.where("NOT is_header AND reason IS NULL").select(*schema.names)
