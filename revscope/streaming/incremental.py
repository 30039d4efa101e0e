"""Reviewer profiles and daily review counts that follow a stream of reviews.

Both are streaming aggregations whose running values Spark keeps in the state of the
query. Each micro-batch appends the rows that it changed to a Parquet table, with the
number of the batch; the newest row of a key is its present value. After a failure Spark
repeats the last batch from the state before it, which writes the same rows again, so
nothing counts twice. Late reviews need no watermark: each updates its own reviewer
or day, whenever it comes.

The state has a row per reviewer, and per day and reviewer. Where that outgrows the
executors' memory, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider before the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import epoch_day, nan_to_null
from revscope.plans.reviewers import reviewer_profiles
from revscope.session import scratch_path
from revscope.sources.schemas import REVIEWS_SCHEMA
from revscope.sources.tables import table_path


def review_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Reviews appended under ``source`` as a stream.

    ``source`` is a folder that receives new Parquet files, or one Parquet
    file: then its folder is watched for that file name only.
    """
    reader = spark.readStream.schema(REVIEWS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    return reader.parquet(source)


def follow(changes: DataFrame, table: str, checkpoint: str) -> None:
    """Append the changed rows of a streaming aggregation to ``table`` until no input is left."""

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The present row of each key in a table written by :func:`follow`."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest")).select(*keys, "newest.*")


def run_profiles_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Bring the profile table up to date with all reviews under ``source``, then stop."""
    follow(reviewer_profiles(review_stream(spark, source, files_per_batch)), table, checkpoint)


def read_profiles(spark: SparkSession, table: str) -> DataFrame:
    """One row per reviewer, over all reviews read so far."""
    return newest(spark.read.parquet(table), "reviewerID")


def reviewer_days(reviews: DataFrame) -> DataFrame:
    """Reviews and ratings of each reviewer on each day; unnamed reviewers of a day are one row."""
    dated = reviews.where("unixReviewTime IS NOT NULL")
    rows = dated.select(epoch_day("unixReviewTime").alias("day"), "reviewerID", nan_to_null("overall").alias("rating"))
    return rows.groupBy("day", "reviewerID").agg(
        F.count("*").alias("reviews"), F.count("rating").alias("rated"), F.sum("rating").alias("rating_sum")
    )


def run_daily_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Bring the daily table up to date with all reviews under ``source``, then stop."""
    follow(reviewer_days(review_stream(spark, source, files_per_batch)), table, checkpoint)


def read_daily(spark: SparkSession, table: str) -> DataFrame:
    """One row per review day, over all reviews read so far."""
    return newest(spark.read.parquet(table), "day", "reviewerID").groupBy("day").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("rated").alias("rated"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        F.count("reviewerID").alias("reviewers"),
    )


def reviewer_profiles_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the reviews table into a fresh profile table and return the profiles."""
    root = scratch_path(spark, "reviewer-profiles-stream")
    run_profiles_stream(spark, table_path(tables_dir, "user_reviews"), f"{root}/table", f"{root}/checkpoint")
    return read_profiles(spark, f"{root}/table")


def daily_reviews_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the reviews table into a fresh daily table and return the days."""
    root = scratch_path(spark, "daily-reviews-stream")
    run_daily_stream(spark, table_path(tables_dir, "user_reviews"), f"{root}/table", f"{root}/checkpoint")
    return read_daily(spark, f"{root}/table")


DAILY_REVIEWS_STREAM_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER) AS day,
       count(*) AS reviews,
       count(CASE WHEN NOT isnan(CAST(CAST(overall AS VARCHAR) AS DOUBLE)) THEN overall END) AS rated,
       avg(CASE WHEN NOT isnan(CAST(CAST(overall AS VARCHAR) AS DOUBLE)) THEN overall END) AS avg_rating,
       count(DISTINCT reviewerID) AS reviewers
FROM user_reviews WHERE unixReviewTime IS NOT NULL GROUP BY 1
"""
