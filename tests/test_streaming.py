"""Streams: several files, a restart, and a repeated batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from revscope.plans.reviewers import reviewer_profiles
from revscope.sources.schemas import REVIEWS_SCHEMA
from revscope.streaming import incremental


def _rows(df):
    rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*rounded).collect()), key=repr)


def _days(reviews):
    rating = F.when(~F.isnan("overall"), F.col("overall"))
    day = F.date_from_unix_date(F.floor(F.col("unixReviewTime") / 86400).cast("int")).alias("day")
    return reviews.where("unixReviewTime IS NOT NULL").groupBy(day).agg(
        F.count("*").alias("reviews"), F.count(rating).alias("rated"), F.avg(rating).alias("avg_rating"), F.count_distinct("reviewerID").alias("reviewers")
    )


@pytest.mark.parametrize(
    ("run", "read", "expected"),
    [
        (incremental.run_profiles_stream, incremental.read_profiles, reviewer_profiles),
        (incremental.run_daily_stream, incremental.read_daily, _days),
    ],
)
def test_stream_equals_one_pass_after_restart_and_repeated_batch(spark, sf001, tmp_path, run, read, expected):
    reviews = spark.read.schema(REVIEWS_SCHEMA).parquet(os.path.join(sf001, "user_reviews.parquet"))
    part = F.pmod(F.xxhash64(*reviews.columns), F.lit(3))
    inbox, table, checkpoint = (str(tmp_path / name) for name in ("inbox", "table", "checkpoint"))
    for k in range(3):
        reviews.where(part == k).coalesce(1).write.mode("append").parquet(inbox)
        if k:  # the first two files arrive together
            run(spark, inbox, table, checkpoint, files_per_batch=1)
    assert _rows(read(spark, table)) == _rows(expected(reviews))

    # As after a failure before the last batch was noted as done: Spark runs it again.
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    before = spark.read.parquet(table).count()
    run(spark, inbox, table, checkpoint, files_per_batch=1)
    assert spark.read.parquet(table).count() > before
    assert _rows(read(spark, table)) == _rows(expected(reviews))
