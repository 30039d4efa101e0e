"""Extract jobs: reviewer subsets, ordered samples and CSV round trips.

These produce small, reproducible slices of the reviews for trial runs and
hand inspection, and check that the CSV dialect returns every value intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.operators.subsets import hash_subset, head_rows, md5_bucket
from revscope.plans import duckdb_sql as S
from revscope.plans.catalogue import related_edges
from revscope.session import cut_lineage, scratch_path, written
from revscope.sources.csv_io import read_csv, write_csv
from revscope.sources.schemas import PRODUCT_COLUMNS, REVIEW_COLUMNS, REVIEWS_SCHEMA
from revscope.sources.tables import read_products, read_reviews


def review_subset(reviews: DataFrame, buckets: int = 5000, index: int = 0) -> DataFrame:
    """All rows of the reviewers whose id falls in one MD5 bucket (about 1/buckets)."""
    return hash_subset(reviews, "reviewerID", buckets, index)


def review_head(reviews: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` reviewer ids in code point order, nulls last, with positions."""
    ids = reviews.select("reviewerID")
    return head_rows(ids, [F.col("reviewerID").asc_nulls_last()], n)


def linked_subset(reviews: DataFrame, products: DataFrame, buckets: int = 5000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A small part of both tables in which no reference is cut off.

    Chosen are the reviewers of the lowest MD5 bucket that has any. Returned are all
    their reviews, the catalogue rows of the products reviewed and of those that these
    refer to, and the ids of both kinds with their numbers of reviews and of
    catalogue rows. An id without catalogue rows is missing from the whole catalogue.
    """
    known = reviews.where("reviewerID IS NOT NULL").withColumn("bucket", md5_bucket("reviewerID", buckets))
    lowest = known.agg(F.min("bucket").alias("bucket"))
    kept = written(known.join(F.broadcast(lowest), "bucket").drop("bucket"), "linked-reviews")
    reviewed = kept.where("asin IS NOT NULL").groupBy("asin").agg(F.count("*").alias("reviews"))
    referred = related_edges(products.join(reviewed, "asin", "left_semi")).select(F.col("related_asin").alias("asin"))
    ids = reviewed.unionByName(referred.where("asin IS NOT NULL").distinct().withColumn("reviews", F.lit(0)))
    ids = ids.groupBy("asin").agg(F.sum("reviews").alias("reviews"))
    rows = written(products.join(ids, "asin", "left_semi"), "linked-products")
    found = rows.groupBy("asin").agg(F.count("*").alias("catalogue_rows"))
    return kept, rows, ids.join(found, "asin", "left").fillna(0, ["catalogue_rows"])


def write_review_subset(spark: SparkSession, tables_dir: str, out_path: str,
                        buckets: int = 5000, index: int = 0) -> None:
    """Write the reviewer subset as one CSV file with a header."""
    write_csv(review_subset(read_reviews(spark, tables_dir), buckets, index), out_path, single_file=True)


def write_review_head(spark: SparkSession, tables_dir: str, out_path: str, n: int = 100) -> None:
    """Write the ordered sample of reviewer ids as one CSV file with a header."""
    write_csv(review_head(read_reviews(spark, tables_dir), n), out_path, single_file=True)


def csv_roundtrip(spark: SparkSession, reviews: DataFrame, path: str) -> DataFrame:
    """Write reviews as a CSV folder at ``path`` and read them back with the declared schema."""
    write_csv(reviews, path)
    return read_csv(spark, path, REVIEWS_SCHEMA)


# --------------------------------------------------------------------------
# Jobs: (spark, tables_dir) -> DataFrame
# --------------------------------------------------------------------------


def review_subset_by_reviewer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reviews of the reviewers in MD5 bucket 0 of 5,000, also written as one CSV file."""
    subset = cut_lineage(review_subset(read_reviews(spark, tables_dir)))
    write_csv(subset, scratch_path(spark, "review-subset"), single_file=True)
    return subset


def linked_subset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of the linked subset; its reviews and products are written with all their columns."""
    reviews, products, ids = linked_subset(read_reviews(spark, tables_dir), read_products(spark, tables_dir))
    reviews.select(*REVIEW_COLUMNS).write.parquet(scratch_path(spark, "trial-reviews"))
    products.select(*PRODUCT_COLUMNS).write.parquet(scratch_path(spark, "trial-products"))
    return ids


def review_head_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 reviewer ids in code point order, nulls last, also written as CSV."""
    head = cut_lineage(review_head(read_reviews(spark, tables_dir)))
    write_csv(head, scratch_path(spark, "review-head"), single_file=True)
    return head


def reviews_csv_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip through a fresh folder under the session's checkpoint folder."""
    return csv_roundtrip(spark, read_reviews(spark, tables_dir), scratch_path(spark, "reviews-csv"))


# --------------------------------------------------------------------------
# Reference SQL for DuckDB over the same tables
# --------------------------------------------------------------------------

REVIEW_SUBSET_BY_REVIEWER_SQL = """
SELECT * FROM user_reviews
WHERE CAST(('0x' || substr(md5(coalesce(reviewerID, '')), 1, 8)) AS BIGINT) % 5000 = 0
"""

REVIEW_HEAD_EXTRACT_SQL = """
SELECT row_number() OVER (ORDER BY reviewerID ASC NULLS LAST) AS position, reviewerID
FROM user_reviews ORDER BY reviewerID ASC NULLS LAST LIMIT 100
"""

REVIEWS_CSV_ROUNDTRIP_SQL = f"""
SELECT reviewerID, asin, reviewerName, helpful, reviewText, {S.OVERALL} AS overall, summary,
       unixReviewTime, reviewTime
FROM user_reviews
"""
