"""Tables that analysts and other jobs read: cleaned reviews and the refreshed catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import epoch_day, nan_to_null
from revscope.functions.literals import super_category, vote_pair
from revscope.session import written
from revscope.sources.csv_export import load_products
from revscope.sources.schemas import PRODUCT_COLUMNS
from revscope.sources.tables import read_export_lines, read_products, read_reviews

# A product with a large share of all reviews is joined in so many slices.
SLICES = 16


def clean_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct review with decoded votes and day, category and price.

    Where catalogue rows of a product disagree, the least category and price
    count. Reviews of products outside the catalogue stay, marked by
    ``in_catalogue``.
    """
    catalogue = products.where("asin is not null").groupBy("asin").agg(
        F.min(super_category("categories")).alias("super_category"),
        F.min(nan_to_null("price")).alias("price"),
    )
    # Catalogue rows are narrow, so repeating them costs less than one task
    # that holds all texts of a popular product.
    catalogue = catalogue.select("*", F.lit(True).alias("known"), F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    part = F.pmod(F.xxhash64("reviewerID", "unixReviewTime"), F.lit(SLICES)).cast("int")
    helpful, total = vote_pair("helpful")
    # Equal reviews are in one slice, so this one shuffle of the texts serves both
    # the removal of repeats and the join.
    return reviews.withColumn("slice", part).repartition("asin", "slice").distinct().join(catalogue, ["asin", "slice"], "left").select(
        "reviewerID",
        "asin",
        "reviewerName",
        "reviewText",
        "summary",
        nan_to_null("overall").alias("overall"),
        helpful.alias("helpful_votes"),
        total.alias("total_votes"),
        epoch_day("unixReviewTime").alias("review_date"),
        F.coalesce("known", F.lit(False)).alias("in_catalogue"),
        "super_category",
        "price",
    )


def refreshed_catalogue(products: DataFrame, exported: DataFrame) -> DataFrame:
    """The catalogue with the last exported record of each exported product.

    ``exported`` holds accepted export records with file_name and line_no. The
    last record by file, then line, takes the place of all rows of its product;
    ``change`` says replaced, added or kept. Merging the same exports again
    changes nothing in the catalogue columns.
    """
    record = F.max_by(F.struct(*PRODUCT_COLUMNS), F.struct("file_name", "line_no"))
    latest = exported.where("asin is not null").groupBy("asin").agg(record.alias("record"))
    latest = written(latest.select("record.*"), "latest-exports")
    known = products.select("asin", F.lit("replaced").alias("change")).where("asin is not null").distinct()
    updates = latest.join(known, "asin", "left").select(*PRODUCT_COLUMNS, F.coalesce("change", F.lit("added")).alias("change"))
    kept = products.join(latest.select("asin"), "asin", "left_anti").select(*PRODUCT_COLUMNS, F.lit("kept").alias("change"))
    return updates.unionByName(kept)


def clean_review_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned reviews, written by review year and read back."""
    cleaned = clean_reviews(read_reviews(spark, tables_dir), read_products(spark, tables_dir))
    by_year = cleaned.withColumn("review_year", F.year("review_date"))
    # Rebalancing gives each year few large files and splits the large years.
    return written(by_year.hint("rebalance", "review_year"), "clean-reviews", "review_year").drop("review_year")


def catalogue_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue refreshed from the export files, written and read back."""
    exported = load_products(read_export_lines(spark, tables_dir))
    return written(refreshed_catalogue(read_products(spark, tables_dir), exported), "catalogue")
