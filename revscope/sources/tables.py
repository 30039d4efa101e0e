"""Readers for the shop tables stored as Parquet.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads always use the declared schema, so a file with a drifted type fails
loudly instead of silently re-typing ids, and Catalyst prunes the scan to the
columns a job actually uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revscope.sources.schemas import EXPORT_LINES_SCHEMA, PRODUCTS_SCHEMA, REVIEWS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``user_reviews`` table, one row per submitted review."""
    return spark.read.schema(REVIEWS_SCHEMA).parquet(table_path(tables_dir, "user_reviews"))


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``products`` catalogue, one row per crawled product page."""
    return spark.read.schema(PRODUCTS_SCHEMA).parquet(table_path(tables_dir, "products"))


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``export_lines`` table: raw CSV export files, one row per physical line."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(table_path(tables_dir, "export_lines"))


def read_export_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``export_archive`` table: older, smaller export files, stored like ``export_lines``."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(table_path(tables_dir, "export_archive"))
