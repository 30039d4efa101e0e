"""The data-quality report and the two JSON documents the batch jobs write.

The report answers seven questions on reviews and catalogue:

* q1, q2 -- percentage of missing values per column of each table (2 decimals),
* q3     -- Pearson correlation of price and rating (2 decimals),
* q4     -- mean, std, min, max and median of the price (unrounded),
* q5     -- products per super-category, largest first,
* q6, q7 -- 1 when reviews, or related lists, name products missing from the
  catalogue, else 0.

It is one long-form DataFrame (question, position, key, value), the union of
seven small results over two shared inputs, so Spark plans it as one job.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import is_missing, nan_to_null, round_half_even
from revscope.operators.integrity import any_rows_flag
from revscope.operators.profiling import missing_percent
from revscope.plans import catalogue
from revscope.plans.reviewers import MEASURES, reviewer_summary
from revscope.session import cut_lineage, ensure_checkpoint_dir, scratch_path, written
from revscope.sources.csv_files import read_csv_records
from revscope.sources.schemas import PRODUCT_COLUMNS, PRODUCTS_SCHEMA, REVIEW_COLUMNS, REVIEWS_SCHEMA
from revscope.sources.tables import read_products, read_reviews

PRICE_STATISTICS = ["mean", "std", "min", "max", "median"]
REPORT_COLUMNS = ["question", "position", "key", "value"]


def _rows(df: DataFrame, question: str, position: Column, key: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(question).alias("question"),
        position.cast("bigint").alias("position"),
        key.cast("string").alias("key"),
        value.cast("double").alias("value"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Reviews reduced to one row per product id (null id included).

    Carries the row count, the missing cells of every column and the rating
    moments, so the three review-side answers (missing values, correlation,
    dangling ids) share one scan and one shuffle of the largest table.
    """
    y = nan_to_null("overall")
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(c)).alias(f"_m_{c}") for c in REVIEW_COLUMNS],
        F.count(y).alias("n"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.min(y).alias("ymin"),
        F.max(y).alias("ymax"),
    )


def _missing_from_rollup(rollup: DataFrame) -> DataFrame:
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).cast("bigint").alias("position"),
                F.sum(f"_m_{c}").alias("missing"),
            )
            for i, c in enumerate(REVIEW_COLUMNS)
        ]
    )
    totals = rollup.agg(F.sum("_rows").alias("rows"), cells.alias("cells"))
    return totals.select("rows", F.inline("cells")).select(
        "column_name",
        "position",
        F.try_divide(F.col("missing") * F.lit(100.0), F.col("rows")).alias("missing_percent"),
    )


def quality_report(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Q1-Q7 in long form: question, position, key, value."""
    rollup = review_rollup(reviews)
    keyed = rollup.where(F.col("asin").isNotNull())
    q1 = _missing_from_rollup(rollup)
    q2 = missing_percent(products, PRODUCT_COLUMNS)
    q3 = catalogue.correlation_from_moments(
        keyed.where(F.col("n") > 0).select("asin", "n", "sy", "syy", "ymin", "ymax"), products
    )
    q4 = catalogue.price_statistics(products)
    q5 = catalogue.super_category_counts(products)
    q6 = any_rows_flag(keyed.select("asin").join(catalogue.catalogue_asins(products), "asin", "left_anti"))
    q7 = any_rows_flag(catalogue.dangling_related_products(products))
    q4_long = q4.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("position"), F.lit(k).alias("key"), F.col(k).alias("value"))
                    for i, k in enumerate(PRICE_STATISTICS)
                ]
            )
        )
    )
    parts = [
        _rows(q1, "q1", F.col("position"), F.col("column_name"), round_half_even("missing_percent")),
        _rows(q2, "q2", F.col("position"), F.col("column_name"), round_half_even("missing_percent")),
        _rows(q3, "q3", F.lit(1), F.lit(None), round_half_even("correlation")),
        _rows(q4_long, "q4", F.col("position"), F.col("key"), F.col("value")),
        _rows(q5, "q5", F.col("position"), F.col("super_category"), F.col("product_count")),
        _rows(q6, "q6", F.lit(1), F.lit(None), F.col("flag")),
        _rows(q7, "q7", F.lit(1), F.lit(None), F.col("flag")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*REPORT_COLUMNS)


def report_document(report: DataFrame, runtime_seconds: float) -> DataFrame:
    """Render the long-form report as one JSON object (one row, column ``document``).

    q1, q2, q4 and q5 become objects in position order, q3 a number or null,
    q6 and q7 the integers 0 or 1, plus ``runtime`` in seconds. The document
    is assembled by one aggregation over the (small) report, not on the driver.
    """

    def entries(question: str) -> Column:
        picked = F.filter(F.col("all"), lambda e: e["question"] == question)
        # Structs sort by their first field, the position.
        return F.array_sort(picked)

    def as_map(question: str, integer: bool = False) -> Column:
        ordered = entries(question)
        def entry(e: Column) -> Column:
            value = e["value"].cast("bigint") if integer else e["value"]
            return F.struct(e["key"].alias("key"), value.alias("value"))

        values = F.transform(ordered, entry)
        return F.map_from_entries(values)

    def scalar(question: str, integer: bool = False) -> Column:
        v = F.get(entries(question), 0)["value"]
        return v.cast("int") if integer else v

    gathered = report.agg(
        F.collect_list(F.struct("position", "question", "key", "value")).alias("all")
    )
    doc = F.struct(
        as_map("q1").alias("q1"),
        as_map("q2").alias("q2"),
        scalar("q3").alias("q3"),
        as_map("q4").alias("q4"),
        as_map("q5", integer=True).alias("q5"),
        scalar("q6", integer=True).alias("q6"),
        scalar("q7", integer=True).alias("q7"),
        F.lit(float(runtime_seconds)).alias("runtime"),
    )
    return gathered.select(F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))


SUMMARY_KEYS = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
                ("p25", "25%"), ("p50", "50%"), ("p75", "75%"), ("max", "max")]


def summary_document(summary: DataFrame) -> DataFrame:
    """Render the reviewer summary as ``{measure: {count, mean, std, min, 25%, 50%, 75%, max}}``."""
    order = F.array_position(F.array(*[F.lit(m) for m in MEASURES]), F.col("column_name"))
    stats = F.struct(*[F.col(src).cast("double").alias(dst) for src, dst in SUMMARY_KEYS])
    rows = F.struct(order.alias("o"), F.col("column_name").alias("k"), stats.alias("v"))
    gathered = summary.agg(F.array_sort(F.collect_list(rows)).alias("all"))
    entries = F.transform(F.col("all"), lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value")))
    return gathered.select(F.to_json(F.map_from_entries(entries), {"ignoreNullFields": "false"}).alias("document"))


def write_document(document: DataFrame, path: str) -> None:
    """Write a one-row document as a single text file in folder ``path``."""
    document.coalesce(1).write.mode("overwrite").text(path)


# --------------------------------------------------------------------------
# Jobs: (spark, tables_dir) -> DataFrame
# --------------------------------------------------------------------------


def _timed_report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The seven answers, stored, and their document; runtime times the answers."""
    start = time.perf_counter()
    return _reported(read_reviews(spark, tables_dir), read_products(spark, tables_dir), start)


def _reported(reviews: DataFrame, products: DataFrame, start: float) -> tuple[DataFrame, DataFrame]:
    ensure_checkpoint_dir(reviews.sparkSession)
    report = cut_lineage(quality_report(reviews, products))
    return report, report_document(report, time.perf_counter() - start)


def _written_document(document: DataFrame, name: str) -> DataFrame:
    """The document as read back from its text file in a fresh scratch folder."""
    path = scratch_path(document.sparkSession, name)
    write_document(document, path)
    return document.sparkSession.read.text(path).withColumnRenamed("value", "document")


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven quality answers in long form, also written as one JSON document."""
    report, document = _timed_report(spark, tables_dir)
    write_document(document, scratch_path(spark, "quality-report"))
    return report


def reviewer_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviewer summary, also written as one JSON document."""
    summary = cut_lineage(reviewer_summary(read_reviews(spark, tables_dir)))
    write_document(summary_document(summary), scratch_path(spark, "reviewer-summary"))
    return summary


def report_json_document_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality report as one JSON document, written and read back."""
    return _written_document(_timed_report(spark, tables_dir)[1], "quality-report")


def summary_json_document_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviewer summary as one JSON document, written and read back."""
    return _written_document(summary_document(reviewer_summary(read_reviews(spark, tables_dir))), "reviewer-summary")


def run_quality_report(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Batch entry point: compute the report and write it as one JSON file."""
    write_document(_timed_report(spark, tables_dir)[1], out_path)


def run_reviewer_summary(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Batch entry point: summarise reviewer profiles and write one JSON file."""
    write_document(summary_document(reviewer_summary(read_reviews(spark, tables_dir))), out_path)


def run_quality_report_csv(spark: SparkSession, reviews_path: str, products_path: str, out_path: str) -> DataFrame:
    """The quality report straight from CSV files, written as one JSON file; returns the answers.

    Paths are files, folders or patterns. Each file is parsed once, by many tasks.
    """
    start = time.perf_counter()
    reviews = written(read_csv_records(spark, reviews_path, REVIEWS_SCHEMA), "csv-reviews")
    products = written(read_csv_records(spark, products_path, PRODUCTS_SCHEMA), "csv-products")
    report, document = _reported(reviews, products, start)
    write_document(document, out_path)
    return report


def run_reviewer_summary_csv(spark: SparkSession, reviews_path: str, out_path: str) -> DataFrame:
    """The reviewer summary straight from CSV files, written as one JSON file; returns its rows."""
    summary = cut_lineage(reviewer_summary(read_csv_records(spark, reviews_path, REVIEWS_SCHEMA)))
    write_document(summary_document(summary), out_path)
    return summary


# --------------------------------------------------------------------------
# Reference SQL for DuckDB over the same tables
# --------------------------------------------------------------------------


def _round(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


def _q_missing(question: str, sql: str, columns: list[str]) -> str:
    pos = " ".join(f"WHEN '{c}' THEN {i + 1}" for i, c in enumerate(columns))
    return (
        f"SELECT '{question}' AS question, CASE column_name {pos} END AS position, column_name AS key, "
        f"{_round('missing_percent')} AS value FROM ({sql})"
    )


QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _q_missing("q1", catalogue.MISSING_PERCENT_REVIEWS_SQL, REVIEW_COLUMNS),
        _q_missing("q2", catalogue.MISSING_PERCENT_PRODUCTS_SQL, PRODUCT_COLUMNS),
        f"SELECT 'q3', 1, NULL, {_round('correlation')} FROM ({catalogue.PRICE_RATING_CORRELATION_SQL})",
        *[
            f"SELECT 'q4', {i + 1}, '{k}', {k} FROM ({catalogue.PRICE_STATISTICS_SQL})"
            for i, k in enumerate(PRICE_STATISTICS)
        ],
        f"SELECT 'q5', position, super_category, product_count FROM ({catalogue.SUPER_CATEGORY_COUNTS_SQL})",
        f"SELECT 'q6', 1, NULL, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM ({catalogue.DANGLING_REVIEW_PRODUCTS_SQL})",
        f"SELECT 'q7', 1, NULL, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM ({catalogue.DANGLING_RELATED_PRODUCTS_SQL})",
    ]
)
