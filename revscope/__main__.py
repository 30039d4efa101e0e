"""Command line: run one job over a tables folder and write its result.

    python -m revscope list
    python -m revscope run reviewer_summary /data/shop /out/reviewer_summary
    python -m revscope run quality_report /data/shop /out/report --format json
    python -m revscope quality-report-csv /data/reviews.csv /data/products.csv /out/report
    python -m revscope reviewer-summary-csv /data/reviews.csv /out/summary

Results are written with Spark (Parquet by default, or JSON lines or CSV);
the session comes from ``SparkSession.builder``, so cluster settings are taken
from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revscope.plans import approximate, catalogue, curated, exports, extracts, models, opinions
from revscope.plans import related_graph, report, reviewers, reviews
from revscope.sources.csv_io import write_csv
from revscope.streaming import incremental

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "reviewer_summary": report.reviewer_summary_job,
    "reviewer_profiles": reviewers.reviewer_profiles_job,
    "reviewer_profiles_calendar": reviewers.reviewer_profiles_calendar_job,
    "reviewer_profiles_suffix": reviewers.reviewer_profiles_suffix_job,
    "reviewer_helpfulness": reviewers.reviewer_helpfulness_job,
    "reviewer_tenure": reviewers.reviewer_tenure_job,
    "reviewer_cohorts": reviewers.reviewer_cohorts_job,
    "quality_report": report.quality_report_job,
    "report_json_document": report.report_json_document_job,
    "summary_json_document": report.summary_json_document_job,
    "missing_percent_reviews": catalogue.missing_percent_reviews_job,
    "missing_percent_products": catalogue.missing_percent_products_job,
    "price_statistics": catalogue.price_statistics_job,
    "price_rating_correlation": catalogue.price_rating_correlation_job,
    "super_category_counts": catalogue.super_category_counts_job,
    "dangling_review_products": catalogue.dangling_review_products_job,
    "dangling_related_products": catalogue.dangling_related_products_job,
    "related_edges": catalogue.related_edges_job,
    "brand_stats": catalogue.brand_stats_job,
    "category_rating_stats": catalogue.category_rating_stats_job,
    "product_rating_stats": reviews.product_rating_stats_job,
    "top_products_by_reviews": reviews.top_products_by_reviews_job,
    "yearly_review_counts": reviews.yearly_review_counts_job,
    "duplicate_reviews": reviews.duplicate_reviews_job,
    "bad_review_dates": reviews.bad_review_dates_job,
    "reviews_csv_load": exports.reviews_csv_load_job,
    "products_csv_load": exports.products_csv_load_job,
    "csv_rejects": exports.csv_rejects_job,
    "clean_review_table": curated.clean_review_table_job,
    "catalogue_refresh": curated.catalogue_refresh_job,
    "csv_header_problems": exports.csv_header_problems_job,
    "csv_column_types": exports.csv_column_types_job,
    "linked_subset": extracts.linked_subset_job,
    "dangling_key_estimates": approximate.dangling_key_estimates_job,
    "adjusted_product_ratings": opinions.adjusted_product_ratings_job,
    "low_rating_words": opinions.low_rating_words_job,
    "review_subset_by_reviewer": extracts.review_subset_by_reviewer_job,
    "related_components": related_graph.related_components_job,
    "related_pagerank": related_graph.related_pagerank_job,
    "approx_distinct_reviewers_per_product": approximate.approx_distinct_reviewers_per_product_job,
    "co_reviewed_product_pairs": approximate.co_reviewed_product_pairs_job,
    "frequent_products_approx": approximate.frequent_products_approx_job,
    "review_rating_from_text": models.review_rating_from_text_job,
    "product_recommendations_factorized": models.product_recommendations_factorized_job,
    "reviewer_profiles_stream": incremental.reviewer_profiles_stream_job,
    "daily_reviews_stream": incremental.daily_reviews_stream_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revscope", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("out")
    run.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")
    files = sub.add_parser("quality-report-csv", help="write the quality report of CSV files as JSON")
    files.add_argument("reviews")
    files.add_argument("products")
    files.add_argument("out")
    files = sub.add_parser("reviewer-summary-csv", help="write the reviewer summary of CSV files as JSON")
    files.add_argument("reviews")
    files.add_argument("out")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"revscope-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command == "quality-report-csv":
        report.run_quality_report_csv(spark, args.reviews, args.products, args.out)
        return 0
    if args.command == "reviewer-summary-csv":
        report.run_reviewer_summary_csv(spark, args.reviews, args.out)
        return 0
    result = JOBS[args.job](spark, args.tables_dir)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        getattr(result.write.mode("overwrite"), args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
