"""Physical plans: pruned scans, pushed filters, shuffle counts, no Python evaluation."""

from __future__ import annotations

import re

from revscope.plans import catalogue, reviewers
from revscope.sources.schemas import PRODUCTS_SCHEMA, REVIEWS_SCHEMA
from revscope.sources.tables import read_products, read_reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profiles_prune_and_shuffle_once(spark, sf001):
    df = reviewers.reviewer_profiles(read_reviews(spark, sf001))
    plan = _plan(df)
    assert "reviewText" not in plan and "reviewerName" not in plan and "summary" not in plan
    assert "IsNotNull(reviewerID)" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_missing_profile_scans_once(spark, sf001):
    df = catalogue.missing_percent(read_products(spark, sf001))
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan


def test_correlation_aggregates_reviews_before_the_join(spark, sf001):
    df = catalogue.price_rating_correlation(read_reviews(spark, sf001), read_products(spark, sf001))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    # The review side reaches the join already grouped by product id.
    assert "Aggregate [asin" in plan[join_at:]


def _table(spark, schema, columns, rows):
    named = [dict(zip(columns, r, strict=True)) for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in named], schema)


def test_in_degree_shuffles_sources_of_repeated_ids_only(spark):
    related = [
        ("P1", "{'also_viewed': ['P2', 'P3', 'P2']}"),
        ("P4", "{'also_viewed': ['P2']}"),
        ("P4", "{'also_viewed': ['P2']}"),
        ("P4", "{'also_viewed': ['P2', 'P1'], 'also_bought': ['P2']}"),
        (None, "{'also_viewed': ['P2', 'P8', 'P8']}"),
        ("P5", "{'also_viewed': [null, null]}"),
        ("P6", None),
        ("P7", "{}"),
    ]
    products = _table(spark, PRODUCTS_SCHEMA, ("asin", "related"), related)
    degrees = catalogue.related_in_degree(products)
    assert {tuple(r) for r in degrees.collect()} == {
        ("P2", "also_viewed", 6, 2, False),
        ("P2", "also_bought", 1, 1, False),
        ("P3", "also_viewed", 1, 1, False),
        ("P1", "also_viewed", 1, 1, True),
        ("P8", "also_viewed", 2, 0, False),
        (None, "also_viewed", 2, 1, False),
    }
    keys = re.findall(r"hashpartitioning\((related_asin.*?), \d+\), ENSURE", _plan(degrees))
    assert keys and not any(re.search(r", asin#\d+$", k) for k in keys)
    assert catalogue.related_in_degree(products.limit(0)).collect() == []


def test_category_ratings_shuffle_each_reviewer_once_before_the_join(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "LARGE_SHARE", 2, raising=False)  # P1 has more than half of the reviews
    reviews = [(f"R{i}", "P1", 4.0) for i in range(20)] + [("R0", "P1", 4.0), ("R0", "P2", 1.0), ("R99", "P2", None)]
    reviews += [(None, "P2", float("nan")), (None, "P3", 2.0), ("R1", None, 5.0), ("R1", "P9", 5.0), ("R1", "P4", 5.0)]
    reviews = _table(spark, REVIEWS_SCHEMA, ("reviewerID", "asin", "overall"), reviews)
    categories = [("P1", "[['Books']]"), ("P1", "[['Books']]"), ("P1", "[['Toys']]"), ("P2", "[['Books', 'Poetry']]")]
    categories += [("P3", "[['Music']]"), ("P4", None), (None, "[['Books']]"), ("P5", "[['Games']]")]
    products = _table(spark, PRODUCTS_SCHEMA, ("asin", "categories"), categories)
    stats = catalogue.category_rating_stats(reviews, products)
    assert {tuple(r) for r in stats.collect()} == {
        ("Books", 24, 21, 2, 85 / 22),
        ("Toys", 21, 20, 1, 4.0),
        ("Music", 1, 0, 1, 2.0),
    }
    assert not re.search(r"hashpartitioning\(asin#\d+, reviewerID#", _plan(stats))
    assert catalogue.category_rating_stats(reviews.limit(0), products).collect() == []
