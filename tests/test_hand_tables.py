"""Hand-sized tables with known answers, including odd rows and empty input."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from revscope.functions import columns as C
from revscope.functions import literals as L
from revscope.operators.integrity import any_rows_flag, dangling_keys
from revscope.operators.profiling import describe_numeric, missing_percent
from revscope.plans import catalogue, report, reviewers
from revscope.sources.schemas import PRODUCTS_SCHEMA, REVIEWS_SCHEMA

REVIEWS = [
    ("U1", "P1", None, "[2, 3]", None, 5.0, None, 1252800000, "09 13, 2009"),
    ("U1", "P2", None, "[0, 0]", None, 3.0, None, 1388880000, "01 5, 2014"),
    ("U2", "P1", None, "(1, 4)", None, 4.0, None, 1387584000, "12 21, 2013"),
    ("U2", None, None, "[0, 1]", None, None, None, 1388880000, "unknown"),
    ("U3", "P9", None, None, None, 1.0, None, 1252800000, "09 13, 2009"),
    (None, "P3", None, "[7, 7]", None, 2.0, None, 1252800000, "09 13, 2009"),
]

PRODUCTS = [
    ("P1", None, None, "[['Books', 'Poetry'], ['Toys']]", None, None, 10.0, "{'also_viewed': ['P2', 'P8']}", None),
    ("P2", None, None, "['Books', 'Travel']", None, None, 20.0, "{'also_viewed': ['P1'], 'bought_after': ['P3']}", None),
    ("P3", None, None, '[["Kid\'s Toys, Games"]]', None, None, 40.0, "{}", None),
    ("P4", None, None, "[[]]", None, None, None, None, None),
    ("P5", None, None, None, None, None, 0.0, None, None),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(REVIEWS, REVIEWS_SCHEMA)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_profiles_under_each_year_rule(reviews):
    assert rows(reviewers.reviewer_profiles(reviews)) == [
        ("U1", 2, 4.0, 2009, 2, 3),
        ("U2", 1, 4.0, 2014, 1, 5),
        ("U3", 1, 1.0, 2009, 0, 0),
    ]
    for rule in ("calendar", "suffix"):
        got = {r.reviewerID: r.reviewing_since for r in reviewers.reviewer_profiles(reviews, rule).collect()}
        assert got == {"U1": 2009, "U2": 2013, "U3": 2009}


def test_aligned_measures_equal_one_pass(reviews):
    assert rows(reviewers.reviewer_measures_aligned(reviews)) == rows(reviewers.reviewer_profiles(reviews))


def test_year_rules_edges(spark):
    df = spark.createDataFrame([(-1,), (1387497600,), (1387584000,)], "e long")
    assert [r[0] for r in df.select(C.year_from_epoch("e")).collect()] == [1969, 2013, 2014]
    t = spark.createDataFrame([("02 30, 2014",), ("2011-02-30",), ("13 45, 2010",), ("1 5, 2014",)], "t string")
    got = t.select(C.year_from_date_text("t"), C.year_from_suffix("t")).collect()
    assert [tuple(r) for r in got] == [(None, 2014), (None, None), (None, 2010), (2014, 2014)]


def test_vote_pairs(spark):
    df = spark.createDataFrame([("[1]",), ("[]",), ("junk",), ("(3, 4)",), ("[5,6,7]",), (None,)], "h string")
    a, b = L.vote_pair("h")
    assert [tuple(r) for r in df.select(a, b).collect()] == [
        (1, None), (None, None), (None, None), (3, 4), (5, 6), (None, None)
    ]


def test_rounding_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (-0.001,)], "x double")
    got = [r[0] for r in df.select(C.round_half_even("x")).collect()]
    assert got == [0.12, 0.55, 1.01, 0.0]
    assert all(math.copysign(1.0, v) == 1.0 for v in got)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int")
    r = describe_numeric(df, ["v"]).first()
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25)
    assert r["count"] == 4 and r.std == pytest.approx(1.2909944, 1e-6)


def test_missing_percent_of_products(products):
    got = {r.column_name: r.missing_percent for r in missing_percent(products).collect()}
    assert got["asin"] == 0.0 and got["price"] == 20.0
    assert got["categories"] == 20.0 and got["related"] == 40.0


def test_correlations(reviews, products):
    per_review = catalogue.price_rating_correlation(reviews, products).first()
    assert per_review.pairs == 4 and per_review.correlation == pytest.approx(-0.912871, abs=1e-6)
    per_product = catalogue.price_rating_correlation_by_product(reviews, products).first()
    assert per_product.correlation == pytest.approx(-0.953821, abs=1e-6)
    same = catalogue.price_rating_correlation(reviews, products, grain="product").first()
    assert same.correlation == per_product.correlation


def test_correlation_undefined_is_null(spark):
    r = spark.createDataFrame([("U", "P1", None, None, None, 3.0, None, 0, None),
                               ("U", "P2", None, None, None, 4.0, None, 0, None)], REVIEWS_SCHEMA)
    p = spark.createDataFrame([("P1", None, None, None, None, None, 5.0, None, None),
                               ("P2", None, None, None, None, None, 5.0, None, None)], PRODUCTS_SCHEMA)
    assert catalogue.price_rating_correlation(r, p).first().correlation is None
    assert catalogue.price_rating_correlation(r.limit(1), p).first().correlation is None


def test_price_statistics(products):
    s = catalogue.price_statistics(products).first()
    assert s.mean == 17.5 and s.min == 0.0 and s.max == 40.0 and s.median == 15.0
    assert s.std == pytest.approx(17.078251, abs=1e-6)


def test_super_categories(products):
    got = [tuple(r) for r in catalogue.super_category_counts(products).orderBy("position").collect()]
    assert got == [("Books", 2, 1), ("Kid's Toys, Games", 1, 2)]


def test_dangling_and_unreferenced(reviews, products):
    assert rows(catalogue.dangling_review_products(reviews, products)) == [("P9", 1)]
    assert rows(catalogue.dangling_related_products(products)) == [("P8", 1)]
    assert rows(catalogue.unreferenced_products(products)) == [("P4",), ("P5",)]


def test_dangling_flag_both_ways(spark):
    a = spark.createDataFrame([(1, 21), (2, 32), (3, 1)], "ID int, X int")
    b = spark.createDataFrame([(1, 4), (3, 5)], "ID int, Y int")
    assert any_rows_flag(dangling_keys(a, "ID", b, "ID")).first()[0] == 1
    assert any_rows_flag(dangling_keys(b, "ID", a, "ID")).first()[0] == 0
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert rows(dangling_keys(child, "k", parent, "k")) == [(2, 1)]
    equal_counts = spark.createDataFrame([(1,), (3,)], "k int")
    assert any_rows_flag(dangling_keys(spark.createDataFrame([(1,), (2,)], "k int"), "k", equal_counts, "k")).first()[0] == 1


def test_empty_tables(spark):
    empty_r = spark.createDataFrame([], REVIEWS_SCHEMA)
    empty_p = spark.createDataFrame([], PRODUCTS_SCHEMA)
    assert any_rows_flag(catalogue.dangling_review_products(empty_r, empty_p)).first()[0] == 0
    assert all(r.missing_percent is None for r in missing_percent(empty_p).collect())
    assert catalogue.price_statistics(empty_p).first().mean is None


def test_report_and_documents(reviews, products):
    rep = report.quality_report(reviews, products)
    got = {(r.question, r.position): (r.key, r.value) for r in rep.collect()}
    assert got[("q3", 1)] == (None, -0.91)
    assert got[("q6", 1)] == (None, 1.0) and got[("q7", 1)] == (None, 1.0)
    assert got[("q5", 1)] == ("Books", 2.0)
    doc = json.loads(report.report_document(rep, 1.5).first().document)
    assert list(doc["q5"].items()) == [("Books", 2), ("Kid's Toys, Games", 1)]
    assert doc["q6"] == 1 and doc["q3"] == -0.91 and doc["runtime"] == 1.5
    assert doc["q4"] == {"mean": 17.5, "std": pytest.approx(17.078251, abs=1e-6), "min": 0.0, "max": 40.0, "median": 15.0}
    summary = json.loads(report.summary_document(reviewers.reviewer_summary(reviews)).first().document)
    assert list(summary) == reviewers.MEASURES
    assert summary["number_products_rated"]["count"] == 3
    assert summary["avg_ratings"]["50%"] == 4.0
    assert set(summary["total_votes"]) == {"count", "mean", "std", "min", "25%", "50%", "75%", "max"}


def test_one_reviewer_summary_has_null_std(spark):
    one = spark.createDataFrame([REVIEWS[0]], REVIEWS_SCHEMA)
    summary = json.loads(report.summary_document(reviewers.reviewer_summary(one)).first().document)
    assert summary["avg_ratings"]["std"] is None


def test_related_edges_strict(spark):
    p = spark.createDataFrame([("P1", None, None, None, None, None, None, "not a dict", None)], PRODUCTS_SCHEMA)
    assert catalogue.related_edges(p).count() == 0
    with pytest.raises(Exception):
        catalogue.related_edges(p, strict=True).collect()


def test_sales_rank_best_seller(spark):
    p = spark.createDataFrame(
        [
            ("B", "{'Toys': 5}", None, None, None, None, None, None, None),
            ("A", "{'Toys': 5, 'Books': 9}", None, None, None, None, None, None, None),
            ("C", '{"Kid\'s": 1}', None, None, None, None, None, None, None),
            ("D", "junk", None, None, None, None, None, None, None),
        ],
        PRODUCTS_SCHEMA,
    )
    assert rows(catalogue.sales_rank_entries(p)) == [("Books", 9, "A", 1), ("Kid's", 1, "C", 1), ("Toys", 5, "A", 2)]


def test_results_do_not_depend_on_partitioning(reviews):
    base = rows(reviewers.reviewer_profiles(reviews))
    for n in (1, 3, 7):
        assert rows(reviewers.reviewer_profiles(reviews.repartition(n))) == base


def test_missing_mask_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(float("nan"), ""), (1.0, None)], "overall double, summary string")
    got = [tuple(r) for r in df.select(C.is_missing("overall"), C.is_missing("summary")).collect()]
    assert got == [(True, False), (False, True)]


def test_head_and_subset(spark, reviews):
    from revscope.plans import extracts

    head = [tuple(r) for r in extracts.review_head(reviews, n=4).orderBy("position").collect()]
    assert head == [(1, "U1"), (2, "U1"), (3, "U2"), (4, "U2")]
    parts = [extracts.review_subset(reviews, buckets=3, index=i) for i in range(3)]
    total = sum(p.count() for p in parts)
    assert total == len(REVIEWS)
    ids = [set(r.reviewerID for r in p.collect()) for p in parts]
    assert all(not (ids[i] & ids[j]) for i in range(3) for j in range(i + 1, 3))
    assert reviews.select(F.count("*")).first()[0] == 6
