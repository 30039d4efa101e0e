"""Cleaned reviews, catalogue refresh, header checks, adjusted ratings and word ratios."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pytest

from revscope.functions import literals as L
from revscope.plans import curated, opinions
from revscope.sources.schemas import PRODUCT_COLUMNS, PRODUCTS_SCHEMA, REVIEWS_SCHEMA

NAN = float("nan")


def _reviews(spark, rows):
    """Reviews from (reviewer, product, text, rating, seconds)."""
    return spark.createDataFrame([(u, p, None, "[1, 2]", text, stars, None, at, None) for u, p, text, stars, at in rows], REVIEWS_SCHEMA)


def _product(asin, categories=None, price=None, title=None):
    return (asin, None, None, categories, title, None, price, None, None)


def test_clean_reviews_keep_each_distinct_review_once(spark):
    rows = [("U1", "P1", "a", NAN, 0), ("U1", "P1", "a", NAN, 0), ("U1", "P1", "b", 5.0, None), ("U2", None, None, 1.0, 86400), ("U2", "P9", "", 1.0, 86400)]
    products = [_product("P1", "[['Toys']]", 3.0), _product("P1", "[['Books']]", NAN), _product(None, "[['Odd']]", 1.0)]
    got = curated.clean_reviews(_reviews(spark, rows), spark.createDataFrame(products, PRODUCTS_SCHEMA))
    keep = ["reviewerID", "asin", "reviewText", "overall", "helpful_votes", "total_votes", "review_date", "in_catalogue", "super_category", "price"]
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    assert sorted((tuple(r) for r in got.select(keep).collect()), key=str) == sorted([
        ("U1", "P1", "a", None, 1, 2, first, True, "Books", 3.0),
        ("U1", "P1", "b", 5.0, 1, 2, None, True, "Books", 3.0),
        ("U2", None, None, 1.0, 1, 2, second, False, None, None),
        ("U2", "P9", "", 1.0, 1, 2, second, False, None, None),
    ], key=str)


def test_clean_table_has_every_distinct_review(spark, odd):
    reviews = spark.read.parquet(os.path.join(odd, "user_reviews.parquet"))
    assert curated.clean_review_table_job(spark, odd).count() == reviews.distinct().count()


def test_clean_reviews_shuffle_their_texts_once(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        cleaned = curated.clean_reviews(_reviews(spark, [("U1", "P1", "a", 5.0, 0)]), spark.createDataFrame([_product("P1")], PRODUCTS_SCHEMA))
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    # One for the reviews, two for the catalogue: by product, then by product and slice.
    assert plan.count("Exchange hashpartitioning") == 3


def test_refresh_takes_the_last_record_and_is_repeatable(spark):
    products = spark.createDataFrame([_product("P1", title="old"), _product("P1", title="older"), _product("P2"), _product("P2"), _product(None)], PRODUCTS_SCHEMA)
    exported = [("f2", 3, *_product("P1", title="new")), ("f1", 9, *_product("P1", title="mid")), ("f2", 2, *_product("P3")), ("f2", 4, *_product(None))]
    exported = spark.createDataFrame(exported, "file_name string, line_no long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PRODUCTS_SCHEMA))
    once = curated.refreshed_catalogue(products, exported)
    got = sorted(((r.asin, r.title, r.change) for r in once.collect()), key=str)
    assert got == sorted([("P1", "new", "replaced"), ("P2", None, "kept"), ("P2", None, "kept"), ("P3", None, "added"), (None, None, "kept")], key=str)
    twice = curated.refreshed_catalogue(once.select(PRODUCT_COLUMNS), exported).drop("change")
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.drop("change").collect()))


def test_literals_with_trailing_text_or_escapes(spark):
    df = spark.createDataFrame([("[['A']] junk", "{'a': ['X']} junk"), (r"[['caf\xe9']]", r"{'a': ['\xe9']} ")], "c string, r string")
    got = df.select(L.super_category("c").alias("c"), L.related_map("r").alias("r")).collect()
    assert [tuple(r) for r in got] == [(None, None), ("café", {"a": ["é"]})]


def test_adjusted_ratings_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(7)
    # Made-up ratings: one product with a third of them, one very active reviewer.
    rows = [(f"U{u}", f"P{p}", None, float(s), 0) for u, p, s in zip(rng.integers(0, 40, 600), np.where(rng.random(600) < 0.33, 0, rng.integers(0, 25, 600)), rng.integers(1, 6, 600))]
    rows += [("U0", f"P{p}", None, 1.0, 0) for p in range(25)]
    odd = [(None, "P0", None, 5.0, 0), ("U1", None, None, 5.0, 0), ("U1", "P0", None, NAN, 0), ("U1", "P0", None, None, 0)]
    got = {r.asin: r for r in opinions.adjusted_product_ratings(_reviews(spark, rows + odd)).collect()}
    users, items = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(users) + len(items)))
    for i, r in enumerate(rows):
        design[i, users.index(r[0])] = design[i, len(users) + items.index(r[1])] = 1
    stars = np.array([r[3] for r in rows])
    offsets = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    assert set(got) == set(items)
    for i, item in enumerate(items):
        mine = stars[[r[1] == item for r in rows]]
        assert got[item].ratings == len(mine) and got[item].mean_rating == pytest.approx(mine.mean())
        assert got[item].adjusted_rating == pytest.approx(stars.mean() + offsets[len(users) + i], abs=1e-8)


def test_only_products_with_many_ratings_are_split(spark):
    rows = [(f"U{i}", "hot") for i in range(300)] + [(f"U{i}", f"P{i}") for i in range(1200)]
    pairs = spark.createDataFrame(rows, "reviewerID string, asin string").selectExpr("*", "1L AS weight")
    large = opinions._large(pairs, "asin")
    assert [tuple(r) for r in large.collect()] == [("hot", opinions.SLICES)]
    used = opinions._sliced(pairs, large, "asin", "reviewerID").select("asin", "slice").distinct().collect()
    assert {r.slice for r in used if r.asin != "hot"} == {0}
    assert len({r.slice for r in used if r.asin == "hot"}) == opinions.SLICES
    ones = pairs.selectExpr("asin", "1D AS value").distinct()
    sums = opinions._weighted_sums(opinions._sliced(pairs, large, "asin", "reviewerID"), large, ones, "asin", "reviewerID")
    assert {r.reviewerID: r.value for r in sums.collect()} == {f"U{i}": 2.0 if i < 300 else 1.0 for i in range(1200)}


def test_adjusted_ratings_of_equal_or_no_ratings(spark):
    same = opinions.adjusted_product_ratings(_reviews(spark, [("U1", "P1", None, 4.0, 0), ("U2", "P2", None, 4.0, 0)]))
    assert {(r.mean_rating, r.adjusted_rating) for r in same.collect()} == {(4.0, 4.0)}
    assert opinions.adjusted_product_ratings(_reviews(spark, [])).count() == 0


def test_word_ratios(spark):
    rows = [("U", "P", "Bad bad É1x", 1.0, 0), ("U", "P", "good", 4.0, 0), ("U", "P", "", 5.0, 0), ("U", "P", "so-so", 3.0, 0), ("U", "P", "lost", NAN, 0), ("U", "P", None, 1.0, 0)]
    got = {r.word: (r.low_reviews, r.high_reviews, r.ratio) for r in opinions.low_rating_words(_reviews(spark, rows)).collect()}
    only_low = (1, 0, pytest.approx((2 / 2) / (1 / 3)))
    assert got == {"bad": only_low, "é": only_low, "x": only_low, "good": (0, 1, pytest.approx((1 / 2) / (2 / 3)))}


def test_word_ratios_match_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW user_reviews AS SELECT * FROM read_parquet('{odd}/user_reviews.parquet')")
    want = {r[0]: r[1:3] for r in con.sql(opinions.LOW_RATING_WORDS_SQL).fetchall()}
    assert {r.word: (r.low_reviews, r.high_reviews) for r in opinions.low_rating_words_job(spark, odd).collect()} == want
