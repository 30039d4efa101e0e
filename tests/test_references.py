"""References between reviews and catalogue: literal texts, linked subsets, estimates, file profiles."""

from __future__ import annotations

import ast
import random

from revscope.functions import literals as L
from revscope.operators.profiling import refresh_missing_profile
from revscope.operators.subsets import md5_bucket
from revscope.plans.catalogue import dangling_related_products, dangling_review_products
from revscope.plans.extracts import linked_subset
from revscope.plans.reviewers import align_by_key
from revscope.sources.schemas import REVIEWS_SCHEMA
from revscope.sources.tables import read_products, read_reviews


def test_related_text_is_one_dict_and_nothing_else(spark):
    texts = ["{'a':['x'],'a':['y']}", "{'a':['x']} {'b':['z']}", "{'a':['x']} x}", "{}", " {\"a\": ['it\\'s', \"q\"] , 'b':[]} ", "{'a':['x']", None]
    rng = random.Random(4)
    texts += ["".join(rng.choice(["{", "}", "[", "]", "'a'", "'b'", ":", ",", " ", "'c':['d']"]) for _ in range(rng.randrange(1, 9))) for _ in range(3000)]
    found = spark.createDataFrame([(t,) for t in texts], "related string").select("related", L.related_map("related").alias("m")).collect()
    for r in found:
        try:
            value = ast.literal_eval((r.related or "").strip())
        except (SyntaxError, ValueError, TypeError):
            value = None
        if isinstance(value, dict) and ",]" not in r.related.replace(" ", "") and ",}" not in r.related.replace(" ", ""):
            if all(isinstance(k, str) and isinstance(v, list) and all(isinstance(x, str) for x in v) for k, v in value.items()):
                assert r.m == value, r.related
        elif not isinstance(value, dict):
            assert r.m is None, r.related


def test_categories_and_ranks_are_whole_texts(spark):
    row = spark.sql("""SELECT "[['a']] x]" AS categories, "{'a':1}, {'b':2}" AS salesRank, "[['Arts & Crafts', 'x'], ['y']]" AS good""")
    found = row.select(L.super_category("categories"), L.sales_rank_map("salesRank"), L.super_category("good")).first()
    assert tuple(found) == (None, None, "Arts & Crafts")


def test_long_related_texts_decode(spark):
    ids = [f"B{i:09d}" for i in range(20000)]
    row = spark.createDataFrame([(str({"also_viewed": ids}),)], "related string").select(L.related_map("related").alias("m")).first()
    assert row.m == {"also_viewed": ids}


def test_linked_subset_is_whole(spark, odd):
    reviews, products = read_reviews(spark, odd), read_products(spark, odd)
    kept, rows, ids = linked_subset(reviews, products, buckets=20)
    lowest = reviews.where("reviewerID IS NOT NULL").select(md5_bucket("reviewerID", 20).alias("b")).agg({"b": "min"}).first()[0]
    chosen = reviews.where("reviewerID IS NOT NULL").where(md5_bucket("reviewerID", 20) == lowest)
    assert kept.count() == chosen.count() > 0 and kept.exceptAll(chosen.select(*kept.columns)).count() == 0
    named = {r.asin for r in dangling_review_products(kept, rows).collect()}
    assert named <= {r.asin for r in dangling_review_products(reviews, products).collect()}
    catalogue = {r.asin for r in products.collect()}
    found = ids.collect()
    assert len(found) == len({r.asin for r in found}) and sum(r.catalogue_rows for r in found) == rows.count()
    assert all((r.catalogue_rows == 0) == (r.asin not in catalogue) for r in found)


def test_aligning_groups_once(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, a int")
    b = spark.createDataFrame([("y", 3.0), ("z", None)], "k string, b double")
    both = align_by_key([a, b], "k")
    assert sorted(tuple(r) for r in both.collect()) == [("x", 1, None), ("y", 2, 3.0), ("z", None, None)]
    assert both._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 2


def test_profile_reads_new_files_only(spark, tmp_path):
    row = [None if f.name in ("asin", "reviewText") else 1 if f.dataType.typeName() == "long" else 1.0 if f.dataType.typeName() == "double" else "x" for f in REVIEWS_SCHEMA]
    table, profile = str(tmp_path / "t"), str(tmp_path / "p")
    for n in (3, 4):
        spark.createDataFrame([row] * n, REVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(table)
        found = refresh_missing_profile(spark, table, REVIEWS_SCHEMA, profile)
    again = refresh_missing_profile(spark, table, REVIEWS_SCHEMA, profile)
    assert found.count() == again.count() == 18
    assert sorted((r.rows, r.missing) for r in again.where("column_name = 'asin'").collect()) == [(3, 3), (4, 4)]
    assert len(spark.read.parquet(profile).select("source_file").distinct().collect()) == 2
