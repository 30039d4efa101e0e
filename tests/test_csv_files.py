"""CSV files read in many splits, and the jobs that start from such files."""

from __future__ import annotations

import csv
import json
import random

import pytest

from revscope.__main__ import main
from revscope.sources.csv_files import read_csv_lines, read_csv_records
from revscope.sources.schemas import REVIEW_COLUMNS, REVIEWS_SCHEMA


def write_reviews(path, n: int) -> list[tuple]:
    """Reviews with quoted newlines, quotes and commas, all made up for these tests."""
    rng = random.Random(n)
    rows = []
    for i in range(n):
        text = "".join(rng.choice(["word ", "\n", '"', ",", "é", "\n\n"]) for _ in range(rng.randrange(1, 30))) + "."
        rows.append((f"A{i % 7}", f"P{i % 5}", "Name", f"[{i % 3}, 3]", text, float(i % 5 + 1), "head", 1300000000 + i, "03 7, 2011"))
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([REVIEW_COLUMNS, *rows])
    return rows


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_splits):
    rows = write_reviews(tmp_path / "reviews.csv", 400)
    path = str(tmp_path / "reviews.csv")
    assert spark.read.text(path).rdd.getNumPartitions() >= 5
    lines = [(r.line_no, r.line_text) for r in read_csv_lines(spark, path).collect()]
    assert sorted(lines) == list(enumerate((tmp_path / "reviews.csv").read_text("utf-8").split("\n")[:-1], 1))
    found = read_csv_records(spark, path, REVIEWS_SCHEMA).collect()
    assert sorted(tuple(r) for r in found) == sorted(rows)


def test_jobs_take_csv_paths(spark, tmp_path, small_splits):
    write_reviews(tmp_path / "reviews.csv", 50)
    products = "asin,salesRank,imUrl,categories,title,description,price,related,brand\nP0,,,\"[['Books']]\",t,,5.0,\"{'also_bought': ['P1']}\",\nP1,,,\"[['Toys']]\",,,7.0,,\n"
    (tmp_path / "products.csv").write_text(products)
    assert main(["reviewer-summary-csv", str(tmp_path / "reviews.csv"), str(tmp_path / "summary")]) == 0
    summary = json.loads(spark.read.text(str(tmp_path / "summary")).first().value)
    assert summary["number_products_rated"]["count"] == 7 and summary["number_products_rated"]["max"] == 8
    assert main(["quality-report-csv", str(tmp_path / "reviews.csv"), str(tmp_path / "products.csv"), str(tmp_path / "report")]) == 0
    report = json.loads(spark.read.text(str(tmp_path / "report")).first().value)
    assert report["q4"]["mean"] == 6.0 and report["q5"] == {"Books": 1, "Toys": 1} and (report["q6"], report["q7"]) == (1, 0)
