"""Column decoders against plain-Python readings of random texts."""

from __future__ import annotations

import random

import pytest

from revscope.functions import columns as C
from revscope.functions import literals as L
from revscope.operators.profiling import missing_counts
from revscope.sources.schemas import REVIEW_COLUMNS
from revscope.sources.tables import read_reviews


def _py_int_list(text):
    """Brute force: brackets that match, comma-separated integers, spaces allowed."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if len(t) < 2 or (t[0], t[-1]) not in (("[", "]"), ("(", ")")):
        return None
    inner = t[1:-1]
    if inner.strip(" \t\n\r\f\v") == "":
        return []
    parts = inner.split(",")
    if parts[-1].strip(" \t\n\r\f\v") == "" and len(parts) > 1:
        parts = parts[:-1]
    out = []
    for p in parts:
        s = p.strip(" \t\n\r\f\v")
        body = s[1:] if s[:1] in "+-" else s
        if not body or not body.isascii() or not body.isdigit():
            return None
        v = int(s)
        out.append(v if -(2**63) <= v < 2**63 else None)
    return out


def _random_pair(rng):
    pieces = [rng.choice(["[", "(", "", " ["]), " " * rng.randint(0, 2)]
    for i in range(rng.randint(0, 4)):
        if i:
            pieces.append(rng.choice([",", ", ", " ,", ",,", ";"]))
        pieces.append(rng.choice([str(rng.randint(-3, 40)), "x", "", "1.5", "99999999999999999999", "+7"]))
    pieces.append(rng.choice(["", ","]))
    pieces.append(rng.choice(["]", ")", "", "] "]))
    return "".join(pieces)


def test_vote_lists_match_brute_force(spark):
    rng = random.Random(11)
    texts = [_random_pair(rng) for _ in range(600)] + ["n/a", "[]", "()", "[ ]", None, "[1, 2]\n"]
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    got = [r[0] for r in df.select(L.int_list("h")).collect()]
    for text, value in zip(texts, got):
        assert value == _py_int_list(text), text


def test_review_dates_match_python(spark):
    import datetime as dt

    rng = random.Random(5)
    texts = []
    for _ in range(400):
        y, m, d = rng.randint(1995, 2015), rng.randint(0, 13), rng.randint(0, 32)
        texts.append(rng.choice([f"{m:02d} {d}, {y}", f"{m} {d}, {y}", f"{y}-{m:02d}-{d:02d}", f" {m} {d}, {y} ", "unknown", ""]))

    def want(t):
        t = t.strip(" ")
        try:
            if "-" in t:
                y, m, d = t.split("-")
                if len(y) != 4 or len(m) != 2 or len(d) != 2:
                    return None
            else:
                md, y = t.split(", ")
                m, d = md.split(" ")
                if len(y) != 4 or not (1 <= len(m) <= 2) or not (1 <= len(d) <= 2):
                    return None
            return dt.date(int(y), int(m), int(d))
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.date_from_review_text("t")).collect()]
    assert got == [want(t) for t in texts]


def test_missing_counts_by_group_add_up(spark, odd):
    reviews = read_reviews(spark, odd)
    by_year = missing_counts(reviews, REVIEW_COLUMNS, by=[C.year_from_epoch("unixReviewTime").alias("year")])
    total = missing_counts(reviews, REVIEW_COLUMNS)
    sums = {r.column_name: r.s for r in by_year.groupBy("column_name").agg({"missing": "sum"}).withColumnRenamed("sum(missing)", "s").collect()}
    assert sums == {r.column_name: r.missing for r in total.collect()}


@pytest.mark.parametrize("text,name", [("[['A', 'b']]", "A"), ("['A', 'b']", "A"), ("[[], ['x']]", None), ("[['']]", None)])
def test_super_category_shapes(spark, text, name):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(L.super_category("c")).first()[0] == name


def test_very_long_vote_lists_decode(spark):
    from revscope.functions.literals import vote_pair

    votes = spark.createDataFrame([("[" + ", ".join(map(str, range(3, 20003))) + "]",)], "helpful string")
    assert tuple(votes.select(*vote_pair("helpful")).first()) == (3, 4)
