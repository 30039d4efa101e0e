"""Batch entry points that write files: documents, CSV extracts and export loads."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from revscope.plans import extracts, report, reviewers
from revscope.sources.csv_io import read_csv
from revscope.sources.schemas import REVIEWS_SCHEMA
from revscope.sources.tables import read_reviews


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="revscope-sink-test-")


def test_json_documents_are_single_files(spark, sf001):
    out = _fresh()
    report.run_quality_report(spark, sf001, f"{out}/report")
    report.run_reviewer_summary(spark, sf001, f"{out}/summary")
    for name in ("report", "summary"):
        parts = glob.glob(f"{out}/{name}/part-*")
        assert len(parts) == 1
        doc = json.loads(open(parts[0]).read())
        assert isinstance(doc, dict)
    rep = json.loads(open(glob.glob(f"{out}/report/part-*")[0]).read())
    assert set(rep) == {"q1", "q2", "q3", "q4", "q5", "q6", "q7", "runtime"}
    assert rep["runtime"] >= 0 and rep["q6"] in (0, 1) and rep["q7"] in (0, 1)
    counts = list(rep["q5"].values())
    assert counts == sorted(counts, reverse=True)
    summary = json.loads(open(glob.glob(f"{out}/summary/part-*")[0]).read())
    want = {r.column_name: r for r in report.reviewer_summary_job(spark, sf001).collect()}
    for measure, stats in summary.items():
        assert stats["50%"] == want[measure].p50 and stats["count"] == want[measure]["count"]


def test_subset_and_head_files(spark, odd):
    out = _fresh()
    extracts.write_review_subset(spark, odd, f"{out}/subset", buckets=10, index=3)
    files = glob.glob(f"{out}/subset/part-*.csv")
    assert len(files) == 1
    assert open(files[0], encoding="utf-8").readline().rstrip("\n") == ",".join(REVIEWS_SCHEMA.fieldNames())
    back = read_csv(spark, f"{out}/subset", REVIEWS_SCHEMA)
    want = extracts.review_subset(read_reviews(spark, odd), buckets=10, index=3)

    def norm(rows):
        return sorted((tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows), key=str)

    assert norm(back.collect()) == norm(want.collect())
    extracts.write_review_head(spark, odd, f"{out}/head")
    assert len(glob.glob(f"{out}/head/part-*.csv")) == 1


def test_csv_reader_checks_the_header(spark):
    import pytest

    out = _fresh()
    with open(f"{out}/bad.csv", "w", encoding="utf-8") as fh:
        # Made-up rows whose header names the wrong columns.
        fh.write("a,b,c,d,e,f,g,h,i\n1,2,3,4,5,6.0,7,8,9\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{out}/bad.csv", REVIEWS_SCHEMA).collect()
    with open(f"{out}/good.csv", "w", encoding="utf-8") as fh:
        fh.write(",".join(REVIEWS_SCHEMA.fieldNames()) + "\n")
        fh.write('U1,P1,N/A,"[1, 2]","say ""hi"", ok",NaN,,5,01 2 2000\n')
    row = read_csv(spark, f"{out}/good.csv", REVIEWS_SCHEMA, null_tokens=True).first()
    assert row.reviewerName is None and row.reviewText == 'say "hi", ok'
    assert row.overall is None and row.summary is None and row.unixReviewTime == 5
