"""Learned models: held-out accuracy and unseen recommendations."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from revscope.plans import models
from revscope.sources.tables import read_reviews


def test_rating_model_beats_the_mean(spark, sf001):
    reviews = read_reviews(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="revscope-model-test-"), "model")
    scored = models.review_rating_from_text(spark, reviews, path).cache()
    assert os.path.isdir(path)
    rows = models.labelled_reviews(reviews)
    train_mean = rows.where(~F.col("held_out")).agg(F.avg("overall")).first()[0]
    baseline = scored.agg(F.avg(F.abs(F.col("overall") - F.lit(train_mean)))).first()[0]
    assert scored.count() == rows.where("held_out").count()
    assert scored.where("predicted < 1.0 OR predicted > 5.0").count() == 0
    assert models.mean_absolute_error(scored) <= 0.95 * baseline


def test_training_reads_each_text_once(spark, monkeypatch):
    small = models.rating_pipeline(1 << 10)
    monkeypatch.setattr(models, "rating_pipeline", lambda: small)
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    rows = spark.createDataFrame([(f"{word} reading", stars) for word, stars in [("good", 5.0), ("bad", 1.0)] * 5], "text string, overall double")
    path = os.path.join(tempfile.mkdtemp(prefix="revscope-model-test-"), "model")
    models.train_rating_model(rows.withColumn("text", F.udf(counted)("text")), path)
    assert read.value == 10
    columns = [F.lit(None).alias(name) for name in ("reviewerID", "asin", "unixReviewTime")]
    assert all(r.predicted == r.overall for r in models.score_ratings(path, rows.select("*", *columns)).collect())


def test_recommendations_are_unseen_and_ranked(spark, sf001):
    reviews = read_reviews(spark, sf001).select("reviewerID", "asin", "overall")
    recs = models.recommend_unseen(reviews, k=5).cache()
    seen = reviews.select("reviewerID", "asin").distinct()
    assert recs.join(seen, ["reviewerID", "asin"]).count() == 0
    per_user = recs.groupBy("reviewerID").agg(F.count("*").alias("n"), F.max("rank").alias("m"))
    assert per_user.where("n > 5 OR n <> m").count() == 0
    assert recs.count() > 0


def test_best_unseen_items_of_blocks_match_all_scores():
    rng = np.random.default_rng(4)
    # Whole numbers make many equal scores.
    users, items = (rng.integers(-3, 4, (n, 4)).astype(np.float32) for n in (40, 300))
    ids = rng.permutation(300)
    order = np.argsort(-np.linalg.norm(items, axis=1))
    seen = np.nonzero(rng.random((40, 300)) < np.linspace(0, 1, 40)[:, None])
    scores = users @ items.T
    want = []
    for user in range(40):
        unseen = set(range(300)) - {i for u, i in zip(*seen, strict=True) if u == user}
        best = sorted((-scores[user, i], ids[i]) for i in unseen)[:5]
        want += [(user, item, -score) for score, item in best]
    for size in (3, 64, 300):
        blocks = ((ids[order[at : at + size]], items[order[at : at + size]]) for at in range(0, 300, size))
        found = models.best_unseen(users, (seen[0], ids[seen[1]]), blocks, 5)
        assert list(zip(*found, strict=True)) == want
