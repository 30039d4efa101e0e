"""Toxicity scores on held-out documents, and the label model on votes with known chances."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from revscope.llm import toxicity as T


def test_held_out_documents_are_told_apart(spark):
    # All words are made up for this test; only some toxic texts use a listed one.
    rng = random.Random(5)
    plain = [a + b + c for a in ("ka", "lo", "mi") for b in ("ra", "su", "te", "no") for c in ("b", "d", "f", "gé")]
    rude = ["zorg" + x for x in ("a", "ish", "en", "os")] + ["vexu", "idiot"]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 4 == 0
        words = rng.choices(plain, k=rng.randrange(5, 60)) + (rng.choices(rude, k=3) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), "a", 1.0))
        labels.append((i, int(toxic)))
    rows += [(None, None, None, None), (1000, None, "b", None), (1001, "", "b", None), (1002, "kara " * 30000, "b", None), rows[3]]
    labels += [(None, 1), (3, None), (3, 0), (5000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score double")
    found = T.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.held_out == (r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    held_out = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert len(held_out) > 100 and np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held_out]) > 0.97
    assert not any(r.predicted for r in found if r.doc_id is None or r.doc_id >= 1000)


def test_scores_without_labels_of_both_classes(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [(r.score, r.predicted) for r in T.score_toxicity(documents([(1, "a"), (None, None)]), none).collect()] == [(0.0, 0)] * 2
    some = spark.createDataFrame([(i, 1) for i in range(10)], "doc_id long, toxic int")
    assert all(r.predicted for r in T.score_toxicity(documents([(i, "a") for i in range(10)]), some).collect())
    assert T.score_toxicity(documents([]), some).count() == 0


def test_label_model_recovers_chances_and_dependence(spark):
    rng = np.random.default_rng(7)
    n = 20000
    toxic = rng.random(n) < 0.3
    votes = np.stack([rng.random(n) < np.where(toxic, a, b) for a, b in ((0.8, 0.1), (0.6, 0.05), (0.7, 0.2), (0.5, 0.5))], axis=1)
    votes = np.c_[votes, np.where(rng.random(n) < 0.95, votes[:, 1], ~votes[:, 1])]  # nearly repeats voter 1
    label = np.where(rng.random(n) < 0.05, toxic, -1)
    packed = (votes << np.arange(5)).sum(axis=1)
    rows = [(int(v), None if known < 0 else int(known)) for v, known in zip(packed, label, strict=True)]
    model = T.fit_label_model(spark.createDataFrame(rows, "votes long, label int"), 5)
    assert abs(model.toxic - 0.3) < 0.03
    assert model.parent[4] == 1 or model.parent[1] == 4
    right = (model.probability(votes.astype(int)) > 0.5) == toxic
    assert right.mean() > 0.88


def test_beginnings_count_every_occurrence():
    texts = pa.array(["Trashy trash é", "trashing", None, "été étés"])
    column = T.column_bytes(texts)
    words = T.pieces(column, T.WORDS_ONLY)
    key = T.pieces(T.column_bytes(pa.array(["trash", "été"])), T.WORDS_ONLY).hashes
    found = T._beginnings(column, words, lambda hashes: np.isin(hashes, key))
    assert sorted(zip(found.rows.tolist(), found.count.tolist(), (found.hashes == key[1]).tolist(), strict=True)) == [(0, 2, False), (1, 1, False), (3, 2, True)]
