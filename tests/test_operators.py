"""Distributed ranking and exact quantiles against plain-Python answers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from revscope.operators.profiling import exact_quantiles
from revscope.functions.columns import row_fingerprint


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(rng.randint(1, 400)):
        a = rng.choice([None, rng.randint(-5, 5), rng.random() * 100])
        b = rng.choice([None, float(rng.randint(0, 3))])
        rows.append((None if a is None else float(a), b))
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    got = {(r.column_name, r.q): r.value for r in exact_quantiles(df, ["a", "b"], [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]).collect()}
    for col, i in (("a", 0), ("b", 1)):
        vals = [r[i] for r in rows if r[i] is not None]
        for q in (0.0, 0.1, 0.25, 0.5, 0.9, 1.0):
            if not vals:
                assert (col, q) not in got
            else:
                assert got[(col, q)] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-12)


def test_scale_settings_size_partitions():
    from revscope.session import scale_settings

    small = scale_settings(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 << 40, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    mid = scale_settings(1 << 40, cores=64)
    assert int(mid["spark.sql.shuffle.partitions"]) == 8192


def test_fingerprints_tell_rows_apart(spark):
    nan = float("nan")
    df = spark.createDataFrame([("a", None, 1.0), (None, "a", 1.0), ("a", None, nan), ("a", None, nan)], "x string, y string, z double")
    assert df.select(row_fingerprint(df.columns)).distinct().count() == 3
