"""Reproducible subsets: hash buckets of a key and ordered heads.

A subset by hash bucket keeps every row whose key falls in one of ``buckets``
buckets. It is a filter, so it needs no shuffle, keeps whole groups of a key
together, and gives the same rows on every engine that can compute MD5: the
bucket is the integer value of the first eight hex digits of the MD5 digest
of the key's UTF-8 text (a null key taken as the empty string), modulo
``buckets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def md5_bucket(key: str | Column, buckets: int) -> Column:
    """The MD5 bucket of a key column, in 0..buckets-1."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.coalesce(k, F.lit("")).cast("binary"))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(prefix, F.lit(buckets))


def hash_subset(df: DataFrame, key: str, buckets: int = 5000, index: int = 0) -> DataFrame:
    """Rows whose key falls in bucket ``index`` of ``buckets``."""
    return df.where(md5_bucket(key, buckets) == F.lit(index))


def head_rows(df: DataFrame, order: Sequence[Column], n: int = 100, name: str = "position") -> DataFrame:
    """The first ``n`` rows under ``order``, numbered 1..n.

    ``orderBy().limit()`` runs as a distributed top-k; only the ``n`` kept rows
    are numbered in one window.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name), *df.columns)
