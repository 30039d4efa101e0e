"""Verdicts on URLs from a few site rules and a long list of blocked pages.

Rules name a site and a path prefix. Pages that no rule covers are looked up in
the list. A blocked Bloom filter of its canonical URLs, of fixed size, clears
nearly all pages inside their task; only possible hits are joined with the list
itself, which removes the false ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.llm.bloom import BLOCK_BITS, build_bloom


class SiteRule(NamedTuple):
    """Holds for ``host`` and its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``; A to Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Scheme, a leading ``www.``, the fragment, tracking parameters (``utm_``
    names) and a slash at the end make no difference.
    """
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(^|&)utm_[^&]*", ""), "^&", "")
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(F.coalesce(F.length(query), F.lit(0)) > 0, F.concat(page, F.lit("?"), query)).otherwise(page)


def rule_of(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Host, path and verdict of the longest rule that fits, else null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[SiteRule], block_bits: int = BLOCK_BITS) -> DataFrame:
    """Allow or block each page of ``pages`` (``page_id``, ``url``).

    ``listed`` has a column ``url`` of blocked pages in any spelling and order;
    repeats and nulls make no difference. Returns ``page_id``, ``host``,
    ``path``, ``rule`` and ``verdict`` for each row. A url that is null or has no
    ``://`` has an empty host and path and is never blocked by the list.
    """
    known = listed.select(canonical_url(F.col("url")).alias("blocked")).where("blocked != ''").distinct()
    bloom = build_bloom(known.select(F.xxhash64("blocked").alias("key")), "key", block_bits)

    @F.pandas_udf(T.BooleanType())
    def may_be_listed(keys: pd.Series) -> pd.Series:
        return pd.Series(bloom.contains(keys.to_numpy()))

    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), canonical_url(F.col("url")).alias("page"))
    ruled = split.withColumn("found", rule_of(F.col("host"), F.col("path"), rules)).withColumn("possible", may_be_listed(F.xxhash64("page")))
    by_rule_or_clear = ruled.where(F.col("found").isNotNull() | ~F.col("possible")).withColumn("blocked", F.lit(None).cast("string"))
    checked = ruled.where(F.col("found").isNull() & F.col("possible")).join(known, F.col("page") == F.col("blocked"), "left")
    from_list = F.when(F.col("blocked").isNotNull(), "block").otherwise("allow")
    return by_rule_or_clear.unionByName(checked).select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", from_list).alias("verdict"))
