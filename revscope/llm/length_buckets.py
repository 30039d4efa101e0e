"""Batches of similar length: buckets that minimise padding, then token budgets.

Every document of a batch is padded to its bucket's length. The bucket limits
that waste the least padding follow from the histogram of all lengths by
dynamic programming. Within a bucket, batches hold as many documents as fit a
budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revscope.llm.storage import stored, table

BUCKETS = 16
# Tokens of a batch, padding included; a longer document is a batch by itself.
BATCH_TOKENS = 1 << 17
# Lengths are rounded up to this many leading bits, as for hardware that wants
# round sizes. It bounds the histogram: at most 256 lengths for each doubling.
LENGTH_BITS = 9
# Batches that are dealt out together. More spread the work further but leave
# more batches that are not full.
SHARD_BATCHES = 64


def byte_tokens(text: Column) -> Column:
    """Tokens of a byte-level vocabulary: the UTF-8 bytes; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def rounded_length(tokens: Column) -> Column:
    """``tokens`` rounded up so that only LENGTH_BITS leading bits are set."""
    bits = F.length(F.bin(F.greatest(tokens - 1, F.lit(0))))
    unit = F.pow(F.lit(2.0), F.greatest(bits - LENGTH_BITS, F.lit(0))).cast("long")
    return (F.ceil(tokens / unit) * unit).cast("long")


def optimal_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper limits of at most ``buckets`` length ranges with the least padding.

    ``lengths`` are distinct and ascending. The best cost of the first j lengths
    in k buckets is the least, over i < j, of the best cost of the first i in
    k - 1 buckets and of padding the rest to length j. For ascending j the best
    i never falls, so each step halves the range in which it is sought.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    number = np.r_[0, np.cumsum(counts)].astype(np.float64)
    tokens = np.r_[0, np.cumsum(counts * lengths)].astype(np.float64)
    best = np.r_[0.0, np.full(n, np.inf)]
    choices = []
    for _ in range(buckets):
        cost, choice = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            j = (low + high) // 2
            i = np.arange(first, min(last, j - 1) + 1)
            costs = best[i] + lengths[j - 1] * (number[j] - number[i]) - (tokens[j] - tokens[i])
            at = int(np.argmin(costs))
            cost[j], choice[j] = costs[at], i[at]
            todo += [(low, j - 1, first, i[at]), (j + 1, high, i[at], last)]
        cost[0] = 0.0
        best = cost
        choices.append(choice)
    limits, j = [], n
    for choice in reversed(choices):
        if j == 0:
            break
        limits.append(int(lengths[j - 1]))
        j = int(choice[j])
    return limits[::-1]


def pack_by_length(
    docs: DataFrame, tokens: Column | None = None, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Assign every document to a batch of its length bucket.

    ``docs`` has ``doc_id`` and ``text``; ``tokens`` counts a document's tokens
    (by default its bytes). Returns a row per row of ``docs``: ``doc_id``,
    ``n_tokens``, ``padded_tokens`` (the bucket's limit), ``batch_id`` and
    ``place`` in the batch, from 0. Documents without a token are padded like
    the shortest. Which documents share a batch depends on hashes of id and
    text only, so runs over the same rows agree.
    """
    counted = docs.select("doc_id", (byte_tokens(F.col("text")) if tokens is None else tokens).alias("n_tokens"), F.xxhash64("doc_id", "text").alias("mixed"))
    counted = stored(counted.withColumn("length", rounded_length(F.greatest("n_tokens", F.lit(1)))), "lengths")
    histogram = counted.groupBy("length").count().orderBy("length").toPandas()
    lengths, counts = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    limits = optimal_limits(lengths, counts, buckets)
    if not limits:
        return counted.select("doc_id", "n_tokens", F.lit(0).cast("long").alias("padded_tokens"), F.lit("").alias("batch_id"), F.lit(0).cast("long").alias("place"))

    def by_bucket(values: list[int]) -> Column:
        chosen = F.lit(values[-1]).cast("long")
        for limit, value in reversed(list(zip(limits[:-1], values[:-1], strict=True))):
            chosen = F.when(F.col("length") <= limit, F.lit(value).cast("long")).otherwise(chosen)
        return chosen

    held = [max(1, batch_tokens // limit) for limit in limits]
    per_bucket = np.bincount(np.searchsorted(limits, lengths), counts, minlength=len(limits))
    shards = [max(1, round(n / (h * SHARD_BATCHES))) for n, h in zip(per_bucket, held, strict=True)]
    dealt = counted.select(
        "doc_id",
        "n_tokens",
        "mixed",
        by_bucket(limits).alias("padded_tokens"),
        by_bucket(held).alias("held"),
        F.pmod("mixed", by_bucket(shards)).alias("shard"),
    )
    order = Window.partitionBy("padded_tokens", "shard").orderBy("mixed", "doc_id")
    numbered = dealt.withColumn("at", F.row_number().over(order) - 1)
    return numbered.select(
        "doc_id",
        "n_tokens",
        "padded_tokens",
        F.concat_ws("-", "padded_tokens", "shard", F.floor(F.col("at") / F.col("held"))).alias("batch_id"),
        (F.col("at") % F.col("held")).cast("long").alias("place"),
    )


def length_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch and place of every document."""
    return pack_by_length(table(spark, tables_dir, "documents"))
