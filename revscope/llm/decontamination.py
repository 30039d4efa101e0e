"""Benchmark decontamination as a prefix-filtered join of word windows.

A benchmark item leaks into a document if ten consecutive words of the item (or
all of them, if it has fewer) stand there in the same order. To find such
windows without comparing every text with every item, words are taken in
shingles of three, ordered by how rare they are in the corpus. A document that
contains a window contains its rarest shingle, so that one shingle is all that
is joined. What meets there is checked: the window must fit in at that place of
the document, and all of its words must agree.

The corpus is read twice, once to count the benchmark's shingles and once to
find the rarest of each window. A Bloom filter of fixed size keeps all other
shingles inside their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.bloom import BlockedBloom, build_bloom
from revscope.llm.storage import stored, table
from revscope.llm.text import LETTERS, Pieces, column_bytes, pieces, shingles, slices

WINDOW = 10
SHINGLE = 3


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _runs(first: np.ndarray, length: np.ndarray, words: Pieces) -> pa.ListArray:
    """The hashes of ``length`` words from ``first`` on, as one list each."""
    offsets = np.r_[0, np.cumsum(length)]
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first, length)
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), _long(words.hashes[at]))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = pieces(column_bytes(batch["text"]), LETTERS)
        windows = shingles(words, WINDOW)
        length = np.minimum(words.counts, WINDOW)[windows.rows]
        parts = np.maximum(length - SHINGLE + 1, 1)
        # Shingles of each window, in order; a window of one or two words is one.
        window = np.repeat(np.arange(len(parts)), parts)
        first = np.arange(len(window)) - np.repeat(np.cumsum(parts) - parts, parts) + windows.first[window]
        hashes = np.zeros(len(window), np.uint64)
        for size in range(1, SHINGLE + 1):
            own = np.flatnonzero(np.minimum(length, SHINGLE)[window] == size)
            hashes[own] = _shingle_hashes(words, size)[first[own]]
        offsets = pa.array(np.r_[0, np.cumsum(parts)].astype(np.int32))
        columns = [
            batch["item_id"].take(pa.array(windows.rows)),
            _runs(windows.first, length, words),
            pa.ListArray.from_arrays(offsets, _long(hashes)),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["item_id", "window", "parts"])


def _shingle_hashes(words: Pieces, size: int) -> np.ndarray:
    """By first word; 0 where the row has too few words left."""
    found = shingles(words, size, short=False)
    hashes = np.zeros(len(words.hashes), np.uint64)
    hashes[found.first] = found.hashes
    return hashes


def _counts(known: BlockedBloom, sizes: list[int]):
    """Counts, per batch, of the shingles that ``known`` passes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = pieces(column_bytes(batch["text"]), LETTERS)
            hashes = np.concatenate([shingles(words, size, short=False).hashes for size in sizes])
            found, n = np.unique(hashes[known.contains(hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([_long(found), pa.array(n)], names=["part", "n"])

    return count


def _hits(rarest: BlockedBloom, sizes: list[int]):
    """Per document its number of words and, for each shingle that ``rarest``
    passes, the words before and after it that a window could cover."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = pieces(column_bytes(batch["text"]), LETTERS)
            parts = [shingles(words, size, short=False) for size in sizes]
            kept = [rarest.contains(p.hashes) for p in parts]
            rows = np.concatenate([p.rows[k] for p, k in zip(parts, kept, strict=True)])
            order = np.argsort(rows, kind="stable")
            rows = rows[order]
            at = np.concatenate([p.first[k] for p, k in zip(parts, kept, strict=True)])[order]
            hashes = np.concatenate([p.hashes[k] for p, k in zip(parts, kept, strict=True)])[order]
            begin = (np.cumsum(words.counts) - words.counts)[rows]
            end = begin + words.counts[rows]
            first, last = np.maximum(begin, at - WINDOW + 1), np.minimum(end, at + WINDOW)
            hit = pa.StructArray.from_arrays(
                [_long(hashes), pa.array(first - begin), pa.array((at - first).astype(np.int32)), _runs(first, last - first, words)],
                names=["part", "start", "before", "words"],
            )
            offsets = np.r_[0, np.cumsum(np.bincount(rows, minlength=batch.num_rows))].astype(np.int32)
            hits = pa.ListArray.from_arrays(pa.array(offsets), hit)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(words.counts), hits], names=["doc_id", "text_key", "n_words", "hits"]
            )

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many words lie in a window of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and
    ``text``. Words are runs of letters, digits and non-ASCII characters; the
    case of A to Z makes no difference. A null text has no words. Returns, for
    each row of ``docs``, ``doc_id``, ``text_key`` (a hash of the text),
    ``n_words``, ``n_hit``, ``item_ids`` (distinct, sorted as strings).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"), "text")
    windows = stored(
        benchmark.select("item_id", "text").mapInArrow(_item_windows, f"item_id {item_type}, window array<long>, parts array<long>"), "item_windows"
    )
    short = windows.where(F.size("window") < SHINGLE).select(F.size("window").alias("size")).distinct()
    sizes = sorted({SHINGLE, *(r["size"] for r in short.collect())})  # 1 and 2 at most

    parts = windows.select("window", F.posexplode("parts").alias("offset", "part"))
    known = build_bloom(parts, "part")
    counts = texts.select("text").mapInArrow(_counts(known, sizes), "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
    # A window with a shingle that no document has cannot occur; its count is 0.
    rarest = (
        parts.join(counts, "part", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "part")).alias("rarest"))
        .where("rarest.n > 0")
        .select("window", "rarest.offset", "rarest.part")
    )
    rarest = stored(rarest, "window_prefixes")

    hit = "struct<part: long, start: long, before: int, words: array<long>>"
    found = texts.mapInArrow(_hits(build_bloom(rarest, "part"), sizes), f"doc_id {id_type}, text_key long, n_words long, hits array<{hit}>")
    found = stored(found, "window_candidates")
    candidates = found.select("doc_id", "text_key", F.explode("hits").alias("hit")).select("doc_id", "text_key", "hit.*")
    skip = F.col("before") - F.col("offset")
    fits = (skip >= 0) & (skip + F.size("window") <= F.size("words"))
    matches = (
        candidates.join(rarest, "part")
        .where(fits)
        .where(F.slice("words", skip + 1, F.size("window")) == F.col("window"))
        .select("doc_id", "text_key", "window", (F.col("start") + skip).alias("start"), F.size("window").alias("length"))
    )
    per_document = (
        matches.join(windows.select("window", "item_id").distinct(), "window")
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
        .agg(
            F.collect_set(F.struct("start", "length")).alias("places"),
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        )
    )
    words_hit = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return found.select("doc_id", "text_key", "n_words").join(per_document, same, "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.when(F.col("places").isNull(), 0).otherwise(words_hit).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a window of an item."""
    leaked = find_leaks(docs, benchmark).where("n_hit > 0").select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return rows.join(leaked, same, "left_anti").select("row.*")


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaks of the benchmark into every document."""
    leaks = find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
