"""How far the sources of each language differ in the words they use.

Every source of a language has a share of each common word, smoothed so that
absent words have one too. Two sources diverge by the sum of the differences of
their shares. Comparing all sources of a language over all of its words is a cube
of work: source by source by word. The cube is cut into cells of a block of
sources, another one and a block of words. Each source's shares of a block of
words go to every cell that compares them; a cell returns the partial sums
of its pairs, which are added up over the blocks of words. No task needs all
sources or all words, and the cells are alike in size.

The texts are read twice: once to find the common words, once to count those
only, so that the long tail of rare words is shuffled just once and without the
sources. Shares are whole numbers in parts of SCALE, so sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revscope.llm.bloom import BlockedBloom, build_bloom
from revscope.llm.storage import stored, table
from revscope.llm.text import WORDS_ONLY, column_bytes, cut_out, pieces, slices

# A word is common if so many documents of the language have it.
MIN_DOCUMENTS = 30
# Occurrences added to every word of every source.
SMOOTHING = 5
SCALE = 1_000_000_000
# Words reported per source, most overused first.
TOP_TERMS = 50

# Sources and words of a cell's sides, on average: at most a few MB of shares.
SOURCE_BLOCK = 32
TERM_BLOCK = 4096

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def _groups(batch: pa.RecordBatch, columns: list[str]) -> tuple[np.ndarray, list[pa.Array]]:
    """A number for each row's combination of values, and the values of each number."""
    code = np.zeros(len(batch), np.int64)
    for name in columns:
        encoded = batch[name].dictionary_encode()
        code = code * (len(encoded.dictionary) + 1) + encoded.indices.to_numpy(zero_copy_only=False)
    _, first, code = np.unique(code, return_index=True, return_inverse=True)
    return code, [batch[name].take(pa.array(first)) for name in columns]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each language each word stands."""
    for batch in slices(batches):
        column = column_bytes(batch["text"])
        words = pieces(column, WORDS_ONLY)
        group, (lang,) = _groups(batch, ["lang"])
        _, first, term = np.unique(words.hashes, return_index=True, return_inverse=True)
        pairs = np.unique(words.rows * len(first) + term)
        found, n = np.unique(group[pairs // max(len(first), 1)] * len(first) + pairs % max(len(first), 1), return_counts=True)
        at = first[found % max(len(first), 1)]
        columns = [
            lang.take(pa.array(found // max(len(first), 1))),
            cut_out(_lower[column.data], words.starts[at], words.ends[at]),
            pa.array(n, pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "n"])


def _term_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "term"):
        keys = pieces(column_bytes(batch["term"]), WORDS_ONLY).hashes
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])


def _word_counts(common: BlockedBloom):
    """Counts the words that ``common`` passes per language and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = column_bytes(batch["text"])
            words = pieces(column, WORDS_ONLY)
            group, (lang, source) = _groups(batch, ["lang", "source"])
            at = np.flatnonzero(common.contains(words.hashes))
            _, first, term = np.unique(words.hashes[at], return_index=True, return_inverse=True)
            found, n = np.unique(group[words.rows[at]] * len(first) + term, return_counts=True)
            group, at = found // max(len(first), 1), at[first[found % max(len(first), 1)]]
            columns = [
                lang.take(pa.array(group)),
                source.take(pa.array(group)),
                cut_out(_lower[column.data], words.starts[at], words.ends[at]),
                pa.array(n, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n"])

    return count


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a word in parts of SCALE, at least 1; exact for any count."""
    part = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.when(terms > 0, F.call_function("div", part, whole) + 1).cast("long")


def term_shares(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Groups, common words and the share of each word that a group has.

    Groups (lang, source, n_terms, none): all that occur, with the number of common
    words of the language and the share of a word that the group lacks. Words
    (lang, term). Shares (lang, source, term, n, share).
    """
    texts = docs.select("text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    seen = texts.mapInArrow(_document_counts, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    common = stored(seen.where(F.col("n") >= MIN_DOCUMENTS).select("lang", "term"), "common_words")
    known = build_bloom(common.select("term").mapInArrow(_term_keys, "key long"), "key")
    counted = texts.mapInArrow(_word_counts(known), "lang string, source string, term string, n long")
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    counts = stored(counts.join(common, ["lang", "term"], "left_semi"), "word_counts")

    terms = common.groupBy("lang").agg(F.count("*").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.fillna(0, ["total", "n_terms"])
    none = _share(F.lit(0), F.col("total"), F.col("n_terms"))
    groups = stored(groups.withColumn("none", none), "source_groups")
    shares = counts.join(groups.drop("none"), ["lang", "source"])
    shares = shares.select("lang", "source", "term", "n", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"))
    return groups, common, shares


def _cell(cell: pa.Table) -> pa.Table:
    """Sums of differences between the sources of a cell's two sides."""
    cell = cell.sort_by("source")
    block = cell["source_block"].to_numpy()
    shares = np.repeat(cell["none"].to_numpy(), n_terms := int(cell["n_block_terms"][0].as_py()))
    shares = shares.reshape(len(cell), n_terms)
    for i, (place, share) in enumerate(zip(cell["places"], cell["shares"], strict=True)):
        if place.values is not None:
            shares[i, place.values.to_numpy()] = share.values.to_numpy()
    first, second = int(cell["first_block"][0].as_py()), int(cell["second_block"][0].as_py())
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    a, b, sums = [], [], []
    for i in left:
        others = right[right > i] if first == second else right
        a.append(np.full(len(others), i))
        b.append(others)
        sums.append(np.abs(shares[others] - shares[i]).sum(axis=1))
    a, b, sums = (np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (a, b, sums))
    source = cell["source"].combine_chunks()
    columns = [cell["lang"].combine_chunks().take(pa.array(a)), source.take(pa.array(a)), source.take(pa.array(b)), pa.array(sums)]
    return pa.Table.from_arrays(columns, names=["lang", "source", "item", "value"])


def _blocks(n: str, size: int) -> Column:
    return F.greatest(F.ceil(F.col(n) / size), F.lit(1)).cast("int")


def _block_of(key: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), blocks.cast("long")).cast("int")


def source_pairs(groups: DataFrame, common: DataFrame, shares: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language, in both orders."""
    size = groups.groupBy("lang").agg(F.count("*").alias("n_sources"), F.max("n_terms").alias("n_terms"))
    size = size.select("lang", _blocks("n_sources", SOURCE_BLOCK).alias("source_blocks"), _blocks("n_terms", TERM_BLOCK).alias("term_blocks"))

    # A word's block and its place there; a block is bounded, so its window is too.
    placed = common.join(size.drop("source_blocks"), "lang").withColumn("term_block", _block_of("term", F.col("term_blocks")))
    window = Window.partitionBy("lang", "term_block").orderBy("term")
    placed = stored(placed.select("lang", "term", "term_block", (F.row_number().over(window) - 1).alias("place")), "placed_words")
    block_terms = placed.groupBy("lang", "term_block").agg(F.count("*").alias("n_block_terms"))
    parts = shares.join(placed, ["lang", "term"]).groupBy("lang", "source", "term_block")
    parts = parts.agg(F.collect_list(F.struct("place", "share")).alias("found"))

    # Sources without any word of a block take part with the share of absent words.
    every = groups.select("lang", "source", "none").join(size, "lang")
    every = every.withColumn("source_block", _block_of("source", F.col("source_blocks")))
    every = every.withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    every = every.join(parts, ["lang", "source", "term_block"], "left").join(block_terms, ["lang", "term_block"], "left")
    other = F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)).alias("other")
    cells = every.select("*", other).select(
        "lang",
        F.least("source_block", "other").alias("first_block"),
        F.greatest("source_block", "other").alias("second_block"),
        "term_block",
        "source",
        "source_block",
        F.coalesce("none", F.lit(0)).alias("none"),
        F.coalesce("n_block_terms", F.lit(0)).alias("n_block_terms"),
        F.col("found.place").alias("places"),
        F.col("found.share").alias("shares"),
    )
    partial = cells.groupBy("lang", "first_block", "second_block", "term_block").applyInArrow(
        _cell, "lang string, source string, item string, value long"
    )
    once = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return once.select("lang", "value", both.alias("pair")).select("lang", "pair.source", "pair.item", "value")


def overused_terms(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Words of which a source has a greater share than its language as a whole."""
    whole = shares.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    language = shares.groupBy("lang").agg(F.sum("n").alias("total")).join(groups.groupBy("lang").agg(F.max("n_terms").alias("n_terms")), "lang")
    whole = whole.join(language, "lang").select("lang", "term", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("whole"))
    over = shares.join(whole, ["lang", "term"]).where("share > whole")
    return over.select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("whole")).alias("value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Ranked divergences: lang, source, part, item, value, rank.

    Part ``pair`` lists all other sources of the language, the most different
    first; part ``term`` the TOP_TERMS words that the source overuses most. Ties go by
    item. Null lang, source and text count as empty; a language without common words
    has divergences of 0. Repeated rows count each time. Other columns are not read.
    """
    groups, common, shares = term_shares(docs)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(groups, common, shares).withColumn("rank", F.row_number().over(order))
    terms = overused_terms(groups, shares).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    ranked = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence audit of the table ``documents``."""
    return source_divergence(table(spark, tables_dir, "documents"))
