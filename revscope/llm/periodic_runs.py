"""Stretches of text that repeat the same few words, found from repeated factors.

A factor is a run of words whose length is a power of two. All factors of a
text are named so that equal ones share a name; a factor of double length is
named by the pair of its halves. Where a factor returns within its own length,
both places fit in twice that length and overlap or touch, so the words there
repeat with the distance as their period. Such places follow one another without
a gap through the whole of a periodic stretch: each progression of them, put
together, is one run with its exact limits.

Each text is handled by itself, in time n log n for n words. Factors that occur
once are dropped on the way, so ordinary prose takes a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.text import SPACED, Column, Pieces, column_bytes, pieces, slices

# A run repeats its period this often and has this many words, or more.
MIN_REPEATS = 4
MIN_WORDS = 6


class Runs(NamedTuple):
    """First word (counted over all rows), length and period of each run, in words."""

    first: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _progressions(start: np.ndarray, gap: np.ndarray, size: int) -> Runs:
    """Runs made of factors that begin at neighbouring words and return after the same gap."""
    order = np.argsort(start)
    start, gap = start[order], gap[order]
    new = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(gap) != 0)])
    count = np.diff(np.r_[new, len(start)])
    return Runs(start[new], count - 1 + size + gap[new], gap[new])


def word_runs(words: Pieces) -> Runs:
    """The runs of all rows, by first word, then period.

    A run is as long as possible, and its period is the shortest that it has.
    Words count as equal if their 64-bit hashes are.
    """
    row_end = np.cumsum(words.counts)[words.rows]
    known, name = np.unique(words.hashes, return_inverse=True)
    # The same word in two rows has two names.
    name = words.rows * len(known) + name
    at, size, found = np.arange(len(name)), 1, []
    while len(at) > 1:
        order = np.argsort(name, kind="stable")
        here, gap = at[order[:-1]], np.diff(at[order])
        again = np.diff(name[order]) == 0
        # Every period is looked for with one size of factor only: the next power of two.
        near = again & (gap <= size) & (2 * gap > size)
        if near.any():
            found.append(_progressions(here[near], gap[near], size))
        repeated = np.zeros(len(at), bool)
        repeated[order[:-1]] |= again
        repeated[order[1:]] |= again
        named = np.full(len(row_end), -1)
        _, named[at[repeated]] = np.unique(name[repeated], return_inverse=True)
        at = at[repeated]
        at = at[at + 2 * size <= row_end[at]]
        at = at[named[at + size] >= 0]
        name = named[at] * len(row_end) + named[at + size]
        size *= 2
    if not found:
        return Runs(*(np.zeros(0, np.int64) for _ in Runs._fields))
    runs = Runs(*(np.concatenate(part) for part in zip(*found, strict=True)))
    kept = np.flatnonzero(runs.length >= np.maximum(MIN_WORDS, MIN_REPEATS * runs.period))
    kept = kept[np.lexsort((runs.period[kept], runs.first[kept]))]
    return Runs(*(part[kept] for part in runs))


def _collapsed(column: Column, words: Pieces, runs: Runs) -> pa.Array:
    """Each row's words joined by single spaces, every run cut down to its first period."""
    change = np.zeros(len(words.rows) + 1, np.int64)
    np.add.at(change, runs.first + runs.period, 1)
    np.add.at(change, runs.first + runs.length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    starts, ends, rows = words.starts[kept], words.ends[kept], words.rows[kept]
    data = column.data.copy()
    # Any word but the last of its row has white space behind it; its first byte becomes the space.
    followed = np.r_[rows[1:] == rows[:-1], False] if len(rows) else np.zeros(0, bool)
    data[ends[followed]] = 32
    edge = np.zeros(len(data) + 1, np.int64)
    edge[starts] += 1
    edge[ends + followed] -= 1
    taken = np.cumsum(edge[:-1]) > 0
    offsets = np.r_[0, np.cumsum(taken)][column.offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[taken])).cast(pa.string())


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        column = column_bytes(batch["text"])
        words = pieces(column, SPACED)
        runs = word_runs(words)
        rows = words.rows[runs.first]
        number = runs.first - (np.cumsum(words.counts) - words.counts)[rows]
        fields = [pa.array(part, pa.int64()) for part in (number, runs.length, runs.period)]
        offsets = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(words.counts)))].astype(np.int32)
        listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, names=["start", "length", "period"]))
        columns = [batch["doc_id"], pa.array(words.counts, pa.int64()), listed, _collapsed(column, words, runs)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, ``runs`` and the ``collapsed`` text.

    ``runs`` lists start (a word number from 0), length and period of each
    stretch that repeats its first ``period`` words at least MIN_REPEATS times and
    has MIN_WORDS words or more. ``collapsed`` keeps the first period of
    each and all other words, joined by single spaces. A null or blank text has no
    runs and collapses to the empty text. Other columns than doc_id and text are
    not read; repeated rows each give a row.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_found, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter period;
    a text without runs has nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
