"""Quality rules as a short-circuit cascade, cheapest rejections first.

A document is kept if no rule rejects it. The verdict does not depend on the
order of the rules, but the time does: each rule only sees what the earlier
ones let pass. So a bounded sample of documents is run through every rule, and
the rules are ordered by the share they reject per second they take.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.storage import table
from revscope.llm.text import LINES, SPACED, Column, column_bytes, mix, per_row, pieces, shingles, slices

# Documents, at most about, on which cost and selectivity are estimated.
SAMPLE_ROWS = 2000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _bytes(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


SYMBOLS = _bytes("#*$%&|<>")
UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = _bytes("abcdefghijklmnopqrstuvwxyz")
SHOUTS = _bytes("!?")
LATER_BYTES = np.arange(256) & 0xC0 == 0x80  # of a character with several bytes


def _in_row(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same row."""
    return mix(hashes ^ mix(rows.astype(np.uint64)))


def base_measures(column: Column) -> dict[str, np.ndarray]:
    """Per row: words, their characters, symbols, repeated lines and repeated words.

    A repeated line has a word and equals an earlier line of the text. Repeated
    words lie in a window of five words that occurs at least twice in the text.
    """
    data, offsets = column
    words = pieces(column, SPACED)
    rows = len(offsets) - 1
    characters = SPACED.inside[data] & ~LATER_BYTES[data]

    lines = pieces(column, LINES)
    # A line has a word if a word starts in it.
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    keys = _in_row(lines.rows, lines.hashes)[with_word]
    _, firsts = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[firsts] = False

    windows = shingles(words, 5, short=False)
    keys = _in_row(windows.rows, windows.hashes)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys) + 1, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(covered, windows.first[twice[:-1]], 1)
    np.add.at(covered, windows.first[twice[:-1]] + 5, -1)
    repeated = np.cumsum(covered)[:-1] > 0
    return {
        "n_words": words.counts,
        "word_chars": per_row(characters, offsets),
        "n_symbols": per_row(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(lines.rows[with_word][again], minlength=rows),
        "n_repeat_words": np.bincount(words.rows[repeated], minlength=rows),
    }


class QualityRule(NamedTuple):
    """``rejects`` maps a text column to a flag per row."""

    name: str
    rejects: Callable[[Column], np.ndarray]


def _word_count(column: Column) -> np.ndarray:
    inside = SPACED.inside[column.data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = column.offsets[:-1][column.offsets[:-1] < len(inside)]
    starts[firsts] = inside[firsts]
    return per_row(starts, column.offsets)


def many_symbols(column: Column) -> np.ndarray:
    """More than one symbol for every five words: markup remains, tables, noise."""
    return 5 * per_row(SYMBOLS[column.data], column.offsets) > _word_count(column)


def mostly_capitals(column: Column) -> np.ndarray:
    """Over half of the ASCII letters are capitals."""
    upper = per_row(UPPER[column.data], column.offsets)
    return upper > per_row(LOWER[column.data], column.offsets)


def shouting(column: Column) -> np.ndarray:
    """More than one exclamation or question mark for every two words."""
    return 2 * per_row(SHOUTS[column.data], column.offsets) > _word_count(column)


def mostly_repeated_lines(column: Column) -> np.ndarray:
    """Over half of the lines, of ten or more, repeat an earlier line."""
    lines = pieces(column, LINES)
    _, firsts = np.unique(_in_row(lines.rows, lines.hashes), return_index=True)
    distinct = np.bincount(lines.rows[firsts], minlength=len(lines.counts))
    return (lines.counts >= 10) & (2 * distinct < lines.counts)


def stuttering(column: Column) -> np.ndarray:
    """Over a third of the words repeat the word before them."""
    words = pieces(column, SPACED)
    same = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    return 3 * np.bincount(words.rows[1:][same], minlength=len(words.counts)) > words.counts


RULES = (
    QualityRule("many_symbols", many_symbols),
    QualityRule("mostly_capitals", mostly_capitals),
    QualityRule("shouting", shouting),
    QualityRule("stuttering", stuttering),
    QualityRule("mostly_repeated_lines", mostly_repeated_lines),
)


def rule_order(docs: DataFrame, rules: tuple[QualityRule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[QualityRule]:
    """The rules by rejections per second on a sample, best first.

    Tasks time the rules where the data is; a row per rule reaches the driver.
    """
    total = docs.count()
    if not total:
        return list(rules)

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in slices(batches):
            column = column_bytes(batch["text"])
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected[i] += rule.rejects(column).sum()
                seconds[i] += time.perf_counter() - began
        yield pa.record_batch({"rule": np.arange(len(rules)), "seconds": seconds, "rejected": rejected})

    sample = docs.select("text").sample(min(1.0, sample_rows / total), seed=7)
    measured = (
        sample.mapInArrow(trial, "rule long, seconds double, rejected long")
        .groupBy("rule")
        .agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
        .collect()
    )
    gain = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in measured}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def passes(column_of: Callable[[np.ndarray], Column], alive: np.ndarray, rules: list[QualityRule]) -> np.ndarray:
    """Run the cascade: each rule sees only rows that are still alive."""
    alive = alive.copy()
    for rule in rules:
        rows = np.flatnonzero(alive)
        if not len(rows):
            break
        alive[rows] = ~rule.rejects(column_of(rows))
    return alive


def _verdicts(texts: pa.Array, ordered: list[QualityRule]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    found = base_measures(column_bytes(texts))
    n_words, repeated = found["n_words"], found["n_repeat_words"]
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return found, failed, passes(lambda rows: column_bytes(texts.take(pa.array(rows))), ~failed, ordered)


def judge_quality(docs: DataFrame, rules: tuple[QualityRule, ...] = RULES) -> DataFrame:
    """Add the base measures, ``base_failed`` and ``kept`` to ``docs``.

    ``docs`` needs a string column ``text``; its other columns stay, but for
    ones that carry the names added here, which are replaced. A document fails
    the base test with fewer than MIN_WORDS words or more than
    MAX_REPEATED_PERCENT percent repeated words; a null text has no words.
    Equal rows get equal results.
    """
    ordered = rule_order(docs, rules)
    added = [*MEASURES, "base_failed", "kept"]
    others = [c for c in docs.columns if c.lower() not in added]
    schema = docs.select(*others).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("kept", "boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, failed, kept = _verdicts(batch["text"], ordered)
            values = [*batch.columns, *(pa.array(found[m].astype(np.int64)) for m in MEASURES), pa.array(failed), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(values, names=[*others, *added])

    return docs.select(*others).mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, rules: tuple[QualityRule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass the base test and every rule, unchanged."""
    ordered = rule_order(docs, rules)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_verdicts(batch["text"], ordered)[2]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge_quality(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")
