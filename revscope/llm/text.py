"""Words, lines and shingles of whole Arrow columns of text, hashed with NumPy.

A text column is one run of UTF-8 bytes, so word limits and hashes of all its
rows come from a few array operations instead of a Python loop over words.
Each word's hash is a polynomial in its bytes modulo 2^64, read off a running
sum, then mixed. Equal words always hash alike, on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Bytes of text handled at once; temporary arrays take about 40 times as much.
SLICE_BYTES = 1 << 19
WORDS_AT_ONCE = 1 << 15
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of SplitMix64)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Rule(NamedTuple):
    """Which bytes belong to words, and the value of each byte in a hash."""

    inside: np.ndarray
    value: np.ndarray


def _rule(outside: bytes, fold_case: bool = False) -> Rule:
    inside = np.ones(256, bool)
    inside[list(outside)] = False
    shown = np.arange(256, dtype=np.uint64)
    if fold_case:
        shown[65:91] += np.uint64(32)
    return Rule(inside, mix(shown + np.uint64(BASE)))


# Runs of anything but ASCII white space.
SPACED = _rule(b" \t\n\v\f\r")
# Letters, digits and non-ASCII characters, without regard to ASCII case.
LETTERS = _rule(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)
# Letters and non-ASCII characters, without regard to ASCII case.
WORDS_ONLY = _rule(bytes(b for b in range(128) if not chr(b).isalpha()), fold_case=True)
# Lines between newlines; an empty line has no bytes and does not appear.
LINES = _rule(b"\n")


class Pieces(NamedTuple):
    """Words or lines of a column: hash, byte limits and row of each, in order."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


class Column(NamedTuple):
    """The bytes of a text column and where each row begins; nulls are empty."""

    data: np.ndarray
    offsets: np.ndarray


def column_bytes(texts: pa.Array) -> Column:
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    if not len(texts) or buffers[2] is None:
        return Column(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0] : offsets[-1]]
    return Column(data, offsets - offsets[0])


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) <= n:
        size = 1 << int(n).bit_length()
        for i, base in enumerate((BASE, INVERSE)):
            factors = np.full(size + 1, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: Rule) -> np.ndarray:
    """Hash of each byte range; ranges are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), WORDS_AT_ONCE):
        s, e = starts[at : at + WORDS_AT_ONCE], ends[at : at + WORDS_AT_ONCE]
        first, n = s[0], int(e[-1] - s[0])
        power, inverse = powers(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(rule.value[data[first : first + n]] * power[:n], out=total[1:])
        out[at : at + WORDS_AT_ONCE] = (total[e - first] - total[s - first]) * inverse[s - first]
    return mix(out)


def pieces(column: Column, rule: Rule) -> Pieces:
    """The maximal runs of the rule's bytes within each row."""
    data, offsets = column
    rows = len(offsets) - 1
    inside = rule.inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    return Pieces(hash_ranges(data, starts, ends, rule), starts, ends, row, np.bincount(row, minlength=rows))


class Words(NamedTuple):
    """Words between ASCII white space, in order: hash, first byte and row of each."""

    hashes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray


def counted_before(starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each of the sorted ``starts``, how many of the sorted ``limits`` are not behind it."""
    at = np.searchsorted(starts, limits)
    return np.repeat(np.arange(len(limits) + 1), np.diff(at, prepend=0, append=len(starts)))


def spaced_words(column: Column) -> Words:
    """The words of a column, hashed eight bytes at a time.

    Faster than ``pieces``, whose hashes differ from these.
    """
    data, offsets = column
    inside = SPACED.inside[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    first[row_starts] = inside[row_starts]
    row_ends = offsets[1:][np.diff(offsets) > 0] - 1
    last[row_ends] = inside[row_ends]
    starts = np.flatnonzero(first)
    length = np.flatnonzero(last) + 1 - starts
    eight = np.ndarray(len(data) + 1, np.dtype("<u8"), np.r_[data, np.zeros(8, np.uint8)], strides=(1,))
    # What is left of eight bytes if only so many belong to the word.
    mask = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    hashes = eight[starts] & mask[np.minimum(length, 8)]
    long = np.flatnonzero(length > 8)
    if len(long):
        parts = (length[long] + 7) // 8
        begin = np.cumsum(parts) - parts
        part = np.arange(parts.sum()) - np.repeat(begin, parts)
        left = np.repeat(length[long], parts) - 8 * part
        values = eight[np.repeat(starts[long], parts) + 8 * part] & mask[np.minimum(left, 8)]
        hashes[long] = np.add.reduceat(mix(values + np.uint64(BASE)) * powers(int(parts.max()))[0][part], begin)
    rows = counted_before(starts, offsets[1:])
    return Words(mix(hashes + length.astype(np.uint64) * np.uint64(BASE)), starts, rows)


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as texts."""
    length = ends - starts
    offsets = np.r_[0, np.cumsum(length)].astype(np.int32)
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], length)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


class Shingles(NamedTuple):
    """Hash, row and first word (an index into the words) of each shingle."""

    hashes: np.ndarray
    rows: np.ndarray
    first: np.ndarray


def shingles(words: Pieces, size: int, short: bool = True) -> Shingles:
    """Runs of ``size`` words of a row; with ``short``, a row of fewer words is one."""
    counts = words.counts
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1) if short else 0)
    rows = np.repeat(np.arange(len(counts)), per_row)
    first = np.arange(len(rows)) + np.repeat((np.cumsum(counts) - counts) - (np.cumsum(per_row) - per_row), per_row)
    length = np.minimum(counts, size)[rows]
    h = np.zeros(len(rows), np.uint64)
    for j in range(size if len(rows) else 0):
        word = words.hashes[np.minimum(first + j, len(words.hashes) - 1)]
        h = h * np.uint64(BASE) + np.where(j < length, word, np.uint64(0))
    return Shingles(mix(h), rows, first)


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each row are flagged."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about SLICE_BYTES of text, or one longer row."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
