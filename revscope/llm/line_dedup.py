"""Removal of lines that repeat an earlier line, exactly or but for a few words.

Two lines are near if one word was replaced, added or removed, or in long lines
one word in ten of the shorter line. Lines that differ by one word
share a *deletion variant*: the line with that word left out. So each line is
written once per word, without that word, as a hashed key, and equal keys are
joined. A variant key holds the position of the missing word, which proves the
distance: equal texts around the same position differ by that word alone; and
a line equal to another's variant lacks just one word.

Writing all variants of all lines would multiply the corpus. Near lines have
their first or their last words in common, so only lines that share one of the
two with a different line write variants, and only for the part in which the
edit can be. A Bloom filter of bounded size passes on which lines those are.

In long lines more words may differ, and leaving out every choice of two or more
would write far too much. They are joined on word pairs instead. In one order of all
pairs, the first few of a line include one that any near line has among its first,
so only those few are keys; with rare pairs in front, hardly any other lines share
them. Lines that do are compared word by word, first with the earliest of them, then,
if they are still there, with the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.llm.bloom import BlockedBloom, build_bloom
from revscope.llm.storage import shuffles_removed, stored, stored_alone, table
from revscope.llm.text import column_bytes, counted_before, mix, powers, slices, spaced_words

# Shorter lines only count as repeated if they are equal: in a few words, one
# word makes a difference.
MIN_NEAR_WORDS = 8
# One edit is allowed for so many words; lines of twice as many may have several.
WORDS_PER_EDIT = 10
MIN_LONG_WORDS = 2 * WORDS_PER_EDIT
# The table of how common words are has 2^16 places.
WORD_TABLE_BITS = 16
# The filters of repeated keys grow with the keys, up to 2^21 blocks, which take 64 MB.
FILTER_BLOCK_BITS = 21
# Keys of long lines are shuffled in 2^12 groups, and a task packs so many at once.
KEY_GROUP_BITS = 12
KEYS_AT_ONCE = 1 << 20

PLACE = ["doc_id", "text_key", "line_no"]


class Lines(NamedTuple):
    """Lines with a word, in order: row, number in its text, word range; and
    running sums that give the hash of any range of words."""

    rows: np.ndarray
    number: np.ndarray
    first: np.ndarray
    last: np.ndarray
    total: np.ndarray
    other: np.ndarray

    def range_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * powers(len(self.total))[1][start]

    def word_hashes(self) -> np.ndarray:
        word = np.arange(len(self.total) - 1)
        return self.range_hash(word, word + 1)

    def second_hash(self) -> np.ndarray:
        return (self.other[self.last] - self.other[self.first]) * powers(len(self.other))[1][self.first]


def _lines(texts: pa.Array) -> Lines:
    column = column_bytes(texts)
    words = spaced_words(column)
    newline = np.flatnonzero(column.data == 10)
    # Number of the line in which each word lies, counted from the row's start.
    before_row = np.searchsorted(newline, column.offsets[:-1])
    number = counted_before(words.starts, newline) - before_row[words.rows]
    first = np.flatnonzero(np.r_[True, (np.diff(number) != 0) | (np.diff(words.rows) != 0)]) if len(number) else number
    last = np.r_[first[1:], len(number)].astype(np.int64) if len(number) else number
    power = powers(len(number) + 1)[0]
    total, other = np.zeros(len(number) + 1, np.uint64), np.zeros(len(number) + 1, np.uint64)
    np.cumsum(words.hashes * power[: len(number)], out=total[1:])
    np.cumsum(mix(words.hashes) * power[: len(number)], out=other[1:])
    return Lines(words.rows[first], number[first], first, last, total, other)


def _tagged(hashes: np.ndarray, tag: np.ndarray | int) -> np.ndarray:
    return mix(hashes ^ mix(np.asarray(tag, np.int64).astype(np.uint64) + np.uint64(1)))


def _ends(lines: Lines, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the first and of the last ``cut`` words."""
    head = _tagged(lines.range_hash(lines.first, lines.first + cut), 2 * cut)
    return head, _tagged(lines.range_hash(lines.last - cut, lines.last), 2 * cut + 1)


def _cuts(lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words at either end that serve as keys, and a second, shorter choice.

    Two lines whose lengths differ by one word have the same cut, or the longer
    one's second cut is the other's; where there is none, it is the first.
    """
    n = lines.last - lines.first
    cut = 4 * (n // 8)
    return n, cut, np.where((n % 8 == 0) & (n > MIN_NEAR_WORDS), cut - 4, cut)


def _varied(n: np.ndarray) -> np.ndarray:
    """Which lines write variants: all but the long ones, and the shortest of those,
    which one word less makes equal to another."""
    return (n >= MIN_NEAR_WORDS) & (n <= MIN_LONG_WORDS)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _places(batch: pa.RecordBatch, rows: np.ndarray, number: np.ndarray) -> list[pa.Array]:
    at = pa.array(rows)
    return [batch["doc_id"].take(at), batch["text_key"].take(at), pa.array(number.astype(np.int64))]


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Writes a row for each line and a last one with only the task's ``word_counts``."""
    names = [*PLACE, "line_key", "line_check", "ends", "word_counts"]
    counts = np.zeros(1 << WORD_TABLE_BITS, np.int64)
    schema = None
    for batch in slices(batches):
        lines = _lines(batch["text"])
        counts += np.bincount(_table_place(lines.word_hashes()), minlength=len(counts))
        n, cut, second = _cuts(lines)
        near = _varied(n)
        ends = [*_ends(lines, cut), *_ends(lines, second)]
        kept = [near, near, near & (second != cut), near & (second != cut)]
        flat = np.stack(ends, axis=1)[np.stack(kept, axis=1)]
        offsets = np.r_[0, np.cumsum(np.stack(kept, axis=1).sum(axis=1))].astype(np.int32)
        columns = [
            *_places(batch, lines.rows, lines.number),
            _long(_whole(lines)),
            _long(lines.second_hash()),
            pa.ListArray.from_arrays(pa.array(offsets), _long(flat)),
            pa.nulls(len(lines.rows), pa.list_(pa.int64())),
        ]
        found = pa.RecordBatch.from_arrays(columns, names=names)
        schema = found.schema
        yield found
    if schema is not None:
        yield pa.RecordBatch.from_pylist([{"word_counts": counts.tolist()}], schema)


def _variants(shared: BlockedBloom):
    """Writes the variants of lines with an end that ``shared`` knows."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _lines(batch["text"])
            n, cut, second = _cuts(lines)
            near = _varied(n)
            heads, tails = np.zeros(len(n), bool), np.zeros(len(n), bool)
            for c in (cut, second):
                head, tail = _ends(lines, c)
                heads |= near & shared.contains(head)
                tails |= near & shared.contains(tail)
            # With equal first words the edit lies behind them, and the reverse.
            start = np.where(tails, lines.first, lines.first + second)
            end = np.where(heads, lines.last, lines.last - second)
            length = np.where(heads | tails, np.maximum(end - start, 0), 0)
            line = np.repeat(np.arange(len(n)), length)
            word = np.arange(len(line)) - np.repeat(np.cumsum(length) - length, length) + start[line]
            power = powers(len(lines.total))[0]
            first, last = lines.first[line], lines.last[line]
            without = lines.range_hash(first, word) + lines.range_hash(word + 1, last) * power[word - first]
            whole = np.flatnonzero(heads | tails)
            rows = np.r_[lines.rows[line], lines.rows[whole]]
            number = np.r_[lines.number[line], lines.number[whole]]
            missing = np.r_[word - first, np.full(len(whole), -1)].astype(np.int32)
            key = np.r_[_tagged(without, n[line] - 1), _tagged(lines.range_hash(lines.first, lines.last), n)[whole]]
            columns = [*_places(batch, rows, number), _long(key), pa.array(missing)]
            yield pa.RecordBatch.from_arrays(columns, names=[*PLACE, "variant", "missing"])

    return write


def _spread(length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these lengths, the list and the place in it of every entry."""
    of = np.repeat(np.arange(len(length)), length)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length)


def _table_place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_TABLE_BITS)).astype(np.int64)


def word_levels(counts: DataFrame) -> np.ndarray:
    """About how common words are, as logarithms: a table of fixed size, by the first bits of their hashes."""
    places = counts.select(F.posexplode("word_counts").alias("place", "n")).where("n > 0")
    with shuffles_removed(counts.sparkSession):
        total = places.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << WORD_TABLE_BITS, np.uint64)
    levels[total["place"].to_numpy()] = (2 * np.log2(total["n"].to_numpy() + 1)).astype(np.uint64)
    return levels


def rare_pairs(lines: Lines, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of the word pairs that a long line shares with any near one.

    An edit breaks two pairs at most. Of all pairs in one order, rare ones first, near
    lines so have one in common among the first 2 * edits + 1 of either.
    """
    n = lines.last - lines.first
    line, at = _spread(np.where(n >= MIN_LONG_WORDS, n - 1, 0))
    start = lines.first[line] + at
    pairs = mix(lines.range_hash(start, start + 2))
    level = levels[_table_place(lines.word_hashes())]
    order = (line.astype(np.uint64) << np.uint64(40)) | ((level[start] + level[start + 1]) << np.uint64(32)) | (pairs >> np.uint64(32))
    in_order = np.argsort(order)
    line, pairs = line[in_order], pairs[in_order]
    new = np.r_[True, (np.diff(line) != 0) | (np.diff(pairs) != 0)] if len(line) else np.zeros(0, bool)
    line, pairs = line[new], pairs[new]
    n = np.bincount(line, minlength=len(lines.first))
    place = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
    kept = place <= 2 * ((lines.last - lines.first)[line] // WORDS_PER_EDIT)
    return line[kept], pairs[kept]


def _whole(lines: Lines) -> np.ndarray:
    return mix(lines.range_hash(lines.first, lines.last))


def _packed(key: np.ndarray, line: np.ndarray) -> pa.RecordBatch:
    """Keys and half hashes of their lines, one row for each group of keys.

    Of each key only the least and the greatest line are kept.
    """
    order = np.lexsort((line, key))
    key, line = key[order], line[order]
    new = np.r_[True, key[1:] != key[:-1]]
    ends = new | np.r_[new[1:], True]
    key, line = key[ends], line[ends]
    group = (key >> np.uint64(64 - KEY_GROUP_BITS)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    columns = [pa.array(group[first])]
    for values in (key, line):
        offsets = pa.py_buffer((np.r_[first, len(key)] * values.itemsize).astype(np.int32))
        columns.append(pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(columns, names=["key_group", "keys", "lines"])


def _key_lines(levels: np.ndarray):
    """Writes the keys of long lines, many to a row.

    Half of a line's hash tells two lines apart, and leaves less to shuffle.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            lines = _lines(batch["text"])
            line, key = rare_pairs(lines, levels)
            held.append((key, (_whole(lines) >> np.uint64(32)).astype(np.uint32)[line]))
            size += len(key)
            if size >= KEYS_AT_ONCE:
                yield _packed(*map(np.concatenate, zip(*held, strict=True)))
                held, size = [], 0
        if size:
            yield _packed(*map(np.concatenate, zip(*held, strict=True)))

    return write


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that two different lines have, from rows in order of their groups."""

    def shared(rows: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        key, line = (np.frombuffer(b"".join(part), kind) for part, kind in zip(zip(*rows, strict=True), (np.uint64, np.uint32), strict=True))
        order = np.lexsort((line, key))
        key, line = key[order], line[order]
        found = key[1:][(key[1:] == key[:-1]) & (line[1:] != line[:-1])]
        return pa.RecordBatch.from_arrays([_long(np.unique(found))], names=["key"])

    current, rows = None, []
    for batch in batches:
        for group, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if rows and group != current:
                yield shared(rows)
                rows = []
            current = group
            rows.append(row)
    if rows:
        yield shared(rows)


def word_parities(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Twice 64 bits per line: whether the number of words that belong to a bit is odd.

    Replacing a word changes two of the bits at most, adding or removing one a single
    bit. Lines of any length that have other words differ in many.
    """
    place = (lines.word_hashes() >> np.uint64(20)) & np.uint64(127)
    bit = np.uint64(1) << (place & np.uint64(63))
    halves = (np.where(place >> np.uint64(6) == half, bit, np.uint64(0)) for half in (0, 1))
    low, high = (np.bitwise_xor.reduceat(h, lines.first) if len(place) else np.zeros(0, np.uint64) for h in halves)
    return low, high


def _keyed_lines(levels: np.ndarray, shared: BlockedBloom):
    """Writes the long lines with keys that ``shared`` knows, and those keys."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _lines(batch["text"])
            line, key = rare_pairs(lines, levels)
            known = shared.contains(key)
            line, key = line[known], key[known]
            n_keys = np.bincount(line, minlength=len(lines.first))
            keyed = np.flatnonzero(n_keys)
            offsets = np.r_[0, np.cumsum(n_keys[keyed])].astype(np.int32)
            columns = [
                *_places(batch, lines.rows[keyed], lines.number[keyed]),
                _long(_whole(lines)[keyed]),
                pa.array((lines.last - lines.first)[keyed], pa.int32()),
                *(_long(bits[keyed]) for bits in word_parities(lines)),
                pa.ListArray.from_arrays(pa.array(offsets), _long(key)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[*PLACE, "line_key", "n", "low", "high", "keys"])

    return write


def _words_of(wanted: BlockedBloom, holders: BlockedBloom):
    """Writes the hashed words of long lines whose key ``wanted`` passes, from the
    documents that ``holders`` passes."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held = batch.filter(pa.array(holders.contains(batch["id_key"].to_numpy())))
            lines = _lines(held["text"])
            whole = _whole(lines)
            chosen = np.flatnonzero((lines.last - lines.first >= MIN_LONG_WORDS) & wanted.contains(whole))
            hashes = (lines.word_hashes() >> np.uint64(32)).astype(np.uint32)
            words = [hashes[lines.first[i] : lines.last[i]].tobytes() for i in chosen]
            yield pa.RecordBatch.from_arrays([_long(whole[chosen]), pa.array(words, pa.binary())], names=["line_key", "words"])

    return write


def within_edits(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether at most so many words replaced, added or removed make ``a`` to ``b``.

    A column of the table of edit distances is held in the bits of two integers, one
    bit for each word of ``a`` (Myers' method), so each word of ``b`` takes a few steps.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    a, b = a.tolist(), b.tolist()
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    # Where the distance rises or falls by one from a word of a to the next.
    rises, falls, distance = every, 0, len(a)
    for left, word in zip(range(len(b) - 1, -1, -1), b, strict=True):
        same = places.get(word, 0)
        level = (((same & rises) + rises) ^ rises) | same
        up, down = falls | (every & ~(level | rises)), rises & level
        distance += bool(up & last) - bool(down & last) if a else 1
        if distance - left > edits:
            return False
        up, down, same = (up << 1 | 1) & every, (down << 1) & every, same | falls
        rises, falls = down | (every & ~(same | up)), up & same
    return distance <= edits


def words_apart(words: pa.Array, others: pa.Array, size: int = 1) -> np.ndarray:
    """For each pair of lines, how many different words one has and the other lacks.

    Of the two numbers, the greater. With a ``size`` of 2, the same for pairs of
    neighbouring words. An edit makes for ``size`` of them at most.
    """
    sides = []
    for side, column in enumerate((words, others)):
        n = pa.compute.binary_length(column).to_numpy(zero_copy_only=False) // 4
        hashes = np.frombuffer(b"".join(column.to_pylist()), np.uint32).astype(np.uint64)
        pair = np.repeat(np.arange(len(column), dtype=np.uint64), n)
        if size == 2:
            inside = pair[1:] == pair[:-1]
            hashes = mix((hashes[:-1] << np.uint64(32)) | hashes[1:])[inside] >> np.uint64(32)
            pair = pair[1:][inside]
        sides.append((pair << np.uint64(33)) | (hashes << np.uint64(1)) | np.uint64(side))
    found = np.sort(np.concatenate(sides))
    found = found[np.flatnonzero(np.diff(found, prepend=~found[:1]))]
    same = found[1:] >> np.uint64(1) == found[:-1] >> np.uint64(1)
    alone = found[~(np.r_[same, False] | np.r_[False, same])[: len(found)]]
    pair_side = 2 * (alone >> np.uint64(33)) + (alone & np.uint64(1))
    return np.bincount(pair_side.astype(np.int64), minlength=2 * len(words)).reshape(-1, 2).max(axis=1)


def _edits(batch: pa.RecordBatch) -> np.ndarray:
    n = [pa.compute.binary_length(batch[c]).to_numpy(zero_copy_only=False) // 4 for c in ("words", "other_words")]
    return np.minimum(*n) // WORDS_PER_EDIT


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "words"):
        for size in (1, 2):
            apart = words_apart(batch["words"], batch["other_words"], size)
            batch = batch.filter(pa.array(apart <= size * _edits(batch)))
        near: set[int] = set()
        for key, a, b, edits in zip(batch["line_key"].to_pylist(), batch["words"], batch["other_words"], _edits(batch), strict=True):
            # One near line is enough.
            if key not in near and within_edits(*(np.frombuffer(words.as_buffer(), np.uint32) for words in (a, b)), edits):
                near.add(key)
        yield pa.RecordBatch.from_arrays([pa.array(near, pa.int64())], names=["line_key"])


def _may_be_near() -> Column:
    """What can be told without the words: their numbers, and how many of them are odd."""
    edits = F.floor(F.least("n", "other_n") / WORDS_PER_EDIT)
    changed = F.expr("bit_count(low ^ other_low) + bit_count(high ^ other_high)")
    return (F.abs(F.col("n") - F.col("other_n")) <= edits) & (changed <= 2 * edits)


def _near_lines(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines of ``pairs`` that are near the other line of a pair.

    Words are read for the lines of pairs only, from the documents that have them.
    """
    sides = ("line_key", "other_line_key"), ("place", "other_place")
    ids = [F.xxhash64(f"{place}.doc_id").alias(f"{place}_id") for place in sides[1]]
    pairs = stored(pairs.where(_may_be_near()).select(*sides[0], *ids).distinct(), "line_pairs")
    wanted = build_bloom(pairs.select(F.explode(F.array(*sides[0])).alias("line_key")), "line_key", FILTER_BLOCK_BITS)
    holders = build_bloom(pairs.select(F.explode(F.array("place_id", "other_place_id")).alias("id_key")), "id_key", FILTER_BLOCK_BITS)
    words = texts.withColumn("id_key", F.xxhash64("doc_id")).mapInArrow(_words_of(wanted, holders), "line_key long, words binary")
    words = stored(words.dropDuplicates(["line_key"]), "line_words")
    other = words.select(F.col("line_key").alias("other_line_key"), F.col("words").alias("other_words"))
    compared = pairs.join(words, "line_key").join(other, "other_line_key")
    return compared.select("line_key", "words", "other_words").mapInArrow(_near, "line_key long").distinct()


def _long_repeats(texts: DataFrame, levels: np.ndarray, gone: DataFrame) -> DataFrame:
    """Places of long lines, not in ``gone`` yet, with a near earlier line.

    Equal lines are one here: only the earliest of them can still be there.
    """
    keys = texts.mapInArrow(_key_lines(levels), "key_group long, keys binary, lines binary")
    keys = keys.repartition("key_group").sortWithinPartitions("key_group").mapInArrow(_shared_keys, "key long")
    shared = build_bloom(keys, "key", FILTER_BLOCK_BITS)
    place = F.struct(*PLACE)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def placed() -> DataFrame:
        fields = f"doc_id {id_type}, text_key long, line_no long, line_key long, n int, low long, high long, keys array<long>"
        rows = texts.mapInArrow(_keyed_lines(levels, shared), fields)
        earliest = F.min(F.struct(place.alias("place"), "n", "low", "high", "keys")).alias("earliest")
        first = rows.groupBy("line_key").agg(earliest).select("line_key", "earliest.*")
        left = first.join(gone.select(place.alias("place"), F.lit(False).alias("left")).distinct(), "place", "left")
        return left.withColumn("left", F.coalesce("left", F.lit(True)))

    long_lines = stored_alone(placed, "placed_keys")
    keyed = long_lines.withColumn("key", F.explode("keys")).drop("keys")

    # Copies of one line mostly are near the earliest line with their keys. Only what is
    # left after that comparison meets all other lines.
    others = ("place", "line_key", "n", "low", "high")
    earliest = keyed.groupBy("key").agg(F.min(F.struct(*others)).alias("earliest"))
    earliest = earliest.select("key", *(F.col(f"earliest.{c}").alias(f"other_{c}") for c in others))
    earlier = F.col("other_place") < F.col("place")
    near = stored_alone(lambda: _near_lines(keyed.where("left").join(earliest, "key").where(earlier), texts), "near_earliest")
    rest = keyed.where("left").join(near, "line_key", "left_anti")
    other = keyed.select("key", *(F.col(c).alias(f"other_{c}") for c in others))
    rest = _near_lines(rest.join(other, "key").where(earlier & _may_be_near()), texts)
    return long_lines.where("left").join(near.unionByName(rest), "line_key", "left_semi").select("place.*")


def _later(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Places of the rows that are not the earliest with their keys.

    Most keys occur once. A filter of the others keeps those rows out of the join.
    """
    place, key = F.struct(*PLACE), F.xxhash64(*keys)
    earliest = rows.groupBy(*keys).agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    earliest = stored(earliest, "earliest_lines")
    repeated = build_bloom(earliest.select(key.alias("key")), "key", FILTER_BLOCK_BITS)
    may_repeat = F.pandas_udf(lambda keys: pd.Series(repeated.contains(keys.to_numpy())), T.BooleanType())
    return rows.where(may_repeat(key)).join(earliest, keys).where(place > F.col("earliest")).select(*PLACE)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places of all lines with an equal or near earlier line.

    ``docs`` has ``doc_id``, ``text`` and ``text_key``, a hash of the text.
    Lines are compared word by word, so white space makes no difference, and a
    line without a word never counts. Earlier means a smaller document id (null
    comes first), then a smaller line number.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    places = f"doc_id {id_type}, text_key long, line_no long"
    texts = docs.select("doc_id", "text_key", "text")
    fields = f"{places}, line_key long, line_check long, ends array<long>, word_counts array<long>"
    lines = stored(texts.mapInArrow(_line_keys, fields), "lines")
    levels = word_levels(lines.where("word_counts is not null"))
    lines = lines.where("word_counts is null").drop("word_counts")

    ends = lines.select("line_key", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("line_key").alias("a"), F.max("line_key").alias("b")).where("a < b")
    bloom = build_bloom(shared, "end", FILTER_BLOCK_BITS)

    def found() -> DataFrame:
        variants = stored(texts.mapInArrow(_variants(bloom), f"{places}, variant long, missing int"), "line_variants")

        replaced = _later(variants.where("missing >= 0"), ["variant", "missing"])
        # A whole line that equals another's variant: the later of the two goes.
        whole, lacking = variants.where("missing < 0"), variants.where("missing >= 0")
        place = F.struct(*PLACE)
        first_whole = whole.groupBy("variant").agg(F.min(place).alias("earliest"))
        first_lacking = lacking.join(first_whole.select("variant"), "variant", "left_semi").groupBy("variant").agg(F.min(place).alias("earliest"))
        longer = lacking.join(first_whole, "variant").where(place > F.col("earliest")).select(*PLACE)
        shorter = whole.join(first_lacking, "variant").where(place > F.col("earliest")).select(*PLACE)
        exact = _later(lines, ["line_key", "line_check"])
        return exact.unionByName(replaced).unionByName(longer).unionByName(shorter)

    gone = stored_alone(found, "repeated_lines")
    return gone.unionByName(_long_repeats(texts, levels, gone))


def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(text, numbers):
        if text is None or numbers is None:
            return None
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([cut(t, d) for t, d in zip(texts, dropped, strict=True)], dtype=object)


# A filter on the result would otherwise be moved in front of it, with a second call that
# cuts every text again in a Python process of its own.
_cut_lines = F.pandas_udf(_without_lines, T.StringType()).asNondeterministic()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without its repeated lines; adds ``n_dropped_lines``.

    The other lines stay as they are, in order. Rows that repeat both id and
    text are one document and get the same result. A null text stays null. A
    column of ``docs`` named ``n_dropped_lines`` is replaced.
    """
    docs = docs.drop("n_dropped_lines")
    key = F.xxhash64("text")

    def dropped() -> DataFrame:
        gone = repeated_lines(docs.select("doc_id", "text", key.alias("text_key")))
        by_document = gone.groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key"))
        return by_document.agg(F.collect_set("line_no").alias("dropped_lines"))

    gone = stored_alone(dropped, "dropped_lines")
    # Only documents that may lose a line are shuffled.
    losing = build_bloom(gone.select(F.xxhash64("dropped_id", "dropped_key").alias("key")), "key")
    may_lose = F.pandas_udf(lambda keys: pd.Series(losing.contains(keys.to_numpy())), T.BooleanType())
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", key.alias("joined_key"))
    rows = rows.withColumn("may_lose", may_lose(F.xxhash64("doc_id", "joined_key")))
    joined = rows.where("may_lose").join(
        gone, F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("joined_key") == F.col("dropped_key")), "left"
    )
    lost = F.col("dropped_lines").isNotNull()
    cut = F.when(lost, _cut_lines(F.when(lost, F.col("row.text")), F.col("dropped_lines"))).otherwise(F.col("row.text"))
    kept = [cut.alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    changed = joined.select(*kept, F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped_lines"))
    return changed.unionByName(rows.where("NOT may_lose").select("row.*", F.lit(0).cast("long").alias("n_dropped_lines")))


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines and without documents that had no other."""
    packed = docs.select("doc_id", "text", F.struct("doc_id", *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("row"))
    cut = drop_repeated_lines(packed).where((F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return cut.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated lines removed, and how many those were."""
    return drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
