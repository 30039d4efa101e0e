"""Secrets in texts: known patterns, and strings that pass for random.

Keys and passwords made by a program look like noise in the alphabet of their
encoding. Every long unbroken string is put through three tests of randomness:
whether all characters of the alphabet are equally frequent (chi-squared),
whether its halves alternate as often as by chance (runs), and whether
neighbours are related (serial correlation). What fails is an ordinary name,
path or number. As many strings are tested, the line is drawn by false-discovery
control over the whole corpus: of the strings set aside as ordinary, at most
MISSED may be random ones. It is drawn for each length class, as short strings
rarely fail.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm.storage import stored, table
from revscope.llm.text import slices

MISSED = 0.05
BINS = 1000

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Every key of the last two kinds lies in such a string. An equals sign is only
# padding at the end, so that the value in name=value is a string of its own.
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{18,}(?:=+(?![A-Za-z0-9+/_=-]))?")
MIN_LENGTH = 20

# The narrowest of these that holds all characters is the inferred encoding.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(string: str) -> float | None:
    """Probability that a random string of its encoding looks less random.

    None if there is no encoding: without both letters and digits a string is a
    word or a number. Padding at the end does not count.
    """
    string = string.rstrip("=")
    alphabet = next((a for a in ALPHABETS if set(string) <= set(a)), None)
    if alphabet is None or len(string) < 16 or not re.search("[0-9]", string) or not re.search("[A-Za-z]", string):
        return None
    n, k = len(string), len(alphabet)
    values = np.array([alphabet.index(c) for c in string], float)
    counts = np.bincount(values.astype(int), minlength=k)
    chi2 = float(((counts - n / k) ** 2).sum() * k / n)
    uneven = (chi2 - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n)
    tests = [0.5 * math.erfc(uneven / math.sqrt(2))]

    upper = values >= k / 2
    a, b = int(upper.sum()), int(n - upper.sum())
    runs = 1 + int((upper[1:] != upper[:-1]).sum())
    expected = 1 + 2 * a * b / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    tests.append(_two_sided((runs - expected) / math.sqrt(variance)) if variance > 0 else 2.0 ** (1 - n))

    spread = values - values.mean()
    related = float((spread[1:] * spread[:-1]).sum() / max((spread**2).sum(), 1e-9))
    tests.append(_two_sided((related + 1 / n) * math.sqrt(n)))
    # Fisher's method for three tests: a chi-squared value of six degrees.
    half = -sum(math.log(max(p, 1e-300)) for p in tests)
    return min(1.0, math.exp(-half) * (1 + half + half * half / 2))


def length_class(length: int) -> int:
    """0 for up to 31 characters, then one more with each doubling, 5 at most."""
    return min(5, max(0, length.bit_length() - 5))


def known_secrets(text: str, unbroken: bool = True) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of all matches of the known patterns."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if unbroken:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    tried = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("length_class", pa.int32()), ("p", pa.float64())])
    for batch in slices(batches):
        known, strings = [], []
        for text in batch["text"].to_pylist():
            text = text or ""
            long = list(UNBROKEN.finditer(text))
            spans = known_secrets(text, bool(long))
            known.append([dict(zip(("start", "kind", "end"), s, strict=True)) for s in spans])
            free = [m for m in long if len(m[0]) >= MIN_LENGTH and all(m.end() <= s or e <= m.start() for s, _, e in spans)]
            scored = [(m, randomness(m[0])) for m in free]
            strings.append(
                [{"start": m.start(), "end": m.end(), "length_class": length_class(len(m[0])), "p": p} for m, p in scored if p is not None]
            )
        columns = [batch["doc_id"], pa.array(known, pa.list_(span)), pa.array(strings, pa.list_(tried))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "known", "strings"])


def ordinary_limits(histogram: dict[int, np.ndarray], missed: float = MISSED) -> dict[int, float]:
    """Per length class the probability up to which strings are ordinary.

    Benjamini and Hochberg's rule on counts per bin of probabilities: the
    largest limit at which random strings, of which that share would fall under
    it, make up no more than ``missed`` of all that do.
    """
    limits = {}
    for group, counts in histogram.items():
        limit = np.arange(1, len(counts) + 1) / len(counts)
        good = np.flatnonzero(limit * counts.sum() <= missed * np.cumsum(counts))
        limits[group] = float(limit[good[-1]]) if len(good) else 0.0
    return limits


def _listed(spans: Column) -> Column:
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in every text of ``docs``, as places counted in characters.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty. Returns a row
    per row: ``doc_id``, ``known`` (matches of the patterns) and ``spans``
    (those and the random strings that overlap none), each a list of ``start``,
    ``kind`` (a number in KINDS) and ``end``, in this order.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, known array<struct<start: long, kind: int, end: long>>, "
        "strings array<struct<start: long, end: long, length_class: int, p: double>>"
    )
    scanned = stored(docs.select("doc_id", "text").mapInArrow(_scan, schema), "secret_strings")
    tried = scanned.select(F.explode("strings").alias("s")).groupBy(
        "s.length_class", F.least(F.floor(F.col("s.p") * BINS), F.lit(BINS - 1)).alias("bin")
    )
    histogram: dict[int, np.ndarray] = {}
    for row in tried.count().collect():  # at most BINS rows for each of six classes
        histogram.setdefault(row["length_class"], np.zeros(BINS, np.int64))[row["bin"]] = row["count"]
    limits = ordinary_limits(histogram)

    def random(s: Column) -> Column:
        limit = F.lit(0.0)
        for group, value in limits.items():
            limit = F.when(s["length_class"] == group, F.lit(value)).otherwise(limit)
        return s["p"] > limit

    found = F.transform(F.filter("strings", random), lambda s: F.struct(s["start"], F.lit(3).alias("kind"), s["end"]))
    return scanned.select("doc_id", "known", F.array_sort(F.concat("known", found)).alias("spans"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(table(spark, tables_dir, "documents")).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
