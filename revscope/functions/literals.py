"""Decoders for the Python-literal text columns, as column expressions.

The raw tables store nested values as the text of Python literals: vote pairs
``[2, 3]`` or ``(2, 3)``, category lists ``[['Books', 'Poetry'], ['Toys']]``,
related dicts ``{'also_viewed': ['P2']}`` and sales ranks ``{'Books': 12}``.
Text is never evaluated. Pairs decode with a regular expression; lists and
dicts decode with Spark's JSON reader, which accepts single-quoted strings, so
decoding runs in the JVM over whole columns. Malformed text decodes to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revscope.functions.columns import col

# A vote pair: a comma-separated list of integers in square or round brackets,
# spaces allowed, an optional trailing comma; empty brackets hold no element.
# Possessive repeats never look back, so lists of any length decode.
_INTS = r"\s*+(?:[+-]?\d++\s*+(?:,\s*+[+-]?\d++\s*+)*+(?:,\s*+)?+)?+"
_PAIR = rf"^\s*(?:\[({_INTS})\]|\(({_INTS})\))\s*\z"


def int_list(c: str | Column) -> Column:
    """Decode a bracketed integer list to ``array<bigint>``; null if malformed.

    An element too large for a bigint decodes to a null element.
    """
    c = col(c)
    inner = F.concat(F.regexp_extract(c, _PAIR, 1), F.regexp_extract(c, _PAIR, 2))
    items = F.split(F.regexp_replace(inner, r",\s*\z", ""), ",")
    decoded = F.transform(items, lambda x: F.trim(x).try_cast("bigint"))
    return F.when(
        F.regexp_like(c, F.lit(_PAIR)),
        F.when(F.trim(inner) == "", F.array().cast("array<bigint>")).otherwise(decoded),
    )


def vote_pair(c: str | Column = "helpful") -> tuple[Column, Column]:
    """(helpful votes, total votes): elements 0 and 1 of the decoded list.

    A missing element or undecodable text gives null; further elements are ignored.
    """
    votes = int_list(c)
    return F.get(votes, 0), F.get(votes, 1)


def _listed(item: str) -> str:
    return rf"\[\s*+(?:{item}\s*+(?:,\s*+{item}\s*+)*+)?+\]"


# One whole list or dict: strings, plain values, and lists of them up to two deep.
_STRING = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_ITEM = rf"(?:{_STRING}|[-+.\w]++)"
_VALUE = rf"(?:{_ITEM}|{_listed(rf'(?:{_ITEM}|{_listed(_ITEM)})')})"
_PAIR_OF = rf"{_STRING}\s*+:\s*+{_VALUE}\s*+"
_LIST = rf"(?s)^\s*+{_listed(_VALUE)}\s*+\z"
_DICT = rf"(?s)^\s*+\{{\s*+(?:{_PAIR_OF}(?:,\s*+{_PAIR_OF})*+)?+\}}\s*+\z"


def _json_text(c: Column, whole: str) -> Column:
    """Literal text for the JSON reader; null unless all of it matches ``whole``.

    The reader itself ignores what follows the value. It spells ``\\xe9`` as ``\\u00e9``.
    """
    spelled = F.when(
        F.contains(c, F.lit("\\x")), F.regexp_replace(c, r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    ).otherwise(c)
    return F.when(F.regexp_like(c, F.lit(whole)), spelled)


def _last_of_equal_keys(m: Column) -> Column:
    """The map with one entry per key: the last, as in a Python dict."""
    keys = F.map_keys(m)
    last = F.filter(F.map_entries(m), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), m).when(m.isNotNull(), F.map_from_entries(last))


def super_category(c: str | Column = "categories") -> Column:
    """First entry of the first inner list of ``categories``.

    A flat list (first element a string) gives its first string. Null,
    undecodable text, ``[]``, ``[[]]`` and the empty name give null. Names are
    kept exactly as written.
    """
    c = _json_text(col(c), _LIST)
    nested = F.from_json(c, "array<array<string>>")
    flat = F.from_json(c, "array<string>")
    name = F.when(F.regexp_like(c, F.lit(r"^\s*\[\s*\[")), F.get(F.get(nested, 0), 0)).when(
        F.regexp_like(c, F.lit(r"^\s*\[\s*['\"]")), F.get(flat, 0)
    )
    return F.when(name != "", name)


def related_map(c: str | Column = "related") -> Column:
    """``related`` decoded to ``map<string, array<string>>``; null if malformed."""
    return _last_of_equal_keys(F.from_json(_json_text(col(c), _DICT), "map<string,array<string>>"))


def sales_rank_map(c: str | Column = "salesRank") -> Column:
    """``salesRank`` decoded to ``map<string, bigint>``; null if malformed."""
    return _last_of_equal_keys(F.from_json(_json_text(col(c), _DICT), "map<string,bigint>"))
