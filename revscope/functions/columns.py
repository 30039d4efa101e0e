"""Scalar column builders: missing values, rounding, days and year rules.

All builders return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revscope.sources.schemas import FLOAT_COLUMNS

# Seconds in a 365-day year; the epoch year rule ignores leap days.
SECONDS_PER_365_DAY_YEAR = 31536000
SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column with NaN replaced by null, so statistics skip it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def is_missing(name: str, floating: bool | None = None) -> Column:
    """True when the cell is null, or NaN in a floating column.

    Empty and blank strings are values, not missing.
    """
    floating = name in FLOAT_COLUMNS if floating is None else floating
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Scale, round half to even, scale back; -0.0 becomes 0.0.

    This is the decimal rounding of a statistics report: 0.125 -> 0.12,
    0.545 -> 0.55 (0.545 is stored slightly above), 1.015 -> 1.01.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def epoch_day(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone.

    Seconds beyond the date range give null rather than an overflow error.
    """
    return F.date_from_unix_date(F.floor(col(c) / F.lit(SECONDS_PER_DAY)).try_cast("int"))


def year_from_epoch(c: str | Column) -> Column:
    """Year as floor(seconds / 31536000) + 1970 (365-day years, floor division)."""
    return (F.floor(col(c) / F.lit(SECONDS_PER_365_DAY_YEAR)) + F.lit(1970)).cast("bigint")


# Review dates are written 'M D, YYYY' (month and day with one or two digits,
# leading zeros allowed) or 'YYYY-MM-DD'; surrounding spaces are ignored.
_MDY = r"^(\d{1,2}) (\d{1,2}), (\d{4})\z"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})\z"


def date_from_review_text(c: str | Column) -> Column:
    """Calendar date of a review-date text, null when it is not a real date."""
    t = F.trim(col(c))
    mdy = F.regexp_like(t, F.lit(_MDY))
    iso = F.regexp_like(t, F.lit(_ISO))
    year = F.when(mdy, F.regexp_extract(t, _MDY, 3)).when(iso, F.regexp_extract(t, _ISO, 1))
    month = F.when(mdy, F.regexp_extract(t, _MDY, 1)).when(iso, F.regexp_extract(t, _ISO, 2))
    day = F.when(mdy, F.regexp_extract(t, _MDY, 2)).when(iso, F.regexp_extract(t, _ISO, 3))
    y, m, d = year.cast("int"), month.cast("int"), day.cast("int")
    canonical = F.format_string("%04d-%02d-%02d", y, m, d)
    parsed = F.try_to_date(canonical, "yyyy-MM-dd")
    # Guard against lenient resolution: the parsed date must keep its parts.
    exact = (F.year(parsed) == y) & (F.month(parsed) == m) & (F.dayofmonth(parsed) == d)
    return F.when(exact, parsed)


def year_from_date_text(c: str | Column) -> Column:
    """Calendar year of a review-date text; null when the text is not a date."""
    return F.year(date_from_review_text(c)).cast("bigint")


def year_from_suffix(c: str | Column) -> Column:
    """The last four characters as a year when they are all ASCII digits.

    No date check: '13 45, 2010' gives 2010. Short or null text gives null.
    """
    c = col(c)
    return F.when(F.regexp_like(c, F.lit(r"[0-9]{4}\z")), F.substring(c, -4, 4).cast("bigint"))


YEAR_RULES = {
    "epoch_365": lambda: year_from_epoch("unixReviewTime"),
    "calendar": lambda: year_from_date_text("reviewTime"),
    "suffix": lambda: year_from_suffix("reviewTime"),
}


def review_year(rule: str = "epoch_365") -> Column:
    """The review year under one of the three rules: epoch_365, calendar, suffix."""
    try:
        return YEAR_RULES[rule]()
    except KeyError:
        raise ValueError(f"unknown year rule {rule!r}; use one of {sorted(YEAR_RULES)}") from None


def row_fingerprint(columns: list[str]) -> Column:
    """128 bits that stand for a row's values in ``columns``.

    Equal rows have equal fingerprints, null equal to null and NaN to NaN, so
    rows can be told apart without moving their texts. Hashing skips nulls,
    hence the null flags.
    """
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
