"""DuckDB SQL fragments shared by the reference queries of the jobs.

Each job module keeps, beside its Spark code, a SQL text for DuckDB that states
what the job returns over the same tables registered as views
(``user_reviews``, ``products``, ``export_lines``). The tests run both and
compare. These fragments spell the shared column rules once.
"""

from __future__ import annotations

# Vote pair text -> BIGINT[] (null when the text does not decode).
_INTS = r"\s*(?:[+-]?\d+\s*(?:,\s*[+-]?\d+\s*)*(?:,\s*)?)?"
_PAIR = rf"^\s*(?:\[({_INTS})\]|\(({_INTS})\))\s*$"


def int_list(c: str) -> str:
    inner = f"(regexp_extract({c}, '{_PAIR}', 1) || regexp_extract({c}, '{_PAIR}', 2))"
    items = f"string_split(regexp_replace({inner}, ',\\s*$', ''), ',')"
    return (
        f"(CASE WHEN regexp_matches({c}, '{_PAIR}') THEN "
        f"CASE WHEN trim({inner}) = '' THEN CAST([] AS BIGINT[]) "
        f"ELSE list_transform({items}, lambda x: TRY_CAST(trim(x) AS BIGINT)) END END)"
    )


HELPFUL_VOTES = f"{int_list('helpful')}[1]"
TOTAL_VOTES = f"{int_list('helpful')}[2]"

YEAR_EPOCH = "(CAST(floor(unixReviewTime / 31536000) AS BIGINT) + 1970)"
REVIEW_DAY = "(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))"


def is_nan(c: str) -> str:
    """NaN test that does not trust Parquet min/max statistics, which skip NaN."""
    return f"isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE))"


OVERALL = f"(CASE WHEN NOT {is_nan('overall')} THEN overall END)"
PRICE = f"(CASE WHEN NOT {is_nan('price')} THEN price END)"

_MDY = r"^(\d{1,2}) (\d{1,2}), (\d{4})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})$"


def date_from_text(c: str) -> str:
    t = f"trim({c})"
    y = (
        f"(CASE WHEN regexp_matches({t}, '{_MDY}') THEN regexp_extract({t}, '{_MDY}', 3) "
        f"WHEN regexp_matches({t}, '{_ISO}') THEN regexp_extract({t}, '{_ISO}', 1) END)"
    )
    m = (
        f"(CASE WHEN regexp_matches({t}, '{_MDY}') THEN regexp_extract({t}, '{_MDY}', 1) "
        f"WHEN regexp_matches({t}, '{_ISO}') THEN regexp_extract({t}, '{_ISO}', 2) END)"
    )
    d = (
        f"(CASE WHEN regexp_matches({t}, '{_MDY}') THEN regexp_extract({t}, '{_MDY}', 2) "
        f"WHEN regexp_matches({t}, '{_ISO}') THEN regexp_extract({t}, '{_ISO}', 3) END)"
    )
    return (
        f"TRY_CAST(lpad(CAST(CAST({y} AS INTEGER) AS VARCHAR), 4, '0') || '-' || "
        f"lpad(CAST(CAST({m} AS INTEGER) AS VARCHAR), 2, '0') || '-' || "
        f"lpad(CAST(CAST({d} AS INTEGER) AS VARCHAR), 2, '0') AS DATE)"
    )


YEAR_CALENDAR = f"CAST(year({date_from_text('reviewTime')}) AS BIGINT)"
YEAR_SUFFIX = "(CASE WHEN regexp_matches(reviewTime, '[0-9]{4}$') THEN CAST(right(reviewTime, 4) AS BIGINT) END)"

# Super-category of a categories text.
SUPER_CATEGORY = (
    "(CASE WHEN regexp_matches(categories, '^\\s*\\[\\s*\\[') "
    "THEN nullif(TRY_CAST(categories AS VARCHAR[][])[1][1], '') "
    "WHEN regexp_matches(categories, '^\\s*\\[\\s*[''\"]') "
    "THEN nullif(TRY_CAST(categories AS VARCHAR[])[1], '') END)"
)


def round2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"
