"""Declared schemas of the shop tables.

Every field is nullable: the raw exports promise nothing about any column.
Nested values (vote pairs, category lists, related dicts, sales ranks) arrive
as Python-literal text and stay strings here; ``revscope.functions.literals``
decodes them column-wise.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of a review row, as the export files and tables carry it.
REVIEW_COLUMNS = [
    "reviewerID",
    "asin",
    "reviewerName",
    "helpful",
    "reviewText",
    "overall",
    "summary",
    "unixReviewTime",
    "reviewTime",
]

# Column order of a catalogue row.
PRODUCT_COLUMNS = [
    "asin",
    "salesRank",
    "imUrl",
    "categories",
    "title",
    "description",
    "price",
    "related",
    "brand",
]

_REVIEW_TYPES = {"overall": T.DoubleType(), "unixReviewTime": T.LongType()}
_PRODUCT_TYPES = {"price": T.DoubleType()}

REVIEWS_SCHEMA = T.StructType(
    [T.StructField(c, _REVIEW_TYPES.get(c, T.StringType()), True) for c in REVIEW_COLUMNS]
)

PRODUCTS_SCHEMA = T.StructType(
    [T.StructField(c, _PRODUCT_TYPES.get(c, T.StringType()), True) for c in PRODUCT_COLUMNS]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line_text", T.StringType(), True),
    ]
)

# Floating columns, where NaN counts as a missing value.
FLOAT_COLUMNS = {"overall", "price"}
