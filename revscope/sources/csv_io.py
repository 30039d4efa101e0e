"""CSV reading and writing with a dialect that round-trips every value.

The dialect: comma separator, ``"`` as quote and as its own escape (quotes
inside a value are doubled), a header line, no trimming of leading or trailing
spaces, null written as an empty field and the empty string as ``""`` so the
two stay apart. Values may hold newlines, so reads use ``multiLine``; each
file is then read by one task, and a folder written by many tasks is read in
parallel again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts read as missing in a review or catalogue export.
NULL_TOKENS = ["N/A", "NaN", "nan", "null", "NULL", "None"]

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

# An unquoted empty field is null and a quoted empty field ``""`` is the
# empty string. Spark's reader would map both to null when its null token is
# the empty string, so reads name a null token no export contains; the parser
# then hands back that token for unquoted empty fields only.
_READ_NULL_TOKEN = "\u0000\u0001null\u0001\u0000"

READ_OPTIONS = {
    "header": "true",
    "nullValue": _READ_NULL_TOKEN,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def _writable(df: DataFrame) -> DataFrame:
    """NaN in floating columns is written as a missing value."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder; ``single_file`` funnels the rows through one task.

    Use ``single_file`` only for small extracts (samples, subsets): it moves
    every row to one writer.
    """
    out = _writable(df)
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV folder or file with a declared schema and a checked header.

    With ``null_tokens`` the texts N/A, NaN, nan, null, NULL and None are read
    as missing in every column, as the shop's exports spell missing values.
    ``multi_line=False`` lets Spark split large files across tasks, for files
    known to hold no newline inside a quoted value.
    """
    raw_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("enforceSchema", "false")
        .schema(raw_schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if null_tokens:
            c = F.when(~c.isin(NULL_TOKENS), c)
        if not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
