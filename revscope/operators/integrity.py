"""Referential integrity: dangling references between and inside tables.

A non-null child value that equals no parent value dangles; a null child
value is no reference at all. The child side is reduced to one row per key
with its reference count *before* the anti-join, so the join shuffles one row
per distinct key and a hot key (one product named by a tenth of all reviews)
cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dangling_keys(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    count_name: str = "reference_count",
) -> DataFrame:
    """Distinct non-null child keys absent from the parent, with reference counts."""
    counts = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(child_key)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    parents = (
        parent.where(F.col(parent_key).isNotNull())
        .select(F.col(parent_key).alias(child_key))
        .distinct()
    )
    return counts.join(parents, child_key, "left_anti")


def any_rows_flag(df: DataFrame, name: str = "flag") -> DataFrame:
    """One row holding 1 when ``df`` has a row, else 0.

    ``limit(1)`` lets Spark stop the final stage after the first match.
    """
    return df.limit(1).agg(F.count(F.lit(1)).cast("int").alias(name))

