"""Table profiling: numeric descriptions, missing-value profiles, correlation.

Each profile is computed in a single aggregation over its input (one scan, a
partial aggregate per task, one small merge), then reshaped to long form with
``inline``/``unpivot``, so the work does not grow with the number of columns
profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from revscope.session import cut_lineage

from revscope.functions.columns import is_missing, round_half_even

QUARTILES = (0.25, 0.5, 0.75)
DESCRIBE_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column.

    One output row per input column (keyed by ``column_name``). Nulls are skipped
    (callers map NaN to null first). ``exact=True`` interpolates linearly
    between order statistics using :func:`exact_quantiles`, which never
    gathers a column's values in one task; ``exact=False`` uses
    ``percentile_approx`` (rank error about 1/accuracy, values that occur in
    the data) inside the same single aggregation as the moments.
    """
    stats = []
    for name in columns:
        c = F.col(name).cast("double")
        fields = [
            F.lit(name).alias("column_name"),
            F.count(c).alias("count"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("std"),
            F.min(c).alias("min"),
        ]
        if not exact:
            q = F.percentile_approx(c, list(QUARTILES), accuracy)
            fields += [F.get(q, i).alias(f"p{int(v * 100)}") for i, v in enumerate(QUARTILES)]
        stats.append(F.struct(*fields, F.max(c).alias("max")))
    moments = df.agg(F.array(*stats).alias("s")).select(F.inline("s"))
    if not exact:
        return moments.select(*DESCRIBE_COLUMNS)
    quantiles = exact_quantiles(df, columns, QUARTILES).groupBy("column_name").agg(
        *[
            F.max(F.when(F.col("q") == F.lit(v), F.col("value"))).alias(f"p{int(v * 100)}")
            for v in QUARTILES
        ]
    )
    return moments.join(quantiles, "column_name", "left").select(*DESCRIBE_COLUMNS)


def exact_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation, computed without a one-task merge.

    Rows ``(column_name, q, value)``. The values of all columns are counted per
    distinct value (a partial aggregate), the distinct values are
    range-partitioned and sorted, and running counts come from a window inside
    each range partition plus the totals of the earlier partitions. The value at
    0-based rank r is the distinct value whose running count interval holds r;
    the q-quantile is the value at floor(q*(n-1)) moved toward the next order
    statistic by the fractional part. Only per-partition totals and the few
    target ranks (three per column for quartiles) are small enough to be
    broadcast.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    long = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        )
    ).where(F.col("v").isNotNull())
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    # Stored once: range limits come from a sample, and both uses below must
    # see the same partitions.
    ranged = cut_lineage(counts.repartitionByRange(parts, "column_name", "v").withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local",
        F.sum("c").over(
            Window.partitionBy("_pid", "column_name")
            .orderBy("v")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = ranged.groupBy("column_name", "_pid").agg(F.sum("c").alias("_t"))
    # One row per (column, range partition): a prefix sum over a small table.
    offsets = totals.select(
        "column_name",
        "_pid",
        (
            F.sum("_t").over(Window.partitionBy("column_name").orderBy("_pid"))
            - F.col("_t")
        ).alias("_off"),
    )
    cum = local.join(F.broadcast(offsets), ["column_name", "_pid"]).select(
        "column_name", "v", (F.col("_off") + F.col("_local")).alias("upto"), "c"
    )
    n = totals.groupBy("column_name").agg(F.sum("_t").alias("n"))
    targets = n.select(
        "column_name",
        F.explode(F.array(*[F.lit(q) for q in qs])).alias("q"),
        "n",
    ).select(
        "column_name",
        "q",
        (F.col("q") * (F.col("n") - 1)).alias("pos"),
    ).select(
        "column_name",
        "q",
        "pos",
        F.floor("pos").cast("bigint").alias("lo"),
        F.ceil("pos").cast("bigint").alias("hi"),
    )
    picks = targets.select(
        F.col("column_name").alias("t_column"), "q", "pos", F.explode(F.array("lo", "hi")).alias("r"), "lo"
    )
    found = cum.join(
        F.broadcast(picks),
        (F.col("column_name") == F.col("t_column"))
        & (F.col("upto") - F.col("c") <= F.col("r"))
        & (F.col("r") < F.col("upto")),
    ).select("column_name", "q", "pos", "lo", "r", "v")
    return found.groupBy("column_name", "q").agg(
        (
            F.max(F.when(F.col("r") == F.col("lo"), F.col("v")))
            + (F.first("pos") - F.first("lo"))
            * (
                F.max(F.when(F.col("r") != F.col("lo"), F.col("v")))
                - F.max(F.when(F.col("r") == F.col("lo"), F.col("v")))
            )
        ).alias("interp"),
        F.max(F.when(F.col("r") == F.col("lo"), F.col("v"))).alias("at_lo"),
    ).select(
        "column_name",
        "q",
        F.coalesce(F.col("interp"), F.col("at_lo")).alias("value"),
    )


def round_statistics(df: DataFrame, digits: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """Round every double column half to even, leaving ``keep`` columns as they are."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "double" and field.name not in keep:
            c = round_half_even(c, digits).alias(field.name)
        out.append(c)
    return df.select(*out)


def missing_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str | Column] = (),
) -> DataFrame:
    """Missing cells per column, optionally per group of ``by``.

    Long form: the ``by`` columns, ``column_name``, ``position`` (1-based column
    order), ``rows`` in the group and ``missing`` cells. Every group carries one
    row per column, zeros included, so summing ``missing`` over the groups gives
    the table's total for a column. Grouping by ``F.spark_partition_id()``
    gives a per-partition view of the same counts.
    """
    columns = list(columns or df.columns)
    by_cols = [F.col(b) if isinstance(b, str) else b for b in by]
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(i + 1).cast("bigint").alias("position"),
                F.count_if(is_missing(name)).alias("missing"),
            )
            for i, name in enumerate(columns)
        ]
    )
    agg = df.groupBy(*by_cols).agg(F.count(F.lit(1)).alias("rows"), per_column.alias("cells"))
    keys = [c for c in agg.columns if c not in ("rows", "cells")]
    return agg.select(*keys, "rows", F.inline("cells")).select(
        *keys, "column_name", "position", "rows", "missing"
    )


def refresh_missing_profile(spark: SparkSession, table_path: str, schema: T.StructType, profile_path: str) -> DataFrame:
    """Missing cells per column and file of a Parquet table, kept from run to run.

    The profile at ``profile_path`` has a row per file and column (source_file,
    column_name, position, rows, missing). Only files that it lacks are read and
    added; files are taken as never rewritten. Sums over the files are the table's
    own counts.
    """
    files = spark.read.schema(schema).parquet(table_path).inputFiles()
    try:
        done = {r.source_file for r in spark.read.parquet(profile_path).select("source_file").distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        done = set()
    if not done or set(files) - done:
        fresh = spark.read.schema(schema).parquet(*sorted(set(files) - done)) if files else spark.createDataFrame([], schema)
        counts = missing_counts(fresh.withColumn("source_file", F.input_file_name()), schema.names, by=["source_file"])
        counts.write.mode("append").parquet(profile_path)
    return spark.read.parquet(profile_path)


def missing_percent(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Percentage of missing cells per column: 100 * missing / rows.

    Null on an empty table. Columns: column_name, position, missing_percent.
    """
    counts = missing_counts(df, columns)
    return counts.select(
        "column_name",
        "position",
        F.try_divide(F.col("missing") * F.lit(100.0), F.col("rows")).alias("missing_percent"),
    )


def pearson_from_moments(
    n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column, constant: Column
) -> Column:
    """Pearson correlation from pair count and power sums.

    ``constant`` must be true when either side has a single distinct value;
    the result is then null, as it is below two pairs, instead of dividing by a
    rounding residue.
    """
    nd = n.cast("double")
    cov = nd * sxy - sx * sy
    vx = nd * sxx - sx * sx
    vy = nd * syy - sy * sy
    return F.when((n >= 2) & ~constant & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))


def column_statistics(df: DataFrame, column: str) -> DataFrame:
    """Mean, sample std, min, max and exact median of one numeric column."""
    c = F.col(column)
    return df.agg(
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
        F.median(c).alias("median"),
    )
