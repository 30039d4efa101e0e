"""Review-table jobs: per-product statistics, time series and row validation.

Per-product results follow one pattern: aggregate the reviews to (product,
something small) first -- a day, a reviewer, a distinct row -- and only then
rank, window or join. Spark's partial aggregation collapses a hot product
inside every task, so no task ever holds all reviews of one product, and a
per-product window sees at most one row per review day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revscope.functions.columns import date_from_review_text, epoch_day, is_missing, nan_to_null, row_fingerprint
from revscope.functions.columns import year_from_epoch
from revscope.functions.literals import vote_pair
from revscope.operators.profiling import describe_numeric, missing_counts
from revscope.plans import duckdb_sql as S
from revscope.session import cut_lineage
from revscope.sources.schemas import REVIEW_COLUMNS
from revscope.sources.tables import read_reviews

STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def product_rating_stats(reviews: DataFrame) -> DataFrame:
    """Per product id: reviews, distinct reviewers, rated rows, mean and star counts."""
    y = nan_to_null("overall")
    return (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("reviewerID").alias("reviewers"),
            F.count(y).alias("rated"),
            F.avg(y).alias("mean_rating"),
            *[F.count_if(F.col("overall") == s).alias(f"stars_{int(s)}") for s in STARS],
        )
    )


def top_products_by_reviews(reviews: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most reviewed products (ties by id) with their mean rating.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: every task keeps
    its own best ``n`` and only those meet, so numbering the result in one
    window touches at most ``n`` rows.
    """
    counts = (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg(nan_to_null("overall")).alias("mean_rating"))
    )
    top = counts.orderBy(F.desc("reviews"), F.asc("asin")).limit(n)
    pos = F.row_number().over(Window.orderBy(F.desc("reviews"), F.asc("asin")))
    return top.select(pos.cast("bigint").alias("position"), "asin", "reviews", "mean_rating")


def yearly_review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews, reviewers, products and mean rating per UTC calendar year."""
    return (
        reviews.where(F.col("unixReviewTime").isNotNull())
        .withColumn("year", F.year(epoch_day("unixReviewTime")))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("reviewerID").alias("reviewers"),
            F.count_distinct("asin").alias("products"),
            F.avg(nan_to_null("overall")).alias("mean_rating"),
        )
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star rating (NaN and null together as null) and their share."""
    counts = reviews.groupBy(nan_to_null("overall").alias("rating")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    # One row per distinct rating: a handful of rows share one window.
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy()))


# Runs of characters that are not Unicode white space (newlines included).
_WORD = r"(?U)\S+"


def review_text_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Review length in characters and words per star rating."""
    text = F.col("reviewText")
    return reviews.groupBy(nan_to_null("overall").alias("rating")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(text).alias("with_text"),
        F.avg(F.length(text)).alias("mean_chars"),
        F.max(F.length(text)).cast("bigint").alias("max_chars"),
        F.avg(F.regexp_count(text, F.lit(_WORD))).alias("mean_words"),
    )


def most_helpful_review_per_product(reviews: DataFrame, min_votes: int = 5) -> DataFrame:
    """Per product, the review with the best helpful ratio among well-voted ones.

    Ties go to more votes, then the earliest time, then the smallest reviewer
    id (nulls last). The pick is a ``min`` over an ordering struct, an
    aggregate with a partial step, so a hot product never lands in one task.
    """
    helpful, total = vote_pair("helpful")
    cand = (
        reviews.select("asin", "reviewerID", "unixReviewTime", helpful.alias("h"), total.alias("t"))
        .where(F.col("asin").isNotNull() & F.col("h").isNotNull() & (F.col("t") >= min_votes))
        .withColumn("ratio", F.col("h") / F.col("t"))
    )
    key = F.struct(
        (-F.col("ratio")).alias("k1"),
        (-F.col("t")).alias("k2"),
        F.col("unixReviewTime").isNull().alias("k3"),
        F.col("unixReviewTime").alias("k4"),
        F.col("reviewerID").isNull().alias("k5"),
        F.col("reviewerID").alias("k6"),
        F.col("h").alias("h"),
    )
    best = cand.groupBy("asin").agg(F.min(key).alias("b"), F.count(F.lit(1)).alias("candidates"))
    return best.select(
        "asin",
        F.col("b.k6").alias("reviewerID"),
        F.col("b.h").alias("helpful_votes"),
        (-F.col("b.k2")).alias("total_votes"),
        (-F.col("b.k1")).alias("ratio"),
        F.col("b.k4").alias("unixReviewTime"),
        "candidates",
    )


def _per_product_day(reviews: DataFrame) -> DataFrame:
    """Reviews reduced to one row per (asin, UTC day): rows, rated, rating sum, min reviewer."""
    y = nan_to_null("overall")
    return (
        reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
        .select("asin", "reviewerID", y.alias("y"), epoch_day("unixReviewTime").alias("day"))
        .groupBy("asin", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("y").alias("rated"),
            F.sum("y").alias("sy"),
            F.min("reviewerID").alias("min_reviewer"),
        )
    )


def first_reviews_per_product(reviews: DataFrame) -> DataFrame:
    """Per product: first review day, its reviews, smallest reviewer and mean rating."""
    first = _per_product_day(reviews).groupBy("asin").agg(F.min(F.struct("day", "n", "min_reviewer", "rated", "sy")).alias("f"))
    return first.select(
        "asin",
        F.col("f.day").alias("first_day"),
        F.col("f.n").alias("first_day_reviews"),
        F.col("f.min_reviewer").alias("first_reviewer"),
        F.try_divide(F.col("f.sy"), F.col("f.rated")).alias("first_rating"),
    )


def product_rating_rolling(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day review count and mean rating per product and review day.

    The window runs over per-day aggregates, so a product's window partition
    holds at most one row per calendar day, however many reviews it has.
    """
    daily = _per_product_day(reviews).withColumn("d", F.unix_date("day"))
    w = Window.partitionBy("asin").orderBy("d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "asin",
        "day",
        F.sum("n").over(w).cast("bigint").alias("reviews_30d"),
        F.sum("rated").over(w).cast("bigint").alias("rated_30d"),
        F.try_divide(F.sum("sy").over(w), F.sum("rated").over(w)).alias("mean_rating_30d"),
    )


# Fingerprints of 16 bytes that fit every executor's memory; more are joined by a shuffle.
BROADCAST_FINGERPRINTS = 1_000_000


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of review rows identical in all nine columns, with their size.

    Repeats are first found by fingerprint, so that only rows with a copy are
    grouped by their texts.
    """
    marked = reviews.withColumn("_row", row_fingerprint(REVIEW_COLUMNS))
    repeated = cut_lineage(
        marked.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_row")
    )
    if repeated.count() <= BROADCAST_FINGERPRINTS:
        repeated = F.broadcast(repeated)
    return (
        marked.join(repeated, "_row", "left_semi")
        .groupBy(*REVIEW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def repeat_reviews_same_product(reviews: DataFrame) -> DataFrame:
    """(reviewer, product) pairs reviewed more than once: rows, distinct rows, day span."""
    keyed = reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()).select(
        "reviewerID", "asin", epoch_day("unixReviewTime").alias("day"), row_fingerprint(REVIEW_COLUMNS).alias("row")
    )
    return (
        keyed.groupBy("reviewerID", "asin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("row").alias("distinct_rows"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .where(F.col("rows") > 1)
    )


def missing_counts_by_year(reviews: DataFrame) -> DataFrame:
    """Missing cells per review column per epoch-rule year (null year its own group)."""
    counts = missing_counts(reviews, REVIEW_COLUMNS, by=[year_from_epoch("unixReviewTime").alias("year")])
    return counts.select("year", "column_name", "rows", "missing")


ISSUE_ORDER = ["no_time", "unparsed", "no_epoch", "mismatch"]


def bad_review_dates(reviews: DataFrame) -> DataFrame:
    """Review rows whose date text is unreadable or disagrees with the epoch day."""
    parsed = date_from_review_text("reviewTime")
    text, epoch = F.col("reviewTime"), F.col("unixReviewTime")
    issue = (
        F.when(text.isNull() & epoch.isNull(), "no_time")
        .when(parsed.isNull(), "unparsed")
        .when(epoch.isNull(), "no_epoch")
        .when(parsed != epoch_day(epoch), "mismatch")
    )
    return (
        reviews.select("reviewTime", "unixReviewTime", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
        .groupBy("reviewTime", "unixReviewTime", "issue")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def review_numeric_describe(reviews: DataFrame) -> DataFrame:
    """Count, mean, std, min, quartiles and max of overall and unixReviewTime."""
    clean = reviews.select(nan_to_null("overall").alias("overall"), "unixReviewTime")
    return describe_numeric(clean, ["overall", "unixReviewTime"])


# --------------------------------------------------------------------------
# Jobs: (spark, tables_dir) -> DataFrame
# --------------------------------------------------------------------------


def product_rating_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_rating_stats(read_reviews(spark, tables_dir))


def top_products_by_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_reviews(read_reviews(spark, tables_dir))


def yearly_review_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_review_counts(read_reviews(spark, tables_dir))


def rating_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_distribution(read_reviews(spark, tables_dir))


def review_text_length_by_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_text_length_by_rating(read_reviews(spark, tables_dir))


def most_helpful_review_per_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_helpful_review_per_product(read_reviews(spark, tables_dir))


def first_reviews_per_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_reviews_per_product(read_reviews(spark, tables_dir))


def product_rating_rolling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_rating_rolling(read_reviews(spark, tables_dir))


def duplicate_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_reviews(read_reviews(spark, tables_dir))


def repeat_reviews_same_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_reviews_same_product(read_reviews(spark, tables_dir))


def missing_counts_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_counts_by_year(read_reviews(spark, tables_dir))


def bad_review_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bad_review_dates(read_reviews(spark, tables_dir))


def review_numeric_describe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_numeric_describe(read_reviews(spark, tables_dir))


def review_missing_mask_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review row, whether each of the nine cells is missing (null, or NaN rating)."""
    return read_reviews(spark, tables_dir).select(
        *[is_missing(c).alias(f"{c}_missing") for c in REVIEW_COLUMNS]
    )


# --------------------------------------------------------------------------
# Reference SQL for DuckDB over the same tables
# --------------------------------------------------------------------------

PRODUCT_RATING_STATS_SQL = f"""
SELECT asin, count(*) AS reviews, count(DISTINCT reviewerID) AS reviewers,
       count({S.OVERALL}) AS rated, avg({S.OVERALL}) AS mean_rating,
       count(*) FILTER (WHERE overall = 1.0) AS stars_1, count(*) FILTER (WHERE overall = 2.0) AS stars_2,
       count(*) FILTER (WHERE overall = 3.0) AS stars_3, count(*) FILTER (WHERE overall = 4.0) AS stars_4,
       count(*) FILTER (WHERE overall = 5.0) AS stars_5
FROM user_reviews WHERE asin IS NOT NULL GROUP BY asin
"""

TOP_PRODUCTS_BY_REVIEWS_SQL = f"""
WITH c AS (SELECT asin, count(*) AS reviews, avg({S.OVERALL}) AS mean_rating
           FROM user_reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT row_number() OVER (ORDER BY reviews DESC, asin) AS position, asin, reviews, mean_rating
FROM c ORDER BY reviews DESC, asin LIMIT 100
"""

YEARLY_REVIEW_COUNTS_SQL = f"""
SELECT CAST(year({S.REVIEW_DAY}) AS INTEGER) AS year, count(*) AS reviews,
       count(DISTINCT reviewerID) AS reviewers, count(DISTINCT asin) AS products,
       avg({S.OVERALL}) AS mean_rating
FROM user_reviews WHERE unixReviewTime IS NOT NULL GROUP BY 1
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT {S.OVERALL} AS rating, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM user_reviews GROUP BY 1
"""

_WS = r"[^\s\p{Z}\x{85}\x{0B}]+"

REVIEW_TEXT_LENGTH_BY_RATING_SQL = f"""
SELECT {S.OVERALL} AS rating, count(*) AS reviews, count(reviewText) AS with_text,
       avg(length(reviewText)) AS mean_chars, CAST(max(length(reviewText)) AS BIGINT) AS max_chars,
       avg(len(regexp_extract_all(reviewText, '{_WS}'))) AS mean_words
FROM user_reviews GROUP BY 1
"""

MOST_HELPFUL_REVIEW_PER_PRODUCT_SQL = f"""
WITH c AS (SELECT asin, reviewerID, unixReviewTime, {S.HELPFUL_VOTES} AS h, {S.TOTAL_VOTES} AS t
           FROM user_reviews),
k AS (SELECT *, h / t AS ratio FROM c WHERE asin IS NOT NULL AND h IS NOT NULL AND t >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY ratio DESC, t DESC,
             unixReviewTime ASC NULLS LAST, reviewerID ASC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY asin) AS candidates FROM k)
SELECT asin, reviewerID, h AS helpful_votes, t AS total_votes, ratio, unixReviewTime, candidates
FROM r WHERE rn = 1
"""

FIRST_REVIEWS_PER_PRODUCT_SQL = f"""
WITH d AS (SELECT asin, reviewerID, {S.OVERALL} AS y, {S.REVIEW_DAY} AS day FROM user_reviews
           WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL),
f AS (SELECT asin, min(day) AS first_day FROM d GROUP BY asin)
SELECT f.asin, f.first_day, count(*) AS first_day_reviews, min(reviewerID) AS first_reviewer, avg(y) AS first_rating
FROM f JOIN d ON d.asin = f.asin AND d.day = f.first_day GROUP BY f.asin, f.first_day
"""

PRODUCT_RATING_ROLLING_SQL = f"""
WITH d AS (SELECT asin, {S.REVIEW_DAY} AS day, count(*) AS n, count({S.OVERALL}) AS rated, sum({S.OVERALL}) AS sy
           FROM user_reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL GROUP BY 1, 2)
SELECT a.asin, a.day, CAST(sum(b.n) AS BIGINT) AS reviews_30d, CAST(sum(b.rated) AS BIGINT) AS rated_30d,
       sum(b.sy) / sum(b.rated) AS mean_rating_30d
FROM d a JOIN d b ON a.asin = b.asin AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.asin, a.day
"""

DUPLICATE_REVIEWS_SQL = """
SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime,
       count(*) AS copies
FROM user_reviews GROUP BY ALL HAVING count(*) > 1
"""

REPEAT_REVIEWS_SAME_PRODUCT_SQL = f"""
WITH k AS (SELECT * FROM user_reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL),
d AS (SELECT reviewerID, asin, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM k) GROUP BY 1, 2)
SELECT k.reviewerID, k.asin, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
       min({S.REVIEW_DAY}) AS first_day, max({S.REVIEW_DAY}) AS last_day
FROM k JOIN d ON k.reviewerID = d.reviewerID AND k.asin = d.asin
GROUP BY k.reviewerID, k.asin HAVING count(*) > 1
"""

MISSING_COUNTS_BY_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT {S.YEAR_EPOCH} AS year, '{c}' AS column_name, count(*) AS rows, "
    f"count_if({c} IS NULL{' OR ' + S.is_nan(c) if c == 'overall' else ''}) AS missing "
    f"FROM user_reviews GROUP BY 1"
    for c in REVIEW_COLUMNS
)

BAD_REVIEW_DATES_SQL = f"""
WITH p AS (SELECT reviewTime, unixReviewTime, {S.date_from_text('reviewTime')} AS d, {S.REVIEW_DAY} AS e
           FROM user_reviews),
i AS (SELECT reviewTime, unixReviewTime,
             CASE WHEN reviewTime IS NULL AND unixReviewTime IS NULL THEN 'no_time'
                  WHEN d IS NULL THEN 'unparsed'
                  WHEN unixReviewTime IS NULL THEN 'no_epoch'
                  WHEN d <> e THEN 'mismatch' END AS issue FROM p)
SELECT reviewTime, unixReviewTime, issue, count(*) AS rows FROM i WHERE issue IS NOT NULL GROUP BY 1, 2, 3
"""

REVIEW_NUMERIC_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max "
    f"FROM (SELECT CAST({e} AS DOUBLE) AS x FROM user_reviews)"
    for c, e in [("overall", S.OVERALL), ("unixReviewTime", "unixReviewTime")]
)

REVIEW_MISSING_MASK_SQL = "SELECT " + ", ".join(
    f"({c} IS NULL{' OR ' + S.is_nan(c) if c == 'overall' else ''}) AS {c}_missing" for c in REVIEW_COLUMNS
) + " FROM user_reviews"
