"""Reviewer jobs: per-reviewer profiles and their statistical summary.

A profile rolls all reviews of one reviewer into five measures:

* ``number_products_rated`` -- rows with a product id (a product reviewed twice
  counts twice),
* ``avg_ratings``           -- mean star rating, NaN ratings skipped,
* ``reviewing_since``       -- earliest review year under a year rule,
* ``helpful_votes`` / ``total_votes`` -- summed vote pairs (0 when none decode).

The whole profile is one ``groupBy(reviewerID).agg(...)``: Spark's partial
aggregation collapses every task's rows to one row per reviewer before the
shuffle, so a bulk reviewer holding a large share of all reviews costs one
row per task, not a hot partition. The summary then describes the profiles in
one further aggregation and rounds the statistics to two decimals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revscope.functions.columns import epoch_day, nan_to_null, review_year, year_from_date_text
from revscope.functions.columns import year_from_epoch, year_from_suffix
from revscope.functions.literals import int_list, vote_pair
from revscope.operators.ranking import dense_rank_by
from revscope.operators.profiling import describe_numeric, round_statistics
from revscope.plans import duckdb_sql as S
from revscope.sources.tables import read_reviews

MEASURES = [
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
]


def prepare_reviews(reviews: DataFrame, year_rule: str = "epoch_365") -> DataFrame:
    """Keep what profiles need: ids, clean rating, year and the decoded vote pair.

    Text columns (name, review text, headline) are never read, so the scan
    prunes them. Every review stays, those without a reviewer id too.
    """
    helpful, total = vote_pair("helpful")
    return reviews.select(
        "reviewerID",
        "asin",
        nan_to_null("overall").alias("overall"),
        review_year(year_rule).alias("year"),
        helpful.alias("helpful_votes"),
        total.alias("total_votes"),
    )


def reviewer_profiles(reviews: DataFrame, year_rule: str = "epoch_365") -> DataFrame:
    """One row per non-null reviewer id with the five profile measures."""
    prepared = prepare_reviews(reviews, year_rule).where("reviewerID IS NOT NULL")
    return prepared.groupBy("reviewerID").agg(
        F.count("asin").alias("number_products_rated"),
        F.avg("overall").alias("avg_ratings"),
        F.min("year").alias("reviewing_since"),
        F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("bigint").alias("helpful_votes"),
        F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def reviewer_measures_aligned(reviews: DataFrame) -> DataFrame:
    """Each measure computed on its own, then lined up by reviewer id.

    The five results are put together by one grouping, so a reviewer present
    in any of them appears once and a measure missing for it is null. This is
    the slower, five-aggregation form of :func:`reviewer_profiles` and returns
    the same rows; it exists to combine measures computed by separate jobs.
    Each part scans only the columns its measure needs.
    """
    prepared = prepare_reviews(reviews).where("reviewerID IS NOT NULL")
    parts = [
        prepared.groupBy("reviewerID").agg(F.count("asin").alias("number_products_rated")),
        prepared.groupBy("reviewerID").agg(F.avg("overall").alias("avg_ratings")),
        prepared.groupBy("reviewerID").agg(F.min("year").alias("reviewing_since")),
        prepared.groupBy("reviewerID").agg(
            F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("bigint").alias("helpful_votes")
        ),
        prepared.groupBy("reviewerID").agg(
            F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("total_votes")
        ),
    ]
    return align_by_key(parts, "reviewerID")


def align_by_key(frames: list[DataFrame], key: str) -> DataFrame:
    """Put separately computed per-key results side by side.

    Each frame has at most one row per key and columns of its own. Their rows are
    stacked and grouped once, however many frames there are; a key that
    a frame lacks has nulls in that frame's columns.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.groupBy(key).agg(*(F.first(c, ignorenulls=True).alias(c) for c in stacked.columns if c != key))


def reviewer_summary(reviews: DataFrame, exact: bool = True) -> DataFrame:
    """Describe the five profile measures, rounded half to even to two decimals."""
    profiles = reviewer_profiles(reviews)
    return round_statistics(describe_numeric(profiles, MEASURES, exact=exact, accuracy=10000))


def decoded_review_fields(reviews: DataFrame) -> DataFrame:
    """Per review row: the decoded vote pair, the three year readings and the day."""
    helpful, total = vote_pair("helpful")
    return reviews.select(
        "reviewerID",
        "asin",
        nan_to_null("overall").alias("overall"),
        helpful.alias("helpful_votes"),
        total.alias("total_votes"),
        year_from_epoch("unixReviewTime").alias("year_epoch"),
        year_from_date_text("reviewTime").alias("year_calendar"),
        year_from_suffix("reviewTime").alias("year_suffix"),
        epoch_day("unixReviewTime").alias("review_date"),
    )


def reviewer_helpfulness(reviews: DataFrame) -> DataFrame:
    """Reviewers with votes, ranked by helpful/total ratio, then total votes.

    Equal ratio and total share a dense rank.
    """
    helpful, total = vote_pair("helpful")
    per_reviewer = (
        reviews.where(F.col("reviewerID").isNotNull())
        .select("reviewerID", helpful.alias("h"), total.alias("t"))
        .groupBy("reviewerID")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("helpful_votes"),
            F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("total_votes"),
        )
        .where(F.col("total_votes") > 0)
        .withColumn("helpful_ratio", F.col("helpful_votes") / F.col("total_votes"))
    )
    # The rank is global; dense_rank_by ranks inside range partitions
    # instead of sorting all profiles in one task.
    ranked = dense_rank_by(
        per_reviewer,
        ["helpful_ratio", "total_votes"],
        [F.desc("helpful_ratio"), F.desc("total_votes")],
    )
    return ranked.select(
        "reviewerID", "reviews", "helpful_votes", "total_votes", "helpful_ratio", "rank"
    )


def reviewer_tenure(reviews: DataFrame) -> DataFrame:
    """First and last review day per reviewer, the span and the active days."""
    day = epoch_day("unixReviewTime")
    return (
        reviews.where(F.col("reviewerID").isNotNull())
        .select("reviewerID", "unixReviewTime", day.alias("day"))
        .groupBy("reviewerID")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("day").alias("review_days"),
        )
        .select(
            "reviewerID",
            "first_day",
            "last_day",
            F.datediff("last_day", "first_day").alias("active_days"),
            "reviews",
            "review_days",
        )
    )


def reviewer_activity_histogram(reviews: DataFrame) -> DataFrame:
    """How many reviewers rated how many products, with each value's share."""
    profiles = reviewer_profiles(reviews)
    hist = profiles.groupBy("number_products_rated").agg(F.count(F.lit(1)).alias("reviewers"))
    # The histogram has one row per distinct activity level, a small table.
    total = F.sum("reviewers").over(Window.partitionBy())
    return hist.withColumn("share", F.col("reviewers") / total)


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Reviewers grouped by first review year: size, volume, ratings, votes."""
    profiles = reviewer_profiles(reviews)
    return profiles.groupBy("reviewing_since").agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.sum("number_products_rated").cast("bigint").alias("products_rated"),
        F.avg("avg_ratings").alias("mean_avg_rating"),
        F.sum("helpful_votes").cast("bigint").alias("helpful_votes"),
        F.sum("total_votes").cast("bigint").alias("total_votes"),
    )


def reviewer_name_variants(reviews: DataFrame) -> DataFrame:
    """Reviewers showing more than one display name, with their usual name.

    Names are first counted per (reviewer, name) -- a partial aggregate that
    shrinks a bulk reviewer to one row per distinct name -- and then reduced
    per reviewer with ``max_by`` over (rows, reversed name order).
    """
    per_name = (
        reviews.where(F.col("reviewerID").isNotNull() & F.col("reviewerName").isNotNull())
        .groupBy("reviewerID", "reviewerName")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # Most rows first; among equal counts the smallest name wins, so order by
    # (rows desc, name asc) via a struct compared by min.
    pick = F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("reviewerName").alias("name")))
    return (
        per_name.groupBy("reviewerID")
        .agg(F.count(F.lit(1)).alias("names"), pick.alias("usual"))
        .where(F.col("names") > 1)
        .select(
            "reviewerID",
            "names",
            F.col("usual.name").alias("usual_name"),
            (-F.col("usual.neg_rows")).alias("usual_rows"),
        )
    )


def helpful_decode_issues(reviews: DataFrame) -> DataFrame:
    """Distinct vote-pair texts that are not two non-negative counts, helpful <= total."""
    per_text = reviews.where(F.col("helpful").isNotNull()).groupBy("helpful").agg(
        F.count(F.lit(1)).alias("rows")
    )
    v = int_list("helpful")
    sane = (
        v.isNotNull()
        & (F.size(v) == 2)
        & F.get(v, 0).isNotNull()
        & F.get(v, 1).isNotNull()
        & (F.get(v, 0) >= 0)
        & (F.get(v, 0) <= F.get(v, 1))
    )
    return per_text.where(~F.coalesce(sane, F.lit(False))).select(
        "helpful", "rows", F.when(v.isNotNull(), F.size(v)).cast("int").alias("elements")
    )


def reviewer_measure(reviews: DataFrame, measure: str) -> DataFrame:
    """One profile measure on its own: reviewerID and that measure."""
    prepared = prepare_reviews(reviews).where("reviewerID IS NOT NULL")
    aggs = {
        "number_products_rated": F.count("asin"),
        "avg_ratings": F.avg("overall"),
        "reviewing_since": F.min("year"),
        "helpful_votes": F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("bigint"),
        "total_votes": F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint"),
    }
    return prepared.groupBy("reviewerID").agg(aggs[measure].alias(measure))


def reviewer_vote_sums(reviews: DataFrame) -> DataFrame:
    """Summed helpful and total votes per reviewer."""
    prepared = prepare_reviews(reviews).where("reviewerID IS NOT NULL")
    return prepared.groupBy("reviewerID").agg(
        F.coalesce(F.sum("helpful_votes"), F.lit(0)).cast("bigint").alias("helpful_votes"),
        F.coalesce(F.sum("total_votes"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


# --------------------------------------------------------------------------
# Jobs: (spark, tables_dir) -> DataFrame
# --------------------------------------------------------------------------


def reviewer_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_profiles(read_reviews(spark, tables_dir))


def reviewer_profiles_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles whose first year is the calendar year of the review date text."""
    return reviewer_profiles(read_reviews(spark, tables_dir), year_rule="calendar")


def reviewer_profiles_suffix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles whose first year is read from the last four characters of the date text."""
    return reviewer_profiles(read_reviews(spark, tables_dir), year_rule="suffix")


def reviewer_measures_aligned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_measures_aligned(read_reviews(spark, tables_dir))


def approx_reviewer_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviewer summary with approximate quartiles (bounded rank error)."""
    return reviewer_summary(read_reviews(spark, tables_dir), exact=False)


def review_fields_decoded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review row with its vote pair, three year readings and UTC day decoded."""
    return decoded_review_fields(read_reviews(spark, tables_dir))


def reviewer_helpfulness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_helpfulness(read_reviews(spark, tables_dir))


def reviewer_tenure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_tenure(read_reviews(spark, tables_dir))


def reviewer_activity_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_activity_histogram(read_reviews(spark, tables_dir))


def reviewer_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_cohorts(read_reviews(spark, tables_dir))


def reviewer_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_name_variants(read_reviews(spark, tables_dir))


def helpful_decode_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return helpful_decode_issues(read_reviews(spark, tables_dir))


def reviews_prepared_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with text columns dropped and year and vote pair derived."""
    return prepare_reviews(read_reviews(spark, tables_dir))


def reviewer_product_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products rated per reviewer, on its own."""
    return reviewer_measure(read_reviews(spark, tables_dir), "number_products_rated")


def reviewer_mean_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per reviewer, on its own."""
    return reviewer_measure(read_reviews(spark, tables_dir), "avg_ratings")


def reviewer_first_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First review year per reviewer (epoch rule), on its own."""
    return reviewer_measure(read_reviews(spark, tables_dir), "reviewing_since")


def reviewer_vote_sums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_vote_sums(read_reviews(spark, tables_dir))


# --------------------------------------------------------------------------
# Reference SQL for DuckDB over the same tables
# --------------------------------------------------------------------------


def _profiles_sql(year: str) -> str:
    return f"""
SELECT reviewerID,
       count(asin) AS number_products_rated,
       avg({S.OVERALL}) AS avg_ratings,
       min({year}) AS reviewing_since,
       CAST(coalesce(sum({S.HELPFUL_VOTES}), 0) AS BIGINT) AS helpful_votes,
       CAST(coalesce(sum({S.TOTAL_VOTES}), 0) AS BIGINT) AS total_votes
FROM user_reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""


REVIEWER_PROFILES_SQL = _profiles_sql(S.YEAR_EPOCH)
REVIEWER_PROFILES_CALENDAR_SQL = _profiles_sql(S.YEAR_CALENDAR)
REVIEWER_PROFILES_SUFFIX_SQL = _profiles_sql(S.YEAR_SUFFIX)


def _describe_sql(source: str, columns: list[str], rounded: bool) -> str:
    parts = []
    for name in columns:
        x = f"CAST({name} AS DOUBLE)"
        stats = {
            "count": f"count({x})",
            "mean": f"avg({x})",
            "std": f"stddev_samp({x})",
            "min": f"min({x})",
            "p25": f"quantile_cont({x}, 0.25)",
            "p50": f"quantile_cont({x}, 0.5)",
            "p75": f"quantile_cont({x}, 0.75)",
            "max": f"max({x})",
        }
        cols = ", ".join(
            f"{S.round2(v) if rounded and k != 'count' else v} AS {k}" for k, v in stats.items()
        )
        parts.append(f"SELECT '{name}' AS column_name, {cols} FROM src")
    return f"WITH src AS ({source})\n" + "\nUNION ALL\n".join(parts)


REVIEWER_SUMMARY_SQL = _describe_sql(REVIEWER_PROFILES_SQL, MEASURES, rounded=True)

REVIEWER_TENURE_SQL = f"""
SELECT reviewerID,
       min({S.REVIEW_DAY}) AS first_day,
       max({S.REVIEW_DAY}) AS last_day,
       CAST(max({S.REVIEW_DAY}) - min({S.REVIEW_DAY}) AS INTEGER) AS active_days,
       count(*) AS reviews,
       count(DISTINCT {S.REVIEW_DAY}) AS review_days
FROM user_reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""

REVIEWER_HELPFULNESS_SQL = f"""
WITH p AS (
  SELECT reviewerID, count(*) AS reviews,
         CAST(coalesce(sum({S.HELPFUL_VOTES}), 0) AS BIGINT) AS helpful_votes,
         CAST(coalesce(sum({S.TOTAL_VOTES}), 0) AS BIGINT) AS total_votes
  FROM user_reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID)
SELECT reviewerID, reviews, helpful_votes, total_votes,
       helpful_votes / total_votes AS helpful_ratio,
       dense_rank() OVER (ORDER BY helpful_votes / total_votes DESC, total_votes DESC) AS rank
FROM p WHERE total_votes > 0
"""

REVIEWER_ACTIVITY_HISTOGRAM_SQL = f"""
WITH p AS ({REVIEWER_PROFILES_SQL})
SELECT number_products_rated, count(*) AS reviewers,
       count(*) / sum(count(*)) OVER () AS share
FROM p GROUP BY number_products_rated
"""

REVIEWER_COHORTS_SQL = f"""
WITH p AS ({REVIEWER_PROFILES_SQL})
SELECT reviewing_since, count(*) AS reviewers,
       CAST(sum(number_products_rated) AS BIGINT) AS products_rated,
       avg(avg_ratings) AS mean_avg_rating,
       CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes,
       CAST(sum(total_votes) AS BIGINT) AS total_votes
FROM p GROUP BY reviewing_since
"""

REVIEWER_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT reviewerID, reviewerName, count(*) AS rows FROM user_reviews
  WHERE reviewerID IS NOT NULL AND reviewerName IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, count(*) OVER (PARTITION BY reviewerID) AS names,
         row_number() OVER (PARTITION BY reviewerID ORDER BY rows DESC, reviewerName ASC) AS k
  FROM n)
SELECT reviewerID, names, reviewerName AS usual_name, rows AS usual_rows FROM r
WHERE names > 1 AND k = 1
"""

REVIEW_FIELDS_DECODED_SQL = f"""
SELECT reviewerID, asin, {S.OVERALL} AS overall,
       {S.HELPFUL_VOTES} AS helpful_votes, {S.TOTAL_VOTES} AS total_votes,
       {S.YEAR_EPOCH} AS year_epoch, {S.YEAR_CALENDAR} AS year_calendar,
       {S.YEAR_SUFFIX} AS year_suffix, {S.REVIEW_DAY} AS review_date
FROM user_reviews
"""

HELPFUL_DECODE_ISSUES_SQL = f"""
WITH t AS (SELECT helpful, count(*) AS rows FROM user_reviews WHERE helpful IS NOT NULL GROUP BY helpful),
d AS (SELECT helpful, rows, {S.int_list('helpful')} AS v FROM t)
SELECT helpful, rows, CAST(len(v) AS INTEGER) AS elements FROM d
WHERE NOT coalesce(len(v) = 2 AND v[1] IS NOT NULL AND v[2] IS NOT NULL AND v[1] >= 0 AND v[1] <= v[2], false)
"""

REVIEWS_PREPARED_SQL = f"""
SELECT reviewerID, asin, {S.OVERALL} AS overall, {S.YEAR_EPOCH} AS year,
       {S.HELPFUL_VOTES} AS helpful_votes, {S.TOTAL_VOTES} AS total_votes
FROM user_reviews
"""

REVIEWER_PRODUCT_COUNTS_SQL = "SELECT reviewerID, number_products_rated FROM (" + REVIEWER_PROFILES_SQL + ")"
REVIEWER_MEAN_RATINGS_SQL = "SELECT reviewerID, avg_ratings FROM (" + REVIEWER_PROFILES_SQL + ")"
REVIEWER_FIRST_YEARS_SQL = "SELECT reviewerID, reviewing_since FROM (" + REVIEWER_PROFILES_SQL + ")"
REVIEWER_VOTE_SUMS_SQL = "SELECT reviewerID, helpful_votes, total_votes FROM (" + REVIEWER_PROFILES_SQL + ")"
