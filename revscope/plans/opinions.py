"""What shoppers think of products, beyond plain averages.

Adjusted ratings separate how good a product is from how generous its
reviewers are; word ratios show what low-rated reviews talk about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import nan_to_null
from revscope.session import cut_lineage, written
from revscope.sources.tables import read_reviews

# A product or reviewer with more than one in LARGE_SHARE of all ratings is split over
# so many tasks. There are fewer than LARGE_SHARE of them.
SLICES = 16
LARGE_SHARE = 1000
# The solver stops when its squared residual has shrunk by this factor.
TOLERANCE = 1e-20


def _large(pairs: DataFrame, key: str) -> DataFrame:
    """The keys with a large share of all ``pairs``, and the slices they are split into."""
    counts = pairs.groupBy(key).agg(F.count("*").alias("n"))
    return cut_lineage(counts.where(F.col("n") > pairs.count() / LARGE_SHARE).select(key, F.lit(SLICES).alias("slices")))


def _sliced(pairs: DataFrame, large: DataFrame, key: str, other: str) -> DataFrame:
    """``pairs`` stored by ``key`` and, for ``large`` keys, a slice of ``other``, ready for many joins."""
    width = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(other), F.coalesce("slices", F.lit(1))).cast("int")
    split = pairs.join(F.broadcast(large), key, "left").withColumn("slice", part).drop("slices")
    return cut_lineage(split.repartition(width, key, "slice"))


def _weighted_sums(pairs: DataFrame, large: DataFrame, values: DataFrame, key: str, into: str) -> DataFrame:
    """For each ``into``, the sum of weight times ``value`` over the keys paired with it.

    Only the values of ``large`` keys are repeated, once for each slice.
    """
    slices = F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)
    spread = values.join(F.broadcast(large), key, "left").withColumn("slice", F.explode(slices)).drop("slices")
    return pairs.join(spread, [key, "slice"]).groupBy(into).agg(F.sum(F.col("weight") * F.col("value")).alias("value"))


def adjusted_product_ratings(reviews: DataFrame, shrinkage: float = 5.0) -> DataFrame:
    """Mean rating of each product, corrected for its reviewers and its few ratings.

    A rating is modelled as the overall mean plus an offset of the reviewer plus
    an offset of the product; least squares with ``shrinkage`` times the squared
    offsets fixes both. Reviewer offsets follow from product offsets, so only
    those are solved for, by conjugate gradients: each round sends one number
    per product to its reviewers and back. Rows without reviewer, product or
    rating are left out. Returns asin, ratings, mean_rating, adjusted_rating.
    """
    rated = reviews.select("reviewerID", "asin", nan_to_null("overall").alias("overall")).dropna()
    pairs = cut_lineage(rated.groupBy("reviewerID", "asin").agg(F.count("*").alias("n"), F.sum("overall").alias("total")))
    mean = pairs.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    excess = F.sum(F.col("total") - F.col("n") * F.lit(mean))
    reviewers = cut_lineage(pairs.groupBy("reviewerID").agg(F.sum("n").alias("given"), excess.alias("value")))
    products = pairs.groupBy("asin").agg(F.sum("n").alias("ratings"), F.sum("total").alias("total"), excess.alias("excess"))

    large_products, large_reviewers = _large(pairs, "asin"), _large(pairs, "reviewerID")
    by_product = _sliced(pairs.select("reviewerID", "asin", F.col("n").alias("weight")), large_products, "asin", "reviewerID")
    share = F.col("n") / (F.col("given") + F.lit(shrinkage))
    by_reviewer = pairs.join(reviewers, "reviewerID").select("reviewerID", "asin", share.alias("weight"))
    by_reviewer = _sliced(by_reviewer, large_reviewers, "reviewerID", "asin")

    scale = F.col("ratings") + F.lit(shrinkage)
    explained = _weighted_sums(by_reviewer, large_reviewers, reviewers.select("reviewerID", "value"), "reviewerID", "asin")
    state = products.join(explained, "asin").withColumn("residual", F.col("excess") - F.col("value")).drop("excess", "value")
    state = cut_lineage(state.withColumn("adjustment", F.lit(0.0)).withColumn("step", F.col("residual") / scale))
    squared = F.sum(F.col("residual") * F.col("residual") / scale)
    size = state.agg(squared).first()[0] or 0.0
    target = size * TOLERANCE
    while size > target:
        felt = _weighted_sums(by_product, large_products, state.select("asin", F.col("step").alias("value")), "asin", "reviewerID")
        back = _weighted_sums(by_reviewer, large_reviewers, felt, "reviewerID", "asin")
        state = cut_lineage(state.join(back, "asin").withColumn("image", scale * F.col("step") - F.col("value")).drop("value"))
        length = F.lit(size / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0])
        state = state.withColumns({
            "adjustment": F.col("adjustment") + length * F.col("step"),
            "residual": F.col("residual") - length * F.col("image"),
        }).drop("image")
        previous, size = size, state.agg(squared).first()[0]
        state = state.withColumn("step", F.col("residual") / scale + F.lit(size / previous) * F.col("step"))
    return state.select(
        "asin",
        "ratings",
        (F.col("total") / F.col("ratings")).alias("mean_rating"),
        (F.lit(mean) + F.col("adjustment")).alias("adjusted_rating"),
    )


def low_rating_words(reviews: DataFrame, low: float = 2.0, high: float = 4.0) -> DataFrame:
    """How much more often each word occurs in low-rated than in high-rated reviews.

    Words are runs of letters and combining marks in lower case, counted once per
    review. One is added to every count, so words of one side only have a ratio
    too. The empty word stands for the review itself, which gives the numbers of
    low and high reviews in the same pass over the texts.
    """
    stars = nan_to_null("overall")
    rated = reviews.where(F.col("reviewText").isNotNull() & ((stars <= low) | (stars >= high)))
    found = F.transform(F.regexp_extract_all("reviewText", F.lit(r"[\p{L}\p{M}]++"), F.lit(0)), F.lower)
    words = rated.select((stars <= low).alias("is_low"), F.explode(F.array_union(F.array(F.lit("")), found)).alias("word"))
    counts = words.groupBy("word").agg(F.count_if("is_low").alias("low_reviews"), F.count_if(~F.col("is_low")).alias("high_reviews"))
    counts = written(counts, "word-counts")
    totals = counts.where("word = ''").select(F.col("low_reviews").alias("low_total"), F.col("high_reviews").alias("high_total"))
    ratio = ((F.col("low_reviews") + 1) / (F.col("low_total") + 1)) / ((F.col("high_reviews") + 1) / (F.col("high_total") + 1))
    # A single row, so this join is a lookup.
    return counts.where("word != ''").join(F.broadcast(totals)).select("word", "low_reviews", "high_reviews", ratio.alias("ratio"))


def adjusted_product_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjusted ratings of all products over the whole reviews table."""
    return adjusted_product_ratings(read_reviews(spark, tables_dir))


def low_rating_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word ratios over the whole reviews table."""
    return low_rating_words(read_reviews(spark, tables_dir))


LOW_RATING_WORDS_SQL = r"""
WITH rated AS (
    SELECT overall <= 2 AS is_low, list_distinct(regexp_extract_all(lower(reviewText), '[\p{L}\p{M}]+')) AS words
    FROM user_reviews
    WHERE reviewText IS NOT NULL AND CAST(overall AS VARCHAR) != 'nan' AND (overall <= 2 OR overall >= 4)
), totals AS (
    SELECT count(*) FILTER (is_low) AS l, count(*) FILTER (NOT is_low) AS h FROM rated
), counts AS (
    SELECT word, count(*) FILTER (is_low) AS low_reviews, count(*) FILTER (NOT is_low) AS high_reviews
    FROM (SELECT is_low, unnest(words) AS word FROM rated) GROUP BY word
)
SELECT word, low_reviews, high_reviews, ((low_reviews + 1) / (l + 1)) / ((high_reviews + 1) / (h + 1)) AS ratio
FROM counts, totals
"""
