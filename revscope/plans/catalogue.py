"""Catalogue jobs: prices, super-categories, related-product graph, integrity.

Joins between reviews and the catalogue are shaped for a skewed product key:
one product can hold a tenth of all reviews. Wherever the answer allows it,
the review side is first aggregated per product (counts, sums, min/max), so
the join shuffles one row per product and never a hot partition. Global
orders (category positions) use range-partitioned ranks, not a one-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import epoch_day, nan_to_null, row_fingerprint
from revscope.functions.literals import related_map, sales_rank_map, super_category
from revscope.operators.integrity import dangling_keys
from revscope.operators.profiling import column_statistics, missing_percent, pearson_from_moments, refresh_missing_profile
from revscope.operators.ranking import row_positions
from revscope.plans import duckdb_sql as S
from revscope.session import scratch_path, written
from revscope.sources.schemas import PRODUCT_COLUMNS, REVIEW_COLUMNS, REVIEWS_SCHEMA
from revscope.sources.tables import read_products, read_reviews, table_path


# --------------------------------------------------------------------------
# Decoded catalogue columns
# --------------------------------------------------------------------------


def related_edges(products: DataFrame, strict: bool = False, only_row: str | None = None) -> DataFrame:
    """One row per entry of every related list: asin, relation, related_asin.

    Null, ``{}``, empty lists and undecodable text give no rows. With
    ``strict=True`` a non-null text that does not decode raises an error at
    run time, since it could hide dangling ids.

    ``only_row`` names a column that is true where no other catalogue row has
    the row's asin. The edges then get a column ``first``: true for the first of
    equal edges, false for its repeats, null where other rows may have equal ones.
    """
    decoded = related_map("related")
    if strict:
        decoded = F.when(
            F.col("related").isNotNull() & decoded.isNull(),
            F.raise_error(F.concat(F.lit("undecodable related text: "), F.col("related"))),
        ).otherwise(decoded)
    if only_row is None:
        per_relation = products.select("asin", F.explode(decoded).alias("relation", "ids"))
        return per_relation.select("asin", "relation", F.explode("ids").alias("related_asin"))
    lists = products.select("asin", only_row, F.explode(decoded).alias("relation", "ids"))
    lists = lists.withColumn("ids", F.sort_array("ids"))  # repeats of an id follow each other
    edges = lists.select("*", F.posexplode("ids").alias("place", "related_asin"))
    repeats = (F.col("place") > 0) & F.col("related_asin").eqNullSafe(F.get("ids", F.col("place") - 1))
    return edges.select("asin", "relation", "related_asin", F.when(F.col(only_row), ~repeats).alias("first"))


def with_super_category(products: DataFrame) -> DataFrame:
    """Catalogue rows with their super-category (null when there is none)."""
    return products.withColumn("super_category", super_category("categories"))


def super_category_counts(products: DataFrame) -> DataFrame:
    """Distinct products per super-category, largest first, ties by name."""
    counts = (
        with_super_category(products)
        .where(F.col("super_category").isNotNull())
        .groupBy("super_category")
        .agg(F.count_distinct("asin").alias("product_count"))
    )
    return row_positions(counts, [F.desc("product_count"), F.asc("super_category")])


def catalogue_asins(products: DataFrame) -> DataFrame:
    """Distinct non-null catalogue ids, as a one-column table ``asin``."""
    return products.where(F.col("asin").isNotNull()).select("asin").distinct()


# --------------------------------------------------------------------------
# Price and rating
# --------------------------------------------------------------------------


def price_statistics(products: DataFrame) -> DataFrame:
    """Mean, sample std, min, max and exact median of non-NaN prices."""
    prices = products.select(nan_to_null("price").alias("price"))
    return column_statistics(prices, "price")


def _rating_moments(reviews: DataFrame) -> DataFrame:
    """Per product: rated reviews, rating sum, sum of squares, min and max."""
    rated = reviews.select("asin", nan_to_null("overall").alias("y")).where(
        F.col("asin").isNotNull() & F.col("y").isNotNull()
    )
    return rated.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.min("y").alias("ymin"),
        F.max("y").alias("ymax"),
    )


def price_rating_correlation(reviews: DataFrame, products: DataFrame, grain: str = "review") -> DataFrame:
    """Pearson correlation of price and rating over (review, catalogue row) pairs.

    ``grain="product"`` correlates price with each product's mean rating
    instead (see :func:`price_rating_correlation_by_product`).

    Every review pairs with every catalogue row of its product. Ratings are
    reduced to per-product moments first, so the join carries one row per
    product and the pair sums are exact: a catalogue row with price p and a
    product with n ratings summing to sy contributes n pairs, n*p, n*p^2, sy,
    syy and p*sy. Constant sides are detected with min/max, giving null.
    """
    if grain == "product":
        return price_rating_correlation_by_product(reviews, products)
    if grain != "review":
        raise ValueError(f"unknown grain {grain!r}; use 'review' or 'product'")
    return correlation_from_moments(_rating_moments(reviews), products)


def correlation_from_moments(moments: DataFrame, products: DataFrame) -> DataFrame:
    """Pair correlation from per-product rating moments (asin, n, sy, syy, ymin, ymax)."""
    priced = products.select("asin", nan_to_null("price").alias("p")).where(
        F.col("asin").isNotNull() & F.col("p").isNotNull()
    )
    joined = priced.join(moments, "asin")
    p, n = F.col("p"), F.col("n")
    sums = joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pairs"),
        F.sum(n * p).alias("sx"),
        F.sum(n * p * p).alias("sxx"),
        F.sum("sy").alias("sy"),
        F.sum("syy").alias("syy"),
        F.sum(p * F.col("sy")).alias("sxy"),
        (F.min("p") == F.max("p")).alias("x_const"),
        (F.min("ymin") == F.max("ymax")).alias("y_const"),
    )
    corr = pearson_from_moments(
        F.col("pairs"),
        F.col("sx"),
        F.col("sy"),
        F.col("sxx"),
        F.col("syy"),
        F.col("sxy"),
        F.coalesce(F.col("x_const") | F.col("y_const"), F.lit(True)),
    )
    return sums.select("pairs", corr.alias("correlation"))


def price_rating_correlation_by_product(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Correlation of price and per-product mean rating, one pair per catalogue row."""
    means = _rating_moments(reviews).select("asin", (F.col("sy") / F.col("n")).alias("y"))
    priced = products.select("asin", nan_to_null("price").alias("x")).where(
        F.col("asin").isNotNull() & F.col("x").isNotNull()
    )
    pairs = priced.join(means, "asin")
    x, y = F.col("x"), F.col("y")
    sums = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
        ((F.min(x) == F.max(x)) | (F.min(y) == F.max(y))).alias("const"),
    )
    corr = pearson_from_moments(
        F.col("pairs"),
        F.col("sx"),
        F.col("sy"),
        F.col("sxx"),
        F.col("syy"),
        F.col("sxy"),
        F.coalesce(F.col("const"), F.lit(True)),
    )
    return sums.select("pairs", corr.alias("correlation"))


PRICE_BANDS = [(10.0, "0-10"), (25.0, "10-25"), (50.0, "25-50"), (100.0, "50-100"), (250.0, "100-250")]


def price_band(c: str = "price"):
    """Price band label: 0-10, 10-25, 25-50, 50-100, 100-250, 250+ (upper bounds exclusive)."""
    expr = F.when(F.col(c) < PRICE_BANDS[0][0], PRICE_BANDS[0][1])
    for bound, label in PRICE_BANDS[1:]:
        expr = expr.when(F.col(c) < bound, label)
    return expr.otherwise("250+")


def price_band_rating(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Mean rating and price of (review, catalogue row) pairs per price band."""
    moments = _rating_moments(reviews)
    priced = products.select("asin", nan_to_null("price").alias("p")).where(
        F.col("asin").isNotNull() & F.col("p").isNotNull()
    )
    joined = priced.join(moments, "asin").withColumn("band", price_band("p"))
    return (
        joined.groupBy("band")
        .agg(
            F.sum("n").cast("bigint").alias("pairs"),
            F.count_distinct("asin").alias("products"),
            F.try_divide(F.sum("sy"), F.sum("n")).alias("mean_rating"),
            (F.sum(F.col("n") * F.col("p")) / F.sum("n")).alias("mean_price"),
        )
    )


# --------------------------------------------------------------------------
# Integrity
# --------------------------------------------------------------------------


def dangling_review_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids named by reviews but missing from the catalogue."""
    return dangling_keys(reviews.select("asin"), "asin", products, "asin")


def dangling_related_products(products: DataFrame) -> DataFrame:
    """Ids named in related lists but missing from the catalogue itself."""
    edges = related_edges(products).select("related_asin")
    return dangling_keys(edges, "related_asin", products, "asin")


def unreferenced_products(products: DataFrame) -> DataFrame:
    """Catalogue ids that no related list of any product mentions."""
    mentioned = related_edges(products).select(F.col("related_asin").alias("asin")).distinct()
    return catalogue_asins(products).join(mentioned, "asin", "left_anti")


def distinct_key_counts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct ids on both sides of each product reference (a diagnostic only)."""
    parent = products.agg(F.count_distinct("asin").alias("parent_distinct"))
    review_child = reviews.agg(F.count_distinct("asin").alias("child_distinct"))
    related_child = related_edges(products).agg(
        F.count_distinct("related_asin").alias("child_distinct")
    )
    rows = review_child.withColumn("reference", F.lit("reviews_to_products")).unionByName(
        related_child.withColumn("reference", F.lit("related_to_products"))
    )
    # ``parent`` is a one-row aggregate; it is attached on a constant key.
    one = F.lit(1).alias("_one")
    return rows.select("*", one).join(F.broadcast(parent.select("*", one)), "_one").select(
        "reference",
        "child_distinct",
        "parent_distinct",
        (F.col("child_distinct") == F.col("parent_distinct")).alias("equal"),
    )


def catalogue_duplicates(products: DataFrame) -> DataFrame:
    """Ids with several catalogue rows: rows, distinct versions, conflict, prices."""
    keyed = products.where(F.col("asin").isNotNull())
    # Distinct versions compare all nine columns by fingerprint, so that
    # descriptions are not shuffled. Rows of one version have one price.
    versions = keyed.groupBy("asin", row_fingerprint(PRODUCT_COLUMNS).alias("version")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("price").alias("price")
    )
    return (
        versions.groupBy("asin")
        .agg(
            F.sum("copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("price").alias("prices"),
        )
        .where(F.col("rows") > 1)
        .select(
            "asin",
            "rows",
            "versions",
            (F.col("versions") > 1).alias("conflicting"),
            "prices",
        )
    )


def sales_rank_entries(products: DataFrame) -> DataFrame:
    """Per sales-rank category: best rank, its smallest asin, ranked products."""
    entries = products.select("asin", F.explode(sales_rank_map("salesRank")).alias("category", "rank"))
    entries = entries.where(F.col("rank").isNotNull())
    return entries.groupBy("category").agg(
        F.min("rank").alias("best_rank"),
        # Smallest (rank, has-no-id, asin): the best rank's smallest non-null id.
        F.min(F.struct("rank", F.col("asin").isNull().alias("no_id"), "asin"))
        .getField("asin")
        .alias("best_asin"),
        F.count_distinct("asin").alias("ranked_products"),
    )


def category_price_stats(products: DataFrame) -> DataFrame:
    """Price level and spread per super-category (repeated catalogue rows count)."""
    rows = with_super_category(products).where(F.col("super_category").isNotNull())
    p = nan_to_null("price")
    return rows.groupBy("super_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(p).alias("priced"),
        F.avg(p).alias("mean_price"),
        F.median(p).alias("median_price"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
    )


def _product_categories(products: DataFrame) -> DataFrame:
    """Distinct (asin, super_category) pairs of the catalogue."""
    return (
        with_super_category(products)
        .where(F.col("asin").isNotNull() & F.col("super_category").isNotNull())
        .select("asin", "super_category")
        .distinct()
    )


def _review_rollup(reviews: DataFrame, *keys: str) -> DataFrame:
    """Reviews pre-aggregated per (asin, keys): rows, rated rows, rating sum."""
    r = reviews.where(F.col("asin").isNotNull()).select(
        "asin", *keys, nan_to_null("overall").alias("y")
    )
    return r.groupBy("asin", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.count("y").alias("rated"), F.sum("y").alias("sy")
    )


def brand_stats(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per brand: products, mean price, reviews received and their mean rating."""
    branded = products.where(F.col("brand").isNotNull())
    catalogue = branded.groupBy("brand").agg(
        F.count_distinct("asin").alias("products"),
        F.avg(nan_to_null("price")).alias("mean_price"),
    )
    brand_asins = branded.where(F.col("asin").isNotNull()).select("brand", "asin").distinct()
    per_asin = _review_rollup(reviews)
    reviewed = (
        brand_asins.join(per_asin, "asin")
        .groupBy("brand")
        .agg(
            F.sum("n").cast("bigint").alias("reviews"),
            F.try_divide(F.sum("sy"), F.sum("rated")).alias("mean_rating"),
        )
    )
    return catalogue.join(reviewed, "brand", "left").select(
        "brand",
        "products",
        "mean_price",
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        "mean_rating",
    )


def related_in_degree(products: DataFrame) -> DataFrame:
    """Mentions and distinct sources per (related_asin, relation), and catalogue membership.

    Only a product with several catalogue rows can name another in two rows.
    Just its edges are shuffled with their source to find the distinct ones; all
    others are counted before the shuffle. The ids of such products are stored
    first, so that the planner knows their size when it picks the join.
    """
    copies = products.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("rows"))
    repeated = written(copies.where(F.col("rows") > 1).select("asin", F.lit(True).alias("repeated")), "repeated_products")
    rows = products.join(repeated, "asin", "left").withColumn("only_row", F.col("repeated").isNull())
    per_target = related_edges(rows, only_row="only_row").groupBy("related_asin", "relation").agg(
        F.count(F.lit(1)).alias("mentions"),
        (
            F.count(F.when(F.col("first"), F.col("asin")))
            + F.count_distinct(F.when(F.col("first").isNull(), F.col("asin")))
        ).alias("sources"),
    )
    known = catalogue_asins(products).select(
        F.col("asin").alias("related_asin"), F.lit(True).alias("in_catalogue")
    )
    return per_target.join(known, "related_asin", "left").select(
        "related_asin",
        "relation",
        "mentions",
        "sources",
        F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue"),
    )


def relation_edge_counts(products: DataFrame) -> DataFrame:
    """Per relation: edges, source products, distinct targets, dangling edges.

    Edges are counted per target before they meet the catalogue, so a product
    that most lists name is one row per relation in the join.
    """
    edges = related_edges(products)
    known = catalogue_asins(products).select(
        F.col("asin").alias("related_asin"), F.lit(True).alias("known")
    )
    targets = edges.groupBy("relation", "related_asin").agg(F.count(F.lit(1)).alias("n"))
    by_target = targets.join(known, "related_asin", "left").groupBy("relation").agg(
        F.sum("n").alias("edges"),
        F.count("related_asin").alias("distinct_targets"),
        F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).alias("dangling_edges"),
    )
    sources = edges.groupBy("relation").agg(F.count_distinct("asin").alias("products_with"))
    return by_target.join(sources, "relation").select(
        "relation", "edges", "products_with", "distinct_targets", "dangling_edges"
    )


def unreviewed_products(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Catalogue ids with no review, with their (smallest) super-category."""
    per_asin = (
        with_super_category(products)
        .where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.min("super_category").alias("super_category"))
    )
    reviewed = reviews.where(F.col("asin").isNotNull()).select("asin").distinct()
    return per_asin.join(reviewed, "asin", "left_anti")


def review_product_coverage(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Share of each super-category's products with at least one review."""
    cats = _product_categories(products)
    reviewed = (
        reviews.where(F.col("asin").isNotNull())
        .select("asin")
        .distinct()
        .withColumn("reviewed", F.lit(1))
    )
    return (
        cats.join(reviewed, "asin", "left")
        .groupBy("super_category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count("reviewed").alias("reviewed"),
        )
        .withColumn("coverage", F.col("reviewed") / F.col("products"))
    )


# The reviewers of a product with more than one in LARGE_SHARE of all reviews meet its
# categories in REVIEWER_PARTS parts. There are fewer than LARGE_SHARE such products.
REVIEWER_PARTS = 16
LARGE_SHARE = 1000


def category_rating_stats(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews, reviewers, products and mean rating per super-category.

    Counts and means come from one row per product. Distinct reviewers need the
    reviewers of each product; those of products with many reviews are joined in
    parts, so that they are spread over several tasks. Only the categories of
    these products are repeated, once for each part.
    """
    categories = _product_categories(products)
    per_product = written(_review_rollup(reviews), "reviews_per_product")
    totals = per_product.join(categories, "asin").groupBy("super_category").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count(F.lit(1)).alias("products"),
        F.try_divide(F.sum("sy"), F.sum("rated")).alias("mean_rating"),
    )
    least = (per_product.agg(F.sum("n")).first()[0] or 0) / LARGE_SHARE
    large = F.broadcast(per_product.where(F.col("n") > least).select("asin", F.lit(REVIEWER_PARTS).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    pairs = reviews.where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull()).select("asin", "reviewerID")
    pairs = pairs.join(large, "asin", "left").withColumn("part", F.pmod(F.xxhash64("reviewerID"), parts).cast("int"))
    spread = categories.join(large, "asin", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    # With a given number of partitions, adaptive execution does not merge them into larger tasks.
    width = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.drop("parts").repartition(width, "asin", "part")
    reviewers = pairs.join(spread.drop("parts"), ["asin", "part"]).groupBy("super_category").agg(
        F.count_distinct("reviewerID").alias("reviewers")
    )
    return totals.join(reviewers, "super_category", "left").select(
        "super_category", "reviews", F.coalesce("reviewers", F.lit(0)).alias("reviewers"), "products", "mean_rating"
    )


def category_monthly_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly review counts and mean rating per super-category."""
    timed = reviews.where(F.col("unixReviewTime").isNotNull()).withColumn(
        "month", F.trunc(epoch_day("unixReviewTime"), "month")
    )
    per_month = _review_rollup(timed, "month")
    joined = per_month.join(_product_categories(products), "asin")
    return joined.groupBy("super_category", "month").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.try_divide(F.sum("sy"), F.sum("rated")).alias("mean_rating"),
    )


def review_price_pairs(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every (review, catalogue row) pair of one product with both values present.

    The row-level pairing behind the price/rating correlation: asin, overall,
    price. Repeated catalogue rows repeat pairs. A hot product's pairs are
    many; AQE's skew-join handling splits its partition.
    """
    r = reviews.select("asin", nan_to_null("overall").alias("overall")).where(
        F.col("asin").isNotNull() & F.col("overall").isNotNull()
    )
    p = products.select("asin", nan_to_null("price").alias("price")).where(
        F.col("asin").isNotNull() & F.col("price").isNotNull()
    )
    return r.join(p, "asin")


def product_super_categories(products: DataFrame) -> DataFrame:
    """Each catalogue row's id, categories text and decoded super-category."""
    return products.select("asin", "categories", super_category("categories").alias("super_category"))


# --------------------------------------------------------------------------
# Jobs: (spark, tables_dir) -> DataFrame
# --------------------------------------------------------------------------


def missing_percent_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of missing cells in each of the nine review columns."""
    return missing_percent(read_reviews(spark, tables_dir), REVIEW_COLUMNS).drop("position")


def missing_percent_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of missing cells in each of the nine catalogue columns."""
    return missing_percent(read_products(spark, tables_dir), PRODUCT_COLUMNS).drop("position")


def price_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_statistics(read_products(spark, tables_dir))


def price_rating_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_rating_correlation(read_reviews(spark, tables_dir), read_products(spark, tables_dir))


def price_rating_correlation_by_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_rating_correlation_by_product(
        read_reviews(spark, tables_dir), read_products(spark, tables_dir)
    )


def super_category_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return super_category_counts(read_products(spark, tables_dir))


def related_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_edges(read_products(spark, tables_dir))


def dangling_review_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_review_products(read_reviews(spark, tables_dir), read_products(spark, tables_dir))


def dangling_related_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_related_products(read_products(spark, tables_dir))


def unreferenced_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unreferenced_products(read_products(spark, tables_dir))


def distinct_key_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_key_counts(read_reviews(spark, tables_dir), read_products(spark, tables_dir))


def catalogue_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_duplicates(read_products(spark, tables_dir))


def sales_rank_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_rank_entries(read_products(spark, tables_dir))


def category_price_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_price_stats(read_products(spark, tables_dir))


def brand_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return brand_stats(read_products(spark, tables_dir), read_reviews(spark, tables_dir))


def related_in_degree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_in_degree(read_products(spark, tables_dir))


def relation_edge_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relation_edge_counts(read_products(spark, tables_dir))


def unreviewed_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unreviewed_products(read_products(spark, tables_dir), read_reviews(spark, tables_dir))


def review_product_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_product_coverage(read_products(spark, tables_dir), read_reviews(spark, tables_dir))


def category_rating_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_rating_stats(read_reviews(spark, tables_dir), read_products(spark, tables_dir))


def category_monthly_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_monthly_reviews(read_reviews(spark, tables_dir), read_products(spark, tables_dir))


def price_band_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_band_rating(read_reviews(spark, tables_dir), read_products(spark, tables_dir))


def review_price_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (review, catalogue row) pair of a product with rating and price present."""
    return review_price_pairs(read_reviews(spark, tables_dir), read_products(spark, tables_dir))


def product_super_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_super_categories(read_products(spark, tables_dir))


def missing_counts_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per review column in each file of the reviews table."""
    profile = refresh_missing_profile(spark, table_path(tables_dir, "user_reviews"), REVIEWS_SCHEMA, scratch_path(spark, "missing-profile"))
    return profile.select("source_file", "column_name", "rows", "missing")


# --------------------------------------------------------------------------
# Reference SQL for DuckDB over the same tables
# --------------------------------------------------------------------------


def _missing_sql(table: str, columns: list[str], floating: set[str]) -> str:
    parts = []
    for name in columns:
        test = f"({name} IS NULL OR {S.is_nan(name)})" if name in floating else f"{name} IS NULL"
        parts.append(
            f"SELECT '{name}' AS column_name, "
            f"CASE WHEN count(*) > 0 THEN 100.0 * count_if({test}) / count(*) END AS missing_percent "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_PERCENT_REVIEWS_SQL = _missing_sql("user_reviews", REVIEW_COLUMNS, {"overall"})
MISSING_PERCENT_PRODUCTS_SQL = _missing_sql("products", PRODUCT_COLUMNS, {"price"})

PRICE_STATISTICS_SQL = f"""
SELECT avg(p) AS mean, stddev_samp(p) AS std, min(p) AS min, max(p) AS max,
       quantile_cont(p, 0.5) AS median
FROM (SELECT {S.PRICE} AS p FROM products)
"""

_PAIRS = f"""
SELECT p.asin, {S.PRICE} AS price, r.y AS overall
FROM products p JOIN (SELECT asin, {S.OVERALL} AS y FROM user_reviews) r ON p.asin = r.asin
WHERE {S.PRICE} IS NOT NULL AND r.y IS NOT NULL
"""

PRICE_RATING_CORRELATION_SQL = f"""
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(price, overall)) THEN corr(price, overall) END AS correlation
FROM ({_PAIRS})
"""

PRICE_RATING_CORRELATION_BY_PRODUCT_SQL = f"""
WITH m AS (SELECT asin, avg({S.OVERALL}) AS y FROM user_reviews
           WHERE asin IS NOT NULL GROUP BY asin HAVING count({S.OVERALL}) > 0),
pr AS (SELECT {S.PRICE} AS x, m.y FROM products p JOIN m ON p.asin = m.asin WHERE {S.PRICE} IS NOT NULL)
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(x, y)) THEN corr(x, y) END AS correlation
FROM pr
"""

SUPER_CATEGORY_COUNTS_SQL = f"""
WITH c AS (SELECT {S.SUPER_CATEGORY} AS super_category, count(DISTINCT asin) AS product_count
           FROM products WHERE {S.SUPER_CATEGORY} IS NOT NULL GROUP BY 1)
SELECT super_category, product_count,
       row_number() OVER (ORDER BY product_count DESC, super_category ASC) AS position
FROM c
"""

RELATED_EDGES_DUCKDB = """
SELECT asin, unnest(map_keys(m)) AS relation, unnest(map_values(m)) AS ids FROM (
  SELECT asin, TRY_CAST(TRY_CAST(replace(related, chr(39), chr(34)) AS JSON) AS MAP(VARCHAR, VARCHAR[])) AS m
  FROM products WHERE related IS NOT NULL)
"""

RELATED_EDGES_SQL = f"""
SELECT asin, relation, unnest(ids) AS related_asin FROM ({RELATED_EDGES_DUCKDB})
"""

DANGLING_REVIEW_PRODUCTS_SQL = """
SELECT asin, count(*) AS reference_count FROM user_reviews
WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
GROUP BY asin
"""

DANGLING_RELATED_PRODUCTS_SQL = f"""
SELECT related_asin, count(*) AS reference_count FROM ({RELATED_EDGES_SQL})
WHERE related_asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
GROUP BY related_asin
"""

UNREFERENCED_PRODUCTS_SQL = f"""
SELECT DISTINCT asin FROM products WHERE asin IS NOT NULL
AND asin NOT IN (SELECT related_asin FROM ({RELATED_EDGES_SQL}) WHERE related_asin IS NOT NULL)
"""

DISTINCT_KEY_COUNTS_SQL = f"""
WITH parent AS (SELECT count(DISTINCT asin) AS n FROM products)
SELECT 'reviews_to_products' AS reference, (SELECT count(DISTINCT asin) FROM user_reviews) AS child_distinct,
       n AS parent_distinct, (SELECT count(DISTINCT asin) FROM user_reviews) = n AS equal FROM parent
UNION ALL
SELECT 'related_to_products', (SELECT count(DISTINCT related_asin) FROM ({RELATED_EDGES_SQL})),
       n, (SELECT count(DISTINCT related_asin) FROM ({RELATED_EDGES_SQL})) = n FROM parent
"""

CATALOGUE_DUPLICATES_SQL = """
WITH k AS (SELECT * FROM products WHERE asin IS NOT NULL),
v AS (SELECT asin, count(*) AS copies FROM k
      GROUP BY asin, salesRank, imUrl, categories, title, description, price, related, brand)
SELECT v.asin, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions, count(*) > 1 AS conflicting,
       (SELECT count(DISTINCT price) FROM k WHERE k.asin = v.asin) AS prices
FROM v GROUP BY v.asin HAVING sum(copies) > 1
"""

_RANK_ENTRY = "(''[^'']*''|\"[^\"]*\")\\s*:\\s*(-?[0-9]+)"

SALES_RANK_ENTRIES_SQL = f"""
WITH m AS (SELECT asin, regexp_extract_all(salesRank, '{_RANK_ENTRY}', 1) AS k,
                  regexp_extract_all(salesRank, '{_RANK_ENTRY}', 2) AS r
           FROM products WHERE regexp_matches(salesRank, '^\\{{\\s*({_RANK_ENTRY}\\s*(,\\s*{_RANK_ENTRY}\\s*)*)?\\}}$')),
e AS (SELECT asin, unnest(list_transform(k, lambda x: substr(x, 2, length(x) - 2))) AS category,
             unnest(list_transform(r, lambda x: TRY_CAST(x AS BIGINT))) AS rank FROM m),
f AS (SELECT * FROM e WHERE rank IS NOT NULL)
SELECT category, min(rank) AS best_rank, first(asin ORDER BY rank, asin NULLS LAST) AS best_asin,
       count(DISTINCT asin) AS ranked_products
FROM f GROUP BY category
"""

CATEGORY_PRICE_STATS_SQL = f"""
WITH c AS (SELECT {S.SUPER_CATEGORY} AS super_category, {S.PRICE} AS p FROM products)
SELECT super_category, count(*) AS rows, count(p) AS priced, avg(p) AS mean_price,
       quantile_cont(p, 0.5) AS median_price, min(p) AS min_price, max(p) AS max_price
FROM c WHERE super_category IS NOT NULL GROUP BY super_category
"""

BRAND_STATS_SQL = f"""
WITH b AS (SELECT brand, count(DISTINCT asin) AS products, avg({S.PRICE}) AS mean_price
           FROM products WHERE brand IS NOT NULL GROUP BY brand),
ba AS (SELECT DISTINCT brand, asin FROM products WHERE brand IS NOT NULL AND asin IS NOT NULL),
r AS (SELECT ba.brand, count(*) AS reviews, avg({S.OVERALL}) AS mean_rating
      FROM ba JOIN user_reviews u ON u.asin = ba.asin GROUP BY ba.brand)
SELECT b.brand, b.products, b.mean_price, coalesce(r.reviews, 0) AS reviews, r.mean_rating
FROM b LEFT JOIN r ON b.brand = r.brand
"""

RELATED_IN_DEGREE_SQL = f"""
WITH e AS ({RELATED_EDGES_SQL})
SELECT related_asin, relation, count(*) AS mentions, count(DISTINCT asin) AS sources,
       related_asin IN (SELECT asin FROM products WHERE asin IS NOT NULL) AS in_catalogue
FROM e GROUP BY related_asin, relation
"""

RELATION_EDGE_COUNTS_SQL = f"""
WITH e AS ({RELATED_EDGES_SQL})
SELECT relation, count(*) AS edges, count(DISTINCT asin) AS products_with,
       count(DISTINCT related_asin) AS distinct_targets,
       count(*) FILTER (WHERE related_asin NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)) AS dangling_edges
FROM e GROUP BY relation
"""

UNREVIEWED_PRODUCTS_SQL = f"""
SELECT asin, min({S.SUPER_CATEGORY}) AS super_category FROM products
WHERE asin IS NOT NULL AND asin NOT IN (SELECT asin FROM user_reviews WHERE asin IS NOT NULL)
GROUP BY asin
"""

_PRODUCT_CATEGORIES = f"""
SELECT DISTINCT asin, {S.SUPER_CATEGORY} AS super_category FROM products
WHERE asin IS NOT NULL AND {S.SUPER_CATEGORY} IS NOT NULL
"""

REVIEW_PRODUCT_COVERAGE_SQL = f"""
WITH c AS ({_PRODUCT_CATEGORIES}),
r AS (SELECT DISTINCT asin FROM user_reviews WHERE asin IS NOT NULL)
SELECT super_category, count(*) AS products, count(r.asin) AS reviewed, count(r.asin) / count(*) AS coverage
FROM c LEFT JOIN r ON c.asin = r.asin GROUP BY super_category
"""

CATEGORY_RATING_STATS_SQL = f"""
WITH c AS ({_PRODUCT_CATEGORIES})
SELECT super_category, count(*) AS reviews, count(DISTINCT reviewerID) AS reviewers,
       count(DISTINCT u.asin) AS products, avg({S.OVERALL}) AS mean_rating
FROM user_reviews u JOIN c ON u.asin = c.asin GROUP BY super_category
"""

CATEGORY_MONTHLY_REVIEWS_SQL = f"""
WITH c AS ({_PRODUCT_CATEGORIES})
SELECT super_category, CAST(date_trunc('month', {S.REVIEW_DAY}) AS DATE) AS month,
       count(*) AS reviews, avg({S.OVERALL}) AS mean_rating
FROM user_reviews u JOIN c ON u.asin = c.asin WHERE unixReviewTime IS NOT NULL
GROUP BY 1, 2
"""

PRICE_BAND_RATING_SQL = f"""
SELECT CASE WHEN price < 10 THEN '0-10' WHEN price < 25 THEN '10-25' WHEN price < 50 THEN '25-50'
            WHEN price < 100 THEN '50-100' WHEN price < 250 THEN '100-250' ELSE '250+' END AS band,
       count(*) AS pairs, count(DISTINCT asin) AS products, avg(overall) AS mean_rating, avg(price) AS mean_price
FROM ({_PAIRS}) GROUP BY 1
"""

REVIEW_PRICE_JOIN_SQL = "SELECT asin, overall, price FROM (" + _PAIRS + ")"

PRODUCT_SUPER_CATEGORIES_SQL = f"SELECT asin, categories, {S.SUPER_CATEGORY} AS super_category FROM products"
