"""Learned models over the reviews: rating from text, and product recommendations.

Both use Spark ML, so training and scoring are distributed jobs.

* **Rating from text.** Review text and headline are tokenised, hashed into a
  fixed-width term-frequency vector (no vocabulary is collected to the
  driver), IDF-weighted, and fed to a multinomial logistic regression over the
  five star classes. The prediction is the median of the predicted class
  distribution, the value that minimises the expected absolute error. The
  split is by reviewer (an MD5 bucket of the id), so no reviewer is on both
  sides. The fitted pipeline is saved and the held-out rows are scored by the
  reloaded model.
* **Recommendations.** Alternating least squares factorises the
  reviewer x product rating matrix. Ids are numbered densely by a
  range-partitioned ranking (no id list passes through the driver). Top-k
  unseen products per reviewer are exact: products are scored in blocks, those
  with the longest factors first. A score is at most the product of the two
  factors' lengths, so a reviewer is done once no later product can reach
  the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.functions.columns import nan_to_null
from revscope.operators.ranking import row_positions
from revscope.operators.subsets import md5_bucket
from revscope.session import cut_lineage, ensure_checkpoint_dir, scratch_path, written
from revscope.sources.tables import read_reviews

STAR_CLASSES = [1.0, 2.0, 3.0, 4.0, 5.0]
# Reviewers and products scored at once; their scores take 16 MB.
USERS_AT_ONCE = 512
ITEMS_AT_ONCE = 1 << 13


def labelled_reviews(reviews: DataFrame, buckets: int = 10, held_out_bucket: int = 0) -> DataFrame:
    """Rated reviews with their text feature and a held-out flag by reviewer bucket."""
    y = nan_to_null("overall")
    return reviews.where(y.isNotNull()).select(
        "reviewerID",
        "asin",
        "unixReviewTime",
        y.alias("overall"),
        F.concat_ws(" ", F.coalesce("summary", F.lit("")), F.coalesce("reviewText", F.lit(""))).alias("text"),
        (md5_bucket("reviewerID", buckets) == F.lit(held_out_bucket)).alias("held_out"),
    )


def rating_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Tokenise, hash, IDF-weight and classify into the five star classes."""
    # For each block of rows, training fills and adds a dense matrix of all features and
    # classes. In blocks of 1 MB, the default, that takes longer than the rows themselves.
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)[^\w']+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                family="multinomial",
                maxIter=60,
                regParam=0.01,
                elasticNetParam=0.0,
                maxBlockSizeInMB=32.0,
            ),
        ]
    )


def train_rating_model(train: DataFrame, model_path: str) -> None:
    """Fit the pipeline on labelled rows and save it to ``model_path``."""
    # Every rating counts toward its nearest star class.
    nearest = F.least(F.greatest(F.round("overall"), F.lit(min(STAR_CLASSES))), F.lit(max(STAR_CLASSES)))
    data = train.withColumn("label", (nearest - 1).cast("double"))
    tokens, counts, *learned = rating_pipeline().getStages()
    # Fitting reads its rows three times, so the texts are tokenised once before. They are
    # kept on disk, which leaves the memory to the rows that every iteration reads.
    counted = counts.transform(tokens.transform(data)).select("label", counts.getOutputCol()).persist(StorageLevel.DISK_ONLY)
    try:
        fitted = Pipeline(stages=learned).fit(counted)
    finally:
        counted.unpersist()
    PipelineModel([tokens, counts, *fitted.stages]).write().overwrite().save(model_path)


def score_ratings(model_path: str, rows: DataFrame) -> DataFrame:
    """Predicted rating (median of the class distribution) from the saved model."""
    model = PipelineModel.load(model_path)
    scored = model.transform(rows)
    probs = vector_to_array("probability")
    # Cumulative class probabilities; the first class reaching one half.
    cum = F.transform(
        probs, lambda p, i: F.aggregate(F.slice(probs, 1, i + 1), F.lit(0.0), lambda a, b: a + b)
    )
    first = F.array_position(F.transform(cum, lambda c: c >= 0.5), F.lit(True))
    predicted = F.least(F.greatest(first.cast("double"), F.lit(1.0)), F.lit(5.0))
    return scored.select("reviewerID", "asin", "unixReviewTime", "overall", predicted.alias("predicted"))


def review_rating_from_text(spark: SparkSession, reviews: DataFrame, model_path: str) -> DataFrame:
    """Train on reviewers outside bucket 0, save, reload and score bucket 0."""
    rows = labelled_reviews(reviews)
    train = rows.where(~F.col("held_out"))
    if train.limit(1).count() == 0:
        # Nothing to learn from: no rated review outside the held-out bucket.
        return spark.createDataFrame(
            [], "reviewerID string, asin string, unixReviewTime bigint, overall double, predicted double"
        )
    train_rating_model(train, model_path)
    return score_ratings(model_path, rows.where(F.col("held_out")))


def dense_ids(df: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct values of ``column`` numbered 0..n-1 in code point order."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    return row_positions(values, [F.asc(column)], name).withColumn(name, (F.col(name) - 1).cast("int"))


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _item_blocks(files: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for file in files:
        system, path = fs.FileSystem.from_uri(file)
        with system.open_input_file(path) as opened:
            for block in pq.ParquetFile(opened).iter_batches(ITEMS_AT_ONCE, columns=["id", "features"]):
                yield block["id"].to_numpy(), _vectors(block["features"])


def best_unseen(
    users: np.ndarray, seen: tuple[np.ndarray, np.ndarray], blocks: Iterator[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row in ``users``, item and score of each user's ``k`` best unseen items, best first.

    ``seen`` has the rows and items to leave out. ``blocks`` gives ids and factors of
    items, the longest factors first. Of equal scores the smaller item id is better.
    """
    row, item, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
    length = np.linalg.norm(users, axis=1) * 1.0001  # room for rounding
    least = np.full(len(users), -np.inf, np.float32)
    for ids, factors in blocks:
        greatest = length * np.linalg.norm(factors, axis=1).max()
        open_rows = np.flatnonzero(greatest >= least)
        if not len(open_rows):
            break
        scores = np.full((len(users), len(ids)), -np.inf, np.float32)
        scores[open_rows] = users[open_rows] @ factors.T
        order = np.argsort(ids)
        place = order[np.minimum(np.searchsorted(ids, seen[1], sorter=order), len(ids) - 1)]
        here = ids[place] == seen[1]
        scores[seen[0][here], place[here]] = -np.inf
        enough = least
        if len(ids) > k and np.isneginf(least).any():
            enough = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
        # Matrix products round differently from block to block, so what may be among the
        # best is summed again in a fixed order.
        new_row, new = np.nonzero((scores >= (enough - 1e-5 * greatest)[:, None]) & (scores > -np.inf))
        summed = np.zeros(len(new), np.float32)
        for i in range(users.shape[1]):
            summed += users[new_row, i] * factors[new, i]
        row, item, score = np.r_[row, new_row], np.r_[item, ids[new]], np.r_[score, summed]
        order = np.lexsort((item, -score, row))
        row, item, score = row[order], item[order], score[order]
        n = np.bincount(row, minlength=len(users))
        best = np.arange(len(row)) - (np.cumsum(n) - n)[row] < k
        row, item, score = row[best], item[best], score[best]
        last = np.cumsum(np.minimum(n, k)) - 1
        least = np.where(n >= k, score[last] if len(score) else -np.inf, -np.inf).astype(np.float32)
    return row, item, score


def _recommended(files: list[str], k: int):
    """Writes the ``k`` best unseen items of every user; ``files`` hold the items' factors."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), USERS_AT_ONCE):
                users = batch.slice(at, USERS_AT_ONCE)
                seen = users["seen"].value_lengths().to_numpy(zero_copy_only=False)
                seen = np.repeat(np.arange(len(users)), seen), users["seen"].flatten().to_numpy()
                row, item, score = best_unseen(_vectors(users["features"]), seen, _item_blocks(files), k)
                rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
                columns = [users["user"].take(pa.array(row)), *map(pa.array, (item.astype(np.int32), score, rank.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns, names=["user", "item", "rating", "rank"])

    return write


def recommend_unseen(ratings: DataFrame, k: int = 10, rank: int = 10, max_iter: int = 10, reg: float = 0.1) -> DataFrame:
    """Top ``k`` unseen products per reviewer from an ALS factorisation.

    ``ratings`` has reviewerID, asin, overall. Output: reviewerID, asin,
    score, rank (1..k).
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    clean = ratings.where(
        F.col("reviewerID").isNotNull() & F.col("asin").isNotNull() & nan_to_null("overall").isNotNull()
    )
    users = cut_lineage(dense_ids(clean, "reviewerID", "user"))
    items = cut_lineage(dense_ids(clean, "asin", "item"))
    empty = ratings.sparkSession.createDataFrame([], "reviewerID string, asin string, score double, rank int")
    if users.limit(1).count() == 0:
        return empty
    # Repeated reviews of one product by one reviewer average into one rating.
    matrix = cut_lineage(
        clean.groupBy("reviewerID", "asin")
        .agg(F.avg("overall").alias("rating"))
        .join(users, "reviewerID")
        .join(items, "asin")
        .select("user", "item", "rating", "reviewerID", "asin")
    )
    model = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item",
        ratingCol="rating", coldStartStrategy="drop", seed=7,
    ).fit(matrix)
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    files = sorted(written(model.itemFactors.orderBy(length.desc()), "item-factors").inputFiles())
    seen = matrix.groupBy("user").agg(F.collect_list("item").alias("seen"))
    factors = model.userFactors.withColumnRenamed("id", "user").join(seen, "user")
    # The rows are small but take long, so they are spread by number, not by size.
    width = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top = factors.select("user", "features", "seen").repartition(width, "user").mapInArrow(_recommended(files, k), "user int, item int, rating float, rank int")
    return (
        top.join(users, "user")
        .join(items, "item")
        .select("reviewerID", "asin", F.col("rating").cast("double").alias("score"), "rank")
    )


def review_rating_from_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_rating_from_text(spark, read_reviews(spark, tables_dir), scratch_path(spark, "rating-model"))


def product_recommendations_factorized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten unseen products per reviewer from an ALS factorisation."""
    return recommend_unseen(read_reviews(spark, tables_dir).select("reviewerID", "asin", "overall"))


def mean_absolute_error(scored: DataFrame) -> float:
    return scored.agg(F.avg(F.abs(F.col("predicted") - F.col("overall")))).first()[0]

