"""Recommendations from a latent-factor model of all ratings.

Alternating least squares gives every user and every movie a short vector whose inner product
approximates the rating. All users are scored against blocks of movies: a task multiplies the
vectors of a batch of users with those of a block and keeps each user's best. A catalogue that
fits into one block takes one pass; no pair of user and movie is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import first_n_per_group, rank_global, rank_within
from quarry.plans.ratings import LIKE_THRESHOLD, likes, valid_rating
from quarry.sources.sinks import stored
from quarry.sources.tables import read_table

FACTORS = 12
#: Movies whose vectors are sent to all tasks at once (4 bytes per factor each).
MOVIE_BLOCK = 100_000
#: Users that a task scores at a time.
USER_BATCH = 500


@dataclass
class FactorModel:
    """``users`` (user_id, factors) and ``movies`` (movie_id, factors)."""

    users: DataFrame
    movies: DataFrame


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """One row per user and movie: the mean of the ratings from 1 to 5, others are ignored."""
    return (ratings.where(valid_rating()).groupBy("user_id", "movie_id")
            .agg(F.avg(F.col("rating").cast("double")).alias("rating")))


def _numbered(pairs: DataFrame, column: str) -> DataFrame:
    """``column`` and a whole number from 1 on for each of its values, as the model needs small ids."""
    ids = rank_global(pairs.select(column).distinct(), [F.col(column)], f"{column}_at")
    return stored(ids.withColumn(f"{column}_at", F.col(f"{column}_at").cast("int")), f"numbered-{column}")


def fit_factors(pairs: DataFrame, factors: int = FACTORS, rounds: int = 10, penalty: float = 0.05,
                seed: int = 42) -> FactorModel:
    """Learns vectors from all rows of ``mean_ratings``; without rows there are none."""
    if pairs.isEmpty():
        return FactorModel(*[pairs.select(c, F.array().cast("array<float>").alias("factors")) for c in ("user_id", "movie_id")])
    users, movies = _numbered(pairs, "user_id"), _numbered(pairs, "movie_id")
    numbered = pairs.join(users, "user_id").join(movies, "movie_id")
    model = ALS(rank=factors, maxIter=rounds, regParam=penalty, seed=seed, userCol="user_id_at", itemCol="movie_id_at",
                ratingCol="rating", checkpointInterval=5).fit(numbered)
    side = lambda ids, vectors, name: stored(
        ids.join(vectors.withColumnRenamed("id", f"{name}_at"), f"{name}_at").select(name, F.col("features").alias("factors")),
        f"factors-{name}")
    return FactorModel(side(users, model.userFactors, "user_id"), side(movies, model.itemFactors, "movie_id"))


def predicted(a: str, b: str):
    """Inner product of two vectors."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def model_error(pairs: DataFrame, model: FactorModel) -> DataFrame:
    """One row: ``pairs``, and the mean squared error of the model and of always predicting the mean rating."""
    scored = (pairs.join(model.users, "user_id").join(model.movies.withColumnRenamed("factors", "movie_factors"), "movie_id")
              .withColumn("error", F.col("rating") - predicted("factors", "movie_factors")))
    return scored.agg(F.count(F.lit(1)).alias("pairs"), F.avg(F.col("error") * F.col("error")).alias("model_mse"),
                      F.var_pop("rating").alias("mean_rating_mse"))


def _movie_blocks(movies: DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted ids and vectors of up to ``size`` movies at a time."""
    ids, vectors = [], []
    for row in movies.toLocalIterator():
        ids.append(row.movie_id)
        vectors.append(row.factors)
        if len(ids) == size:
            yield _sorted(ids, vectors)
            ids, vectors = [], []
    if ids:
        yield _sorted(ids, vectors)


def _sorted(ids: list[int], vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids)
    return np.array(ids)[order], np.array(vectors, np.float32)[order]


def _best_of(ids: np.ndarray, vectors: np.ndarray, k: int):
    """Arrow batches of (user_id, factors, liked) to each user's ``k`` best movies of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, USER_BATCH):
                part = batch.slice(at, USER_BATCH)
                scores = np.stack([f.values.to_numpy() for f in part["factors"]]).astype(np.float64) @ vectors.T
                users, movies, found = [], [], []
                for user, row, liked in zip(part["user_id"].to_pylist(), scores, part["liked"]):
                    if liked.is_valid:
                        own = liked.values.to_numpy()
                        place = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                        row[place[ids[place] == own]] = -np.inf
                    # All movies at least as good as the k-th, so that equal ones are told apart by id.
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    good = np.flatnonzero((row >= least) & (row > -np.inf))
                    good = good[np.lexsort((ids[good], -row[good]))[:k]]
                    users += [user] * len(good)
                    movies.append(ids[good])
                    found.append(row[good])
                yield pa.RecordBatch.from_pydict({
                    "user_id": pa.array(users, pa.int64()), "movie_id": np.concatenate(movies).astype(np.int64),
                    "predicted": np.concatenate(found)})

    return run


def recommend_for_all(ratings: DataFrame, model: FactorModel, k: int = 10, threshold: int = LIKE_THRESHOLD,
                      block: int = MOVIE_BLOCK) -> DataFrame:
    """``user_id, rank, movie_id, predicted``: each user's ``k`` movies of highest predicted rating.

    Movies that a user likes, by any rating above ``threshold``, are left out; others that the user
    has rated may return. Equal predictions go by ``movie_id``. A user who likes every movie has no row.
    """
    liked = likes(ratings.where(valid_rating()), threshold).groupBy("user_id").agg(F.collect_set("movie_id").alias("liked"))
    users = stored(model.users.join(liked, "user_id", "left"), "users-to-score")
    best = None
    for ids, vectors in _movie_blocks(model.movies, block):
        found = users.mapInArrow(_best_of(ids, vectors, k), "user_id long, movie_id long, predicted double")
        best = found if best is None else best.unionByName(found)
    if best is None:
        return ratings.sparkSession.createDataFrame([], "user_id long, rank int, movie_id long, predicted double")
    order = [F.desc("predicted"), F.col("movie_id")]
    ranked = rank_within(first_n_per_group(best, ["user_id"], order, k), ["user_id"], order)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "predicted")


def learned_recommendations_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for every user, by the rating that the learned model predicts."""
    ratings = read_table(spark, data_dir, "ratings")
    return recommend_for_all(ratings, fit_factors(mean_ratings(ratings)))


def learned_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the learned model fits the ratings, beside always predicting their mean."""
    pairs = stored(mean_ratings(read_table(spark, data_dir, "ratings")), "mean-ratings")
    return model_error(pairs, fit_factors(pairs))
