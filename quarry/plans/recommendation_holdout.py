"""Do learned recommendations find the movie that each user liked last, more often than popular movies do?

That movie is hidden from the model and from the counts of likes. Its place in a user's list of popular
movies follows from its place among all movies and from how many of the better placed ones the user
likes, so these lists are never made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.operators.ranking import rank_global
from quarry.plans.ratings import likes
from quarry.plans.recommendations import FactorModel, fit_factors, mean_ratings, recommend_for_all
from quarry.sources.sinks import stored
from quarry.sources.tables import read_table

LIST_LENGTH = 10


def last_liked(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id``: the movie of each user's latest like, for users who like another one too.

    Likes whose time is no whole number are never the latest; of several at one time the greatest
    ``movie_id`` counts.
    """
    at = strip_ws("time_stamp").try_cast("long")
    liked = likes(ratings.withColumn("movie_id", F.struct("movie_id", at.alias("at")))).select("user_id", "movie_id.*")
    return (liked.groupBy("user_id")
            .agg(F.max(F.when(F.col("at").isNotNull(), F.struct("at", "movie_id")))["movie_id"].alias("movie_id"),
                 F.min("movie_id").alias("least"), F.max("movie_id").alias("most"))
            .where("movie_id is not null and least != most").select("user_id", "movie_id"))


def popular_ranks(hidden: DataFrame, rest: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """``user_id, popular_rank`` of hidden movies among the ``k`` most liked that the user does not like already."""
    liked = likes(rest).distinct()
    fans = liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans"))
    places = rank_global(fans, [F.desc("fans"), F.col("movie_id")], "place").select("movie_id", "place")
    sought = hidden.join(places, "movie_id").select("user_id", F.col("place").alias("sought"))
    passed = (liked.join(places, "movie_id").join(sought, "user_id").where("place < sought")
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("passed")))
    rank = (F.col("sought") - F.coalesce("passed", F.lit(0))).cast("int")
    return sought.join(passed, "user_id", "left").select("user_id", rank.alias("popular_rank")).where(F.col("popular_rank") <= k)


def learned_ranks(hidden: DataFrame, rest: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """``user_id, learned_rank`` of hidden movies among the ``k`` that a model of the other ratings recommends."""
    model = fit_factors(mean_ratings(rest))
    asked = FactorModel(model.users.join(hidden, "user_id", "left_semi"), model.movies)
    return (recommend_for_all(rest, asked, k).join(hidden, ["user_id", "movie_id"])
            .select("user_id", F.col("rank").alias("learned_rank")))


def holdout_test(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, learned_rank, popular_rank``: each test user's hidden movie and where the lists have it."""
    hidden = stored(last_liked(ratings), "hidden-movies")
    rest = stored(ratings.join(hidden, ["user_id", "movie_id"], "left_anti"), "other-ratings")
    return (hidden.join(learned_ranks(hidden, rest), "user_id", "left").join(popular_ranks(hidden, rest), "user_id", "left")
            .select("user_id", "movie_id", "learned_rank", "popular_rank"))


def found_shares(tested: DataFrame) -> DataFrame:
    """One row: ``test_users`` and the share of them whose hidden movie each kind of list holds."""
    share = lambda column: F.avg(F.col(column).isNotNull().cast("int"))
    return tested.agg(F.count(F.lit(1)).alias("test_users"), share("learned_rank").alias("learned_found"),
                      share("popular_rank").alias("popular_found"))


def recommendation_holdout_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_test(read_table(spark, data_dir, "ratings"))


def recommendation_holdout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the test: how often each kind of list finds the hidden movie."""
    return found_shares(recommendation_holdout_test(spark, data_dir))
