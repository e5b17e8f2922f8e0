"""Movie ratings: typed load, similar users and item recommendations for a user.

A *like* is a rating above a threshold, 3 by default. Adaptive execution broadcasts a user's
liked movies and the similar users where their measured sizes are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.operators.ranking import top_k
from quarry.operators.sketches import approx_distinct
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

LIKE_THRESHOLD = 3


def valid_rating():
    return F.col("rating").between(1, 5)


def typed_ratings(raw: DataFrame) -> DataFrame:
    """Rows with a rating from 1 to 5, time stamp text trimmed; repeats and re-ratings kept."""
    return raw.where(valid_rating()).select(
        "user_id", "movie_id", F.col("rating").cast("int").alias("rating"),
        strip_ws("time_stamp").alias("time_stamp"))


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Rows whose rating is null or outside 1-5, with their raw values."""
    return raw.where(F.col("rating").isNull() | ~valid_rating())


def run_ratings_load(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Replace the typed ratings table and its side output of rejected rows."""
    raw = read_table(spark, data_dir, "ratings")
    write_table(typed_ratings(raw), f"{out_dir}/ratings")
    write_table(rejected_ratings(raw), f"{out_dir}/ratings_rejected")


def likes(ratings: DataFrame, threshold: int = LIKE_THRESHOLD) -> DataFrame:
    """Ratings above ``threshold``."""
    return ratings.where(F.col("rating") > threshold).select("user_id", "movie_id")


def similar_users(ratings: DataFrame, user: int, threshold: int = LIKE_THRESHOLD) -> DataFrame:
    """Other users with a like on a movie the target likes, and how many such movies."""
    liked = likes(ratings, threshold)
    target = liked.where(F.col("user_id") == user).select("movie_id").distinct()
    shared = liked.where(F.col("user_id") != user).join(target, "movie_id")
    return shared.groupBy("user_id").agg(F.count_distinct("movie_id").alias("shared"))


def recommend_for_user(ratings: DataFrame, user: int, k: int = 10,
                       threshold: int = LIKE_THRESHOLD) -> DataFrame:
    """Movies most liked (in like rows) by similar users, minus the target's liked movies."""
    liked = likes(ratings, threshold)
    target = liked.where(F.col("user_id") == user).select("movie_id").distinct()
    peers = (liked.where(F.col("user_id") != user).join(target, "movie_id", "left_semi")
             .select("user_id").distinct())
    counts = (liked.join(peers, "user_id", "left_semi")
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("frequency"))
              .join(target, "movie_id", "left_anti"))
    ranked = top_k(counts, [F.col("frequency").desc(), F.col("movie_id").asc()], k)
    return ranked.select("rank", "movie_id", "frequency")


def distinct_raters_by_movie(ratings: DataFrame) -> DataFrame:
    """Estimated number of distinct users per movie over all rating rows."""
    return ratings.groupBy("movie_id").agg(approx_distinct("user_id").alias("raters"))


# --------------------------------------------------------------------------------------
# Jobs

DEFAULT_USER = 1000


def ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_ratings(read_table(spark, data_dir, "ratings"))


def similar_users_job(spark: SparkSession, data_dir: str, user: int = DEFAULT_USER,
                      threshold: int = LIKE_THRESHOLD) -> DataFrame:
    return similar_users(read_table(spark, data_dir, "ratings"), user, threshold)


def recommend_items_for_user(spark: SparkSession, data_dir: str, user: int = DEFAULT_USER,
                             k: int = 10, threshold: int = LIKE_THRESHOLD) -> DataFrame:
    return recommend_for_user(read_table(spark, data_dir, "ratings"), user, k, threshold)


def approx_distinct_raters_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_raters_by_movie(read_table(spark, data_dir, "ratings"))


RATINGS_LOAD_SQL = """
SELECT user_id, movie_id, CAST(rating AS INTEGER) AS rating,
       regexp_replace(time_stamp, '^\\s+|\\s+$', '', 'g') AS time_stamp
FROM ratings WHERE rating BETWEEN 1 AND 5
"""

SIMILAR_USERS_SQL = """
WITH l AS (SELECT user_id, movie_id FROM ratings WHERE rating > 3),
t AS (SELECT DISTINCT movie_id FROM l WHERE user_id = 1000)
SELECT l.user_id, count(DISTINCT l.movie_id) AS shared
FROM l JOIN t ON t.movie_id = l.movie_id WHERE l.user_id <> 1000 GROUP BY 1
"""

RECOMMEND_ITEMS_FOR_USER_SQL = """
WITH l AS (SELECT user_id, movie_id FROM ratings WHERE rating > 3),
t AS (SELECT DISTINCT movie_id FROM l WHERE user_id = 1000),
s AS (SELECT DISTINCT l.user_id FROM l JOIN t ON t.movie_id = l.movie_id WHERE l.user_id <> 1000),
c AS (SELECT movie_id, count(*) AS frequency FROM l WHERE user_id IN (SELECT user_id FROM s)
      AND movie_id NOT IN (SELECT movie_id FROM t) GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY frequency DESC, movie_id) AS INTEGER) AS rank, movie_id, frequency
  FROM c) WHERE rank <= 10
"""
