"""Mail, rating and trade-bar streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.datetime import bucket_index
from quarry.operators.dedup import latest_per_key
from quarry.plans.mail import parse_messages
from quarry.operators import keyed_table
from quarry.streaming import common

# ----- mail: upsert by path ---------------------------------------------------------------

MAIL_LOG_SCHEMA = ("row_key string, modified timestamp_ntz, recipients string, sender string, "
                   "month string, body string, reason string")


def newest_write(rows: DataFrame) -> DataFrame:
    return keyed_table.newest(rows, ["row_key"], [F.col("modified").desc()])


def start_mail_ingest(spark: SparkSession, source: DataFrame, folder: str, **trigger):
    """Parse each landed file once and upsert the message table by path: the write with the
    greatest ``modified`` stays, so an older write arriving later changes nothing. Rejected
    writes are kept with their reason, so a newer rejected write hides an older message."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(latest_per_key(batch, ["path"], [F.col("modified").desc()]))
        keyed_table.write_batch(parsed, f"{folder}/table", batch_id)

    return common.start(source, handle, f"{folder}/checkpoint", output_mode="append", **trigger)


def _current_mail(spark: SparkSession, folder: str) -> DataFrame:
    return newest_write(keyed_table.read_batches(spark, f"{folder}/table", MAIL_LOG_SCHEMA))


def read_mail_messages(spark: SparkSession, folder: str) -> DataFrame:
    return (_current_mail(spark, folder).where(F.col("reason").isNull())
            .select("row_key", "recipients", "sender", "month", "body"))


def read_mail_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return (_current_mail(spark, folder).where(F.col("reason").isNotNull())
            .select("row_key", "modified", "reason"))


# ----- ratings: likes per movie -----------------------------------------------------------


def start_item_likes(spark: SparkSession, source: DataFrame, folder: str, **trigger):
    """Two stateful streams: like rows per movie, and distinct (movie, user) likes per movie."""
    liked = source.where(F.col("rating") > 3).select("movie_id", "user_id")
    rows = liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likes"))
    users = (liked.dropDuplicates(["movie_id", "user_id"])
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("users")))
    q1 = common.start(rows, lambda b, i: keyed_table.write_batch(b, f"{folder}/likes", i),
                      f"{folder}/checkpoint-likes", **trigger)
    q2 = common.start(users, lambda b, i: keyed_table.write_batch(b, f"{folder}/users", i),
                      f"{folder}/checkpoint-users", **trigger)
    return q1, q2


def read_item_likes(spark: SparkSession, folder: str) -> DataFrame:
    likes, users = (
        keyed_table.newest(keyed_table.read_batches(spark, f"{folder}/{name}", f"movie_id long, {name} long"),
                           ["movie_id"]) for name in ("likes", "users"))
    return likes.join(users, "movie_id").select("movie_id", "likes", "users")


# ----- trade bars: bucket profit ----------------------------------------------------------


def start_bucket_profit(spark: SparkSession, source: DataFrame, folder: str, **trigger):
    """Repeated bars are dropped by key whenever they arrive; sums per bucket are kept in state."""
    buckets = (source.dropDuplicates(["trade_id", "bar_num"])
               .groupBy("trade_id", bucket_index("bar_num").alias("bucket"))
               .agg(F.count(F.lit(1)).alias("bars"), F.sum("profit").alias("_sum"),
                    F.count("profit").alias("_known")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("trade_id", "bucket", "bars",
                           F.when(F.col("_known") > 0, F.col("_sum") / F.col("_known")).alias("avg_profit"))
        keyed_table.write_batch(out, f"{folder}/table", batch_id)

    return common.start(buckets, handle, f"{folder}/checkpoint", **trigger)


def read_bucket_profit(spark: SparkSession, folder: str) -> DataFrame:
    rows = keyed_table.read_batches(spark, f"{folder}/table",
                                    "trade_id long, bucket int, bars long, avg_profit double")
    return keyed_table.newest(rows, ["trade_id", "bucket"]).drop(keyed_table.BATCH)


# ----- jobs -------------------------------------------------------------------------------


def mail_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = common.stream_folder(spark, "mail-stream")
    source = common.table_stream(spark, data_dir, "mail_files")
    common.run_until_caught_up(start_mail_ingest(spark, source, folder))
    return read_mail_messages(spark, folder)


def ratings_stream_item_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = common.stream_folder(spark, "ratings-stream")
    source = common.table_stream(spark, data_dir, "ratings")
    for q in start_item_likes(spark, source, folder):
        common.run_until_caught_up(q)
    return read_item_likes(spark, folder)


def trade_stream_bucket_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = common.stream_folder(spark, "trades-stream")
    source = common.table_stream(spark, data_dir, "trade_bars")
    common.run_until_caught_up(start_bucket_profit(spark, source, folder))
    return read_bucket_profit(spark, folder)


RATINGS_STREAM_ITEM_LIKES_SQL = """
SELECT movie_id, count(*) AS likes, count(DISTINCT user_id) AS users
FROM ratings WHERE rating > 3 GROUP BY 1
"""
