"""Word index over stored mail.

The index holds one row per word and message, with the message's sender and month, in folders by
a hash of the word and sorted by word within a file. A search reads the folders of its words only,
and there little more than the rows of these words; raw files are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.mail import message_table, run_ingest, stored_messages
from quarry.session import scratch_path
from quarry.sources.sinks import stored, write_table
from quarry.sources.tables import read_table

#: A word is a run of letters and decimal digits of any script.
WORD = r"[\p{L}\p{Nd}]+"
#: Folders of the index; more mail makes larger files, not more folders.
FOLDERS = 64
#: A frequent word has at least one in so many rows of the index; so there are never more than that, however much mail there is.
MOST_FREQUENT = 100_000
INDEX = "term string, row_key string, sender string, month string, occurrences long, messages long, folder int"


def _folder(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FOLDERS)).cast("int")


def word_index(messages: DataFrame) -> DataFrame:
    """One row per word and message: ``term, row_key, sender, month, occurrences, messages``.

    Words are in lower case; ``messages`` counts the messages that hold the word. No word is left
    out, however frequent or short. ``row_key`` must be unique; a null body has no words. The words
    found are stored first, so that every text is read once.
    """
    words = messages.select("row_key", "sender", "month", F.explode(F.regexp_extract_all("body", F.lit(WORD), F.lit(0))).alias("word"))
    found = stored(words.groupBy(F.lower("word").alias("term"), "row_key", "sender", "month")
                   .agg(F.count(F.lit(1)).alias("occurrences")), "mail-terms")
    spread = found.groupBy("term").agg(F.count(F.lit(1)).alias("messages"))
    # Frequent words make most rows. Their counts are sent to the rows; only the rows of other words are shuffled to meet theirs.
    frequent = F.broadcast(spread.where(F.col("messages") * MOST_FREQUENT >= found.count()))
    seldom = found.join(frequent, "term", "left_anti").join(spread, "term")
    return found.join(frequent, "term").unionByName(seldom)


def write_index(messages: DataFrame, path: str) -> None:
    """Stores the index of ``messages``, replacing the whole of ``path``."""
    index = word_index(messages).withColumn("folder", _folder(F.col("term")))
    # Rebalancing splits folders with much mail over several tasks and files.
    write_table(index.hint("rebalance", "folder").sortWithinPartitions("folder", "term"), path, partition_by=["folder"])


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(path)


def search(index: DataFrame, words: str, sender: str | None = None, month: str | None = None) -> DataFrame:
    """Messages that hold every word of ``words``: ``row_key, sender, month, occurrences`` (of all words).

    Case and punctuation make no difference. Only messages of ``sender`` and ``month`` count, if given.
    """
    spark = index.sparkSession
    split = spark.range(1).select(F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all(F.lit(words), F.lit(WORD), F.lit(0)), F.lower))).alias("term")).select("term", _folder(F.col("term")))
    wanted = split.collect()
    if not wanted:
        return index.limit(0).select("row_key", "sender", "month", "occurrences")
    found = index.where(F.col("folder").isin([w[1] for w in wanted]) & F.col("term").isin([w[0] for w in wanted]))
    if sender is not None:
        found = found.where(F.col("sender") == sender)
    if month is not None:
        found = found.where(F.col("month") == month)
    return (found.groupBy("row_key", "sender", "month")
            .agg(F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("held"))
            .where(F.col("held") == len(wanted)).drop("held"))


def find_messages(spark: SparkSession, mail_path: str, words: str, sender: str | None = None,
                  month: str | None = None) -> DataFrame:
    """The stored messages that ``search`` finds, with their text. ``mail_path`` is the folder that
    ``run_mail_index`` wrote."""
    keys = search(read_index(spark, f"{mail_path}/words"), words, sender, month).select("row_key")
    return stored_messages(spark, f"{mail_path}/messages", sender, month).join(keys, "row_key", "left_semi")


def run_mail_index(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Ingests all mail and writes its word index, as ``messages``, ``rejects`` and ``words``."""
    run_ingest(spark, data_dir, out_dir)
    write_index(stored_messages(spark, f"{out_dir}/messages"), f"{out_dir}/words")


def mail_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored word index of all mail."""
    path = scratch_path(spark, "mail-words")
    write_index(message_table(read_table(spark, data_dir, "mail_files")), path)
    return read_index(spark, path).drop("folder")
