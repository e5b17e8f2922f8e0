"""Who matters in the mail archive, by the network of who writes to whom.

A person's score is passed on to those they write to, in proportion to the messages. It solves a
linear system, which is iterated over a stored table of sender and recipient pairs. People who
never write pass their score to everyone alike; as that adds the same to all, it only scales the
solution, so no step needs a total and the scores are scaled to 1 in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.plans.mail import message_table
from quarry.sources.sinks import stored
from quarry.sources.tables import read_table

#: Share of a score that is passed on.
PASSED_ON = 0.85
#: The iteration ends when ``STEPS`` steps change all scores together by less than this part of their sum.
LEAST_CHANGE = 1e-9
#: Steps between two stored tables.
STEPS = 6


def letters(messages: DataFrame) -> DataFrame:
    """``sender, recipient`` for each recipient of each message.

    Messages equal in recipients, sender, month and body are copies and count once. Recipients are
    separated by commas; an address listed twice counts once, an empty one not at all.
    """
    once = messages.select("sender", "recipients", "month", F.sha2("body", 256).alias("body")).distinct()
    listed = F.array_distinct(F.transform(F.split("recipients", ","), strip_ws))
    return once.select("sender", F.posexplode_outer(F.filter(listed, lambda a: a != "")).alias("place", "recipient"))


def network_scores(people: DataFrame, pairs: DataFrame) -> DataFrame:
    """``person, score``: shares of attention that sum to 1.

    ``people`` has ``person``, ``pairs`` has ``sender, recipient, messages`` with two different people each.
    """
    total = people.count()
    if not total:
        return people.select("person", F.lit(None).cast("double").alias("score"))
    written = pairs.groupBy(F.col("sender").alias("person")).agg(F.sum("messages").alias("written"))
    shares = stored(pairs.withColumnRenamed("sender", "person").join(written, "person").select(
        "person", "recipient", (PASSED_ON * F.col("messages") / F.col("written")).alias("share")), "mail-shares")
    base = people.select("person", F.lit(1.0 / total).alias("score"))
    scores, scale = stored(base, "mail-scores"), 1.0
    while True:
        before = now = scores.select("person", (F.col("score") * scale).alias("score"))
        for _ in range(STEPS):
            passed = shares.join(now, "person").select(F.col("recipient").alias("person"), F.col("share") * F.col("score"))
            now = base.union(passed).groupBy("person").agg(F.sum("score").alias("score"))
        scores = stored(now, "mail-scores")
        all_scores, writers, change = (
            scores.join(before.withColumnRenamed("score", "before"), "person").join(written, "person", "left").agg(
                F.sum("score"), F.sum(F.when(F.col("written") > 0, F.col("score")).otherwise(0.0)),
                F.sum(F.abs(F.col("score") - F.col("before")))).first())
        if change <= LEAST_CHANGE * all_scores:
            return scores.select("person", (F.col("score") / all_scores).alias("score"))
        # In the solution all scores make up for what writers pass on and the 1 that comes anew. Scaling
        # to that removes the error that would fade slowest.
        scale = 1 / (all_scores - PASSED_ON * writers)


def key_people(messages: DataFrame) -> DataFrame:
    """One row per sender or recipient: ``person, sent, received, score``.

    Addresses compare exactly. ``received`` includes messages to oneself, which pass no score on.
    """
    listed = stored(letters(messages), "letters")
    # Every message has one row without a place or with the first one.
    sent = listed.where("place is null or place = 0").groupBy(F.col("sender").alias("person")).agg(F.count(F.lit(1)).alias("sent"))
    pairs = stored(listed.where("recipient is not null").groupBy("sender", "recipient").agg(F.count(F.lit(1)).alias("messages")), "mail-pairs")
    received = pairs.groupBy(F.col("recipient").alias("person")).agg(F.sum("messages").alias("received"))
    people = stored(sent.join(received, "person", "full").fillna(0, ["sent", "received"]), "mail-people")
    scores = network_scores(people.select("person"), pairs.where("sender != recipient"))
    return people.join(scores, "person").select("person", "sent", "received", "score")


def mail_key_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People of the mail archive with their place in the network."""
    return key_people(message_table(read_table(spark, data_dir, "mail_files")))
