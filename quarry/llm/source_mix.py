"""Mixing sources to target weights along a curriculum.

Each source has a weight schedule over training progress from 0 to 1. Its integral is the
source's share of all words; the inverse of the cumulative demand gives each document the
position at which its words are due, and documents are range-sorted by position. A source
smaller than its target is repeated, up to a limit; what it cannot take is shared by the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import BLANKS, WORD, running_total, sized, written
from quarry.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Relative slope of each weight over training: -0.5 falls from 1.5 to 0.5 times the weight.
SLOPES = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, slopes: tuple = SLOPES,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source key: ``source_size``, ``target`` and ``slope``.

    Sources share all words by weight. Those that would exceed ``max_repeats`` times their size
    stop there, and the excess goes to the others by weight: with sources in order of
    capacity / weight, the common level is the first at which the next source is not full.
    """
    by_name = Window.orderBy("source_key")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    pick = lambda values: F.element_at(F.array(*map(F.lit, map(float, values))), (turn + 1).cast("int"))
    sources = (sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
               .select("source_key", "source_size", pick(weights).alias("weight"), pick(slopes).alias("slope"),
                       (F.col("source_size") * max_repeats).alias("capacity"))
               .withColumn("full_at", F.col("capacity") / F.col("weight")))
    order = Window.orderBy("full_at", "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("capacity").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    levels = sources.withColumn("level", level)
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_key", "level"))) \
        .over(everything)["level"]
    return levels.withColumn("common", common).select(
        "source_key", "source_size", "slope",
        F.least(F.col("capacity").cast("double"), F.col("common") * F.col("weight")).alias("target"))


def due_position(share: Column, slope: Column) -> Column:
    """Progress at which a source has used ``share`` of its target.

    A weight of 1 + slope * (2t - 1) has the integral slope * t^2 + (1 - slope) * t.
    """
    flat = 1 - slope
    return F.when(slope == 0, share).otherwise(
        (F.sqrt(flat * flat + 4 * slope * share) - flat) / (2 * slope))


def curriculum(docs: DataFrame, weights: tuple = WEIGHTS, slopes: tuple = SLOPES,
               max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, passes``.

    ``size`` counts words, ``taken`` those the mix uses, repeats counted; ``passes`` lists the
    (position, words) of each use. The documents of a source are used in the order of a hash of
    their id; the one at the end of the target is used in part. Sources go by code point, null
    last; a document without words has size 0 and no pass; an empty table gives an empty result.
    Rows that repeat an id and source are mixed as one document each, in any order.
    """
    source = F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))
    sizes = written(docs.select(
        F.col("doc_id"), source.alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "word-counts")
    placed = running_total(sizes, "source_key", F.col("doc_id"), "size", "start") \
        .join(source_targets(sizes, weights, slopes, max_repeats), "source_key")
    goal = F.round("target").cast("long")
    passes = []
    for n in range(max_repeats):
        start = F.col("start") + n * F.col("source_size")
        words = F.least(F.greatest(goal - start, F.lit(0)), F.col("size"))
        share = F.least(F.lit(1.0), F.try_divide(start + words / 2, F.col("target")))
        passes.append(F.struct(due_position(share, F.col("slope")).alias("position"), words.alias("words")))
    used = F.filter(F.array(*passes), lambda p: p["words"] > 0)
    return placed.withColumn("passes", used).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"]).alias("taken"), "passes")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the curriculum uses them: repeated, cut at the end of a source's target, and
    sorted by training position."""
    uses = written(curriculum(docs).select("doc_id", "size", F.explode("passes").alias("use")), "uses")
    # In a column of its own, a document's columns can't clash with those of its uses.
    whole = docs.select("doc_id", F.struct("*").alias("row"))
    words = F.regexp_extract_all("row.text", F.lit(f"[{BLANKS}]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("use.words").cast("int")), "")
    text = F.when(F.col("use.words") == F.col("size"), F.col("row.text")).otherwise(cut)
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return (whole.join(sized(uses), "doc_id").orderBy("use.position", "doc_id")
            .select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns]))


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, in the order of their first use; unused ones come first."""
    mix = curriculum(read_table(spark, data_dir, "documents"))
    return mix.withColumn("position", F.get("passes", F.lit(0))["position"]).drop("passes") \
        .orderBy("position", "doc_id")
