"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Its size follows the
document's, so sketches of very unequal documents still estimate containment, and the sketch of a
union is the union of the sketches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import WORD, sized, written
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
#: One in this many shingle hashes is kept.
SCALE = 4


def with_sketch(df: DataFrame, text: str, out: str, scale: int = SCALE) -> DataFrame:
    """Adds ``out``: the sorted hashes of the text's word shingles below 2**63 / ``scale``.

    A text of fewer than five words is one shingle. If no hash lies below the limit, the
    smallest is kept, so that only texts without words have an empty sketch.
    """
    words = df.withColumn("_words", F.regexp_extract_all(F.col(text), F.lit(f"{WORD}+"), F.lit(0)))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0)))
    hashes = F.transform(starts, lambda i: F.shiftrightunsigned(
        F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)]), 1))
    hashed = words.withColumn("_hashes", F.when(F.size("_words") > 0, hashes).otherwise(
        F.array().cast("array<long>"))).drop("_words")
    kept = hashed.withColumn("_kept", F.filter("_hashes", lambda h: h < F.lit(2 ** 63 // scale)))
    least = F.array_compact(F.array(F.array_min("_hashes")))
    sketch = F.when(F.size("_kept") > 0, F.array_sort(F.array_distinct("_kept"))).otherwise(least)
    return kept.withColumn(out, sketch).drop("_hashes", "_kept")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles among all shingles; 1 for two empty sketches."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def containment(a: str, b: str) -> Column:
    """Estimated share of a's shingles that b holds; 1 for an empty a."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def sketch_text(sketch: str) -> Column:
    """The sketch as comma-joined hexadecimal numbers."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ",")


def bounds_reached(key: str, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [2 ** k for k in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(F.lit(bounds).cast("array<long>"), at + step - 1) <= F.col(key), at + step).otherwise(at))


def with_next(df: DataFrame, key: str, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``prepare(df)`` with ``next_<column>`` from the row with the next larger ``key`` added for
    every column but the key; the first row follows the last.

    Keys are cut at their quantiles into ranges of about sqrt(n) rows (256 at least). A window over one range finds
    the next row; the first row of each range is also sent to the range before it. So every row
    is shuffled once. ``prepare`` may add columns to its input and must keep all others.
    """
    rows = df.count()
    ranges = max(1, int(rows / max(256, rows ** 0.5)))
    cuts = [k / ranges for k in range(1, ranges)]
    bounds = df.agg(F.percentile_approx(key, cuts, 10 * ranges)).first()[0] if cuts else []
    part = bounds_reached(key, bounds)
    before = F.lag("_own").over(Window.orderBy("_own"))
    heads = written(df.groupBy(part.alias("_own")).agg(F.min(key).alias(key)).select(
        key, F.coalesce(before, F.max("_own").over(Window.partitionBy())).alias("_range")), "range-heads")
    cut = df.withColumn("_range", part).withColumn("_extra", F.lit(0)).unionByName(
        df.join(sized(heads), key).withColumn("_extra", F.lit(1)))
    ready = prepare(cut)
    following = Window.partitionBy("_range").orderBy("_extra", key)
    others = [c for c in ready.columns if c not in (key, "_range", "_extra")]
    return (ready.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in others])
            .where("_extra = 0").drop("_range", "_extra"))


def compared_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: the fingerprints of its text and of an edited text, and how alike
    the first is to the second and to the next document's.

    The edited text has its last quarter replaced by as many code points from the start of the
    next document by id (all of them if it is shorter). A null text counts as empty; the only
    document follows itself; of rows that repeat an id any may come first. An empty table gives
    an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(texts, "doc_id", lambda d: with_sketch(d, "text", "sketch"))
    chars = F.length("text")
    replaced = F.floor(chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - replaced),
                      F.substring("next_text", F.lit(1), replaced))
    both = with_sketch(pairs.select("doc_id", chars.cast("long").alias("n_chars"), "sketch", "next_sketch",
                                    edited.alias("edited")), "edited", "edited_sketch")
    return both.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketch_text("sketch").alias("fingerprint"), sketch_text("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"),
        likeness("sketch", "next_sketch").alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return compared_fingerprints(read_table(spark, data_dir, "documents"))
