"""From raw documents to packed training sequences.

Documents of poor quality go first, then exact copies, then all but one of each group of near
copies. What remains is mixed to the sources' target weights, in training order, and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import exact_dedup, packing, quality, similarity_join, source_mix
from quarry.llm.common import discard, written
from quarry.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by shingles of five words at a similarity of 0.8."""
    return similarity_join.keep_one_of_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated, cut and ordered as the curriculum uses them."""
    return source_mix.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in a training sequence."""
    return packing.packed_sequences(docs, keep_ids=True)


STAGES = [("quality", good_quality), ("exact copies", without_copies), ("near copies", without_near_copies),
          ("mix", mixed), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored until the next has read it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stored = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
        discard(docs)
        docs = stored
    return docs
