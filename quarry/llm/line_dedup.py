"""Removal of lines that many documents share.

Boilerplate such as menus, disclaimers and share buttons returns line by line in document after
document. Every line is normalised and hashed, distinct documents are counted per hash, and the
lines of repeated hashes leave every document but the last one that holds them. The other lines
stay as they are, in their order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import sized, written
from quarry.sources.tables import read_table

BLANK = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without surrounding ASCII white space and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(BLANK))
    # lower() changes other letters too, but a text of ASCII characters has none.
    return F.when(F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))


def key_hash(key: Column) -> Column:
    """128 bits of a line's key, so that among trillions of lines no two keys are likely to meet."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def without_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """One row per document: ``doc_id, text, n_lines, n_dropped``.

    A line whose key has at least ``min_chars`` code points and stands in at least ``min_docs``
    documents stays only in the document of largest id that holds it, there as often as it did.
    ``n_lines`` counts the lines before that. A null or empty text is one empty line; a document
    that loses all its lines gets an empty text.

    ``doc_id`` must be unique and not null; the id of a repeated row counts as one document per row.
    Other columns are not read. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.split("text", "\n", -1)
    keyed = texts.select("doc_id", F.posexplode(F.transform(lines, line_key)).alias("at", "key")).where(
        F.length("key") >= min_chars)
    hashed = written(keyed.select("doc_id", "at", key_hash(F.col("key")).alias("hash")).select("doc_id", "at", "hash.*"),
                     "line-hashes")

    # One row per document and line first, so that a line repeated within a document counts once.
    once = hashed.groupBy("a", "b", "doc_id").agg(F.lit(1).alias("one"))
    repeated = written(once.groupBy("a", "b").agg(F.count("one").alias("documents"), F.max("doc_id").alias("last_id"))
                       .where(F.col("documents") >= min_docs).drop("documents"), "repeated-lines")
    dropped = (hashed.join(sized(repeated), ["a", "b"]).where("doc_id != last_id")
               .groupBy("doc_id").agg(F.collect_list("at").alias("dropped")))

    # Binding the split lines to a lambda's variable keeps them from being split once per line.
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    kept = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(left, lambda at: all_lines[at]), "\n"))[0]
    return texts.join(dropped, "doc_id", "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated lines does to each document, with a digest of the text that stays."""
    lines = without_repeated_lines(read_table(spark, data_dir, "documents"))
    return lines.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
