"""Helpers shared by the training-data operators."""

from __future__ import annotations

import math
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Inside a regular expression's character class: the six white-space characters of ASCII.
BLANKS = r"\x20\x09-\x0D"
WORD = f"[^{BLANKS}]+"

#: Spark's setting that removes a query's shuffle files when it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Ids up to this number (16 bytes each in a broadcast) may be sent to every executor.
BROADCAST_IDS = 1_000_000

#: Folders that ``written`` has made in this run, by the table read from them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder, so that later steps read the
    very same rows whatever executors are lost, and nothing before it runs twice.

    Once the table is stored, nobody needs the shuffle files behind it; they are removed at once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes the folders of tables that ``written`` returned, once nothing will read them again.

    Any other table, such as an input, is left alone.
    """
    for table in tables:
        if path := _folders.pop(table, None):
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def sized(table: DataFrame, rows: int = BROADCAST_IDS) -> DataFrame:
    """A stored table of ids and short values, marked for broadcast if its counted rows are few.

    A larger one is left to an ordinary shuffled join.
    """
    return F.broadcast(table) if table.count() <= rows else table


def running_total(df: DataFrame, group: str, key: Column, value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the group's earlier rows, in the order of ``key``.

    ``key`` must be unique within the group; rows are ordered by its hash. A group of n rows is
    cut into about sqrt(n) ranges of that hash: totals of whole ranges come from a small
    aggregate, totals within a range from a window over one range. So no task holds a group,
    however large. ``df`` is read twice and must give the same rows each time.
    """
    ranges = max(1, math.isqrt(df.count()))
    hashed = F.shiftrightunsigned(F.xxhash64(key), 33)
    cut = df.withColumn("_hash", hashed).withColumn(
        "_range", F.floor(F.col("_hash") * F.lit(ranges) / F.lit(2 ** 31)))
    totals = cut.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(group, "_range").orderBy("_hash", key)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (cut.join(starts, [group, "_range"])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_hash", "_range", "_start"))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of all documents, by their id, from which no label is learnt."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text, label`` of up to ``per_class`` documents of each label 0 and 1, chosen by a hash of
    their id; held-out documents and those without a label or text are left out."""
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).alias("label"))
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)]
    return (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "label"))
