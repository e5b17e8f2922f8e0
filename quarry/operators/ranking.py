"""Ordering, ranking and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a final merge of at most
    ``k`` rows per partition, so no task sees more than that.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_bounded(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank all rows of a result whose size is bounded by its domain (e.g. hour x weekday x month).

    One task ranks the whole input, so use it only on small aggregated results.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_within(df: DataFrame, group: list[str], order: list[Column],
                rank_col: str = "rank") -> DataFrame:
    """1-based position of each row within its group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def first_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of every group in one pass (planned with a per-group limit)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= n).drop("_pos")


def rank_global(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based global position of every row by ``order``, for results of any size.

    Rows are range-partitioned on the order keys and sorted within each partition; a row's
    rank is its position inside the partition plus the number of rows in all lower
    partitions. Only one count per partition travels to a single task, never the rows.
    ``order`` must be a total order (ties broken by a key) for the ranks to be unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_parts = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_mono", F.monotonically_increasing_id()))
    # The partition contents must be identical for the counts and the positions.
    sorted_parts = sorted_parts.persist()
    counts = sorted_parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # monotonically_increasing_id() is (partition index << 33) + position in the partition.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (sorted_parts.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, F.col("_offset") + local + 1)
            .drop("_part", "_mono", "_offset"))
