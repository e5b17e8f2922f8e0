"""Keep the latest version of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row by ``order`` (give descending columns for "latest").

    Expressed as ``row_number() = 1`` so that Spark inserts a partial per-partition limit
    before the shuffle and column pruning still reaches the scan: a query that needs
    three columns shuffles three columns.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str],
                  order: list[Column]) -> DataFrame:
    """Merge ``updates`` into ``current``: per key, the first row by ``order`` is visible.

    Applying the same updates twice, or in another split, gives the same result as long as
    ``order`` is a total order on the versions of a key.
    """
    return latest_per_key(current.unionByName(updates, allowMissingColumns=True), keys, order)
