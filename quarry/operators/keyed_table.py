"""A Parquet table upserted by key: batches are appended, the newest row per key is found on reading.

Each batch is written to a folder of its own, so its cost follows the batch and not the table.
Writing a batch again under the same id replaces its folder, so a replay changes nothing.
``compact`` stores the rows that count so far; later reads take them and the batches after them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.operators.dedup import latest_per_key

BATCH = "_batch"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append ``rows`` under a batch id; ids must grow over time."""
    rows.write.mode("overwrite").parquet(f"{path}/batches/{BATCH}={batch_id}")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that may still count, with their batch id; empty before the first batch."""
    batches = _stored(spark, f"{path}/batches", schema)
    if batches is None:
        return spark.createDataFrame([], f"{schema}, {BATCH} long")
    compacted = _stored(spark, f"{path}/compacted", schema)
    if compacted is None:
        return batches
    last = compacted.agg(F.max(BATCH)).first()[0]
    if last is None:
        return batches
    return compacted.where(F.col(BATCH) == last).unionByName(batches.where(F.col(BATCH) > last))


def newest(rows: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """Per key, the first row by ``order``, then by latest batch."""
    return latest_per_key(rows, keys, [*(order or []), F.col(BATCH).desc()])


def compact(spark: SparkSession, path: str, schema: str, resolve: Callable[[DataFrame], DataFrame]) -> None:
    """Store ``resolve`` of the rows up to the latest batch, for faster reads.

    ``resolve`` drops rows that no later read needs, such as ``newest``. Batches may be appended
    meanwhile. Folders of older batches are no longer read; their owner may delete them.
    """
    rows = read_batches(spark, path, schema)
    last = rows.agg(F.max(BATCH)).first()[0]
    if last is not None:
        (resolve(rows.where(F.col(BATCH) <= last)).drop(BATCH)
         .write.mode("errorifexists").parquet(f"{path}/compacted/{BATCH}={last}"))
