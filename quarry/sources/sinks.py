"""Result writers.

Large results are written in parallel, one file per partition. Reports that must be a
single ordered file are only produced from results whose size is bounded (top-k lists,
per-fold summaries, per-cluster tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path


def _csv(writer, sep: str, header: bool):
    # Values are written exactly: the CSV writer would otherwise trim their white space.
    return (writer.option("sep", sep).option("header", header)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Write rows as delimited text, replacing ``path``."""
    _csv(df.write.mode("overwrite"), sep, header).csv(path)


def write_ordered_report(df: DataFrame, path: str, order: list[str], sep: str = ",",
                         header: bool = False) -> None:
    """Write a bounded result as one delimited text file in the given order.

    The rows are range-sorted and coalesced into one partition only at the end, so the
    upstream plan stays parallel.
    """
    _csv(df.orderBy(*order).coalesce(1).write.mode("overwrite"), sep, header).csv(path)


def write_text_lines(lines: DataFrame, path: str, order: list[str] | None = None,
                     mode: str = "overwrite") -> None:
    """Write a one-column text report; ``mode="append"`` adds a part file."""
    value = lines.columns[0]
    out = lines
    if order:
        out = out.orderBy(*order)
    out.select(F.col(value).cast("string")).coalesce(1).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing the whole of it, whatever partitions it had."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, for results that are read several times.

    What lies before it runs once, and lost executors lose nothing of it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
