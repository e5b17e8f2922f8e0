"""Readers for the Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan through Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file, folder or glob: ``value string``."""
    return spark.read.text(path)


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None,
                   header: bool = True) -> DataFrame:
    """Header CSV with an explicit schema; types are inferred (one extra pass) only when
    no schema is given. Codes such as offence numbers must be declared as strings."""
    reader = spark.read.option("header", header).option("escape", '"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def split_lines(lines: DataFrame, sep: str = ",", header: str | None = None) -> DataFrame:
    """Lines split on ``sep`` without regard to quotes, dropping every line equal to
    ``header``: for unquoted text only (a quoted separator shifts the fields)."""
    kept = lines if header is None else lines.where(F.col("value") != header)
    return kept.select(F.split("value", F.lit(sep), -1).alias("fields"))
