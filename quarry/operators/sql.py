"""SQL over named intermediate relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Register ``views`` as temporary views (replacing same-named ones) and run ``query``.

    Catalyst inlines the views, so the result plans exactly like the DataFrame version.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
