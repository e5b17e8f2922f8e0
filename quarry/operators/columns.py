"""Column helpers that shape how Catalyst evaluates expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each is evaluated exactly once per row.

    A filter on a derived column is normally pushed below the projection that defines it,
    copying the expression into the condition; with several references an expensive
    expression (a regular expression over text) then runs several times per row. Emitting
    the values from a one-element ``inline`` generator keeps later filters above it.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(packed))
