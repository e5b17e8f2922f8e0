"""Mergeable sketch aggregates (DataSketches HLL, Greenwald-Khanna quantiles).

All of them aggregate partially on the map side and merge small fixed-size buffers in the
shuffle, so a hot key costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HLL with 2^14 buckets: exact below a few hundred distinct values (list/set modes),
# about 0.8% relative standard error above.
HLL_LG_K = 14


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_quantiles(c: Column | str, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Array of approximate quantiles; each is an actual value whose rank is within n / accuracy."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, probabilities, accuracy)
