"""Statistical expressions evaluated on executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b) through Apache Commons Math, which ships with Spark; null input gives null."""
    return F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom.

    p = I_x(dof / 2, 1 / 2) with x = dof / (dof + t^2).
    """
    x = dof / (dof + t * t)
    return regularized_beta(x, dof / 2.0, F.lit(0.5))


def abs_pct_error(actual: Column | str, predicted: Column | str) -> Column:
    """|(actual - predicted) / actual| as a ratio; null when actual is 0 or null."""
    a, p = _col(actual), _col(predicted)
    return F.abs(F.try_divide(a - p, a))
