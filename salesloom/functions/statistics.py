"""Aggregate expressions that return null when a statistic is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    isnotnull,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

# Means of a constant can differ by floating-point error, which must not count as variation.
_RELATIVE_TOLERANCE = 1e-13


def has_multiple_values(value: Column) -> Column:
    """Return whether the group has at least two distinct values, ignoring rounding error."""
    low = F.min(value).cast("double")
    high = F.max(value).cast("double")
    return coalesce(high - low > _RELATIVE_TOLERANCE * F.abs(high), lit(False))


def correlation(x_col: str, y_col: str) -> Column:
    """Return a group's Pearson correlation over non-null pairs, or null if a column is constant.

    Spark's built-in `corr` raises a division error for a constant column in ANSI mode.
    """
    x = when(isnotnull(y_col), col(x_col))
    y = when(isnotnull(x_col), col(y_col))
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    return when(has_multiple_values(x) & has_multiple_values(y), clamped)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of a group's non-null values; exact if they are all equal."""
    mean = try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
    return when(has_multiple_values(value), mean).otherwise(F.min(value))
