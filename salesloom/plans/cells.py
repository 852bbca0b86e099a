"""Shared aggregation helpers for the sales analyses.

A cell is a pre-aggregated group of sales rows: `n_rows` is the row count, `sales` and
`transactions` are sums and `dcoilwtico` is the mean. An unaggregated row has a weight of 1. Analyses
give the same result for either, so rows can be aggregated before a join or once for many analyses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from salesloom.functions.amounts import sum_amounts, ratio
from salesloom.functions.statistics import weighted_mean


def _row_weight(sales: DataFrame) -> Column:
    return col("n_rows") if "n_rows" in sales.columns else lit(1)


def roll_up(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate rows or cells into one cell per key, keeping whichever measures are present."""
    weight = _row_weight(sales)
    measures = {
        "sales": lambda: sum_amounts("sales"),
        "transactions": lambda: F.sum("transactions"),
        "dcoilwtico": lambda: weighted_mean(col("dcoilwtico"), weight),
    }
    agg_exprs = [
        measure().alias(name)
        for name, measure in measures.items()
        if name in sales.columns
    ]
    return sales.groupBy(*keys).agg(F.sum(weight).alias("n_rows"), *agg_exprs)


def total_sales() -> Column:
    """Return a cell's total sales, or 0 if all its amounts are null."""
    return coalesce("sales", lit(0.0)).alias("total_sales")


def avg_sales(decimals: int | None = None) -> Column:
    """Return a cell's mean sales per row, optionally rounded half away from zero."""
    mean = ratio("sales", "n_rows")
    return (mean if decimals is None else F.round(mean, decimals)).alias("avg_sales")


def is_promoted() -> Column:
    """Return whether any of the row's products was on promotion."""
    return zeroifnull("onpromotion") > 0


def compare_means(
    sales: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Compute the row count `n_<name>` and mean sales `<name>_avg` per key and named condition.

    The mean is null if no rows match. All conditions are evaluated in a single aggregation.
    """
    weight = _row_weight(sales)
    sums = sales.groupBy(*keys).agg(
        *[
            F.sum(when(cond, weight).otherwise(0)).alias(f"n_{name}")
            for name, cond in conditions.items()
        ],
        *[
            sum_amounts(when(cond, col("sales"))).alias(name)
            for name, cond in conditions.items()
        ],
    )
    means = {f"{name}_avg": ratio(name, f"n_{name}") for name in conditions}
    return sums.withColumns(means).drop(*conditions)
