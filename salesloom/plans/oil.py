"""Correlation between sales and the oil price. `sales` must include `dcoilwtico`.

The monthly price is averaged over sales rows, so each day is weighted by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from salesloom.functions.dates import within_years, year_and_month
from salesloom.functions.statistics import correlation
from salesloom.operators.series import lagged_correlation, with_changes
from salesloom.plans.cells import roll_up, total_sales

# The first and last year of the oil price drop, and the lags to analyze, in months.
PRICE_DROP_YEARS = (2015, 2016)
LAGS = (1, 2, 3)

_MONTH_ORDER = ("year", "month")


def _aggregate_monthly(sales: DataFrame, *keys: str) -> DataFrame:
    return roll_up(sales, *keys, *year_and_month()).select(
        *keys, *_MONTH_ORDER, total_sales(), col("dcoilwtico").alias("avg_oil_price")
    )


def _monthly_changes(sales: DataFrame, years: tuple[int, int], *keys: str) -> DataFrame:
    monthly_sales = _aggregate_monthly(sales.filter(within_years(*years)), *keys)
    change_columns = {"oil_change": "avg_oil_price", "sales_change": "total_sales"}
    return with_changes(monthly_sales, change_columns, _MONTH_ORDER, keys)


def monthly_sales_and_oil(sales: DataFrame) -> DataFrame:
    """Return `year, month, total_sales, avg_oil_price` in chronological order."""
    return _aggregate_monthly(sales).orderBy(*_MONTH_ORDER)


def oil_sales_correlation(sales: DataFrame) -> DataFrame:
    """Return one row with the `correlation` between monthly sales and the monthly oil price."""
    return _aggregate_monthly(sales).agg(
        correlation("total_sales", "avg_oil_price").alias("correlation")
    )


def monthly_changes(
    sales: DataFrame, years: tuple[int, int] = PRICE_DROP_YEARS
) -> DataFrame:
    """Return monthly measures within `years` and their changes from the previous month with sales."""
    return _monthly_changes(sales, years).orderBy(*_MONTH_ORDER)


def oil_lag_correlation(
    sales: DataFrame,
    years: tuple[int, int] = PRICE_DROP_YEARS,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Return `lag, correlation` for sales changes against price changes `lag` months earlier."""
    changes = _monthly_changes(sales, years)
    return lagged_correlation(
        changes, "oil_change", "sales_change", lags, _MONTH_ORDER
    ).drop("n_pairs")


def store_oil_lag_correlation(
    sales: DataFrame,
    years: tuple[int, int] = PRICE_DROP_YEARS,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Return the lagged correlation per store as `store_nbr, lag, n_pairs, correlation`."""
    changes = _monthly_changes(sales, years, "store_nbr")
    return lagged_correlation(
        changes, "oil_change", "sales_change", lags, _MONTH_ORDER, ["store_nbr"]
    )


def city_monthly_sales_and_oil(
    sales: DataFrame, years: tuple[int, int] = PRICE_DROP_YEARS
) -> DataFrame:
    """Return `city, year, month, total_sales, avg_oil_price` for the months within `years`."""
    monthly_sales = _aggregate_monthly(sales.filter(within_years(*years)), "city")
    return monthly_sales.orderBy(asc_nulls_last("city"), *_MONTH_ORDER)


def city_oil_sensitivity(
    sales: DataFrame, years: tuple[int, int] = PRICE_DROP_YEARS
) -> DataFrame:
    """Return the `correlation` of monthly sales and oil price per `city`, most negative first."""
    return (
        _aggregate_monthly(sales.filter(within_years(*years)), "city")
        .groupBy("city")
        .agg(correlation("total_sales", "avg_oil_price").alias("correlation"))
        .orderBy(asc_nulls_last("correlation"), asc_nulls_last("city"))
    )
