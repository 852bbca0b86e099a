"""Queries on the relationship between sales and the oil price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from salesloom.functions.dates import within_years
from salesloom.operators.column_types import with_pushdown_barrier
from salesloom.plans import oil
from salesloom.plans.cells import roll_up
from salesloom.plans.lookups import with_oil_price, with_store
from salesloom.queries.inputs import Inputs
from salesloom.sources.schemas import STORES


def _load_daily_sales_with_oil(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return with_oil_price(roll_up(inputs.clean_cells("date"), "date"), inputs.prices())


def _load_store_months_with_oil(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    sales, stores = inputs.clean_sales_and(STORES, "date", "store_nbr", "sales")
    period_sales = with_pushdown_barrier(sales, "date").filter(
        within_years(*oil.PRICE_DROP_YEARS)
    )
    sales_with_oil = with_oil_price(period_sales, inputs.prices())
    return with_store(
        roll_up(sales_with_oil, "store_nbr", trunc("date", "month").alias("date")),
        stores,
    )


def monthly_sales_and_oil(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales and the mean oil price per month."""
    return oil.monthly_sales_and_oil(_load_daily_sales_with_oil(spark, folder))


def oil_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation of monthly sales with the oil price."""
    return oil.oil_sales_correlation(_load_daily_sales_with_oil(spark, folder))


def monthly_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month changes in sales and oil price during the 2015-2016 price drop."""
    return oil.monthly_changes(_load_daily_sales_with_oil(spark, folder))


def oil_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate oil price changes with sales changes one, two and three months later."""
    return oil.oil_lag_correlation(_load_daily_sales_with_oil(spark, folder))


def city_monthly_sales_and_oil(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's monthly sales and the mean oil price in 2015 and 2016."""
    return oil.city_monthly_sales_and_oil(_load_store_months_with_oil(spark, folder))


def city_oil_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank cities by the correlation of their sales with the oil price in 2015 and 2016."""
    return oil.city_oil_sensitivity(_load_store_months_with_oil(spark, folder))


def store_oil_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lagged correlation of oil price changes and sales changes per store."""
    inputs = Inputs(spark, folder)
    sales = inputs.known_sales("date", "store_nbr", "sales")
    return oil.store_oil_lag_correlation(with_oil_price(sales, inputs.prices()))
