"""Per-store time series queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.operators.series import find_gaps, interpolate_daily
from salesloom.plans import store_series
from salesloom.queries.inputs import Inputs
from salesloom.sources.schemas import SALES, TRANSACTIONS


def sales_daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily sales series for each store and family."""
    sales_df = Inputs(spark, folder).known_sales("date", "store_nbr", "family", "sales")
    return store_series.daily_panel(sales_df)


def store_traffic_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's daily transaction counts, interpolating missing days."""
    transactions_df = Inputs(spark, folder).dated(TRANSACTIONS)
    return interpolate_daily(transactions_df, "transactions", ["store_nbr"])


def store_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges in which a store has no sales records."""
    return find_gaps(Inputs(spark, folder).dated(SALES), ["store_nbr"])


def store_monthly_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's monthly sales with month-over-month and year-over-year changes."""
    sales_df = Inputs(spark, folder).known_sales("date", "store_nbr", "sales")
    return store_series.store_monthly_changes(sales_df)
