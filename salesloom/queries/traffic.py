"""Store traffic queries that relate sales to transaction counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.plans import traffic
from salesloom.queries.inputs import Inputs
from salesloom.sources.schemas import TRANSACTIONS


def _load_clean_store_days(spark: SparkSession, folder: str) -> DataFrame:
    sales_df, transactions_df = Inputs(spark, folder).clean_sales_and(
        TRANSACTIONS, "date", "store_nbr", "sales"
    )
    return traffic.store_day_cells(sales_df, transactions_df)


def _load_sales_and_transactions(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return inputs.known_sales("date", "store_nbr", "sales"), inputs.dated(TRANSACTIONS)


def store_sales_and_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's total sales and transactions, both summed over its sales rows."""
    return traffic.store_sales_and_transactions(_load_clean_store_days(spark, folder))


def transactions_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation between total sales and transactions across stores."""
    return traffic.transactions_sales_correlation(_load_clean_store_days(spark, folder))


def store_average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stores by average ticket (sales per transaction), in descending order."""
    return traffic.store_average_ticket(_load_clean_store_days(spark, folder))


def store_ticket_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten and bottom ten stores by average ticket."""
    return traffic.store_ticket_extremes(_load_clean_store_days(spark, folder))


def store_ticket_per_store_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's average ticket, counting transactions once per day, not per row."""
    return traffic.store_ticket_per_store_day(
        *_load_sales_and_transactions(spark, folder)
    )


def store_traffic_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation between daily sales and transactions for each store."""
    return traffic.store_traffic_correlation(
        *_load_sales_and_transactions(spark, folder)
    )
