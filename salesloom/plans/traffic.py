"""Analyses of sales against transaction counts.

The sales table repeats a store-day's transaction count on each of its rows. The store totals sum
it per row to match the published definition: they allow comparing stores, but overcount
transactions. The store-day analyses at the end count each day once for the true average ticket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, zeroifnull

from salesloom.functions.amounts import sum_amounts, ratio
from salesloom.functions.statistics import correlation
from salesloom.operators.ranking import top_and_bottom_n, descending_order
from salesloom.plans.cells import roll_up, total_sales
from salesloom.plans.lookups import STORE_DAY, store_day_counts


def store_day_cells(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate unjoined sales by store-day, then join `transactions` at that grain."""
    aggregates = roll_up(sales, *STORE_DAY).join(
        store_day_counts(transactions), list(STORE_DAY), "left"
    )
    return aggregates.withColumn(
        "transactions", zeroifnull("transactions") * col("n_rows")
    )


def _avg_ticket() -> Column:
    return F.round(ratio("total_sales", "total_transactions"), 2)


def store_sales_and_transactions(sales: DataFrame) -> DataFrame:
    """Return `store_nbr, total_sales, total_transactions`, summed over each store's sales rows."""
    return roll_up(sales, "store_nbr").select(
        "store_nbr", total_sales(), col("transactions").alias("total_transactions")
    )


def transactions_sales_correlation(sales: DataFrame) -> DataFrame:
    """Return one row with the `correlation` of total sales and transactions across stores."""
    totals = store_sales_and_transactions(sales)
    return totals.agg(
        correlation("total_sales", "total_transactions").alias("correlation")
    )


def _aggregate_tickets(sales: DataFrame) -> DataFrame:
    reporting_stores = store_sales_and_transactions(sales).filter(
        col("total_transactions") > 0
    )
    return reporting_stores.withColumn("avg_ticket", _avg_ticket())


def store_average_ticket(sales: DataFrame) -> DataFrame:
    """Rank the stores that report transactions by sales per transaction, descending."""
    return _aggregate_tickets(sales).orderBy(
        descending_order("avg_ticket", "store_nbr")
    )


def store_ticket_extremes(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the top and bottom `n` stores by average ticket."""
    return top_and_bottom_n(_aggregate_tickets(sales), "avg_ticket", ["store_nbr"], n)


def _store_days_with_transactions(
    sales: DataFrame, transactions: DataFrame
) -> DataFrame:
    daily_sales = roll_up(sales, *STORE_DAY).select(*STORE_DAY, "sales")
    daily_transactions = store_day_counts(
        transactions.filter(isnotnull("transactions"))
    )
    return daily_sales.join(daily_transactions, list(STORE_DAY))


def store_ticket_per_store_day(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each store's true average ticket over days with both sales and a transaction count."""
    return (
        _store_days_with_transactions(sales, transactions)
        .groupBy("store_nbr")
        .agg(
            count("*").alias("n_days"),
            sum_amounts("sales").alias("total_sales"),
            F.sum("transactions").alias("total_transactions"),
        )
        .withColumn("avg_ticket", _avg_ticket())
    )


def store_traffic_correlation(sales: DataFrame, transactions: DataFrame) -> DataFrame:
    """Correlate daily sales and transactions per store, as `store_nbr, n_days, correlation`."""
    return (
        _store_days_with_transactions(sales, transactions)
        .groupBy("store_nbr")
        .agg(
            count("*").alias("n_days"),
            correlation("sales", "transactions").alias("correlation"),
        )
    )
