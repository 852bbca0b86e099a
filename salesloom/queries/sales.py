"""Sales queries by product family, location and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.plans import sales
from salesloom.plans.cells import roll_up
from salesloom.plans.lookups import with_store
from salesloom.queries.inputs import Inputs
from salesloom.runtime.scratch import output_folder, temporary_tables
from salesloom.sinks.folder import Folder
from salesloom.sources.schemas import STORES


def family_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product family's total sales and share of all sales, in descending order."""
    return sales.family_sales_share(Inputs(spark, folder).clean_cells("family"))


def store_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all stores by total sales, in descending order."""
    return sales.store_sales_ranking(Inputs(spark, folder).clean_cells("store_nbr"))


def store_sales_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten and bottom ten stores by total sales."""
    return sales.store_sales_extremes(Inputs(spark, folder).clean_cells("store_nbr"))


def city_average_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean sales per row by state and city, grouping unmatched stores together."""
    agg_df, stores_df = Inputs(spark, folder).clean_cells_and(STORES, "store_nbr")
    return sales.city_average_sales(with_store(roll_up(agg_df, "store_nbr"), stores_df))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales by month."""
    return sales.monthly_sales(Inputs(spark, folder).clean_cells("date"))


def yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales by year."""
    return sales.yearly_sales(Inputs(spark, folder).clean_cells("date"))


def store_top_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's three best-selling families and their share of its sales."""
    return sales.store_top_families(
        Inputs(spark, folder).clean_cells("store_nbr", "family")
    )


def family_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each family's sales seasonality by month of year and day of week."""
    return sales.family_seasonality(
        Inputs(spark, folder).known_sales("date", "family", "sales")
    )


@temporary_tables()
def dashboard_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's sales cube by store, family and month, including all subtotals."""
    sales_df = Inputs(spark, folder).clean_sales("date", "store_nbr", "family", "sales")
    sink = Folder(output_folder(spark, output, "dashboard"))
    return sink.replace("dashboard_rollup", sales.dashboard_rollup(sales_df))
