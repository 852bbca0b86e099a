"""Queries on the effect of holidays on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.plans import holidays
from salesloom.queries.inputs import Inputs
from salesloom.sources.schemas import HOLIDAYS, STORES


def _load_sales_and_holidays(
    spark: SparkSession, folder: str, *keys: str
) -> list[DataFrame]:
    return Inputs(spark, folder).clean_cells_and(HOLIDAYS, "date", *keys)


def holiday_vs_normal(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sales on national holidays with sales on all other days."""
    return holidays.holiday_vs_normal(*_load_sales_and_holidays(spark, folder))


def holiday_window_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean sales per family and day offset, within three days of national holidays."""
    return holidays.holiday_window_sales(
        *_load_sales_and_holidays(spark, folder, "family")
    )


def holiday_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all families by their sales uplift on national holidays."""
    return holidays.holiday_sensitivity(
        *_load_sales_and_holidays(spark, folder, "family")
    )


def holiday_sensitivity_unrounded(spark: SparkSession, folder: str) -> DataFrame:
    """Compute uplift from unrounded means, for families with holiday and non-holiday sales."""
    return holidays.holiday_sensitivity_unrounded(
        *_load_sales_and_holidays(spark, folder, "family")
    )


def family_holiday_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each family's mean sales on national holidays."""
    return holidays.family_holiday_average(
        *_load_sales_and_holidays(spark, folder, "family")
    )


def family_normal_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each family's mean sales, excluding national holidays."""
    return holidays.family_normal_average(
        *_load_sales_and_holidays(spark, folder, "family")
    )


def holiday_promotion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each family's mean sales for the four combinations of holiday and promotion."""
    inputs = _load_sales_and_holidays(spark, folder, "family", "onpromotion")
    return holidays.holiday_promotion_matrix(*inputs)


def local_holiday_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's sales uplift on the holidays observed in its city or state."""
    inputs = Inputs(spark, folder)
    sales = inputs.known_sales("date", "store_nbr", "sales")
    return holidays.local_holiday_sensitivity(
        sales, inputs.raw(STORES), inputs.dated(HOLIDAYS)
    )


def holiday_date_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each national holiday's sales with the same weekday in the surrounding weeks."""
    inputs = Inputs(spark, folder)
    return holidays.holiday_date_uplift(
        inputs.known_sales("date", "sales"), inputs.dated(HOLIDAYS)
    )
