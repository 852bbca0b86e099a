"""Queries on promotion uplift by product family and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.plans import promotions
from salesloom.queries.inputs import Inputs


def _load_promotion_sales(spark: SparkSession, folder: str, *keys: str) -> DataFrame:
    return Inputs(spark, folder).clean_cells("family", "onpromotion", *keys)


def promotion_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return each family's mean sales with and without promotion."""
    return promotions.promotion_comparison(_load_promotion_sales(spark, folder))


def promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Rank families by promotion uplift."""
    return promotions.promotion_uplift(_load_promotion_sales(spark, folder))


def promotion_mean_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean promotion uplift across families."""
    return promotions.promotion_mean_uplift(_load_promotion_sales(spark, folder))


def promotion_top_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five families by promotion uplift."""
    return promotions.promotion_top_families(_load_promotion_sales(spark, folder))


def store_promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the promotion uplift per store and family."""
    return promotions.store_promotion_uplift(
        _load_promotion_sales(spark, folder, "store_nbr")
    )


def promotion_matched_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each family's uplift over non-promoted sales in the same store and month."""
    sales = Inputs(spark, folder).known_sales(
        "date", "store_nbr", "family", "sales", optional=["onpromotion"]
    )
    return promotions.promotion_matched_uplift(sales)
