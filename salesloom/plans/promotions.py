"""Promotion effects on sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, when

from salesloom.functions.amounts import relative_change
from salesloom.functions.dates import year_month_key
from salesloom.plans.cells import avg_sales, compare_means, is_promoted, roll_up
from salesloom.plans.uplift import rank_by_uplift

# The status labels that published reports use.
PROMOTED = "Con promoción"
NOT_PROMOTED = "Sin promoción"


def promotion_comparison(sales: DataFrame) -> DataFrame:
    """Return mean sales with and without promotion as `family, promo_status, avg_sales`."""
    status = when(col("promoted"), PROMOTED).otherwise(NOT_PROMOTED)
    return (
        roll_up(sales, "family", is_promoted().alias("promoted"))
        .select("family", status.alias("promo_status"), avg_sales(2))
        .orderBy("family", "promo_status")
    )


def _promo_and_base_means(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    means = compare_means(sales, keys, base=~is_promoted(), promo=is_promoted())
    return means.filter((col("n_base") > 0) & (col("n_promo") > 0))


def promotion_uplift(sales: DataFrame) -> DataFrame:
    """Rank the families sold both with and without promotion by descending uplift."""
    means = _promo_and_base_means(sales, ["family"]).select(
        "family", "base_avg", "promo_avg"
    )
    return rank_by_uplift(means, "promo_avg", "base_avg", round_means=True)


def promotion_mean_uplift(sales: DataFrame) -> DataFrame:
    """Return one row with `mean_change_pct`, the unweighted mean uplift across families."""
    return promotion_uplift(sales).agg(avg("change_pct").alias("mean_change_pct"))


def promotion_top_families(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` families by promotion uplift."""
    return promotion_uplift(sales).limit(n)


def store_promotion_uplift(sales: DataFrame) -> DataFrame:
    """Return the unrounded uplift and row counts per store and family."""
    means = _promo_and_base_means(sales, ["store_nbr", "family"])
    return means.withColumn(
        "change_pct", relative_change("promo_avg", "base_avg", per=100)
    )


def promotion_matched_uplift(sales: DataFrame) -> DataFrame:
    """Return the unrounded matched uplift as `family, n_promo, base_avg, promo_avg, change_pct`.

    The unadjusted uplift is confounded by store size and month. Here each promoted row is
    compared with the non-promoted rows of the same store, family and month, and is excluded if
    there are none.
    """
    sales_with_month = sales.withColumn("month", year_month_key())
    matched = _promo_and_base_means(sales_with_month, ["store_nbr", "family", "month"])
    n_promo = col("n_promo")
    weighted_means = [
        try_divide(F.sum(n_promo * col(name)), F.sum(n_promo)).alias(name)
        for name in ("base_avg", "promo_avg")
    ]
    return (
        matched.groupBy("family")
        .agg(F.sum(n_promo).alias("n_promo"), *weighted_means)
        .withColumn("change_pct", relative_change("promo_avg", "base_avg", per=100))
    )
