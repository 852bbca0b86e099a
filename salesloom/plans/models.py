"""Descriptive models of sales. `sales` holds deduplicated rows with a non-null family and amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, pmod

from salesloom.functions.amounts import sum_amounts, ratio
from salesloom.functions.dates import year_month_key
from salesloom.operators.clustering import segment
from salesloom.operators.period_index import compute_period_index
from salesloom.operators.regression import grouped_least_squares
from salesloom.plans.cells import is_promoted, roll_up
from salesloom.plans.lookups import with_holiday_flag, with_oil_price
from salesloom.plans.store_series import SERIES
from salesloom.runtime.scratch import materialize


def family_sales_effects(
    sales: DataFrame, prices: DataFrame, holidays: DataFrame, min_rows: int = 30
) -> DataFrame:
    """Jointly estimate promotion, holiday and oil price effects on each family's sales.

    Unlike a comparison of means, this controls for holidays that coincide with promotions.
    """
    predictors = {
        "promo_effect": is_promoted().cast("double"),
        "holiday_effect": col("is_holiday").cast("double"),
        "oil_effect": col("dcoilwtico"),
    }
    features = with_holiday_flag(with_oil_price(sales, prices), holidays).withColumns(
        predictors
    )
    effects = grouped_least_squares(features, ["family"], "sales", list(predictors))
    return effects.filter(col("n_rows") >= min_rows)


def like_for_like_trend(sales: DataFrame) -> DataFrame:
    """Return the within-series trend in positive sales as `year, month, n_rows, sales_index`.

    Opening a store or adding a family raises total sales, but does not affect this index.
    """
    cells = roll_up(
        sales.filter(col("sales") > 0), *SERIES, year_month_key().alias("period")
    )
    return (
        compute_period_index(cells, SERIES, "period", "n_rows", "sales")
        .select(
            floor(col("period") / 100).alias("year"),
            pmod("period", 100).cast("long").alias("month"),
            "n_rows",
            col("index").alias("sales_index"),
        )
        .orderBy("year", "month")
    )


def store_segments(sales: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster stores by product mix and return `store_nbr, total_sales, segment, distance`.

    A store's feature vector holds each family's share of its sales. Only positive sales are used.
    """
    cells = materialize(roll_up(sales.filter(col("sales") > 0), *SERIES))
    totals = cells.groupBy("store_nbr").agg(sum_amounts("sales").alias("total_sales"))
    shares = cells.join(totals, "store_nbr").withColumn(
        "share", ratio("sales", "total_sales")
    )
    return totals.join(
        segment(shares, "store_nbr", "family", "share", n_segments), "store_nbr"
    )
