"""Holiday effects on sales. `holidays` is the holiday table with parsed dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from salesloom.functions.amounts import relative_change
from salesloom.operators.joins import join_event_offsets
from salesloom.plans.cells import (
    avg_sales,
    compare_means,
    is_promoted,
    roll_up,
    total_sales,
)
from salesloom.plans.lookups import (
    STORE_DAY,
    national_holidays,
    with_day_off_flag,
    with_holiday_flag,
    with_store,
)
from salesloom.plans.uplift import rank_by_uplift


def holiday_vs_normal(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return total sales, mean sales and row count for national holidays and for all other days."""
    return roll_up(with_holiday_flag(sales, holidays), "is_holiday").select(
        "is_holiday",
        F.round(total_sales(), 2).alias("total_sales"),
        avg_sales(2),
        "n_rows",
    )


def holiday_window_sales(
    sales: DataFrame, holidays: DataFrame, days: int = 3
) -> DataFrame:
    """Return `family, day_offset, avg_sales` from `days` before to `days` after national holidays."""
    window_sales = join_event_offsets(
        sales, national_holidays(holidays), range(-days, days + 1)
    )
    return (
        roll_up(window_sales, "family", "day_offset")
        .select("family", "day_offset", avg_sales(2))
        .orderBy("family", "day_offset")
    )


def holiday_date_uplift(
    sales: DataFrame, holidays: DataFrame, weeks: int = 4
) -> DataFrame:
    """Compare each national holiday that has sales with the same weekday up to `weeks` weeks away.

    This baseline controls for season, trend and weekday to isolate the holiday effect. Other
    national holidays are excluded from the baseline.
    """
    daily_sales = with_holiday_flag(roll_up(sales, "date"), holidays)
    window_sales = join_event_offsets(
        daily_sales, national_holidays(holidays), range(-7 * weeks, 7 * weeks + 1, 7)
    )
    offset = col("day_offset").cast("int")
    by_holiday = window_sales.withColumn("date", date_sub("date", offset))
    means = compare_means(
        by_holiday, ["date"], holiday=offset == 0, normal=~col("is_holiday")
    )
    return (
        means.filter(col("n_holiday") > 0)
        .withColumn("change_pct", relative_change("holiday_avg", "normal_avg", per=100))
        .orderBy("date")
    )


def _family_holiday_means(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    is_holiday = col("is_holiday")
    flagged = with_holiday_flag(sales, holidays)
    return compare_means(flagged, ["family"], holiday=is_holiday, normal=~is_holiday)


def holiday_sensitivity(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Rank all families by national holiday uplift, using means rounded to cents."""
    means = _family_holiday_means(sales, holidays).select(
        "family", "holiday_avg", "normal_avg"
    )
    return rank_by_uplift(means, "holiday_avg", "normal_avg", round_means=True)


def holiday_sensitivity_unrounded(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Rank families with both holiday and non-holiday sales by uplift, using unrounded means."""
    means = (
        _family_holiday_means(sales, holidays)
        .filter((col("n_holiday") > 0) & (col("n_normal") > 0))
        .select("family", "holiday_avg", "normal_avg")
    )
    return rank_by_uplift(means, "holiday_avg", "normal_avg", round_means=False)


def family_holiday_average(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return `family, avg_sales` for national holidays."""
    holiday_sales = with_holiday_flag(sales, holidays).filter("is_holiday")
    return roll_up(holiday_sales, "family").select("family", avg_sales())


def family_normal_average(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return `family, avg_sales`, excluding national holidays."""
    non_holiday_sales = with_holiday_flag(sales, holidays).filter(~col("is_holiday"))
    return roll_up(non_holiday_sales, "family").select("family", avg_sales())


def holiday_promotion_matrix(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each family's mean sales for the four combinations of holiday and promotion."""
    is_holiday = col("is_holiday")
    promoted = is_promoted()
    conditions = {
        "normal_base": ~is_holiday & ~promoted,
        "normal_promo": ~is_holiday & promoted,
        "holiday_base": is_holiday & ~promoted,
        "holiday_promo": is_holiday & promoted,
    }
    means = compare_means(with_holiday_flag(sales, holidays), ["family"], **conditions)
    return means.select("family", *[f"{name}_avg" for name in conditions])


def local_holiday_sensitivity(
    sales: DataFrame, stores: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compare each store's mean sales on holidays observed at its location with its other days."""
    store_days = with_store(roll_up(sales, *STORE_DAY), stores)
    is_day_off = col("is_day_off")
    means = compare_means(
        with_day_off_flag(store_days, holidays),
        ["store_nbr"],
        holiday=is_day_off,
        normal=~is_day_off,
    )
    return means.select(
        "store_nbr",
        col("n_holiday").alias("n_holiday_rows"),
        "holiday_avg",
        "normal_avg",
        relative_change("holiday_avg", "normal_avg", per=100).alias("change_pct"),
    )
