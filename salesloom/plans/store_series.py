"""Regular time series of sales per store. `sales` holds deduplicated rows with parsed dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salesloom.functions.dates import year_and_month
from salesloom.operators.carry import forward_backward_fill
from salesloom.operators.imputation import impute_by_group
from salesloom.operators.series import fill_calendar, with_calendar_changes
from salesloom.plans.cells import roll_up, total_sales

# The key of a time series: one product family in one store.
SERIES = ("store_nbr", "family")


def daily_panel(sales: DataFrame) -> DataFrame:
    """Return `n_rows, total_sales` per series and day, filling missing days with zeros."""
    daily_sales = roll_up(sales, *SERIES, "date").select(
        *SERIES, "date", "n_rows", total_sales()
    )
    return fill_calendar(daily_sales, SERIES)


def store_monthly_changes(sales: DataFrame) -> DataFrame:
    """Return monthly store totals with month-over-month and year-over-year changes."""
    monthly_sales = roll_up(sales, "store_nbr", *year_and_month())
    return with_calendar_changes(
        monthly_sales.select("store_nbr", "year", "month", total_sales()),
        "total_sales",
        {"month_change": 1, "year_change": 12},
        ["store_nbr"],
    )


def fill_from_adjacent_rows(sales: DataFrame) -> DataFrame:
    """Forward-fill, then backward-fill, null `sales` and `onpromotion` within each series."""
    return forward_backward_fill(
        sales, ["sales", "onpromotion"], SERIES, order=["date", "id"]
    )


def fill_from_series_median(sales: DataFrame) -> DataFrame:
    """Impute null `sales` with the series median, falling back to the family, then global, median."""
    return impute_by_group(sales, "sales", {"series": SERIES, "family": ["family"]})
