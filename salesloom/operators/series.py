"""Operators for daily and monthly time series, where `keys` identify each series in a table.

Every window runs over at most one row per series and day, so window partition size is bounded by
the date range, regardless of the size of the underlying fact table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    first,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    regr_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from salesloom.functions.amounts import relative_change
from salesloom.functions.statistics import correlation


def interpolate_daily(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), date_col: str = "date"
) -> DataFrame:
    """Resample each series to one row per day from its first to last date, adding `was_filled`.

    If a day has several values, the maximum is used. Missing values are linearly interpolated,
    or filled with the nearest known value at either end of the series. Each known day is exploded
    into the days up to the next one, which avoids joining a calendar table.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segments = (
        df.filter(isnotnull(date_col))
        .groupBy(*keys, date_col)
        .agg(F.max(value_col).cast("double").alias("_from"))
        .withColumns(
            {
                "_first": F.min(date_col).over(full_window),
                "_last": F.max(date_col).over(full_window),
            }
        )
        .filter(isnotnull("_from") | (col(date_col) == col("_first")))
        .withColumns(
            {
                "_to": lead("_from").over(window),
                "_span": datediff(lead(date_col).over(window), date_col),
            }
        )
    )
    start = col("_from")
    end = col("_to")
    step = col("_step")
    last_step = coalesce(col("_span") - 1, datediff("_last", date_col))
    interpolated = start + (end - start) * step / col("_span")
    return segments.withColumn("_step", explode(sequence(lit(0), last_step))).select(
        *keys,
        date_add(date_col, step).alias(date_col),
        coalesce(interpolated, start, end).alias(value_col),
        ((step > 0) | start.isNull()).alias("was_filled"),
    )


def interpolate_by_position(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), date_col: str = "date"
) -> DataFrame:
    """Linearly interpolate nulls in series with one row per date, treating rows as evenly spaced.

    Leading and trailing nulls take the nearest known value. No rows are added.
    """
    window = Window.partitionBy(*keys)
    forward_window = window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    # Sort descending to look ahead, because an unbounded following frame takes quadratic time.
    backward_window = window.orderBy(desc(date_col)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    position = col("_position")
    point = when(
        isnotnull(value_col), struct(position.alias("x"), col(value_col).alias("y"))
    )
    prev_point = col("_before")
    next_point = col("_after")
    numerator = (next_point["y"] - prev_point["y"]) * (position - prev_point["x"])
    interpolated = prev_point["y"] + try_divide(
        numerator, next_point["x"] - prev_point["x"]
    )
    return (
        df.withColumn("_position", row_number().over(forward_window))
        .withColumn("_before", last(point, ignorenulls=True).over(forward_window))
        .withColumn("_after", last(point, ignorenulls=True).over(backward_window))
        .withColumn(
            value_col,
            coalesce(value_col, interpolated, prev_point["y"], next_point["y"]),
        )
        .select(df.columns)
    )


def fill_calendar(
    daily_df: DataFrame, keys: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Add zero-filled rows for missing dates within each series. Expects at most one row per day."""
    measures = [name for name in daily_df.columns if name not in (*keys, date_col)]
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    step = col("_step")
    return (
        daily_df.withColumn("_span", coalesce(datediff(next_date, date_col), lit(1)))
        .withColumn("_step", explode(sequence(lit(0), col("_span") - 1)))
        .select(
            *keys,
            date_add(date_col, step).alias(date_col),
            *[when(step == 0, col(name)).otherwise(0).alias(name) for name in measures],
        )
    )


def find_gaps(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """Return `keys, gap_start, gap_end, n_days` for each run of missing dates within a series."""
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return (
        df.select(*keys, date_col)
        .distinct()
        .select(
            *keys,
            date_add(date_col, 1).alias("gap_start"),
            date_sub(next_date, 1).alias("gap_end"),
            (datediff(next_date, date_col) - 1).cast("long").alias("n_days"),
        )
        .filter(col("n_days") > 0)
    )


def with_changes(
    df: DataFrame,
    changes: Mapping[str, str],
    order_by: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's relative change from the previous row in its series, as a fraction.

    `changes` maps output columns to measures. A change is null in the first row and after a zero.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: relative_change(measure, F.lag(measure).over(window))
            for name, measure in changes.items()
        }
    )


def with_calendar_changes(
    monthly_df: DataFrame,
    measure: str,
    month_lags: Mapping[str, int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a measure's relative change from a fixed number of months earlier, as a fraction.

    `monthly_df` has one row per series, `year` and `month`, and `month_lags` maps output columns
    to lags in months. A change is null if the earlier month is missing or its value is zero.
    """
    window = Window.partitionBy(*keys).orderBy("_month")
    lagged_values = {
        name: first(measure).over(window.rangeBetween(-lag, -lag))
        for name, lag in month_lags.items()
    }
    return (
        monthly_df.withColumn("_month", col("year") * 12 + col("month"))
        .withColumns(lagged_values)
        .withColumns({name: relative_change(measure, name) for name in month_lags})
        .drop("_month")
    )


def lagged_correlation(
    df: DataFrame,
    leading_col: str,
    target_col: str,
    lags: Sequence[int],
    order_by: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Correlate `target_col` with `leading_col` from `lag` rows earlier, for each lag.

    Returns `keys, lag, n_pairs, correlation`. All lags share one window and one aggregation.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    lagged_df = df.withColumns(
        {f"_lag_{lag}": F.lag(leading_col, lag).over(window) for lag in lags}
    )
    lag_stats = [
        struct(
            lit(lag).cast("long").alias("lag"),
            regr_count(f"_lag_{lag}", target_col).alias("n_pairs"),
            correlation(f"_lag_{lag}", target_col).alias("correlation"),
        )
        for lag in lags
    ]
    series_stats = lagged_df.groupBy(*keys).agg(array(*lag_stats).alias("_results"))
    return series_stats.select(*keys, inline("_results"))
