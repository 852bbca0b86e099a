"""Percent-of-total, ranking and top-N operators for aggregated rows. Ties go to the smaller key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    row_number,
)

from salesloom.functions.amounts import sum_amounts, percent
from salesloom.operators.joins import union_with_label


def descending_order(measure: str, *keys: str) -> list[Column]:
    """Return a deterministic sort order: `measure` descending, then `keys` ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, keys)]


def with_share(df: DataFrame, measure: str, output_col: str = "pct") -> DataFrame:
    """Add each row's percentage of the column total."""
    total = df.agg(sum_amounts(measure)).scalar()
    with_total = df.withColumn("_total", total)
    return with_total.withColumn(output_col, percent(measure, "_total")).drop("_total")


def top_and_bottom_n(
    df: DataFrame, measure: str, keys: Sequence[str], n: int
) -> DataFrame:
    """Return the top and bottom `n` rows by `measure`, with `side` and `position` prepended.

    Positions start at 1 from each end. With fewer than `2 * n` rows, the two sides overlap.
    """

    def take_first_n(order_by: list[Column]) -> DataFrame:
        position = row_number().over(Window.orderBy(*order_by)).cast("long")
        return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")

    ascending_order = [asc_nulls_first(measure), *map(desc_nulls_first, keys)]
    sides = {
        "top": take_first_n(descending_order(measure, *keys)),
        "bottom": take_first_n(ascending_order),
    }
    return union_with_label(sides, "side")


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], measure: str, keys: Sequence[str], n: int
) -> DataFrame:
    """Return each group's top `n` rows with their `position`. The limit also applies pre-shuffle."""
    window = Window.partitionBy(*group_cols).orderBy(*descending_order(measure, *keys))
    top_df = df.withColumn("position", row_number().over(window)).filter(
        col("position") <= n
    )
    return top_df.withColumn("position", col("position").cast("long"))
