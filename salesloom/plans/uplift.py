"""Rank product families by the uplift in mean sales over a baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.amounts import relative_change
from salesloom.operators.ranking import descending_order


def rank_by_uplift(
    means: DataFrame, treated_col: str, baseline_col: str, *, round_means: bool
) -> DataFrame:
    """Add `change_pct` from `baseline_col` to `treated_col`, to two decimals, and sort descending.

    With `round_means`, both means are rounded to cents first, so that the change can be
    recomputed from the reported values.
    """
    if round_means:
        means = means.withColumns(
            {name: F.round(name, 2) for name in (treated_col, baseline_col)}
        )
    change_pct = F.round(relative_change(treated_col, baseline_col, per=100), 2)
    return means.withColumn("change_pct", change_pct).orderBy(
        descending_order("change_pct", "family")
    )
