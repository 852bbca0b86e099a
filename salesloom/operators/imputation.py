"""Impute missing values with the median or mode."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from numbers import Number
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import AtomicType, IntegralType, NumericType

from salesloom.functions.names import quoted
from salesloom.operators.estimates import approx_median
from salesloom.operators.joins import join_null_safe, union_all
from salesloom.operators.medians import (
    Bucket,
    grouped_median,
    magnitude_bucket,
    find_middle_values,
)
from salesloom.runtime.scratch import materialize


@dataclass(frozen=True)
class ColumnSummary:
    """A column's null count and fill value: the median if it is numeric, otherwise the mode."""

    n_nulls: int
    fill: Any


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    all_medians: bool = False,
    weight: str = "1",
) -> dict[str, ColumnSummary]:
    """Compute each column's null count and fill value. Defaults to all non-nested columns.

    All columns are profiled in a single pass. A median may need an extra filtered pass, so it is
    skipped for columns without nulls unless `all_medians` is set. Ties for the mode resolve to the
    smallest value. An all-null column has no fill value. `weight` is a SQL expression for the
    number of rows that each input row represents.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
    if not columns:
        return {}
    n_rows, *distributions = _compute_distributions(df, columns, weight)
    summaries = {}
    for name, distribution in zip(columns, distributions):
        n_nulls = n_rows - (distribution.n_known or 0)
        if not _is_numeric(df, name):
            fill_value = distribution.mode
        elif distribution.histogram and (n_nulls or all_medians):
            buckets = [Bucket(*bucket) for bucket in distribution.histogram]
            fill_value = midpoint(*find_middle_values(df, name, buckets, weight))
        else:
            fill_value = None
        summaries[name] = ColumnSummary(n_nulls, fill_value)
    return summaries


def midpoint(lower: Number, upper: Number) -> Number:
    if lower == upper:
        return lower
    # Use Fraction because a float cannot represent every 64-bit integer exactly.
    return Fraction(lower + upper, 2) if isinstance(lower, int) else (lower + upper) / 2


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _compute_distributions(df: DataFrame, columns: Sequence[str], weight: str) -> Row:
    """Return the row count, then a struct per column with its non-null count and histogram or mode.

    Each column has its own grouping set, counted by bucket if numeric and by value otherwise. Its
    grouping key is null in all other grouping sets.
    """
    group_keys = {}
    bound_exprs = []
    summary_exprs = []
    for index, name in enumerate(columns):
        key = f"_key_{index}"
        filter_clause = f"FILTER (WHERE {key} IS NOT NULL)"
        if _is_numeric(df, name):
            min_column = f"_low_{index}"
            max_column = f"_high_{index}"
            group_keys[key] = magnitude_bucket(name)
            bound_exprs += [
                f"min({quoted(name)}) AS {min_column}",
                f"max({quoted(name)}) AS {max_column}",
            ]
            distribution_sql = f"sort_array(collect_list(struct({min_column}, {max_column}, n)) {filter_clause}) AS histogram"
        else:
            group_keys[key] = col(quoted(name))
            distribution_sql = (
                f"min_by({key}, struct(-n, {key})) {filter_clause} AS mode"
            )
        summary_exprs.append(
            f"struct(sum(n) {filter_clause} AS n_known, {distribution_sql})"
        )

    counts_df = (
        df.withColumns(group_keys)
        .groupingSets([[key] for key in group_keys], *group_keys)
        .agg(*map(expr, [f"sum({weight}) AS n", *bound_exprs]))
    )
    return counts_df.selectExpr(
        f"coalesce(sum(n), 0) DIV {len(group_keys)}", *summary_exprs
    ).first()


def fill_nulls(
    df: DataFrame,
    summaries: Mapping[str, ColumnSummary],
    *,
    keep_integers: bool = False,
) -> DataFrame:
    """Replace nulls in each summarized column with its fill value.

    A median may be fractional, so integer columns are cast to double. With `keep_integers`, they
    keep their type and the median is rounded half up.
    """
    fill_exprs = {}
    for name, summary in summaries.items():
        data_type = df.schema[name].dataType
        fill_value = summary.fill
        if isinstance(data_type, IntegralType):
            if not keep_integers:
                data_type = "double"
            elif fill_value is not None:
                fill_value = (2 * fill_value + 1) // 2
        fill_exprs[name] = coalesce(
            quoted(name), _to_literal(fill_value).cast(data_type)
        )
    return df.withColumns(fill_exprs)


def _to_literal(value: Any) -> Column:
    if isinstance(value, Fraction):
        return lit(float(value))
    # Pass dates as ISO strings to avoid conversion through Java's hybrid calendar.
    return lit(value.isoformat() if type(value) is datetime.date else value)


def impute(
    df: DataFrame, columns: Sequence[str] | None = None, *, keep_integers: bool = False
) -> DataFrame:
    """Fill nulls with the exact median in numeric columns and with the mode in all others."""
    return fill_nulls(df, summarize_columns(df, columns), keep_integers=keep_integers)


def fill_value_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Report null counts and fill values as `column_name, n_nulls, median_value, mode_value`."""

    def build_report_row(name: str, summary: ColumnSummary) -> Column:
        median, mode = (
            (summary.fill, None) if _is_numeric(df, name) else (None, summary.fill)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(summary.n_nulls).cast("long").alias("n_nulls"),
            _to_literal(median).cast("double").alias("median_value"),
            _to_literal(mode).cast("string").alias("mode_value"),
        )

    summaries = summarize_columns(df, columns, all_medians=True)
    rows = array(
        *[build_report_row(name, summary) for name, summary in summaries.items()]
    )
    return df.sparkSession.range(0, 1, numPartitions=1).select(inline(rows))


def impute_approx_median(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls with a single-pass approximate median, and flag them in `was_filled`."""
    median = approx_median(df, column)
    return df.withColumns(
        {column: coalesce(column, lit(median)), "was_filled": isnull(column)}
    )


def impute_by_group(
    df: DataFrame, column: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fill nulls with the exact median of the most specific group that has a non-null value.

    `levels` maps level names to grouping keys, most specific first. The global median is the final
    fallback. `fill_source` records the level used, `all` for the global median, or `none` if the
    value was not null.
    """

    def with_fill_source(subset_df: DataFrame, value: Column, source: str) -> DataFrame:
        filled_df = subset_df.withColumn(column, value.cast("double"))
        return filled_df.select(*df.columns, lit(source).alias("fill_source"))

    result_dfs = [with_fill_source(df.filter(isnotnull(column)), col(column), "none")]
    missing_df = materialize(df.filter(isnull(column)))
    for level, keys in levels.items():
        medians_df = grouped_median(df, keys, column, groups=missing_df)
        joined_df = materialize(join_null_safe(missing_df, medians_df, keys, "left"))
        result_dfs.append(
            with_fill_source(
                joined_df.filter(isnotnull("median")), col("median"), level
            )
        )
        missing_df = joined_df.filter(isnull("median")).drop("median")
        if missing_df.isEmpty():
            return union_all(result_dfs)
    global_median = summarize_columns(df, [column])[column].fill
    return union_all(
        [*result_dfs, with_fill_source(missing_df, lit(global_median), "all")]
    )
