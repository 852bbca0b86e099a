"""Forward-fill and backward-fill nulls in series of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from salesloom.operators.joins import join_null_safe
from salesloom.runtime.scratch import materialize, materialize_with_count

MAX_WINDOW_ROWS = 100_000


def forward_backward_fill(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each series, then backward-fill any leading nulls.

    `order` must be unique within a series. A window processes each series in a single task, so
    series longer than `MAX_WINDOW_ROWS` are split into chunks that are filled in parallel.
    """
    counts_df = df.groupBy(*keys).agg(count("*").alias("_n_rows"))
    long_series_keys_df, n_long_series = materialize_with_count(
        counts_df.filter(col("_n_rows") > MAX_WINDOW_ROWS)
    )
    if n_long_series == 0:
        return _fill_by_series(df, columns, keys, order)
    joined_df = join_null_safe(df, long_series_keys_df, keys, "left")
    short_series_df = joined_df.filter(isnull("_n_rows")).drop("_n_rows")
    long_series_df = joined_df.filter(isnotnull("_n_rows")).drop("_n_rows")
    return _fill_by_series(short_series_df, columns, keys, order).unionByName(
        _fill_in_chunks(long_series_df, columns, keys, order)
    )


def _last_non_null(
    name: str, series: WindowSpec, up_to: int = Window.currentRow
) -> Column:
    return last(name, ignorenulls=True).over(
        series.rowsBetween(Window.unboundedPreceding, up_to)
    )


def _first_non_null(name: str, series: WindowSpec) -> Column:
    # For leading nulls, the next non-null value is the first non-null value in the series.
    unbounded_window = series.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return first(name, ignorenulls=True).over(unbounded_window)


def _fill_by_series(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    series_window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            name: coalesce(
                _last_non_null(name, series_window),
                _first_non_null(name, series_window),
            )
            for name in columns
        }
    )


def _fill_in_chunks(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partition boundaries are sampled, so materialize before reuse to keep them stable.
    partitioned_df = materialize(
        df.repartitionByRange(n_partitions, *keys, *order).withColumn(
            "_stretch", spark_partition_id()
        )
    )
    chunk_keys = [*keys, "_stretch"]
    sort_keys = {name: when(isnotnull(name), struct(*order)) for name in columns}
    boundary_values_df = partitioned_df.groupBy(*chunk_keys).agg(
        *[min_by(name, sort_keys[name]).alias(f"_first_{name}") for name in columns],
        *[max_by(name, sort_keys[name]).alias(f"_last_{name}") for name in columns],
    )
    series_window = Window.partitionBy(*keys).orderBy("_stretch")
    fallback_values_df = boundary_values_df.select(
        *chunk_keys,
        *[
            coalesce(
                _last_non_null(f"_last_{name}", series_window, up_to=-1),
                _first_non_null(f"_first_{name}", series_window),
            ).alias(f"_inherited_{name}")
            for name in columns
        ],
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order)
    fill_exprs = {
        name: coalesce(_last_non_null(name, chunk_window), f"_inherited_{name}")
        for name in columns
    }
    # Materialize the small fallback table so Spark knows its size and can join without a shuffle.
    joined_df = join_null_safe(
        partitioned_df, materialize(fallback_values_df), chunk_keys, "left"
    )
    return joined_df.withColumns(fill_exprs).select(df.columns)
