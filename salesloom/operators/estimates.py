"""Single-pass approximate quantiles from KLL sketches, for when exact results are too expensive.

Every task emits a sketch per group. With a million file splits, one task could not merge them all,
so they are merged in two stages: first by `merge_shard_key`, then across shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

# A KLL sketch of this size has a rank error of about 0.1%.
_SKETCH_SIZE = 2_000
_TASKS_PER_SHARD = 1_000


def merge_shard_key() -> Column:
    """Return a grouping key that assigns consecutive partitions to the same shard."""
    return floor(spark_partition_id() / _TASKS_PER_SHARD).alias("_shard")


def approx_median(df: DataFrame, column: str) -> float | None:
    """Return a column value that approximates the median, or None if there are no non-null values."""
    return approx_quantiles(df, [], column, [50]).first().p50


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's `n_rows`, exact min, approximate percentiles (`pNN`) and exact max."""
    min_column = f"min_{column}"
    max_column = f"max_{column}"
    shards_df = (
        df.filter(isnotnull(column))
        .select(*keys, column, merge_shard_key())
        .groupBy(*keys, "_shard")
        .agg(
            count("*").alias("n_rows"),
            F.min(column).alias(min_column),
            F.max(column).alias(max_column),
            kll_sketch_agg_double(col(column).cast("double"), _SKETCH_SIZE).alias(
                "_sketch"
            ),
        )
    )
    merged_df = shards_df.groupBy(*keys).agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.min(min_column).alias(min_column),
        F.max(max_column).alias(max_column),
        kll_merge_agg_double("_sketch", _SKETCH_SIZE).alias("_sketch"),
    )

    def estimate_percentile(percent: int) -> Column:
        quantile = kll_sketch_get_quantile_double("_sketch", lit(percent / 100))
        return when(col("n_rows") > 0, quantile).alias(f"p{percent}")

    return merged_df.select(
        *keys, "n_rows", min_column, *map(estimate_percentile, percents), max_column
    )
