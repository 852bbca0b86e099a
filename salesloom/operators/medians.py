"""Exact distributed medians that never load a whole column into one task.

Spark's `median` keeps every distinct value of a group in a single buffer. This module builds a
histogram instead and iteratively refines only the bucket that contains the median.
Each pass is a plain aggregation and shrinks the range by four orders of magnitude.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from numbers import Number
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    row_number,
    shiftright,
    when,
)

from salesloom.functions.names import quoted
from salesloom.operators.joins import join_null_safe
from salesloom.runtime.scratch import materialize

SLICES_PER_PASS = 16_384
MAX_SORTED_ROWS = 100_000


class Bucket(NamedTuple):
    """A histogram bucket with the minimum, maximum and count of its values."""

    low: Number
    high: Number
    n_values: int


def magnitude_bucket(column: str) -> Column:
    """Return a log-scale bucket index. Buckets are under 1% wide; under 200,000 cover all doubles."""
    return expr(
        f"rint(signum({quoted(column)}) * log1p(abs(double({quoted(column)}))) * 128)"
    )


def find_middle_values(
    df: DataFrame, column: str, buckets: Sequence[Bucket], weight: str = "1"
) -> tuple[Number, Number]:
    """Return the lower and upper median of a column, given its sorted histogram.

    The two are equal if the count is odd. `weight` is SQL for each row's frequency weight.
    """
    value = col(quoted(column))
    n_values = sum(bucket.n_values for bucket in buckets)
    rank = (n_values + 1) // 2
    is_even = n_values % 2 == 0
    while True:
        cumulative_counts = list(accumulate(bucket.n_values for bucket in buckets))
        bucket_idx = bisect_left(cumulative_counts, rank)
        bucket = buckets[bucket_idx]
        if rank == cumulative_counts[bucket_idx]:
            return bucket.high, buckets[bucket_idx + 1].low if is_even else bucket.high
        if not bucket.low < bucket.high:
            return bucket.low, bucket.low
        rank -= cumulative_counts[bucket_idx] - bucket.n_values
        low, high = lit(bucket.low), lit(bucket.high)
        bucket_key = (
            value
            if bucket.n_values <= SLICES_PER_PASS
            else _slice_index(value, low, high)
        )
        buckets = _collect_histogram(
            df.filter(value.between(low, high)), bucket_key, column, weight
        )


def _collect_histogram(
    df: DataFrame, bucket_key: Column, column: str, weight: str
) -> list[Bucket]:
    """Collect a sorted histogram grouped by `bucket_key`, which must have bounded cardinality."""
    aggregates = [f"min({quoted(column)})", f"max({quoted(column)})", f"sum({weight})"]
    histogram = (
        df.groupBy(bucket_key.alias("_part")).agg(*map(expr, aggregates)).drop("_part")
    )
    return sorted(Bucket(*row) for row in histogram.collect())


def _slice_index(value: Column, low: Column, high: Column) -> Column:
    return floor((value - low) / (high - low) * SLICES_PER_PASS)


def grouped_median(
    df: DataFrame, keys: Sequence[str], column: str, groups: DataFrame | None = None
) -> DataFrame:
    """Return `keys, median` for each group with a non-null value, optionally limited to `groups`.

    Null keys also form groups. Each group starts with its full value range. Ranges too large for
    one task are narrowed to the bucket containing the median until they are small enough to sort.
    """
    value = col("_value")
    values = df.select(*keys, col(column).cast("double").alias("_value")).filter(
        value.isNotNull()
    )
    n_values = count("*")
    ranges = values.groupBy(*keys).agg(
        *_range_aggregates(value),
        shiftright(n_values + 1, 1).alias("_lower_rank"),
        (shiftright(n_values, 1) + 1).alias("_upper_rank"),
    )
    if groups is not None:
        ranges = join_null_safe(ranges, groups.select(*keys).distinct(), keys, "inner")
    ranges = materialize(ranges)
    is_unresolved = col("_low") < col("_high")
    is_large = is_unresolved & (col("_n_values") > MAX_SORTED_ROWS)
    while not ranges.filter(is_large).isEmpty():
        narrowed = _narrow_ranges(
            _filter_to_ranges(values, ranges.filter(is_large), keys), keys
        )
        ranges = materialize(ranges.filter(~is_large).unionByName(narrowed))

    rank_window = Window.partitionBy(*keys).orderBy(value)
    sort_based_medians = (
        _filter_to_ranges(values, ranges.filter(is_unresolved), keys)
        .withColumn("_rank", row_number().over(rank_window))
        .filter(col("_rank").between(col("_lower_rank"), col("_upper_rank")))
        .groupBy(*keys)
        .agg(avg(value).alias("median"))
    )
    resolved_medians = ranges.filter(~is_unresolved).select(
        *keys, col("_low").alias("median")
    )
    return sort_based_medians.unionByName(resolved_medians)


def _range_aggregates(value: Column) -> list[Column]:
    return [
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        count("*").alias("_n_values"),
    ]


def _filter_to_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = join_null_safe(values, ranges, keys, "inner")
    return joined.filter(col("_value").between(col("_low"), col("_high")))


def _narrow_ranges(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each group's range to its median bucket and make the ranks relative to that bucket."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    lower_rank = col("_lower_rank")
    upper_rank = col("_upper_rank")
    n_values = col("_n_values")
    buckets = values.groupBy(
        *keys, lower_rank, upper_rank, _slice_index(value, low, high)
    ).agg(*_range_aggregates(value))
    n_below = F.sum(n_values).over(Window.partitionBy(*keys).orderBy(low)) - n_values
    rebased = buckets.withColumns(
        {"_lower_rank": lower_rank - n_below, "_upper_rank": upper_rank - n_below}
    )

    # If the two middle values are in different buckets, average the first's max and second's min.
    resolved_median = when(count("*") == 2, (F.min(high) + F.max(low)) / 2)
    return (
        rebased.filter((lower_rank <= n_values) & (upper_rank >= 1))
        .groupBy(*keys)
        .agg(
            coalesce(resolved_median, F.min(low)).alias("_low"),
            coalesce(resolved_median, F.max(high)).alias("_high"),
            *[
                F.max(name).alias(name)
                for name in ("_n_values", "_lower_rank", "_upper_rank")
            ],
        )
    )
