"""Find, count and drop duplicate rows.

These operators use aggregations instead of windows. Partial aggregation combines duplicates within
each task before the shuffle, so even a row repeated billions of times does not cause skew.
In a table with an integer key, rows with a unique key can skip the shuffle entirely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from salesloom.functions.names import quoted
from salesloom.operators.key_sets import KeyFilter, is_integer_key, find_duplicate_keys
from salesloom.runtime.scratch import materialize

COPIES = "_copies"


def count_row_occurrences(
    df: DataFrame, order: str | None = None, *, key: str | None = None
) -> DataFrame:
    """Return distinct rows with their occurrence counts in `COPIES`. Nulls compare as equal.

    If the `order` column exists, it is excluded from the comparison and the earliest row is kept.
    If `key` is an integer column (duplicates and nulls are allowed), rows that may share a key are
    aggregated and materialized eagerly. The remaining rows are re-read from `df` each time the
    result is evaluated, so `df` must be deterministic.
    """
    if key != order and is_integer_key(df, key):
        unique_df, candidate_counts_df = split_duplicate_candidates(df, key, order)
        return unique_df.unionByName(candidate_counts_df)
    group_columns = [quoted(name) for name in df.columns if name != order]
    count_expr = expr(f"count(*) AS {COPIES}")
    if order not in df.columns:
        return df.groupBy(*group_columns).agg(count_expr)
    earliest_df = df.groupBy(*group_columns).agg(
        F.min(quoted(order)).alias(order), count_expr
    )
    return earliest_df.select(*map(quoted, df.columns), COPIES)


def split_duplicate_candidates(
    df: DataFrame, key: str, order: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the result of `count_row_occurrences` as two DataFrames.

    The first holds rows known to have a unique key. The second holds the rest and is materialized.
    """
    key_filter = KeyFilter.of(find_duplicate_keys(df, key))
    unique_df = _normalize_negative_zeros(key_filter.passed(df, key)).selectExpr(
        "*", f"1L AS {COPIES}"
    )
    return unique_df, materialize(
        count_row_occurrences(key_filter.caught(df, key), order), compact=True
    )


def _normalize_negative_zeros(df: DataFrame) -> DataFrame:
    """Convert -0.0 to 0.0 by adding zero, matching the normalization that `groupBy` applies."""
    return df.withColumns(
        {
            name: col(quoted(name)) + 0
            for name, data_type in df.dtypes
            if data_type == "double"
        }
    )


def deduplicate_rows(
    df: DataFrame,
    order: str | None = None,
    *,
    key: str | None = None,
    reused: bool = False,
) -> DataFrame:
    """Drop duplicate rows. See `count_row_occurrences` for `order` and `key`.

    Set `reused` to materialize a result that is read several times, so the shuffle runs only once.
    """
    distinct_df = count_row_occurrences(df, order, key=key).drop(COPIES)
    return materialize(distinct_df) if reused else distinct_df


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, as ranked by the `order` columns."""
    return _select_row_per_key(df, keys, order, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, as ranked by the `order` columns."""
    return _select_row_per_key(df, keys, order, "max_by")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_function: str
) -> DataFrame:
    row_struct, sort_key = (
        f"struct({', '.join(map(quoted, names))})" for names in (df.columns, order)
    )
    columns = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    selected_df = df.groupBy(*map(quoted, keys)).agg(
        expr(f"{agg_function}({row_struct}, {sort_key}) AS _row")
    )
    return selected_df.selectExpr(*columns)
