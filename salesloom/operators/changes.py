"""Compute the change set between two snapshots of a keyed table, and apply it to a copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from salesloom.functions.names import quoted
from salesloom.operators.key_sets import KeyFilter, is_integer_key, build_key_set

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Relative differences within this tolerance are floating-point error from summation order.
_RELATIVE_TOLERANCE = 1e-12


def compute_change_set(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    old_value_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per inserted, updated or deleted key, with all its new values.

    `change_type` gives the operation, and `changed_columns` lists the columns an update modified.
    Previous values of `old_value_columns` are included as `old_<name>`. Comparisons are null-safe.

    Flat tables with an integer key are prefiltered by a 64-bit row hash to avoid shuffling
    unchanged rows. A hash collision can hide a change, with a probability of one in 2^64.
    """
    is_flat = all(isinstance(field.dataType, AtomicType) for field in new_df.schema)
    if (
        is_flat
        and is_integer_key(new_df, key)
        and set(new_df.dtypes) <= set(old_df.dtypes)
    ):
        key_filter = KeyFilter.of(_find_changed_key_candidates(old_df, new_df, key))
        old_df, new_df = key_filter.caught(old_df, key), key_filter.caught(new_df, key)
    value_types = {name: data_type for name, data_type in new_df.dtypes if name != key}
    before, after = col("_old"), col("_new")

    def has_changed(name: str) -> Column:
        a, b = before[name], after[name]
        if value_types[name] != "double":
            return ~a.eqNullSafe(b)
        is_close = F.abs(a - b) <= _RELATIVE_TOLERANCE * greatest(F.abs(a), F.abs(b))
        return ~coalesce(is_close, a.eqNullSafe(b))

    row = struct(*map(quoted, value_types))
    before_df = old_df.select(key, row.alias("_old"))
    after_df = new_df.select(key, row.alias("_new"))
    change_type = (
        when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    changed_columns = concat_ws(
        ",", *(when(has_changed(name), name) for name in value_types)
    )
    diff_df = before_df.join(after_df, key, "full").select(
        key,
        change_type.alias("change_type"),
        when(change_type == UPDATE, changed_columns).alias("changed_columns"),
        *(after[name].alias(name) for name in value_types),
        *(before[name].alias(f"old_{name}") for name in old_value_columns),
    )
    return diff_df.filter(~col("changed_columns").eqNullSafe(""))


def _find_changed_key_candidates(
    old_df: DataFrame, new_df: DataFrame, key: str
) -> DataFrame:
    """Return the set of all keys except those with one row per table and matching row hashes."""
    columns = [col(quoted(name)) for name in new_df.columns]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*columns, *map(isnull, columns)).alias("digest")
    old_hashes_df, new_hashes_df = (
        df.select(row_hash, col(quoted(key)).alias("key"), lit(is_new).alias("is_new"))
        for df, is_new in ((old_df, False), (new_df, True))
    )
    is_unchanged = "count(key) = 2 AND count_if(is_new) = 1 AND bit_xor(digest) = 0"
    # Co-locate adjacent keys. Partial aggregation before the shuffle would not combine any rows.
    keys_df = (
        old_hashes_df.union(new_hashes_df)
        .repartition(shiftright("key", 6))
        .groupBy(shiftright("key", 6), "key")
        .agg(expr(f"{is_unchanged} AS is_settled"))
    )
    return build_key_set(keys_df.filter("NOT is_settled"), "key")


def apply_changes(old_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply a change set's upserts and deletes to a table. The operation is idempotent."""
    upserts_df = changes_df.filter(col("change_type") != DELETE).select(
        *map(quoted, old_df.columns)
    )
    return upserts_df.unionByName(old_df.join(changes_df.select(key), key, "left_anti"))
