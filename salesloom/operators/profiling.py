"""Data quality profiling for any table: shape, types, nulls, duplicates and date range.

Each profile computes metrics for all columns in one aggregation and never rejects data.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
)

from salesloom.functions.names import to_string_literal, quoted
from salesloom.operators.column_types import parse_dates, get_type_names
from salesloom.operators.distinct_values import count_distinct_values
from salesloom.operators.duplicates import COPIES, count_row_occurrences
from salesloom.operators.estimates import merge_shard_key
from salesloom.operators.ranking import descending_order

# An HLL sketch with 2^16 registers estimates a distinct count with a standard error of 0.4%.
_SKETCH_BITS = 16


def _row_count_sql(where: str = "true") -> str:
    """Return SQL that counts the original rows by summing the occurrence counts in `COPIES`."""
    return f"coalesce(sum(if({where}, {COPIES}, 0)), 0)"


def _null_count_sql(name: str) -> str:
    return _row_count_sql(where=f"{quoted(name)} IS NULL")


def _pct_sql(count_col: str) -> str:
    return f"round(try_divide(100D * {count_col}, n_rows), 2)"


_N_ROWS = f"{_row_count_sql()} AS n_rows"
_N_DUPLICATES = f"{_row_count_sql()} - count(*) AS n_duplicates"
_DUPLICATE_PCT = f"{_pct_sql('n_duplicates')} AS duplicate_pct"


def _profile_columns(df: DataFrame, *metrics: Callable[[str], str]) -> DataFrame:
    """Return `column_name, data_type, n_rows, n_nulls` and any extra SQL metrics for each column."""
    weighted_df = df if COPIES in df.columns else df.withColumn(COPIES, lit(1))

    def profile_sql(name: str, type_name: str) -> str:
        fields = [
            f"{to_string_literal(name)} AS column_name",
            f"{to_string_literal(type_name)} AS data_type",
            _N_ROWS,
            f"{_null_count_sql(name)} AS n_nulls",
            *[metric(name) for metric in metrics],
        ]
        return f"struct({', '.join(fields)})"

    structs_sql = ", ".join(
        profile_sql(*column) for column in get_type_names(df.drop(COPIES)).items()
    )
    return weighted_df.selectExpr(f"array({structs_sql}) AS columns").selectExpr(
        "inline(columns)"
    )


def _date_range(df: DataFrame, date: str) -> list[Column]:
    date_expr = col(date) if (date, "date") in df.dtypes else lit(None).cast("date")
    return [F.min(date_expr).alias("first_date"), F.max(date_expr).alias("last_date")]


def null_profile(df: DataFrame) -> DataFrame:
    """Return `column_name, n_nulls, pct` for columns with nulls, highest percentage first."""
    return (
        _profile_columns(df)
        .filter(col("n_nulls") > 0)
        .selectExpr("column_name", "n_nulls", f"{_pct_sql('n_nulls')} AS pct")
        .orderBy(descending_order("pct", "column_name"))
    )


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows, n_distinct, n_duplicates, duplicate_pct`."""
    counts = count_row_occurrences(df).selectExpr(
        _N_ROWS, "count(*) AS n_distinct", _N_DUPLICATES
    )
    return counts.selectExpr("*", _DUPLICATE_PCT)


def quality_profile(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return each column's type and null count, along with the table's shape and duplicate count.

    See `count_row_occurrences` for the meaning of `key`.
    """
    return _profile_columns(
        count_row_occurrences(df, key=key), lambda _: _N_DUPLICATES
    ).selectExpr(
        "column_name",
        "data_type",
        "n_rows",
        f"{len(df.columns)}L AS n_columns",
        "n_nulls",
        f"{_pct_sql('n_nulls')} AS null_pct",
        "n_duplicates",
        _DUPLICATE_PCT,
    )


def validate(df: DataFrame, date: str = "date") -> DataFrame:
    """Summarize a table's shape, types, nulls, duplicates and date range in one row.

    The date range is null unless the table has a `date` column of type date.
    """
    nulls_sql = f"array({', '.join(map(_null_count_sql, df.columns))}) AS nulls"
    types = ",".join(
        f"{name}:{type_name}" for name, type_name in get_type_names(df).items()
    )
    return (
        count_row_occurrences(df)
        .agg(*map(expr, [_N_ROWS, _N_DUPLICATES, nulls_sql]), *_date_range(df, date))
        .selectExpr(
            "n_rows",
            f"{len(df.columns)}L AS n_columns",
            f"{to_string_literal(types)} AS column_types",
            "aggregate(nulls, 0L, (total, n) -> total + n) AS n_null_cells",
            "bigint(size(array_remove(nulls, 0))) AS n_columns_with_nulls",
            "n_duplicates",
            _DUPLICATE_PCT,
            "first_date",
            "last_date",
        )
    )


def date_profile(df: DataFrame, date: str = "date") -> DataFrame:
    """Parse a date column and return `n_rows, n_missing, n_invalid, first_date, last_date`."""
    has_date = date in df.columns
    is_null = isnull(date) if has_date else lit(False)
    parsed = parse_dates(df.withColumn("_missing", is_null), date)
    return parsed.agg(
        F.count("*").alias("n_rows"),
        count_if("_missing").alias("n_missing"),
        count_if(is_null & ~col("_missing")).alias("n_invalid"),
        *_date_range(parsed, date),
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Return `column_name, n_rows, n_nulls, approx_distinct`, shuffling only fixed-size sketches."""

    def sketch_sql(name: str) -> str:
        # Hash first to support every data type and to count empty strings, which HLL would skip.
        hash_sql = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        return f"""struct(
            {to_string_literal(name)} AS column_name, count(*) AS n_rows,
            count_if({quoted(name)} IS NULL) AS n_nulls,
            hll_sketch_agg({hash_sql}, {_SKETCH_BITS}) AS sketch)"""

    column_stats = expr(f"array({', '.join(map(sketch_sql, df.columns))}) AS columns")
    shards = (
        df.select("*", merge_shard_key())
        .groupBy("_shard")
        .agg(column_stats)
        .drop("_shard")
    )
    # Add an empty shard so that an empty table still yields one row per column.
    return (
        shards.union(df.limit(0).agg(column_stats))
        .select(inline("columns"))
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_nulls").alias("n_nulls"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def content_profile(df: DataFrame) -> DataFrame:
    """Return exact distinct and character counts per column, to detect data loss in a copy."""
    string_cols = {name for name, data_type in df.dtypes if data_type == "string"}

    def char_count_sql(name: str) -> str:
        total_sql = (
            f"coalesce(sum(length({quoted(name)})), 0)" if name in string_cols else "0L"
        )
        return f"{total_sql} AS n_chars"

    n_distinct = count_distinct_values(df)
    return _profile_columns(
        df, lambda name: f"{n_distinct[name]}L AS n_distinct", char_count_sql
    )


def _nullable_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if field.nullable]


@dataclass(frozen=True)
class TableProfile:
    """A table's shape, types, date range, and null counts for the columns that have nulls."""

    n_rows: int
    n_columns: int
    types: dict[str, str]
    nulls: dict[str, int]
    first_date: datetime.date | None
    last_date: datetime.date | None

    @staticmethod
    def measures(df: DataFrame, date: str = "date") -> list[Column]:
        """Return the profile's aggregates. Pass them to `DataFrame.observe` to avoid a rescan."""
        nulls_sql = ", ".join(
            f"count_if({quoted(name)} IS NULL)" for name in _nullable_columns(df)
        )
        counts = ["count(*) AS n_rows", f"array({nulls_sql}) AS nulls"]
        return [*map(expr, counts), *_date_range(df, date)]

    @classmethod
    def from_measures(cls, df: DataFrame, metrics: Mapping[str, Any]) -> TableProfile:
        dates = metrics["first_date"], metrics["last_date"]
        profile = cls(
            metrics["n_rows"], len(df.columns), get_type_names(df), {}, *dates
        )
        return profile.with_nulls(dict(zip(_nullable_columns(df), metrics["nulls"])))

    def with_nulls(self, counts: Mapping[str, int]) -> TableProfile:
        """Return a copy with the given null counts updated, ordered by descending count."""
        sorted_counts = sorted(
            {**self.nulls, **counts}.items(), key=lambda item: -item[1]
        )
        return replace(
            self, nulls={name: count for name, count in sorted_counts if count}
        )

    @classmethod
    def of(cls, df: DataFrame) -> TableProfile:
        return cls.from_measures(df, df.agg(*cls.measures(df)).first())
