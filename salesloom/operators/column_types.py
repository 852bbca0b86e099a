"""Parse date columns and mark categorical columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, isnotnull, to_date

from salesloom.functions.dates import infer_date, parse_date

CATEGORICAL = "categorical"


def parse_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Convert `column` to dates, with null for invalid values. No-op if the column is missing."""
    data_type = dict(df.dtypes).get(column)
    if data_type in (None, "date"):
        return df
    if data_type.startswith("timestamp"):
        return df.withColumn(column, to_date(column))
    return df.withColumn(column, parse_date(col(column).cast("string")))


def with_inferred_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Parse dates like `parse_dates`, also accepting day-first formats and `/` or `.` separators."""
    if (column, "string") in df.dtypes:
        return df.withColumn(column, infer_date(col(column)))
    return parse_dates(df, column)


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown so that an expensive column is evaluated only once per row.

    Spark would otherwise push each filter below the projection and re-evaluate the expression.
    Filters on a generator's output cannot be pushed down, so exploding a single-element array
    prevents this without changing the rows.
    """
    return df.withColumn(column, explode(array(column)))


def filter_valid_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Parse the date column and keep only rows with a valid date."""
    parsed_df = parse_dates(df, column)
    if parsed_df is not df:
        parsed_df = with_pushdown_barrier(parsed_df, column)
    return parsed_df.filter(isnotnull(column))


def mark_categorical(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast label columns to string and mark them as categorical, preserving their values.

    Spark has no categorical type and Parquet dictionary-encodes labels automatically, so the flag
    is stored as column metadata. It is preserved through joins and Parquet writes.
    """
    categorical_columns = {
        name: col(name).cast("string").alias(name, metadata={CATEGORICAL: True})
        for name in columns
    }
    return df.select([categorical_columns.get(name, name) for name in df.columns])


def get_type_names(df: DataFrame) -> dict[str, str]:
    """Return each column's type name for reports: `categorical` if marked, else its Spark type."""
    return {
        field.name: (
            CATEGORICAL
            if field.metadata.get(CATEGORICAL)
            else field.dataType.simpleString()
        )
        for field in df.schema
    }


def category_counts(df: DataFrame) -> DataFrame:
    """Return `column_name, label, n_rows` for each non-null label in the categorical columns."""
    categorical_columns = [
        name
        for name, type_name in get_type_names(df).items()
        if type_name == CATEGORICAL
    ]
    return (
        df.unpivot([], categorical_columns, "column_name", "label")
        .filter(isnotnull("label"))
        .groupBy("column_name", "label")
        .agg(count("*").alias("n_rows"))
    )
