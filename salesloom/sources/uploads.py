"""Parse manually uploaded sales CSV files, provided as one row per text line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from salesloom.functions.csv_text import (
    split_fields,
    to_boolean,
    to_integer,
    to_number,
    unquote,
)
from salesloom.functions.dates import parse_date
from salesloom.sources.schemas import SALES_COLUMNS

# Candidate types from narrowest to widest; a column that matches none falls back to string.
_CANDIDATE_TYPES = {"bigint": to_integer, "double": to_number, "boolean": to_boolean}


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Add the sales columns as strings (null for malformed lines) and a `well_formed` flag."""
    raw_columns = {
        name: unquote(col("_fields")[index]) for index, name in enumerate(SALES_COLUMNS)
    }
    return (
        lines_df.withColumn("_fields", split_fields(col("line"), len(SALES_COLUMNS)))
        .withColumns({**raw_columns, "well_formed": isnotnull("_fields")})
        .drop("_fields")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into typed sales columns plus `problem`, skipping headers and empty lines.

    `problem` holds the rejection reason, or null for a valid line. An invalid date does not
    reject the line: it becomes null and is handled during cleaning.
    """
    typed_columns = {
        "id": to_integer(col("id")),
        "date": parse_date(col("date")),
        "store_nbr": to_integer(col("store_nbr")),
        "sales": to_number(col("sales")),
        "onpromotion": to_integer(col("onpromotion")),
    }
    presence_flags = {
        "_has_sales": isnotnull("sales"),
        "_has_promotion": isnotnull("onpromotion"),
    }
    rejection_reason = (
        when(~col("well_formed"), "not six well-formed fields")
        .when(isnull("id"), "id is not an integer")
        .when(isnull("store_nbr"), "store_nbr is not an integer")
        .when(col("_has_sales") & isnull("sales"), "sales is not a number")
        .when(
            col("_has_promotion") & isnull("onpromotion"),
            "onpromotion is not an integer",
        )
    )
    data_lines_df = lines_df.filter((col("line_no") != 1) & (col("line") != ""))
    return (
        _with_fields(data_lines_df)
        .withColumns({**typed_columns, **presence_flags})
        .select(*lines_df.columns, *SALES_COLUMNS, rejection_reason.alias("problem"))
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer each file's column types from all its well-formed lines.

    Returns the columns `file_name, column_name, inferred_type, n_values`.
    """

    def infer_column_type(name: str) -> Column:
        n_values = count(name)
        inferred_type = when(n_values == 0, "string")
        for type_name, convert in _CANDIDATE_TYPES.items():
            inferred_type = inferred_type.when(
                count(convert(col(name))) == n_values, type_name
            )
        return struct(
            lit(name).alias("column_name"),
            inferred_type.otherwise("string").alias("inferred_type"),
            n_values.alias("n_values"),
        )

    # Null out headers instead of dropping them, so a file without data lines is still listed.
    return (
        _with_fields(lines_df.withColumn("line", when(col("line_no") > 1, col("line"))))
        .groupBy("file_name")
        .agg(array(*map(infer_column_type, SALES_COLUMNS)).alias("columns"))
        .select("file_name", inline("columns"))
    )
