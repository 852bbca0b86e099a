"""Read CSV files without losing or altering values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
)
from pyspark.sql.types import StructType

# UTF-8 with a header, quotes escaped by doubling, no trimming, and an empty field for null.
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    order: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder, failing on a mismatched header or a malformed row.

    If `schema` is omitted it is inferred, which takes an extra pass. If `order` is given, a
    column with that name is prepended, holding the 1-based row number in file order.
    """
    strict_reader = spark.read.options(
        **CSV_FORMAT, mode="FAILFAST", enforceSchema=False
    )
    load_csv = partial(strict_reader.csv, path)
    multiline_files = _find_multiline_files(spark, path)
    schema = (
        schema or load_csv(inferSchema=True, multiLine=bool(multiline_files)).schema
    )

    def read_files(multi_line: bool) -> DataFrame:
        file_path = col("_metadata.file_path")
        block_start = col("_metadata.file_block_start")
        df = load_csv(schema=schema, multiLine=multi_line)
        filtered_df = (
            df.filter(file_path.isin(multiline_files) == multi_line)
            if multiline_files
            else df
        )
        return (
            filtered_df.withColumns({"_file": file_path, "_start": block_start})
            if order
            else filtered_df
        )

    df = (
        read_files(False).union(read_files(True))
        if multiline_files
        else read_files(False)
    )
    return _with_row_numbers(df, order) if order else df


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the files with line breaks in quoted fields, which cannot be split across tasks."""
    line = col("value")
    n_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    has_unbalanced_quotes = line.contains('"') & (n_quotes.bitwiseAND(1) == 1)
    paths_df = (
        spark.read.text(path)
        .filter(has_unbalanced_quotes)
        .select("_metadata.file_path")
    )
    return [row.file_path for row in paths_df.distinct().collect()]


def _with_row_numbers(df: DataFrame, column_name: str) -> DataFrame:
    """Number rows within each file split, offset by the row count of all preceding splits."""
    split_keys = ["_file", "_start"]
    split_counts_df = df.groupBy(*split_keys).count()
    offsets_df = split_counts_df.select(
        *split_keys,
        (F.sum("count").over(Window.orderBy(*split_keys)) - col("count")).alias(
            "_offset"
        ),
    )
    split_window = Window.partitionBy(*split_keys).orderBy("_read_order")
    return (
        df.withColumn("_read_order", monotonically_increasing_id())
        .withColumn("_place", row_number().over(split_window))
        .join(offsets_df, split_keys)
        .select(
            (col("_offset") + col("_place")).alias(column_name),
            *df.drop(*split_keys).columns,
        )
    )
