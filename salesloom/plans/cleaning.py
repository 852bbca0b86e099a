"""Clean the extracts: parse dates, deduplicate, impute nulls and mark categorical columns."""

from __future__ import annotations

from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from salesloom.functions.amounts import add_amount, sum_amounts
from salesloom.operators.column_types import mark_categorical, parse_dates
from salesloom.operators.duplicates import deduplicate_rows
from salesloom.operators.imputation import (
    fill_nulls,
    impute,
    midpoint,
    summarize_columns,
)
from salesloom.operators.key_sets import is_integer_key
from salesloom.operators.medians import Bucket, magnitude_bucket, find_middle_values
from salesloom.operators.series import interpolate_daily
from salesloom.plans.lookups import STORE_DAY_NUMBER, with_store_day_number
from salesloom.runtime.concurrency import map_concurrently, run_concurrently
from salesloom.runtime.scratch import materialize_with_metrics
from salesloom.sources.catalog import is_small
from salesloom.sources.schemas import (
    FACT_TABLES,
    FILE_ORDER,
    HOLIDAYS,
    OIL,
    SALES,
    STORES,
)

# The columns that are marked as categorical.
CATEGORICAL_COLUMNS = {
    SALES: ("family",),
    STORES: ("city", "state", "type"),
    HOLIDAYS: ("type", "locale", "locale_name"),
}

# Identifiers are excluded from imputation because their median would be meaningless.
ID_COLUMNS = ("id", "store_nbr", FILE_ORDER)


def imputable_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ID_COLUMNS]


def standardize_dates(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Parse the `date` column of every table that has one."""
    return {name: parse_dates(df) for name, df in tables.items()}


def with_dedup_key(df: DataFrame) -> tuple[DataFrame, str]:
    """Return the table and the key for finding candidate duplicates, as in `count_row_occurrences`.

    A large store-day table without an `id` gets the surrogate key column `STORE_DAY_NUMBER`.
    """
    has_store_day_key = ("date", "date") in df.dtypes and is_integer_key(
        df, "store_nbr"
    )
    if "id" not in df.columns and has_store_day_key and not is_small(df):
        return with_store_day_number(df), STORE_DAY_NUMBER
    return df, "id"


def parse_and_deduplicate(raw: DataFrame, *, reused: bool = False) -> DataFrame:
    """Parse dates, then deduplicate, so rows that differ only in date format count as duplicates."""
    return deduplicate_rows(parse_dates(raw), FILE_ORDER, key="id", reused=reused)


def daily_prices(oil: DataFrame) -> DataFrame:
    """`date, dcoilwtico` for every day from the first to the last quoted date."""
    return interpolate_daily(parse_dates(oil), "dcoilwtico").drop("was_filled")


def impute_extract(
    name: str, deduplicated: DataFrame, non_null_columns: Container[str] = ()
) -> DataFrame:
    """Impute a deduplicated extract with each column's median or mode and mark categorical columns.

    `non_null_columns` are known to contain no nulls and are not scanned.
    """
    columns = [
        column
        for column in imputable_columns(deduplicated)
        if column not in non_null_columns
    ]
    imputed = impute(deduplicated, columns, keep_integers=True)
    return mark_categorical(imputed, CATEGORICAL_COLUMNS.get(name, ()))


def clean_extract(name: str, raw: DataFrame) -> DataFrame:
    """Clean one extract. The oil price is a time series, so it is interpolated instead of imputed."""
    if name == OIL:
        return daily_prices(raw)
    parsed, key = with_dedup_key(parse_dates(raw))
    # Rows prefiltered by an integer key can be re-read without a shuffle, so skip materializing them.
    reused = name in FACT_TABLES and not is_integer_key(parsed, key)
    deduplicated = deduplicate_rows(parsed, FILE_ORDER, key=key, reused=reused)
    return impute_extract(name, deduplicated.drop(STORE_DAY_NUMBER))


def clean_extracts(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean several extracts concurrently."""
    return map_concurrently(
        raw_tables, lambda name: clean_extract(name, raw_tables[name])
    )


def clean_cells(raw_sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clean and aggregate sales into one cell per pre-imputation combination of `keys`.

    Totals match row-level cleaning, but deduplication and aggregation share one pass and nulls
    are imputed afterwards. That pass also builds a histogram of the amounts, so the exact median
    only needs the rows in the middle bucket. Rows with the same id must be exact duplicates.
    """
    deduplicated = deduplicate_rows(raw_sales.select("id", *keys, "sales"))
    grouped = (
        deduplicated.withColumn("bucket", magnitude_bucket("sales"))
        .groupingSets([list(keys), ["bucket"]], *keys, "bucket")
        .agg(
            expr("grouping(bucket) = 1 AS is_cell"),
            expr("count(*) AS n_rows"),
            expr("count_if(sales IS NULL) AS n_gaps"),
            expr("struct(min(sales), max(sales), count(*)) AS extent"),
            sum_amounts("sales").alias("known"),
        )
    )
    materialized, (buckets, n_nulls) = materialize_with_metrics(
        parse_dates(grouped),
        "collect_list(if(bucket IS NULL, NULL, extent))",
        "sum(n_gaps)",
        without=["bucket", "extent"],
    )
    cells = materialized.filter("is_cell")

    def compute_median() -> float | None:
        if not buckets or not n_nulls:
            return None
        amounts = raw_sales.select("id", "sales").distinct()
        return midpoint(
            *find_middle_values(amounts, "sales", sorted(map(Bucket._make, buckets)))
        )

    imputable_keys = imputable_columns(cells.select(*keys))
    median, summaries = run_concurrently(
        compute_median,
        lambda: summarize_columns(cells, imputable_keys, weight="n_rows"),
    )
    total = (
        col("known")
        if median is None
        else add_amount("known", lit(median), times="n_gaps")
    )
    imputed = fill_nulls(cells, summaries, keep_integers=True)
    return imputed.select(*keys, "n_rows", total.alias("sales"))
