"""Data quality queries for the extracts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs.cleaning import before_and_after, clean_inputs
from salesloom.jobs.quality_report import (
    CLEAN_REPORT,
    RAW_REPORT,
    read_report,
    write_report,
)
from salesloom.operators import profiling
from salesloom.operators.column_types import parse_dates
from salesloom.operators.estimates import approx_quantiles
from salesloom.operators.joins import union_with_label
from salesloom.plans import audit
from salesloom.plans.cleaning import clean_extracts
from salesloom.plans.sales_table import sales_table, unify
from salesloom.queries.inputs import Inputs
from salesloom.runtime import files
from salesloom.runtime.concurrency import map_concurrently
from salesloom.runtime.scratch import output_folder, temporary_tables
from salesloom.sources.catalog import load_catalog, read_table
from salesloom.sources.schemas import (
    FILE_ORDER,
    HOLIDAYS,
    OIL,
    SALES,
    STORES,
    TRANSACTIONS,
)


def _profile_extracts(
    spark: SparkSession, folder: str, profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    raw = load_catalog(spark, folder)
    profiles = map_concurrently(raw, lambda name: profile(raw[name].drop(FILE_ORDER)))
    return union_with_label(profiles, "table_name")


def _build_quality_report(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> DataFrame:
    write_report(spark, path, tables)
    return read_report(spark, path)


@temporary_tables()
def raw_quality_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the JSON quality report for the five raw extracts and return its metrics."""
    path = files.join(output_folder(spark, output, "quality"), RAW_REPORT)
    return _build_quality_report(spark, load_catalog(spark, folder), path)


@temporary_tables()
def clean_quality_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the JSON quality report for the five cleaned extracts and return its metrics."""
    path = files.join(output_folder(spark, output, "quality"), CLEAN_REPORT)
    return _build_quality_report(
        spark, clean_extracts(load_catalog(spark, folder)), path
    )


def standardize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return missing and invalid date counts and the valid date range for each extract."""
    return _profile_extracts(spark, folder, profiling.date_profile)


def duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate rows that cleaning removes from each extract."""
    return _profile_extracts(
        spark, folder, lambda df: profiling.duplicate_profile(parse_dates(df))
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute null and approximate distinct counts per column, in one pass per extract."""
    return _profile_extracts(spark, folder, profiling.approx_profile)


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range and approximate p50, p90 and p99 of row-level sales per store."""
    sales_df = Inputs(spark, folder).known_sales("store_nbr", "sales")
    return approx_quantiles(sales_df, ["store_nbr"], "sales", percents=[50, 90, 99])


def validate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the shape, types, nulls, duplicates and date range of raw sales in one row."""
    return profiling.validate(parse_dates(read_table(spark, folder, SALES)))


def validate_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row validation summary of the final 17-column sales table without writing it."""
    return profiling.validate(sales_table(clean_extracts(load_catalog(spark, folder))))


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each extract's rows and nulls before and after cleaning, and the duplicates removed."""
    return before_and_after(*clean_inputs(load_catalog(spark, folder)))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """List the columns of the joined sales table that contain nulls before final imputation."""
    return profiling.null_profile(unify(clean_extracts(load_catalog(spark, folder))))


def join_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the join keys that would cause unmatched sales rows or fan-out in a plain join."""
    inputs = Inputs(spark, folder)
    tables = {
        name: inputs.dated(name).drop(FILE_ORDER)
        for name in (TRANSACTIONS, OIL, HOLIDAYS)
    }
    return audit.join_key_audit(
        {
            SALES: inputs.known_sales("date", "store_nbr", optional=["family"]),
            STORES: inputs.raw(STORES),
            **{name: df.distinct() for name, df in tables.items()},
        }
    )


def sales_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows with absolute sales over 10x the median positive sales per store and family."""
    sales_df = Inputs(spark, folder).known_sales(
        "store_nbr", "family", "sales", optional=["date"], reused=True
    )
    return audit.sales_outliers(
        sales_df.select("id", "date", "store_nbr", "family", "sales")
    )


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw and cleaned monthly sales by duplicates, imputed dates and imputed amounts."""
    raw_df = read_table(spark, folder, SALES)
    return audit.sales_reconciliation(raw_df.select("id", "date", "sales"))
