"""Individual cleaning steps from raw extracts to the sales table, and imputation alternatives."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from salesloom.jobs import cleaning
from salesloom.operators.column_types import category_counts, with_inferred_dates
from salesloom.operators.duplicates import deduplicate_rows
from salesloom.operators.imputation import (
    fill_value_report,
    impute,
    impute_approx_median,
)
from salesloom.operators.joins import union_with_label
from salesloom.operators.labels import with_most_common_spelling
from salesloom.operators.profiling import TableProfile
from salesloom.plans import sales_table, store_series
from salesloom.plans.cleaning import (
    CATEGORICAL_COLUMNS,
    clean_extracts,
    parse_and_deduplicate,
    imputable_columns,
    standardize_dates,
)
from salesloom.queries.inputs import Inputs
from salesloom.runtime.concurrency import map_concurrently
from salesloom.runtime.scratch import materialize, temporary_tables
from salesloom.sources.catalog import load_catalog, read_table
from salesloom.sources.schemas import (
    HOLIDAYS,
    OIL,
    SALES,
    SALES_COLUMNS,
    STORES,
    TRANSACTIONS,
)

log = logging.getLogger(__name__)


def parse_date_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales row's raw date string and the date parsed from any common format."""
    sales = deduplicate_rows(read_table(spark, folder, SALES).select("id", "date"))
    return with_inferred_dates(
        sales.select("id", sales["date"].alias("date_text"), "date")
    )


def remove_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate every extract, log the number of rows removed, and return the sales."""
    tables, _ = cleaning.remove_duplicates(load_catalog(spark, folder))
    return tables[SALES]


def fill_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate the weekday oil quotes into a complete daily price series."""
    return cleaning.complete_oil_prices(read_table(spark, folder, OIL))


def impute_median_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the sales and impute nulls with each column's exact median or mode."""
    sales = parse_and_deduplicate(read_table(spark, folder, SALES), reused=True)
    return impute(sales, imputable_columns(sales))


def imputation_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report each column's null count and the value that cleaning would impute."""
    raw = load_catalog(spark, folder, [SALES, STORES, TRANSACTIONS, HOLIDAYS])

    def build_report(name: str) -> DataFrame:
        table = parse_and_deduplicate(raw[name], reused=True)
        return fill_value_report(table, imputable_columns(table))

    return union_with_label(map_concurrently(raw, build_report), "table_name")


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per id, imputing nulls with a single-pass approximate median."""
    sales = Inputs(spark, folder).known_sales(optional=["sales"], reused=True)
    return impute_approx_median(sales, "sales")


def impute_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales per id, imputing nulls with the median of the same store and family."""
    inputs = Inputs(spark, folder)
    sales = inputs.known_sales(optional=["store_nbr", "family", "sales"], reused=True)
    return store_series.fill_from_series_median(sales)


def sales_series_carry_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales rows with valid dates, forward- then backward-filled per store and family."""
    sales = Inputs(spark, folder).known_sales(
        "date", "store_nbr", "family", optional=["sales", "onpromotion"], reused=True
    )
    return store_series.fill_from_adjacent_rows(sales)


def normalize_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per category in the seven categorical columns after cleaning."""
    raw = load_catalog(spark, folder, CATEGORICAL_COLUMNS)
    cleaned = clean_extracts(
        {**raw, SALES: raw[SALES].select("id", *CATEGORICAL_COLUMNS[SALES])}
    )
    counts = {name: category_counts(table) for name, table in cleaned.items()}
    return union_with_label(counts, "table_name")


def standardize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales row's raw family label and that family's most common spelling."""
    sales = Inputs(spark, folder).known_sales(optional=["family"], reused=True)
    standardized = with_most_common_spelling(
        sales.toDF("id", "family_text"), "family_text", "family"
    )
    return standardized.withColumn(
        "was_changed", ~col("family").eqNullSafe(col("family_text"))
    )


def unify_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Join cleaned sales to stores, transactions, oil and holidays, before the final null fills."""
    return sales_table.unify(clean_extracts(load_catalog(spark, folder)))


def final_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales table with no imputation before the join and the final null fills."""
    observation = Observation()
    with temporary_tables() as retain:
        tables = standardize_dates(load_catalog(spark, folder))
        tables[SALES] = parse_and_deduplicate(tables[SALES])
        joined = sales_table.unimputed_sales_table(tables)
        observed = joined.observe(observation, *TableProfile.measures(joined))
        result = retain(materialize(observed, compact=True))
    profile = TableProfile.from_measures(joined, observation.get)
    log.info(
        "%d rows, %d columns; nulls left: %s",
        profile.n_rows,
        profile.n_columns,
        profile.nulls,
    )
    return result


def preview_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic preview: the five cleaned sales rows with the smallest ids."""
    return sales_table.preview(
        *Inputs(spark, folder).clean_sales_and(STORES, *SALES_COLUMNS[1:])
    )
