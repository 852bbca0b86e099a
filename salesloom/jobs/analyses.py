"""Run the analyses on a shared cleaned sales table and publish their results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from salesloom.jobs.etl import (
    HOLIDAYS_CLEAN,
    SALES_CLEAN,
    prepare_inputs,
    store_sales_table,
)
from salesloom.jobs.quality_report import RAW_REPORT, write_report
from salesloom.operators.joins import union_with_label
from salesloom.plans import holidays, oil, promotions, sales, traffic
from salesloom.plans.cells import is_promoted, roll_up
from salesloom.plans.cleaning import clean_extracts
from salesloom.plans.sales_table import sales_table
from salesloom.runtime import files
from salesloom.runtime.concurrency import map_concurrently, run_concurrently
from salesloom.runtime.scratch import materialize, output_folder, temporary_tables
from salesloom.sinks.database import Database
from salesloom.sinks.folder import Folder
from salesloom.sources.catalog import load_catalog
from salesloom.sources.schemas import HOLIDAYS

# Key columns that uniquely identify a row in each exploratory result table.
RESULT_KEYS = {
    "family_sales_share": ("family",),
    "store_sales_ranking": ("store_nbr",),
    "city_average_sales": ("state", "city"),
    "monthly_sales": ("year", "month"),
    "yearly_sales": ("year",),
    "holiday_vs_normal": ("is_holiday",),
    "holiday_window_sales": ("family", "day_offset"),
    "holiday_sensitivity": ("family",),
    "promotion_comparison": ("family", "promo_status"),
    "promotion_uplift": ("family",),
    "promotion_mean_uplift": (),
    "monthly_sales_and_oil": ("year", "month"),
    "oil_sales_correlation": (),
    "oil_lag_correlation": ("lag",),
    "city_oil_sensitivity": ("city",),
    "store_sales_and_transactions": ("store_nbr",),
    "transactions_sales_correlation": (),
    "store_average_ticket": ("store_nbr",),
}
EXPLORATORY_ANALYSES = tuple(RESULT_KEYS)

# The tables that dashboards read.
PUBLISHED_ANALYSES = (
    "family_sales_share",
    "store_sales_ranking",
    "city_average_sales",
    "monthly_sales",
    "yearly_sales",
    "holiday_vs_normal",
    "holiday_window_sales",
    "holiday_sensitivity_unrounded",
    "family_holiday_average",
    "family_normal_average",
    "promotion_comparison",
    "monthly_sales_and_oil",
    "monthly_changes",
    "city_monthly_sales_and_oil",
    "store_sales_and_transactions",
    "store_average_ticket",
)

_FAMILY_DAY_ANALYSES = (
    sales.family_sales_share,
    sales.monthly_sales,
    sales.yearly_sales,
    promotions.promotion_comparison,
    promotions.promotion_uplift,
    promotions.promotion_mean_uplift,
    promotions.promotion_top_families,
    oil.monthly_sales_and_oil,
    oil.oil_sales_correlation,
    oil.monthly_changes,
    oil.oil_lag_correlation,
)
_FAMILY_DAY_HOLIDAY_ANALYSES = (
    holidays.holiday_vs_normal,
    holidays.holiday_window_sales,
    holidays.holiday_sensitivity,
    holidays.holiday_sensitivity_unrounded,
    holidays.holiday_promotion_matrix,
    holidays.family_holiday_average,
    holidays.family_normal_average,
)
_STORE_MONTH_ANALYSES = (
    sales.store_sales_ranking,
    sales.store_sales_extremes,
    sales.city_average_sales,
    oil.city_monthly_sales_and_oil,
    oil.city_oil_sensitivity,
    traffic.store_sales_and_transactions,
    traffic.transactions_sales_correlation,
    traffic.store_average_ticket,
    traffic.store_ticket_extremes,
)
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    analysis.__name__: analysis
    for analysis in (
        *_FAMILY_DAY_ANALYSES,
        *_FAMILY_DAY_HOLIDAY_ANALYSES,
        *_STORE_MONTH_ANALYSES,
    )
}


def _run_analysis(name: str, sales_df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    analysis = ANALYSES[name]
    needs_holidays = analysis in _FAMILY_DAY_HOLIDAY_ANALYSES
    return analysis(sales_df, holidays_df) if needs_holidays else analysis(sales_df)


def analyse_stored(spark: SparkSession, folder: str, analysis: str) -> DataFrame:
    """Run one analysis on the main job's stored output without cleaning the data again.

    Requires a single scan of only the columns that the analysis needs.
    """
    source = Folder(folder)
    return _run_analysis(
        analysis, source.read(spark, SALES_CLEAN), source.read(spark, HOLIDAYS_CLEAN)
    )


def run_analyses(
    sales_df: DataFrame,
    cleaned_inputs: Mapping[str, DataFrame],
    names: Iterable[str] = EXPLORATORY_ANALYSES,
) -> dict[str, DataFrame]:
    """Run the named analyses and return their full results.

    The sales table is scanned twice, to pre-aggregate by family and day and by store and month.
    All analyses share these rollups, so each additional analysis costs very little.
    """
    promotion_flag = is_promoted().cast("long").alias("onpromotion")
    month = trunc("date", "month").alias("date")
    family_day_df, store_month_df = run_concurrently(
        lambda: materialize(
            roll_up(sales_df.drop("transactions"), "family", "date", promotion_flag)
        ),
        lambda: materialize(roll_up(sales_df, "store_nbr", "state", "city", month)),
    )

    def compute_result(name: str) -> DataFrame:
        rollup_df = (
            store_month_df if ANALYSES[name] in _STORE_MONTH_ANALYSES else family_day_df
        )
        return _run_analysis(name, rollup_df, cleaned_inputs[HOLIDAYS])

    return map_concurrently(names, compute_result)


def run_exploratory_analyses(
    spark: SparkSession, base_folder: str, output: str | None = None
) -> dict[str, DataFrame]:
    """Run the exploratory analyses on raw extracts, overwriting results in `output` if given."""
    with temporary_tables() as retain:
        cleaned = clean_extracts(load_catalog(spark, base_folder))
        results = run_analyses(sales_table(cleaned), cleaned)
        if output is None:
            return {name: retain(df) for name, df in results.items()}
        return map_concurrently(
            results, lambda name: Folder(output).replace(name, results[name])
        )


def unpivot_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the exploratory results into `result_name, key_1, key_2, column_name, value`."""

    def unpivot_result(name: str) -> DataFrame:
        result_df = results[name]
        key_cols = RESULT_KEYS[name]
        first_key, second_key, *_ = *key_cols, "NULL", "NULL"
        value_cols = [column for column in result_df.columns if column not in key_cols]
        normalized_df = result_df.selectExpr(
            f"string({first_key}) AS key_1",
            f"string({second_key}) AS key_2",
            *(f"double({column}) AS {column}" for column in value_cols),
        )
        return normalized_df.unpivot(
            ["key_1", "key_2"], value_cols, "column_name", "value"
        )

    return union_with_label(
        {name: unpivot_result(name) for name in results}, "result_name"
    )


@temporary_tables()
def export_results(
    spark: SparkSession,
    base_folder: str,
    output: str | None = None,
    database: Database | None = None,
) -> dict[str, DataFrame]:
    """Build and publish the result tables from raw extracts, and return the stored tables.

    The tables are overwritten in `database` if given, otherwise in `output`. The raw data quality
    report and the `sales_clean` table are always written to `output`.
    """
    folder = Folder(output_folder(spark, output, "results"))
    raw_inputs = load_catalog(spark, base_folder)

    def build_results() -> dict[str, DataFrame]:
        inputs = prepare_inputs(raw_inputs)
        sales_df, _ = store_sales_table(inputs, folder)
        return run_analyses(sales_df, inputs.cleaned, PUBLISHED_ANALYSES)

    results, _ = run_concurrently(
        build_results,
        lambda: write_report(spark, files.join(folder.path, RAW_REPORT), raw_inputs),
    )
    if database is None:
        return map_concurrently(
            results, lambda name: folder.replace(name, results[name])
        )
    # Replace tables sequentially because databases lock their catalog during a table swap.
    materialized = map_concurrently(results, lambda name: materialize(results[name]))
    return {name: database.replace(name, df) for name, df in materialized.items()}
