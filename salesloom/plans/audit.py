"""Sales data quality checks: join key integrity, outliers and raw-to-clean reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from salesloom.functions.amounts import sum_amounts, ratio
from salesloom.functions.dates import year_and_month
from salesloom.operators.column_types import parse_dates
from salesloom.operators.imputation import fill_nulls, summarize_columns
from salesloom.operators.joins import lookup, lookup_by_date, union_all
from salesloom.operators.medians import grouped_median
from salesloom.plans.cells import roll_up
from salesloom.plans.cleaning import parse_and_deduplicate
from salesloom.plans.lookups import STORE_DAY
from salesloom.plans.store_series import SERIES
from salesloom.runtime.scratch import materialize
from salesloom.sources.schemas import HOLIDAYS, OIL, SALES, STORES, TRANSACTIONS


def join_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `check_name, n_keys, n_sales_rows` for seven missing and duplicate join key checks.

    The extracts must be deduplicated and have valid dates. All checks share one store-day aggregate.
    """
    store_days = materialize(_store_days(tables[SALES]))

    store_key_counts = tables[STORES].groupBy("store_nbr").count()
    by_store = roll_up(store_days, "store_nbr").join(
        store_key_counts, "store_nbr", "left"
    )

    transaction_key_counts = tables[TRANSACTIONS].groupBy(*STORE_DAY).count()
    by_store_day = store_days.join(transaction_key_counts, list(STORE_DAY), "left")

    quotes = (
        tables[OIL]
        .groupBy("date")
        .agg(count("*").alias("n_quotes"), F.max("dcoilwtico").alias("price"))
    )
    events = tables[HOLIDAYS].groupBy("date").agg(count("*").alias("n_events"))
    by_date = lookup_by_date(
        lookup_by_date(roll_up(store_days, "date"), quotes), events
    )

    return union_all(
        [
            _aggregate_checks(
                by_store, _count_violations("unknown_store", isnull("count"))
            ),
            _aggregate_checks(
                by_store_day,
                _count_violations("missing_transactions", isnull("count")),
                _count_violations("repeated_transactions", col("count") > 1),
                _check_result(
                    "repeated_sales", col("n_shared_keys"), col("n_shared_rows")
                ),
            ),
            _aggregate_checks(
                by_date,
                _count_violations("missing_oil", isnull("price")),
                _count_violations("repeated_oil", col("n_quotes") > 1),
                _count_violations("repeated_holidays", col("n_events") > 1),
            ),
        ]
    )


def _store_days(sales: DataFrame) -> DataFrame:
    """Count total rows, duplicate family keys and rows with those keys per store-day."""
    is_duplicate_key = col("count") > 1
    return (
        sales.groupBy(*STORE_DAY, "family")
        .count()
        .groupBy(*STORE_DAY)
        .agg(
            F.sum("count").alias("n_rows"),
            count_if(is_duplicate_key).alias("n_shared_keys"),
            F.sum(when(is_duplicate_key, col("count"))).alias("n_shared_rows"),
        )
    )


def _check_result(name: str, n_keys: Column, n_rows: Column) -> Column:
    return struct(
        lit(name).alias("check_name"),
        zeroifnull(F.sum(n_keys)).alias("n_keys"),
        zeroifnull(F.sum(n_rows)).alias("n_sales_rows"),
    )


def _count_violations(name: str, is_violation: Column) -> Column:
    return _check_result(name, when(is_violation, 1), when(is_violation, col("n_rows")))


def _aggregate_checks(key_stats: DataFrame, *checks: Column) -> DataFrame:
    return key_stats.agg(array(*checks).alias("findings")).select(inline("findings"))


def sales_outliers(sales: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return rows whose absolute amount exceeds `threshold` times the series' median positive amount.

    Adds the median as `usual_sales` and the row's ratio to it as `multiple`. A mean or standard
    deviation would be skewed by the data entry errors this check is meant to detect.
    """
    positive_sales = sales.filter(col("sales") > 0)
    medians = materialize(
        grouped_median(positive_sales, SERIES, "sales").toDF(*SERIES, "usual_sales")
    )
    return (
        lookup(sales, medians, SERIES)
        .withColumn("multiple", ratio("sales", "usual_sales"))
        .filter(F.abs("multiple") > threshold)
    )


def sales_reconciliation(raw: DataFrame) -> DataFrame:
    """Reconcile raw and cleaned sales per `year` and `month`, broken down by cleaning step.

    `delivered - repeats + redated + imputed = clean` holds for both row counts (`n_`) and amounts
    (`sales_`), except that imputation adds no rows. Rows without a valid date count as `delivered`
    under a null month, and `redated` moves them to the month of their imputed date.
    """
    parsed = parse_dates(raw)
    deduplicated = parse_and_deduplicate(parsed, reused=True)
    imputed = fill_nulls(
        deduplicated.withColumns(
            {"given_date": col("date"), "given_sales": col("sales")}
        ),
        summarize_columns(deduplicated, ["date", "sales"]),
    )
    is_missing = isnull("given_sales")
    adjustments = imputed.groupBy("given_date", "date").agg(
        count("*").alias("n_rows"),
        sum_amounts("given_sales").alias("given"),
        count_if(is_missing).alias("n_gaps"),
        sum_amounts(when(is_missing, col("sales"))).alias("imputed"),
    )
    # Count every raw row under `repeats`, then subtract the rows that remain after deduplication.
    entries = roll_up(parsed, "date").selectExpr(
        "date", "explode(array('delivered', 'repeats')) AS step", "n_rows", "sales"
    )
    entries = entries.unionByName(
        adjustments.selectExpr(
            """stack(6,
                given_date, 'repeats', -n_rows, -given,
                given_date, 'redated', -n_rows, -given,
                date,       'redated',  n_rows,  given,
                date,       'imputed',  n_gaps,  imputed,
                date,       'clean',    n_rows,  given,
                date,       'clean',    0L,      imputed) AS (date, step, n_rows, sales)"""
        )
    )
    totals = []
    for step in ("delivered", "repeats", "redated", "imputed", "clean"):
        n_rows, sales = (
            when(col("step") == step, col(name)) for name in ("n_rows", "sales")
        )
        totals.append(zeroifnull(F.sum(n_rows)).alias(f"n_{step}"))
        totals.append(zeroifnull(sum_amounts(sales)).alias(f"sales_{step}"))
    monthly_totals = entries.groupBy(*year_and_month()).agg(*totals)
    return monthly_totals.orderBy(asc_nulls_last("year"), "month")
