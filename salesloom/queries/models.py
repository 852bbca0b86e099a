"""Models that explain and predict sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.jobs.forecast import backtest, publish_forecast
from salesloom.plans import forecast, models
from salesloom.plans.cleaning import parse_and_deduplicate
from salesloom.queries.inputs import Inputs
from salesloom.runtime.scratch import output_folder, temporary_tables
from salesloom.sources.schemas import FORECAST_REQUESTS, HOLIDAYS, SALES


def _load_history(inputs: Inputs, *optional: str) -> DataFrame:
    required = ("date", "store_nbr", "family", "sales")
    return inputs.known_sales(*required, optional=optional, reused=True)


def family_sales_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly estimate the promotion, holiday and oil price effects on each family's sales."""
    inputs = Inputs(spark, folder)
    sales = inputs.known_sales("date", "family", "sales", optional=["onpromotion"])
    return models.family_sales_effects(sales, inputs.prices(), inputs.dated(HOLIDAYS))


def like_for_like_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly sales trend, net of store openings, closures and assortment changes."""
    sales = Inputs(spark, folder).known_sales("date", "store_nbr", "family", "sales")
    return models.like_for_like_trend(sales)


def store_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the stores into five segments by sales mix."""
    return models.store_segments(
        Inputs(spark, folder).known_sales("store_nbr", "family", "sales")
    )


def baseline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return a baseline forecast per request, from the same weekday of the last four weeks."""
    inputs = Inputs(spark, folder)
    history = inputs.dated(SALES).drop("onpromotion").dropna(subset=["family", "sales"])
    return forecast.baseline_forecast(
        history, parse_and_deduplicate(inputs.raw(FORECAST_REQUESTS))
    )


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out the last sixteen days and predict them with a model trained on earlier sales."""
    inputs = Inputs(spark, folder)
    with temporary_tables() as retain:
        return retain(
            backtest(
                _load_history(inputs, "onpromotion"), inputs.circumstances()
            ).predictions
        )


def sales_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train on the full history, predict every request, and write the forecast as CSV."""
    inputs = Inputs(spark, folder)
    with temporary_tables() as retain:
        predictions = publish_forecast(
            _load_history(inputs, "onpromotion"),
            inputs.circumstances(),
            parse_and_deduplicate(inputs.raw(FORECAST_REQUESTS)),
            output_folder(spark, output, "forecast"),
        )
        return retain(predictions)
