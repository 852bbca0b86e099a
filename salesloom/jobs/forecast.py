"""Backtest the sales model on a holdout period and publish its predictions."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, date_sub, log1p, sqrt

from salesloom.plans.forecast import SalesModel, non_negative_sales, latest_date
from salesloom.plans.lookups import ReferenceData
from salesloom.runtime.scratch import materialize, temporary_tables
from salesloom.sinks.folder import Folder

log = logging.getLogger(__name__)


class Backtest(NamedTuple):
    """Holdout predictions and RMSLE scores. The scores are None if the holdout set is empty."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def backtest(
    history_df: DataFrame, reference_data: ReferenceData, holdout_days: int = 16
) -> Backtest:
    """Fit the model on all but the last `holdout_days` of history and evaluate on the holdout."""
    is_holdout = col("date") > date_sub(latest_date(history_df), holdout_days)
    model = SalesModel.fit(history_df.filter(~is_holdout), reference_data)
    holdout_df = history_df.filter(is_holdout).withColumn(
        "actual_sales", non_negative_sales()
    )
    scored_df = materialize(model.with_plain_mean(model.predict(holdout_df)))

    def compute_rmsle(prediction_col: str) -> Column:
        return sqrt(avg((log1p(prediction_col) - log1p("actual_sales")) ** 2))

    errors = scored_df.agg(
        compute_rmsle("predicted_sales"), compute_rmsle("baseline_sales")
    ).first()
    log.info(
        "Error over the last %d days: model %s, baseline %s", holdout_days, *errors
    )
    columns = ["id", "date", "store_nbr", "family", "actual_sales", "predicted_sales"]
    return Backtest(scored_df.select(columns), *errors)


def publish_forecast(
    history_df: DataFrame,
    reference_data: ReferenceData,
    requests_df: DataFrame,
    output: str,
) -> DataFrame:
    """Predict every request, replace `forecast.csv` (`id,sales`) and return the predictions."""
    with temporary_tables() as retain:
        scored_df = SalesModel.fit(history_df, reference_data).predict(requests_df)
        predictions_df = materialize(scored_df.select("id", "predicted_sales"))
        Folder(output).replace_csv("forecast", predictions_df.toDF("id", "sales"))
        return retain(predictions_df)
