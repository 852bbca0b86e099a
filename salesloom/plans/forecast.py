"""Predict sales per store, family and day.

`history` holds deduplicated sales rows with a parsed date and a non-null family and amount. Refunds
are not demand, so negative amounts are clipped to 0.

The model is additive in ln(1 + sales): a recency-weighted level for each series, plus the family's
response to promotion, weekday, season, holiday and oil price. It is fitted from two aggregations
of the history, with no iteration and no join that shuffles the history.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    log2,
    nanvl,
    rint,
    unix_date,
    when,
    zeroifnull,
)

from salesloom.operators.fallback_means import with_fallback_mean
from salesloom.operators.joins import lookup, lookup_by_date
from salesloom.operators.regression import fixed_effects_ridge
from salesloom.plans.cells import is_promoted, roll_up
from salesloom.plans.lookups import ReferenceData, with_store
from salesloom.plans.store_series import SERIES
from salesloom.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

LEVEL_HALF_LIFE_DAYS = 180
_MIN_WEIGHT = 1e-6
_RIDGE_PENALTY = 10.0
_MAX_BROADCAST_FAMILIES = 50_000
_YEARLY_HARMONICS = (1, 2)
# Upper bound on log sales, so that exponentiating does not overflow a double.
_MAX_LOG_SALES = 709.0

# Predictors as SQL expressions. They depend only on the date and the promotion tier.
_SEASONAL_ANGLE = "dayofyear(date) * 2 * pi() / 365.25"
_DAY_FEATURES = {
    "holiday": "is_holiday",
    "oil_price": "dcoilwtico",
    **{f"weekday_{day}": f"weekday(date) = {day}" for day in range(1, 7)},
    **{f"season_sin_{k}": f"sin({k} * {_SEASONAL_ANGLE})" for k in _YEARLY_HARMONICS},
    **{f"season_cos_{k}": f"cos({k} * {_SEASONAL_ANGLE})" for k in _YEARLY_HARMONICS},
}
_PREDICTORS = ("double(tier > 0)", "tier", *_DAY_FEATURES)
_VARIABLES = (*_PREDICTORS, "log_sales")


def non_negative_sales() -> Column:
    return greatest("sales", lit(0.0))


def latest_date(df: DataFrame) -> Column:
    """Return the latest date as a literal, so that filters on it are pushed down to the scan."""
    max_epoch_day = df.agg(unix_date(F.max("date"))).first()[0]
    return date_from_unix_date(lit(max_epoch_day))


def baseline_forecast(
    history: DataFrame, requests: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Return `id, predicted_sales, basis` from mean sales over the history's last `lookback_days`.

    Uses the mean for the same series and weekday, falling back to the series, then the family.
    `history` may contain duplicates here, since only the lookback window needs deduplicating.
    """
    weekday = F.weekday("date").alias("weekday")
    recent = history.filter(
        col("date") > date_sub(latest_date(history), lookback_days)
    ).distinct()
    cells = materialize(
        roll_up(recent.withColumn("sales", non_negative_sales()), *SERIES, weekday)
    )
    fallbacks = {
        "weekday": (*SERIES, "weekday"),
        "series": SERIES,
        "family": ("family",),
    }
    matched = with_fallback_mean(
        requests.select("*", weekday), cells, "sales", "n_rows", fallbacks
    )
    return matched.select(
        "id",
        zeroifnull("mean").alias("predicted_sales"),
        coalesce("basis", lit("none")).alias("basis"),
    )


def _with_day_features(df: DataFrame, reference_data: ReferenceData) -> DataFrame:
    features = [f"double({sql}) AS {name}" for name, sql in _DAY_FEATURES.items()]
    return reference_data.of_days(df).selectExpr(*df.columns, *features)


def _with_promotion_tier(df: DataFrame) -> DataFrame:
    """Add `tier`, the log2 bucket (0 to 63) of the number of promoted products."""
    log2_bucket = rint(log2(col("onpromotion") + 1.0))
    return df.withColumn("tier", when(is_promoted(), log2_bucket).otherwise(0.0))


def _map_variables(template: str) -> Column:
    """Build an array by applying the SQL `template` to each predictor and then to the target."""
    return expr(f"array({', '.join(map(template.format, _VARIABLES))})")


def _summarize_series(df: DataFrame, max_epoch_day: int | None) -> DataFrame:
    """Compute unweighted `means` and exponentially weighted `recent` means of all variables per series."""
    age_days = lit(max_epoch_day) - unix_date("date")
    decay = exp(age_days * (math.log(0.5) / LEVEL_HALF_LIFE_DAYS))
    return (
        df.withColumn("row_weight", greatest(decay, lit(_MIN_WEIGHT)))
        .groupBy(*SERIES)
        .agg(
            count("*").alias("n_rows"),
            _map_variables("sum({}) / count(*)").alias("means"),
            F.sum("row_weight").alias("weight"),
            _map_variables("sum(row_weight * {}) / sum(row_weight)").alias("recent"),
            F.sum("log_sales").alias("log_sales_sum"),
        )
    )


def _with_response(
    df: DataFrame, coefficients: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Add `response`, the family's log-scale effect of the centered SQL `predictors`, ignoring nulls."""
    terms = [
        f"zeroifnull(({predictor} - means[{i}]) * slopes[{i}])"
        for i, predictor in enumerate(predictors)
    ]
    joined = lookup(df, coefficients, ["family"])
    return joined.selectExpr(*df.columns, f"{' + '.join(terms)} AS response")


def _levels(series_stats: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Compute each series' recent level net of the response, as sums that can be pooled across series."""
    *predictors, log_sales = [f"recent[{i}]" for i in range(len(_VARIABLES))]
    level_sum = f"weight * ({log_sales} - response) AS level_sum"
    scored = _with_response(series_stats.drop("means"), coefficients, predictors)
    return scored.selectExpr(*SERIES, level_sum, "weight", "log_sales_sum", "n_rows")


@dataclass(frozen=True)
class SalesModel:
    """A fitted model with per-family coefficients (`responses`) and per-series `levels`."""

    known: ReferenceData
    responses: DataFrame
    levels: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, reference_data: ReferenceData) -> SalesModel:
        training = _with_promotion_tier(history).withColumn(
            "log_sales", log1p(non_negative_sales())
        )
        # At most 64 cells per family and day, regardless of the number of stores.
        cells, (max_epoch_day,) = materialize_with_metrics(
            training.groupBy("family", "date", "tier").agg(
                count("*").alias("n_rows"), avg("log_sales").alias("log_sales")
            ),
            "unix_date(max(date))",
        )
        day_features = materialize(
            _with_day_features(cells.select("date").distinct(), reference_data).fillna(
                0.0
            )
        )
        series_stats = materialize(
            _summarize_series(lookup_by_date(training, day_features), max_epoch_day)
        )
        design_matrix = lookup_by_date(cells, day_features).withColumn(
            "means", _map_variables("{}")
        )
        coefficients, n_families = materialize_with_count(
            fixed_effects_ridge(
                design_matrix,
                series_stats,
                ["family"],
                len(_PREDICTORS),
                _RIDGE_PENALTY,
            )
        )
        if n_families <= _MAX_BROADCAST_FAMILIES:
            coefficients = broadcast(coefficients)
        levels = materialize(
            _with_store_type(_levels(series_stats, coefficients), reference_data)
        )
        return cls(reference_data, coefficients, levels)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_sales`, which is always finite and non-negative.

        An unseen series falls back to its family's level in stores of the same type, then in all
        stores, then to the global level.
        """
        fallbacks = {
            "series": SERIES,
            "store type": ("store_type", "family"),
            "family": ("family",),
            "all": (),
        }
        features = _with_day_features(_with_promotion_tier(df), self.known)
        scored = _with_response(features, self.responses, _PREDICTORS)
        enriched = _with_store_type(scored.select(*df.columns, "response"), self.known)
        matched = with_fallback_mean(
            enriched, self.levels, "level_sum", "weight", fallbacks
        )
        log_sales = zeroifnull("mean") + nanvl("response", lit(0.0))
        clipped = least(greatest(log_sales, lit(0.0)), lit(_MAX_LOG_SALES))
        return matched.select(*df.columns, expm1(clipped).alias("predicted_sales"))

    def with_plain_mean(self, df: DataFrame) -> DataFrame:
        """Add `baseline_sales` for model evaluation: the series' back-transformed log-scale mean."""
        fallbacks = {"series": SERIES, "family": ("family",), "all": ()}
        matched = with_fallback_mean(
            df, self.levels, "log_sales_sum", "n_rows", fallbacks
        )
        return matched.select(
            *df.columns, expm1(zeroifnull("mean")).alias("baseline_sales")
        )


def _with_store_type(df: DataFrame, reference_data: ReferenceData) -> DataFrame:
    return with_store(df, reference_data.stores.select("store_nbr", "type"))
