"""Per-group linear regression.

Each group is aggregated to its covariances, so no task has to hold a group's rows in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    lit,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from salesloom.functions.equations import solve_linear_system
from salesloom.functions.statistics import has_multiple_values
from salesloom.operators.joins import union_all

# A variance below this fraction of the mean square is treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-9


def grouped_least_squares(
    df: DataFrame, keys: Sequence[str], target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit OLS per group, returning `keys, n_rows, intercept` and one coefficient per predictor.

    Coefficient columns are named after their predictors. A predictor that is constant or all null
    within a group is excluded and gets a null coefficient. If the remaining predictors are
    linearly dependent, all coefficients are null.
    """
    covariances = [
        array(*[covar_pop(*sorted([x, y])) for y in [*predictors, target]])
        for x in predictors
    ]
    moments = df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        avg(target).alias("target_mean"),
        array(*map(avg, predictors)).alias("means"),
        array(
            *[when(has_multiple_values(col(x)), stddev_pop(x)) for x in predictors]
        ).alias("spreads"),
        array(*covariances).alias("covariances"),
    )
    slopes = [col("slopes")[i].alias(name) for i, name in enumerate(predictors)]
    mean_effect = sum(
        zeroifnull(slope * col("means")[i]) for i, slope in enumerate(slopes)
    )
    intercept = when(col("is_unique"), col("target_mean") - mean_effect).alias(
        "intercept"
    )
    return _with_slopes(moments, shrinkage=lit(0.0)).select(
        *keys, "n_rows", intercept, *slopes
    )


def fixed_effects_ridge(
    cells: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    n_predictors: int,
    penalty: float,
) -> DataFrame:
    """Fit ridge regression per group with series fixed effects, returning `keys, means, slopes`.

    `cells` and `series` are two aggregations of the same rows, both as `keys, n_rows, means`. The
    `means` array holds the predictors followed by the target. All rows in a cell have the same
    predictor values. The within-series scatter matrix is the cell scatter minus the series
    scatter, which avoids joining rows to their series. `penalty` is the number of
    pseudo-observations supporting a zero slope. A predictor with no within-series variance gets
    a null slope.
    """
    signed_df = union_all(
        summary_df.select(*keys, "n_rows", "means", lit(sign).alias("sign"))
        for summary_df, sign in ((cells, 1), (series, -1))
    )
    x = col("x")
    n_rows = col("n_rows")
    means = col("means")
    scatter = [
        F.sum(col("sign") * n_rows * x * means[j]) for j in range(n_predictors + 1)
    ]
    predictor_stats = (
        signed_df.select(
            "*", posexplode(F.slice(means, 1, n_predictors)).alias("place", "x")
        )
        .groupBy(*keys, "place")
        .agg(
            (F.sum(n_rows) / 2).alias("n_rows"),
            (F.sum(n_rows * x) / F.sum(n_rows)).alias("mean"),
            (F.sum(n_rows * x * x) / F.sum(n_rows)).alias("mean_square"),
            array(*scatter).alias("scatter"),
        )
        .withColumn("covariances", transform("scatter", lambda total: total / n_rows))
    )
    variance = col("covariances")[col("place")]
    stddev = when(variance > _VARIANCE_TOLERANCE * col("mean_square"), sqrt(variance))
    stats_struct = struct("place", "mean", stddev.alias("spread"), "covariances")
    moments = (
        predictor_stats.groupBy(*keys)
        .agg(
            F.max(n_rows).alias("n_rows"),
            sort_array(collect_list(stats_struct)).alias("x"),
        )
        .withColumns(
            {
                "means": x["mean"],
                "spreads": x["spread"],
                "covariances": x["covariances"],
            }
        )
    )
    return _with_slopes(moments, shrinkage=penalty / n_rows).select(
        *keys, "means", "slopes"
    )


def _with_slopes(moments: DataFrame, shrinkage: Column) -> DataFrame:
    """Add `slopes` and `is_unique` by solving the standardized normal equations.

    `spreads` holds the predictors' standard deviations. Each row of `covariances` ends with the
    predictor's covariance with the target. A predictor with a null standard deviation is excluded
    by treating it as uncorrelated with all other variables.
    """
    scale = array_append("spreads", 1.0)

    def build_equation(covariances: Column, i: Column) -> Column:
        def build_entry(covariance: Column, j: Column) -> Column:
            correlation = zeroifnull(try_divide(covariance, scale[i] * scale[j]))
            return when(i == j, 1 + shrinkage).otherwise(correlation)

        return transform(covariances, build_entry)

    return (
        moments.withColumn("system", transform("covariances", build_equation))
        .withColumn("solution", solve_linear_system(col("system")))
        .withColumns(
            {
                "slopes": zip_with(
                    "solution", "spreads", lambda a, b: try_divide(a, b)
                ),
                "is_unique": col("solution")[0].isNotNull(),
            }
        )
    )
