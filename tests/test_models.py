import datetime
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, avg, count

from salesloom.jobs.forecast import backtest
from salesloom.operators import clustering
from salesloom.operators.regression import grouped_least_squares, fixed_effects_ridge
from salesloom.plans import models
from salesloom.queries import models as queries
from salesloom.queries.inputs import Inputs
from salesloom.queries.inputs_sql import INPUT_CTES, is_national_holiday
from salesloom.runtime.concurrency import map_concurrently
from tests.comparison import assert_rows, run_sql
from tests.made_up import day
from tests.sessions import settings

SERIES = ["store_nbr", "family"]
HISTORY_SCHEMA = (
    "id long, date date, store_nbr long, family string, sales double, onpromotion long"
)
BOTH_DATA_SETS = pytest.mark.parametrize("data", ["awkward_folder", "sample_folder"])


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def load_history(folder: str) -> pd.DataFrame:
    statement = f"""{INPUT_CTES}
        SELECT *, coalesce(onpromotion > 0, false) AS promoted,
               {is_national_holiday("events_parsed")} AS holiday,
               ln(1 + greatest(sales, 0)) AS log_sales
        FROM sales_known JOIN prices USING (date) WHERE family IS NOT NULL"""
    return run_sql(folder, statement).to_pandas(date_as_object=False)


@BOTH_DATA_SETS
def test_family_effects_match_numpy_least_squares(spark, request, data):
    folder = request.getfixturevalue(data)
    actual = to_pandas(queries.family_sales_effects(spark, folder)).set_index("family")
    groups = {
        name: group
        for name, group in load_history(folder).groupby("family")
        if len(group) >= 30
    }
    assert set(actual.index) == set(groups)
    for family, group in groups.items():
        design = group.assign(one=1)[
            ["one", "promoted", "holiday", "dcoilwtico"]
        ].to_numpy(float)
        column_mask = np.r_[True, np.ptp(design[:, 1:], axis=0) > 0]
        expected = np.full(4, np.nan)
        expected[column_mask] = np.linalg.lstsq(design[:, column_mask], group.sales)[0]
        np.testing.assert_allclose(
            actual.loc[family], [len(group), *expected], rtol=1e-7, atol=1e-9
        )


def test_least_squares_drops_constant_predictors_and_returns_null_when_collinear(table):
    rows = [
        *[("constant", x, 7, None, 1 + 2 * x) for x in range(5)],
        *[("dependent", x, 3 - 0.1 * x, x * x, x) for x in range(5)],
        ("single", 1, 1, 1, 4),
    ]
    df = table("key string, a double, b double, c double, y double", rows)
    assert_rows(
        grouped_least_squares(df, ["key"], "y", ["a", "b", "c"]),
        [
            ("constant", 5, 1.0, 2.0, None, None),
            ("dependent", 5, None, None, None, None),
            ("single", 1, 4.0, None, None, None),
        ],
    )


def test_fixed_effects_ridge_matches_numpy_on_demeaned_data(table):
    rng = random.Random(8)
    # Large stores run more promotions, and `size` is constant within a store.
    rows = [
        (
            "a",
            store,
            promoted,
            store,
            weather,
            10 * store + 2 * promoted - weather + rng.random(),
        )
        for store in range(1, 5)
        for promoted, weather in [
            (int(rng.random() < store / 5), n % 3) for n in range(50)
        ]
    ]
    df = table(
        "key string, store long, promoted double, size double, weather double, y double",
        rows,
    )
    variables = df.columns[2:]

    def aggregate_by(*group_cols: str):
        means = array(*map(avg, variables)).alias("means")
        return df.groupBy("key", *group_cols).agg(count("*").alias("n_rows"), means)

    cell_stats = aggregate_by(*variables[:3])
    series_stats = aggregate_by("store")
    (fit,) = fixed_effects_ridge(
        cell_stats, series_stats, ["key"], n_predictors=3, penalty=5.0
    ).collect()

    pdf = to_pandas(df)
    demeaned = pdf[variables] - pdf.groupby("store")[variables].transform("mean")
    x = demeaned[["promoted", "weather"]].to_numpy()
    promoted, weather = np.linalg.solve(
        x.T @ x + 5.0 * np.diag(x.var(axis=0)), x.T @ demeaned.y
    )
    assert fit.means == pytest.approx(list(pdf[variables[:3]].mean()))
    assert fit.slopes == [pytest.approx(promoted), None, pytest.approx(weather)]


@BOTH_DATA_SETS
def test_trend_matches_iterative_proportional_fitting(spark, request, data):
    folder = request.getfixturevalue(data)
    history = load_history(folder).query("sales > 0")
    monthly_sales = history.groupby([*SERIES, history.date.dt.to_period("M")]).sales
    counts = monthly_sales.size().unstack(fill_value=0).sort_index(axis=1).to_numpy()
    totals = monthly_sales.sum().unstack(fill_value=0).sort_index(axis=1).to_numpy()
    index = np.ones(counts.shape[1])
    for _ in range(5_000):
        index = totals.sum(axis=0) / ((totals.sum(axis=1) / (counts @ index)) @ counts)

    actual = to_pandas(queries.like_for_like_trend(spark, folder))
    assert list(actual.n_rows) == list(counts.sum(axis=0))
    np.testing.assert_allclose(actual.sales_index, index / index[0], rtol=1e-4)


def test_trend_handles_sparse_overlap_and_returns_null_for_disconnected_months(table):
    index = [1.0, 3.0, 0.2, 40.0, 41.0, 0.01]
    # Each store has sales in only two consecutive months, and sizes span orders of magnitude.
    rows = [
        (store, "a", datetime.date(2015, month + 1, 1), level * index[month])
        for store, level in enumerate([1e6, 1.0, 1e5, 0.1, 1e3])
        for month in (store, store + 1)
    ]
    rows += [(9, "a", datetime.date(2016, month, 1), 5.0) for month in (1, 2)]
    df = table("store_nbr long, family string, date date, sales double", rows)
    actual = to_pandas(models.like_for_like_trend(df))
    np.testing.assert_allclose(actual.sales_index, [*index, np.nan, np.nan], rtol=1e-4)


@pytest.mark.parametrize("span", [2, 12, 1200], ids=["chain", "band", "all months"])
def test_century_long_trend_collects_at_most_one_row_per_month(
    table, monkeypatch, span
):
    index = np.exp(np.random.default_rng(span).normal(0, 0.4, 1200))
    months = [
        datetime.date(1950 + month // 12, month % 12 + 1, 1) for month in range(1200)
    ]
    rows = [
        (store, "a", months[month], (1 + store % 7) * index[month])
        for store in range(1201 - span)
        for month in range(store, store + span)
    ]
    df = table("store_nbr long, family string, date date, sales double", rows)
    original_collect = type(df).collect
    row_counts = []

    def spy_collect(self):
        row_counts.append(len(collected := original_collect(self)))
        return collected

    monkeypatch.setattr(type(df), "collect", spy_collect)
    actual = to_pandas(models.like_for_like_trend(df))
    np.testing.assert_allclose(actual.sales_index, index / index[0], rtol=1e-3)
    assert max(row_counts) <= 1200 and len(row_counts) < 60


@BOTH_DATA_SETS
def test_stores_are_assigned_to_nearest_centroid(spark, request, data):
    folder = request.getfixturevalue(data)
    sales_sql = (
        "SELECT DISTINCT * FROM daily_sales WHERE sales > 0 AND family IS NOT NULL"
    )
    sales_mix = (
        run_sql(folder, sales_sql)
        .to_pandas()
        .groupby(SERIES)
        .sales.sum()
        .unstack(fill_value=0)
    )
    profiles = sales_mix.div(sales_mix.sum(axis=1), axis=0)

    actual = (
        to_pandas(queries.store_segments(spark, folder))
        .set_index("store_nbr")
        .sort_index()
    )
    centroids = profiles.groupby(actual.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(actual.index) == list(sales_mix.index)
    assert list(actual.segment.unique()) == [1, 2, 3, 4, 5]
    np.testing.assert_allclose(actual.total_sales, sales_mix.sum(axis=1))
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-9)


def test_segments_are_independent_of_partitioning(table):
    rng = random.Random(6)
    rows = [
        (store, family, rng.randint(1, 99)) for store in range(80) for family in "abcd"
    ]
    df = table("store_nbr long, family string, sales double", rows)
    expected = sorted(models.store_segments(df.repartition(1)).collect())
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(models.store_segments(df.repartition(5)).collect()) == expected


def test_store_segments_raises_when_clustering_does_not_converge(table, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 5)
    rng = random.Random(6)
    rows = [
        (store, family, rng.randint(1, 99)) for store in range(80) for family in "abcd"
    ]
    with pytest.raises(RuntimeError, match="did not settle"):
        models.store_segments(
            table("store_nbr long, family string, sales double", rows)
        )


def test_stores_with_proportional_sales_share_one_profile(table):
    rows = [(7, "a", 0.1), (7, "b", 0.2), (9, "a", 3.0), (9, "b", 6.0)]
    rows += [(8, "b", 1.0), (1, "a", 0.0)]
    segments = models.store_segments(
        table("store_nbr long, family string, sales double", rows)
    )
    assert_rows(segments, [(7, 0.3, 1, 0.0), (8, 1.0, 2, 0.0), (9, 9.0, 1, 0.0)])


def test_model_outperforms_series_mean_baseline_on_holdout(spark, sample_folder):
    history = load_history(sample_folder).set_index("id")
    is_holdout = history.date > history.date.max() - pd.Timedelta(days=16)
    train = history[~is_holdout]
    holdout = history[is_holdout]
    baseline = (
        holdout.join(train.groupby(SERIES).log_sales.mean().rename("usual"), on=SERIES)
        .usual.fillna(holdout.family.map(train.groupby("family").log_sales.mean()))
        .fillna(train.log_sales.mean())
    )
    result = to_pandas(queries.forecast_backtest(spark, sample_folder)).set_index("id")

    def rmse(predicted):
        return np.sqrt(((predicted - holdout.log_sales) ** 2).mean(skipna=False))

    assert sorted(result.index) == sorted(holdout.index)
    assert rmse(np.log1p(result.actual_sales)) < 1e-12
    assert rmse(np.log1p(result.predicted_sales)) < 0.9 * rmse(baseline)


def test_holdout_sales_do_not_leak_into_predictions(spark, table, awkward_folder):
    covariates = Inputs(spark, awkward_folder).circumstances()

    def get_predictions(holdout_sales: float) -> dict:
        rows = [
            (
                100 * store + n,
                day(n),
                store,
                "a",
                holdout_sales if n > 44 else n % 7,
                n % 3,
            )
            for store, first_day in [(1, 1), (404, 50)]
            for n in range(first_day, 61)
        ]
        result = backtest(table(HISTORY_SCHEMA, rows), covariates)
        assert result.model_error > 0 and result.baseline_error > 0
        return dict(result.predictions.select("id", "predicted_sales").collect())

    assert get_predictions(-3.0) == pytest.approx(get_predictions(1e6), rel=1e-12)


def test_forecast_csv_has_finite_prediction_for_every_request(
    spark, awkward_folder, tmp_path
):
    forecast = to_pandas(queries.sales_forecast(spark, awkward_folder, str(tmp_path)))
    requests = run_sql(
        awkward_folder, "SELECT DISTINCT * FROM forecast_requests"
    ).to_pandas()
    assert sorted(forecast.id) == sorted(requests.id)
    assert (
        np.isfinite(forecast.predicted_sales).all()
        and (forecast.predicted_sales >= 0).all()
    )
    by_features = requests.merge(forecast).groupby(
        list(requests.columns[1:]), dropna=False
    )
    assert (by_features.predicted_sales.nunique() == 1).all()

    written = pd.concat(map(pd.read_csv, Path(tmp_path, "forecast.csv").glob("*.csv")))
    assert list(written.columns) == ["id", "sales"]
    np.testing.assert_allclose(written.sort_values("id"), forecast.sort_values("id"))


def test_forecast_tracks_recent_sales_and_reflects_promotion_uplift(
    spark, sample_folder
):
    history = load_history(sample_folder)
    recent = history[history.date > history.date.max() - pd.Timedelta(days=56)]
    baseline = (
        recent.groupby(SERIES).log_sales.agg(["mean", "size"]).query("size >= 14")
    )
    requests = run_sql(
        sample_folder, "SELECT DISTINCT * FROM forecast_requests"
    ).to_pandas()
    forecast = to_pandas(queries.sales_forecast(spark, sample_folder))
    scored = requests.merge(forecast).join(baseline, on=SERIES, how="inner")

    difference = np.log1p(scored.predicted_sales) - scored["mean"]
    promoted = scored.onpromotion > 0
    assert np.sqrt((difference**2).mean()) < 0.6
    assert difference[promoted].mean() > difference[~promoted].mean() + 0.2


@pytest.mark.parametrize(
    "query",
    [
        queries.family_sales_effects,
        queries.like_for_like_trend,
        queries.store_segments,
        queries.forecast_backtest,
    ],
)
def test_model_queries_return_no_rows_without_valid_sales(spark, hollow_folders, query):
    assert not any(
        map_concurrently(
            hollow_folders, lambda folder: query(spark, folder).collect()
        ).values()
    )


def test_forecast_defaults_to_zero_without_valid_sales(spark, hollow_folders):
    _, no_values_folder = hollow_folders
    forecast = to_pandas(queries.sales_forecast(spark, no_values_folder))
    assert (
        len(forecast)
        == run_sql(
            no_values_folder, "SELECT DISTINCT id FROM forecast_requests"
        ).num_rows
    )
    assert (forecast.predicted_sales == 0).all()
