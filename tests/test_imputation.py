import datetime
import random
import statistics
from decimal import Decimal

import numpy as np
import pytest

from salesloom.operators import estimates, medians
from salesloom.operators.imputation import (
    impute,
    impute_approx_median,
    impute_by_group,
    summarize_columns,
)
from salesloom.operators.medians import grouped_median
from salesloom.operators.profiling import approx_profile
from salesloom.plans.cells import roll_up
from salesloom.plans.cleaning import clean_cells
from salesloom.queries.cleaning import approx_median_impute
from salesloom.queries.quality import approx_sales_quantiles
from tests.comparison import assert_rows, run_sql
from tests.made_up import day

_rng = random.Random(5)
DISTRIBUTIONS = {
    "one value": [4.0],
    "two far apart": [-1e300, 3e300],
    "all equal": [2.5] * 40,
    "mostly zero": [0.0] * 50 + [_rng.uniform(-9, 9) for _ in range(41)],
    "spread, even": [_rng.lognormvariate(3, 2) for _ in range(400)],
    "negative, odd": [-_rng.lognormvariate(0, 1) for _ in range(301)],
    "narrow, even": [1000 + _rng.random() * 1e-3 for _ in range(400)],
    "narrow, odd": [1000 + _rng.random() * 1e-3 for _ in range(401)],
    "two heavy neighbours": [7.0] * 30 + [7.000001] * 30,
}


@pytest.fixture
def coarse_passes(monkeypatch):
    """Lower the limits so small inputs exercise the multi-pass path used for large inputs."""
    monkeypatch.setattr(medians, "SLICES_PER_PASS", 8)
    monkeypatch.setattr(medians, "MAX_SORTED_ROWS", 20)


def test_medians_are_exact_for_any_distribution(table, coarse_passes):
    length = max(map(len, DISTRIBUTIONS.values())) + 1
    padded = [
        values + [None] * (length - len(values)) for values in DISTRIBUTIONS.values()
    ]
    schema = ", ".join(f"`{name}` double" for name in DISTRIBUTIONS)
    summaries = summarize_columns(table(schema, zip(*padded)))
    assert {name: summary.fill for name, summary in summaries.items()} == {
        name: statistics.median(values) for name, values in DISTRIBUTIONS.items()
    }


def test_grouped_medians_are_exact_for_groups_of_any_size(table, coarse_passes):
    groups = {**DISTRIBUTIONS, None: [1.0, 2.0, 9.0] * 10}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    rows.append(("unknown", None))
    result_df = grouped_median(table("name string, x double", rows), ["name"], "x")
    assert dict(result_df.collect()) == {
        name: statistics.median(xs) for name, xs in groups.items()
    }


def test_column_summaries_apply_frequency_weights(table, coarse_passes):
    weighted_rows = [
        (1000 + n / 1000, "ab"[n < 10], 50 if n < 10 else 1) for n in range(100)
    ]
    df = table("x double, label string, copies long", [*weighted_rows, (None, None, 7)])
    summaries = summarize_columns(df, ["x", "label"], weight="copies")
    values = [x for x, _, weight in weighted_rows for _ in range(weight)]
    assert (summaries["x"].fill, summaries["x"].n_nulls) == (
        statistics.median(values),
        7,
    )
    assert summaries["label"].fill == "b"


@pytest.mark.parametrize("n_copies", [0, 4, 200, 900])
def test_clean_cells_aggregates_by_key_and_imputes_deduplicated_median(table, n_copies):
    amounts = DISTRIBUTIONS["spread, even"]
    rows = [(row_id, "a", amount) for row_id, amount in enumerate(sorted(amounts))]
    rows += [rows[-1]] * n_copies + [(-1, "b", None), (-2, "b", None), (-3, None, None)]
    agg_df = clean_cells(
        table("id long, family string, sales double", rows), ["family"]
    )
    median = statistics.median(amounts)
    assert_rows(
        roll_up(agg_df, "family"),
        [("a", 401, sum(amounts) + median), ("b", 2, 2 * median)],
    )
    assert agg_df.count() == 3


def test_imputes_median_or_mode_by_column_type(table):
    early_date = datetime.date(215, 3, 1)
    df = table(
        "n long, `unit.price` decimal(6, 2), label string, day date, flag boolean, unknown double",
        [
            (1, Decimal("1.00"), "b", day(2), True, None),
            (2, Decimal("2.00"), "a", early_date, False, None),
            *[(None,) * 6] * 3,
        ],
    )
    imputed_df = impute(df)
    assert imputed_df.dtypes == [("n", "double"), *df.dtypes[1:]]
    assert imputed_df.collect()[1:3] == [
        (2.0, Decimal("2.00"), "a", early_date, False, None),
        (1.5, Decimal("1.50"), "a", early_date, False, None),
    ]


@pytest.mark.parametrize(("low", "filled"), [(1, 2), (-2, -1), (2**60, 2**60 + 1)])
def test_keep_integers_preserves_type_and_rounds_median_up(table, low, filled):
    df = table("n long", [(low,), (None,), (low + 1,)])
    assert impute(df, keep_integers=True).collect() == [(low,), (filled,), (low + 1,)]


def test_impute_handles_empty_dataframe(table):
    assert impute(table("n long, label string", [])).collect() == []


def test_group_imputation_falls_back_to_coarser_levels(table):
    observed_rows = [(1, "a", 1.0), (1, "a", 2.0), (2, "a", 9.0), (1, None, 50.0)]
    null_rows = [(1, "a", None), (3, "a", None), (3, None, None), (3, "b", None)]
    df = table("store long, family string, x double", observed_rows + null_rows)
    imputed_df = impute_by_group(
        df, "x", {"series": ["store", "family"], "family": ["family"]}
    )
    assert_rows(
        imputed_df,
        [
            *[(*row, "none") for row in observed_rows],
            (1, "a", 1.5, "series"),
            (3, "a", 2.0, "family"),
            (3, None, 50.0, "family"),
            (3, "b", 5.5, "all"),
        ],
    )


def _assert_near_quantile(estimate, values, quantile, slack):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + slack) * len(values) + 1
    assert (values > estimate).sum() <= (1 - quantile + slack) * len(values) + 1


@pytest.mark.parametrize("data", ["awkward_folder", "sample_folder"])
def test_approx_median_is_within_tolerance_and_imputes_only_nulls(spark, request, data):
    folder = request.getfixturevalue(data)
    raw_pdf = run_sql(
        folder, "SELECT DISTINCT id, sales FROM daily_sales ORDER BY id"
    ).to_pandas()
    imputed_pdf = (
        approx_median_impute(spark, folder).orderBy("id").toArrow().to_pandas()
    )
    null_mask = raw_pdf.sales.isna()
    assert imputed_pdf.id.equals(raw_pdf.id) and imputed_pdf.was_filled.equals(
        null_mask
    )
    assert imputed_pdf.sales[~null_mask].equals(raw_pdf.sales[~null_mask])
    (estimate,) = imputed_pdf.sales[null_mask].unique()
    _assert_near_quantile(estimate, raw_pdf.sales[~null_mask], 0.5, slack=0.001)


def test_approx_median_is_null_for_all_null_column(table):
    assert impute_approx_median(table("x double", [(None,)]), "x").collect() == [
        (None, True)
    ]


@pytest.mark.parametrize("data", ["awkward_folder", "sample_folder"])
def test_store_quantiles_are_within_rank_error(spark, request, data):
    folder = request.getfixturevalue(data)
    raw_pdf = run_sql(
        folder, "SELECT DISTINCT * FROM daily_sales WHERE sales IS NOT NULL"
    ).to_pandas()
    by_store = dict(list(raw_pdf.groupby("store_nbr").sales))
    for row in approx_sales_quantiles(spark, folder).collect():
        values = by_store.pop(row.store_nbr)
        assert (row.n_rows, row.min_sales, row.max_sales) == (
            len(values),
            min(values),
            max(values),
        )
        for percent in (50, 90, 99):
            _assert_near_quantile(
                row[f"p{percent}"], values, percent / 100, slack=0.005
            )
    assert not by_store


def test_merges_sketches_across_shards(spark, monkeypatch):
    monkeypatch.setattr(estimates, "_TASKS_PER_SHARD", 2)
    df = spark.range(100_000, numPartitions=9).selectExpr("double(id) AS x")
    (summary,) = estimates.approx_quantiles(df, [], "x", [50, 99]).collect()
    assert (summary.n_rows, summary.min_x, summary.max_x) == (100_000, 0, 99_999)
    assert (summary.p50, summary.p99) == pytest.approx((50_000, 99_000), abs=500)
    (profile,) = approx_profile(df.selectExpr("x % 5000 AS x")).collect()
    assert tuple(profile) == ("x", 100_000, 0, pytest.approx(5_000, rel=0.02))
