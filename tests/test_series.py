import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.operators import carry
from salesloom.operators.carry import forward_backward_fill
from salesloom.operators.series import (
    fill_calendar,
    find_gaps,
    interpolate_by_position,
    interpolate_daily,
    lagged_correlation,
    with_calendar_changes,
    with_changes,
)
from tests.comparison import assert_rows
from tests.made_up import create_df, day

QUOTES_SCHEMA = "date date, price double"


def test_interpolates_gaps_linearly_and_fills_edges_with_nearest_value(table):
    quotes = [
        (day(1), None),
        (day(2), 9.0),
        (day(2), 10.0),
        (day(5), 16.0),
        (day(6), None),
    ]
    filled_df = interpolate_daily(
        table(QUOTES_SCHEMA, [*quotes, (None, 99.0)]), "price"
    )
    prices = [10.0, 10.0, 12.0, 14.0, 16.0, 16.0]
    flags = [True, False, True, True, False, True]
    assert_rows(filled_df, zip(map(day, range(1, 7)), prices, flags))


def test_series_are_interpolated_independently(table):
    rows = [("a", day(1), None), ("a", day(2), None), ("b", day(2), 5.0)]
    filled_df = interpolate_daily(
        table(f"key string, {QUOTES_SCHEMA}", rows), "price", ["key"]
    )
    assert_rows(filled_df.drop("was_filled"), rows)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.none() | st.floats(-100, 100), min_size=1)
)
def test_interpolation_matches_numpy_and_is_idempotent(spark, quotes):
    df = create_df(
        spark,
        QUOTES_SCHEMA,
        [(day(day_num), price) for day_num, price in quotes.items()],
    )
    known_points = sorted(point for point in quotes.items() if point[1] is not None)
    expected = [
        (
            day(day_num),
            float(np.interp(day_num, *zip(*known_points))) if known_points else None,
        )
        for day_num in range(min(quotes), max(quotes) + 1)
    ]
    filled_df = interpolate_daily(df, "price").drop("was_filled")
    assert_rows(filled_df, expected)
    assert_rows(interpolate_daily(filled_df, "price").drop("was_filled"), expected)


def test_interpolation_by_position_ignores_date_spacing(table):
    days = [day(1), day(2), day(3), day(30), day(31)]
    filled_df = interpolate_by_position(
        table(QUOTES_SCHEMA, zip(days, [None, 10, None, 20, None])), "price"
    )
    assert_rows(filled_df, zip(days, [10.0, 10.0, 15.0, 20.0, 20.0]))


def test_missing_days_are_zero_filled_and_reported_as_gaps(table):
    rows = [("a", day(1), 2), ("a", day(4), 3), ("a", day(6), 4), ("b", day(9), 1)]
    df = table("key string, date date, n long", rows)
    assert_rows(
        fill_calendar(df, ["key"]), rows + [("a", day(n), 0) for n in (2, 3, 5)]
    )
    assert_rows(
        find_gaps(df, ["key"]), [("a", day(2), day(3), 2), ("a", day(5), day(5), 1)]
    )


def test_row_changes_lag_by_row_and_calendar_changes_lag_by_month(table):
    rows = [(2015, 11, 0.0), (2015, 12, 10.0), (2016, 1, 15.0), (2016, 12, 30.0)]
    df = table("year long, month long, x double", rows)
    by_row = with_changes(df, {"change": "x"}, ["year", "month"])
    by_calendar = with_calendar_changes(df, "x", {"monthly": 1, "yearly": 12})
    assert_rows(
        by_row.select("x", "change"),
        [(0.0, None), (10.0, None), (15.0, 0.5), (30.0, 1.0)],
    )
    assert_rows(
        by_calendar.select("x", "monthly", "yearly"),
        [(0.0, None, None), (10.0, None, None), (15.0, 0.5, None), (30.0, None, 2.0)],
    )


def test_lagged_correlation_detects_known_lag(table):
    rng = random.Random(2)
    signal = [rng.random() for _ in range(24)]
    df = table(
        "t long, x double, y double", [(t, signal[t], signal[t - 2]) for t in range(24)]
    )
    actual = lagged_correlation(df, "x", "y", [1, 2, 3], ["t"]).collect()
    assert [(row.lag, row.n_pairs) for row in actual] == [(1, 23), (2, 22), (3, 21)]
    assert [abs(row.correlation) > 0.999 for row in actual] == [False, True, False]


@pytest.mark.parametrize("max_window_rows", [10_000, 50])
def test_forward_backward_fill_matches_pandas_regardless_of_chunking(
    table, monkeypatch, max_window_rows
):
    monkeypatch.setattr(carry, "MAX_WINDOW_ROWS", max_window_rows)
    rng = random.Random(4)
    # `rare` is so sparse that entire chunks must be filled from earlier or later chunks.
    rows = [
        (
            key,
            rng.randint(1, 3),
            n,
            rng.choice([None, n]),
            n if n in (250, 300) else None,
        )
        for key, size in [("hot", 600), (None, 200), ("short", 20)]
        for n in range(size)
    ]
    df = table("key string, day long, id long, common double, rare double", rows)
    expected = (
        df.toArrow().to_pandas().sort_values(["key", "day", "id"], ignore_index=True)
    )
    for column in ("common", "rare"):
        series = expected.groupby("key", dropna=False)[column]
        expected[column] = series.transform(lambda values: values.ffill().bfill())

    actual = (
        forward_backward_fill(df, ["common", "rare"], ["key"], ["day", "id"])
        .toArrow()
        .to_pandas()
    )
    pd.testing.assert_frame_equal(
        actual.sort_values(["key", "day", "id"], ignore_index=True), expected
    )
