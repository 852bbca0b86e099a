"""Tests for the most error-prone business rules, using hand-computed expected results."""

import pytest

from salesloom.plans import audit, holidays, oil, promotions, traffic
from salesloom.plans.cells import roll_up
from salesloom.plans.lookups import (
    first_holidays,
    store_day_counts,
    with_holiday_flag,
    with_transactions,
)
from tests.comparison import assert_rows
from tests.made_up import day


@pytest.fixture
def events(table):
    """Build a holidays table from `(day, type, locale, locale_name, transferred)` in file order."""
    schema = (
        "line_no long, date date, type string, locale string, locale_name string, "
        "transferred boolean"
    )
    return lambda *rows: table(
        schema,
        [(line_no, day(number), *rest) for line_no, (number, *rest) in enumerate(rows)],
    )


def national_holiday_row(day_number):
    return day_number, "Holiday", "National", "Homeland", False


def test_local_holiday_labels_date_without_clearing_national_holiday_flag(
    table, events
):
    holidays_df = events(
        (1, "Holiday", "Local", "Alba", False), national_holiday_row(1)
    )
    flagged_df = with_holiday_flag(first_holidays(holidays_df), holidays_df)
    assert_rows(flagged_df.select("locale", "is_holiday"), [("Local", True)])


def test_transferred_holiday_counts_on_original_date_but_is_not_a_day_off(
    table, events
):
    holidays_df = events(
        (1, "Holiday", "National", "Homeland", True),
        (2, "Transfer", "National", "Homeland", False),
        (3, "Holiday", "Local", "Alba", None),
        (3, "Holiday", "Regional", "North", False),
    )
    df = table(
        "store_nbr long, date date, sales double",
        [
            (store, day(number), 10.0 * number)
            for store in (1, 2)
            for number in (1, 2, 3)
        ],
    )
    stores_df = table(
        "store_nbr long, city string, state string", [(1, "Alba", "North")] * 2
    )
    assert_rows(
        holidays.holiday_vs_normal(df, holidays_df),
        [(True, 20.0, 10.0, 2), (False, 100.0, 25.0, 4)],
    )
    assert_rows(
        holidays.local_holiday_sensitivity(df, stores_df, holidays_df),
        [(1, 2, 25.0, 10.0, 150.0), (2, 1, 20.0, 20.0, 0.0)],
    )


def test_row_is_counted_once_per_holiday_window(table, events):
    df = table(
        "family string, date date, sales double",
        [("a", day(n), n) for n in range(1, 20)],
    )
    windows_df = holidays.holiday_window_sales(
        df,
        events(
            national_holiday_row(10), national_holiday_row(11), national_holiday_row(11)
        ),
    )
    assert_rows(
        windows_df,
        [("a", offset, 10.5 + offset) for offset in range(-3, 4)],
        ordered=True,
    )


def test_rounding_means_first_changes_uplift(table, events):
    df = table(
        "family string, date date, sales double, onpromotion long",
        [
            ("a", day(1), 2.006, 1),
            ("a", day(2), 1.004, 0),
            ("one side", day(2), 5.0, 0),
        ],
    )
    holidays_df = events(national_holiday_row(1))
    assert_rows(
        holidays.holiday_sensitivity(df, holidays_df),
        [("a", 2.01, 1.0, 101.0), ("one side", None, 5.0, None)],
        ordered=True,
    )
    assert_rows(
        holidays.holiday_sensitivity_unrounded(df, holidays_df),
        [("a", 2.006, 1.004, 99.8)],
    )
    assert_rows(promotions.promotion_uplift(df), [("a", 1.0, 2.01, 101.0)])


def test_zero_baseline_uplift_is_null_and_excluded_from_mean(table):
    df = table(
        "family string, sales double, onpromotion long",
        [("a", 0.0, 0), ("a", 5.0, 1), ("b", 2.0, 0), ("b", 3.0, 4)],
    )
    ranked_df = promotions.promotion_uplift(df).select("family", "change_pct")
    assert_rows(ranked_df, [("b", 50.0), ("a", None)], ordered=True)
    assert_rows(promotions.promotion_mean_uplift(df), [(50.0,)])


def test_monthly_oil_price_is_weighted_by_row_count_before_and_after_rollup(table):
    df = table(
        "date date, sales double, dcoilwtico double",
        [(day(1), 1.0, 10.0)] * 3 + [(day(2), 1.0, 20.0)],
    )
    assert_rows(oil.monthly_sales_and_oil(df), [(2015, 1, 4.0, 12.5)])
    assert_rows(oil.monthly_sales_and_oil(roll_up(df, "date")), [(2015, 1, 4.0, 12.5)])


def test_year_filter_is_applied_before_computing_changes_and_lags(table):
    df = table(
        "store_nbr long, date date, sales double, dcoilwtico double",
        [
            (1, day(number), 100.0 + number % 7, 50.0 + number % 11)
            for number in range(-90, 820, 5)
        ],
    )
    pair_counts_df = oil.store_oil_lag_correlation(df).select("lag", "n_pairs")
    assert_rows(pair_counts_df, [(1, 22), (2, 21), (3, 20)])
    assert_rows(
        oil.oil_lag_correlation(df, (1990, 1991)), [(1, None), (2, None), (3, None)]
    )


def test_transactions_are_summed_per_sales_row_or_per_store_day(table):
    df = table(
        "store_nbr long, date date, sales double",
        [(1, day(1), 30.0), (1, day(1), 20.0)],
    )
    transactions_df = table(
        "store_nbr long, date date, transactions long",
        [(1, day(1), 10), (1, day(1), 4)],
    )
    expected_per_row = [(1, 50.0, 20, 2.5)]
    joined_df = with_transactions(df, store_day_counts(transactions_df))
    assert_rows(traffic.store_average_ticket(joined_df), expected_per_row)
    assert_rows(
        traffic.store_average_ticket(traffic.store_day_cells(df, transactions_df)),
        expected_per_row,
    )
    assert_rows(
        traffic.store_ticket_per_store_day(df, transactions_df), [(1, 1, 50.0, 10, 5.0)]
    )


def test_holiday_baseline_uses_same_weekday_and_excludes_other_holidays(table, events):
    amounts = {1: 4.0, 7: 99.0, 8: 9.0, 15: 30.0, 36: 8.0, 43: 2.0}
    df = table(
        "date date, sales double", [(day(n), amount) for n, amount in amounts.items()]
    )
    uplift_df = holidays.holiday_date_uplift(
        df,
        events(
            national_holiday_row(8), national_holiday_row(15), national_holiday_row(22)
        ),
    )
    assert_rows(
        uplift_df,
        [(day(8), 1, 2, 9.0, 6.0, 50.0), (day(15), 1, 3, 30.0, 14 / 3, 3800 / 7)],
    )


def test_matched_uplift_controls_for_store_size(table):
    small_store = [(1, 1.0, 0)] * 9 + [(1, 1.0, 5)]
    large_store = [(2, 100.0, 0)] + [(2, 100.0, 5)] * 9
    df = table(
        "family string, date date, store_nbr long, sales double, onpromotion long",
        [("a", day(1), *row) for row in [*small_store, *large_store, (3, 7.0, 1)]],
    )
    assert promotions.promotion_uplift(df).first().change_pct > 600
    assert_rows(promotions.promotion_matched_uplift(df), [("a", 10, 90.1, 90.1, 0.0)])


def test_sales_and_refund_outliers_are_detected_per_series(table):
    amounts = {
        1: [0.0, 0.0, 0.0, 1.0, 2.0, 2.0, 20.0, 1e9, -21.0],
        2: [1e9],
        3: [0.0, -5.0],
    }
    df = table(
        "store_nbr long, family string, sales double",
        [
            (store, "a", amount)
            for store, series in amounts.items()
            for amount in series
        ],
    )
    assert_rows(
        audit.sales_outliers(df), [(1, "a", 1e9, 2.0, 5e8), (1, "a", -21.0, 2.0, -10.5)]
    )


def test_reconciles_raw_sales_to_cleaned_sales(table):
    rows = [*[(1, "2015-01-01", 2.0)] * 2, (2, "2015-1-1", None), (3, "junk", 6.0)]
    result_df = audit.sales_reconciliation(
        table("id long, date string, sales double", rows)
    )
    january = (2015, 1, *(3, 4.0), *(1, 2.0), *(1, 6.0), *(1, 4.0), *(3, 12.0))
    undated = (None, None, *(1, 6.0), *(0, 0.0), *(-1, -6.0), *(0, 0.0), *(0, 0.0))
    assert_rows(result_df, [january, undated], ordered=True)
