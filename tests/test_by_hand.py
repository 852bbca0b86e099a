"""End-to-end query tests on small synthetic inputs with hand-computed expected results."""

import pytest
from salesloom.queries import cleaning, models, oil, quality, sales, traffic
from salesloom.sources.schemas import (
    FORECAST_REQUESTS,
    HOLIDAYS,
    OIL,
    SALES,
    STORES,
    TRANSACTIONS,
    UPLOADED_LINES,
)
from tests.comparison import assert_rows
from tests.made_up import TINY_TABLES, TINY_SALES_CLEAN, day, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on `TINY_TABLES` with optional table overrides."""
    return lambda query, overrides=(): query(
        spark, write_tables(tmp_path, TINY_TABLES | dict(overrides))
    )


def make_sales_rows(*rows):
    """Build sales rows with sequential IDs from `(date, store, family, amount)` tuples."""
    return [(row_id, *row, 0) for row_id, row in enumerate(rows)]


def test_final_clean_applies_all_imputation_rules(run):
    tables = {
        SALES: [
            *[(1, "2015-01-01", 1, "TEA", 1.0, None)] * 3,
            (2, "2015-01-02", 1, None, None, 3),
            (3, "2015-01-03", 9, "TEA", 2.0, 0),
            (4, "2015-01-30", 1, "TEA", 5.0, 0),
            (5, "2015-01-31", 1, "TEA", None, 0),
            (6, "junk", 1, "TEA", 90.0, 0),
        ],
        OIL: [
            ("2015-01-02", 10.0),
            ("2015-1-2", 8.0),
            ("2015-01-09", 99.0),
            ("2015-01-30", 20.0),
        ],
        HOLIDAYS: [
            (1, "2015-01-02", "Event", None, "Brio", None, None),
            TINY_TABLES[HOLIDAYS][1],
        ],
    }
    alba = ("Alba", "North", "A", 7)
    no_holiday = ("Normal", "National", "Ecuador", "Sin feriado", False)
    event = ("Event", "National", "Brio", "Sin feriado", False)
    assert_rows(
        run(cleaning.final_clean, tables),
        [
            (1, day(1), 1, "TEA", 1.0, 0, *alba, 0, 10.0, *no_holiday),
            (2, day(2), 1, None, 3.5, 3, *alba, 8, 10.0, *event),
            (3, day(3), 9, "TEA", 2.0, 0, *[None] * 4, 0, 15.0, *no_holiday),
            (4, day(30), 1, "TEA", 5.0, 0, *alba, 0, 20.0, *no_holiday),
            (5, day(31), 1, "TEA", 3.5, 0, *alba, 0, 20.0, *no_holiday),
            (6, None, 1, "TEA", 90.0, 0, *alba, 0, None, *no_holiday),
        ],
    )


def test_join_key_audit(run):
    tables = {
        SALES: [
            *TINY_TABLES[SALES],
            (5, "2015-01-02", 1, None, 1.0, 0),
            (6, "junk", 8, "TEA", 1.0, 0),
        ],
        OIL: [*TINY_TABLES[OIL], ("2015-01-05", None), ("2015-01-05", 13.0)],
    }
    assert_rows(
        run(quality.join_key_audit, tables),
        [
            *[("unknown_store", 1, 1), ("missing_transactions", 3, 3)],
            *[
                ("repeated_transactions", 1, 2),
                ("missing_oil", 2, 2),
                ("repeated_oil", 1, 1),
            ],
            *[("repeated_holidays", 1, 2), ("repeated_sales", 1, 2)],
        ],
    )


def test_baseline_forecast(run):
    # January 1, 22 and 29 are Thursdays; January 1 falls just outside the lookback window.
    history = make_sales_rows(
        ("2015-01-01", 1, "TEA", 900.0),
        ("2015-01-02", 1, "TEA", 9.0),
        ("2015-01-22", 1, "TEA", -5.0),
        ("2015-01-29", 1, "TEA", 6.0),
        ("2015-01-29", 2, "TEA", 25.0),
    )
    thursday = "2015-2-5"
    requests = [
        (thursday, 1, "TEA"),
        ("junk", 1, "TEA"),
        (thursday, 3, "TEA"),
        (thursday, 1, None),
    ]
    assert_rows(
        run(
            models.baseline_forecast,
            {SALES: history, FORECAST_REQUESTS: make_sales_rows(*requests)},
        ),
        [
            (0, 3.0, "weekday"),
            (1, 5.0, "series"),
            (2, 10.0, "family"),
            (3, 0.0, "none"),
        ],
    )


def test_top_families(run):
    amounts = [
        (1, "b", 2),
        (1, "B", 2),
        (1, "c", 2),
        (1, "d", 1),
        (1, "d", 2),
        (2, "b", 0),
    ]
    assert_rows(
        run(
            sales.store_top_families,
            {SALES: make_sales_rows(*(("2015-1-1", *row) for row in amounts))},
        ),
        [
            *[
                (1, 1, "d", 3.0, 33.33),
                (1, 2, "B", 2.0, 22.22),
                (1, 3, "b", 2.0, 22.22),
            ],
            (2, 1, "b", 0.0, None),
        ],
    )


def test_seasonality(run):
    # The non-null sales fall on a Monday, a Sunday and another Monday.
    days = [
        ("2015-01-05", 1.0),
        ("2016-01-03", 3.0),
        ("2015-02-02", 8.0),
        ("2015-03-01", None),
    ]
    rows = make_sales_rows(*((date, 1, "TEA", amount) for date, amount in days))
    assert_rows(
        run(sales.family_seasonality, {SALES: rows}).drop("family"),
        [
            *[("month", 1, 2, 2.0, 0.5), ("month", 2, 1, 8.0, 2.0)],
            *[("weekday", 1, 2, 4.5, 1.125), ("weekday", 7, 1, 3.0, 0.75)],
        ],
    )


def test_dashboard_rollup(run):
    rows = make_sales_rows(("2015-1-9", 1, "TEA", 1.0), ("2015-1-20", 2, "TEA", 4.0))
    totals = (2, 5.0, 2.5)
    by_store = {1: (1, 1.0, 1.0), 2: (1, 4.0, 4.0)}
    groupings = {
        "": (None, None),
        ",family": ("TEA", None),
        ",month_start": (None, day(1)),
    }
    groupings[",family,month_start"] = ("TEA", day(1))
    expected = [
        (names[1:] or "all", None, *values, *totals)
        for names, values in groupings.items()
    ]
    expected += [
        (f"store_nbr{names}", store, *values, *metrics)
        for names, values in groupings.items()
        for store, metrics in by_store.items()
    ]
    assert_rows(run(sales.dashboard_rollup, {SALES: rows}), expected)


def test_city_average_sales_is_row_level_mean(run):
    # Store 1 has sales of 1, 9 and the imputed median 4; store 9 is not in the stores table.
    expected = [("North", "Alba", 4.67), (None, None, 4.0)]
    assert_rows(run(sales.city_average_sales), expected, ordered=True)


def test_city_oil_sensitivity(run):
    months = ["2015-01-01", "2015-02-01", "2016-12-01", "2017-01-01"]
    amounts = {
        1: [1.0, 3.0, 2.0, 50.0],
        2: [6.0, 4.0, 2.0, 50.0],
        9: [5.0, 5.0, 5.0, 50.0],
    }
    rows = [
        (date, store, "TEA", x)
        for store in amounts
        for date, x in zip(months, amounts[store])
    ]
    tables = {
        SALES: make_sales_rows(*rows),
        STORES: [*TINY_TABLES[STORES], (2, "Brio", "North", "A", 7)],
        OIL: list(zip(months, [10.0, 20.0, 30.0, 40.0])),
    }
    expected = [("Brio", -1.0), ("Alba", 0.5), (None, None)]
    assert_rows(run(oil.city_oil_sensitivity, tables), expected, ordered=True)


def test_store_traffic_correlation(run):
    amounts = [
        (1, 1, 1.0),
        (2, 1, 1.0),
        (2, 1, 2.0),
        (3, 1, 2.0),
        (4, 1, 70.0),
        (1, 2, 5.0),
    ]
    transactions = [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 2),
        (3, 1, 1),
        (4, 1, None),
        (5, 1, 9),
        (1, 2, 4),
    ]
    tables = {
        SALES: make_sales_rows(
            *((f"2015-1-{date}", store, "TEA", x) for date, store, x in amounts)
        ),
        TRANSACTIONS: [
            (f"2015-01-0{date}", store, n) for date, store, n in transactions
        ],
    }
    assert_rows(
        run(traffic.store_traffic_correlation, tables), [(1, 3, 0.5), (2, 1, None)]
    )


def test_preview(run):
    extra_rows = [(row_id, "2015-01-05", 1, "TEA", 4.0, None) for row_id in (70, 6)]
    expected = [row[:10] for row in TINY_SALES_CLEAN]
    expected.append((6, day(5), 1, "TEA", 4.0, 2, "Alba", "North", "A", 7))
    assert_rows(
        run(cleaning.preview_sales, {SALES: extra_rows + TINY_TABLES[SALES]}),
        expected,
        ordered=True,
    )


def test_cleaning_summary(run):
    assert_rows(
        run(quality.cleaning_summary),
        [
            *[
                (SALES, 5, 1, 4, 4, 0),
                (STORES, 1, 0, 0, 1, 0),
                (TRANSACTIONS, 3, 1, 0, 2, 0),
            ],
            *[(OIL, 2, 0, 0, 3, 0), (HOLIDAYS, 2, 0, 0, 2, 0)],
        ],
    )


def test_standardizes_family_labels_to_most_frequent_spelling(run):
    labels = ["Café", "Café", " CAFÉ ", "Cafe", "tea", "TEA", "tea\t", None]
    canonical = ["Café", "Café", "Café", "Cafe", "TEA", "TEA", "tea\t", None]
    rows = make_sales_rows(*(("junk", 1, label, None) for label in labels))
    assert_rows(
        run(cleaning.standardize_labels, {SALES: rows + rows[2:3] * 5}),
        [
            (row_id, a, b, a != b)
            for row_id, (a, b) in enumerate(zip(labels, canonical))
        ],
    )
