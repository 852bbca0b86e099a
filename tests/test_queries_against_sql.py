"""Every query that has a SQL statement returns what DuckDB returns for that statement."""

import importlib
import inspect

import pytest

from salesloom.cli import get_commands
from salesloom.runtime.concurrency import map_concurrently
from tests.comparison import assert_matches_sql

SORTED_RESULTS = {
    "city_average_sales",
    "city_monthly_sales_and_oil",
    "city_oil_sensitivity",
    "family_sales_share",
    "holiday_date_uplift",
    "holiday_sensitivity",
    "holiday_sensitivity_unrounded",
    "holiday_window_sales",
    "monthly_changes",
    "monthly_sales",
    "monthly_sales_and_oil",
    "null_profile",
    "preview_sales",
    "promotion_comparison",
    "promotion_top_families",
    "promotion_uplift",
    "sales_reconciliation",
    "store_average_ticket",
    "store_sales_ranking",
    "yearly_sales",
}


def _queries_with_sql():
    for name, query in get_commands().items():
        module = inspect.getmodule(query).__name__
        if module.startswith("salesloom.queries."):
            statement = getattr(
                importlib.import_module(f"{module}_sql"), name.upper(), None
            )
            if statement:
                yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))
def test_query_matches_its_sql(
    spark, awkward_folder, sample_folder, hollow_folders, query, statement
):
    def check(folder: str) -> None:
        ordered = query.__name__ in SORTED_RESULTS
        assert_matches_sql(query(spark, folder), folder, statement, ordered)

    map_concurrently([awkward_folder, sample_folder, *hollow_folders], check)
