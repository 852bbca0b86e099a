import json

import pytest
from salesloom.operators.column_types import (
    mark_categorical,
    parse_dates,
    get_type_names,
    with_inferred_dates,
)
from salesloom.operators.profiling import (
    TableProfile,
    approx_profile,
    date_profile,
    duplicate_profile,
    null_profile,
    validate,
)
from salesloom.queries.quality import approx_column_profile
from tests.comparison import assert_rows, run_sql
from tests.made_up import day


def test_duplicate_profile_counts_duplicates_containing_nulls(table):
    df = table("a long, b long", [(1, None), (1, None), (2, 3)])
    assert_rows(duplicate_profile(df), [(3, 2, 1, 33.33)])


def test_validate_handles_tables_without_dates_or_rows(table):
    df = table("`it's` long, `b.c` string", [(1, None), (1, None), (None, "x")])
    types = "it's:bigint,b.c:string"
    assert_rows(validate(df), [(3, 2, types, 3, 2, 1, 33.33, None, None)])
    assert_rows(validate(df.limit(0)), [(0, 2, types, 0, 0, 0, None, None, None)])


def test_null_profile_lists_only_columns_with_nulls_by_descending_count(table):
    df = table("a long, b long, c long", [(None, None, 1), (1, None, 1), (1, 1, 1)])
    assert_rows(null_profile(df), [("b", 2, 66.67), ("a", 1, 33.33)], ordered=True)
    assert list(TableProfile.of(df).nulls.items()) == [("b", 2), ("a", 1)]


def test_already_typed_date_column_is_accepted(table):
    df = table("date date", [(day(2),), (None,), (day(9),)])
    assert parse_dates(df) is df and with_inferred_dates(df) is df
    assert_rows(date_profile(df), [(3, 1, 0, day(2), day(9))])


def test_mark_categorical_preserves_values(table):
    df = table("family string, note string", [(" a", "b"), (None, None)])
    marked_df = mark_categorical(df, ["family"])
    assert get_type_names(marked_df) == {"family": "categorical", "note": "string"}
    assert marked_df.collect() == df.collect()


def test_approx_profile_distinguishes_empty_strings_from_nulls(table):
    df = table("text string, nothing double", [("", None), ("", None)])
    assert_rows(approx_profile(df), [("text", 2, 0, 1), ("nothing", 2, 2, 0)])


@pytest.mark.parametrize("data", ["awkward_folder", "sample_folder"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, data):
    folder = request.getfixturevalue(data)
    profile = approx_column_profile(spark, folder).collect()
    assert len(profile) == 22
    for table_name, column, n_rows, n_nulls, estimate in profile:
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        sql_result = run_sql(folder, f"SELECT {count_exprs} FROM {table_name}")
        *exact_counts, n_distinct = sql_result.to_pandas().iloc[0]
        assert [n_rows, n_nulls] == exact_counts
        assert abs(estimate - n_distinct) <= 0.02 * n_distinct
