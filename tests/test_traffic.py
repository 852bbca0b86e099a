"""Test the shuffle volume and storage compression of jobs."""

import datetime
from collections import Counter

import pytest
from pyarrow import parquet
from salesloom.operators import distinct_values, duplicates, key_sets
from salesloom.operators.changes import compute_change_set
from salesloom.operators.duplicates import count_row_occurrences
from salesloom.operators.profiling import content_profile
from salesloom.queries import cleaning, quality, quality_sql
from salesloom.runtime.scratch import materialize
from salesloom.sources import catalog
from salesloom.sources.schemas import SALES, TRANSACTIONS, UPDATES
from tests.comparison import assert_matches_sql, assert_rows
from tests.made_up import TINY_TABLES, day, write_tables
from tests.sessions import last_plan, recorded_shuffles, settings
from tests.test_duplicates import CASES

N_ROWS = 6_000
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    sales = [
        (n, day(1 + n % 50).isoformat(), 1, "TEA", float(n % 9), 0)
        for n in range(N_ROWS)
    ]
    updates = [(1, datetime.datetime(2016, 1, 1), 7, "2015-01-02", 1, "TEA", 5.0, 0)]
    tables = {**TINY_TABLES, SALES: sales + sales[::200], UPDATES: updates}
    return write_tables(tmp_path_factory.mktemp("traffic"), tables)


def count_full_shuffles(shuffles: list[int]) -> int:
    """Count the shuffles that moved more than half of the rows."""
    return sum(n_rows > N_ROWS / 2 for n_rows in shuffles)


@pytest.mark.parametrize("n_blocks", [1, key_sets.SCREEN_BLOCKS])
@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_occurrence_counts_are_exact_regardless_of_filter_saturation(
    table, monkeypatch, rows, n_blocks
):
    monkeypatch.setattr(key_sets, "SCREEN_BLOCKS", n_blocks)
    expected = [(*row, count) for row, count in Counter(rows).items()]
    assert_rows(
        count_row_occurrences(table("id long, label string", rows), key="id"), expected
    )


def test_change_set_shuffles_unchanged_rows_only_as_hashes(spark):
    old_df = materialize(
        spark.range(N_ROWS).selectExpr("id", "'a' AS x", "string(NULL) AS y")
    )
    new_df = materialize(
        old_df.selectExpr("id", "if(id = 5, y, x) AS x", "if(id = 5, x, y) AS y")
    )
    with settings(spark, NO_BROADCASTS):
        changes_df = compute_change_set(old_df, new_df, "id")
        with recorded_shuffles(spark) as shuffles:
            assert_rows(changes_df, [(5, "update", "x,y", None, "a")])
    assert shuffles == [1, 1]


def test_change_set_compares_full_rows_for_duplicate_and_null_keys(table):
    df = table(
        "id long, x string", [(1, "a"), (1, "b"), (None, "c"), (0, "d"), (2, "e")]
    )
    assert_rows(
        compute_change_set(df, df, "id").drop("changed_columns"),
        [
            (1, "update", "a"),
            (1, "update", "b"),
            (None, "insert", "c"),
            (None, "delete", None),
        ],
    )


def get_compression_codecs(df) -> set[str]:
    footers = [parquet.read_metadata(path) for path in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_unify_tables_deduplicates_sales_without_full_shuffle(spark, folder):
    with recorded_shuffles(spark) as shuffles:
        assert len(cleaning.unify_tables(spark, folder).collect()) == N_ROWS
    assert shuffles and count_full_shuffles(shuffles) == 0


def test_series_fill_uses_one_full_shuffle(spark, folder):
    with recorded_shuffles(spark) as shuffles:
        assert len(cleaning.sales_series_carry_fill(spark, folder).collect()) == N_ROWS
    assert count_full_shuffles(shuffles) == 1


def test_distinct_count_parallelism_scales_with_value_count(spark, monkeypatch):
    monkeypatch.setattr(distinct_values, "VALUES_PER_TASK", 1_000)
    amount_expr = "CASE id % 4 WHEN 0 THEN 0D WHEN 1 THEN -0D WHEN 2 THEN double(id) END AS amount"
    df = spark.range(N_ROWS, numPartitions=3).selectExpr(
        "id", amount_expr, "'TEA' AS `a.b`"
    )
    expected = {"id": N_ROWS, "amount": N_ROWS // 4 + 1, "a.b": 1}
    profile = content_profile(df)
    assert ", 19), REPARTITION_BY_NUM" in last_plan(spark)
    assert_rows(profile.select("column_name", "n_distinct"), expected.items())
    assert "Expand" not in last_plan(spark)


def test_final_clean_writes_zstd_table_without_full_shuffle(spark, folder):
    with recorded_shuffles(spark) as shuffles:
        cleaned_df = cleaning.final_clean(spark, folder)
    assert count_full_shuffles(shuffles) == 0 and get_compression_codecs(
        cleaned_df
    ) == {"ZSTD"}


def test_cleaned_sales_are_profiled_without_full_shuffle(spark, folder):
    with recorded_shuffles(spark) as shuffles:
        report = quality.clean_quality_report(spark, folder)
    assert shuffles and count_full_shuffles(shuffles) == 0
    assert_rows(
        report.filter("column_name = 'id'").select("n_rows", "n_duplicates"),
        [(N_ROWS, 0)],
    )


def test_quality_report_does_not_materialize_or_shuffle_full_tables(
    spark, tmp_path, monkeypatch
):
    transactions = [(day(1 + n % 5).isoformat(), n // 5, n % 7) for n in range(N_ROWS)]
    sales = [
        (n, date, store, "TEA", 1.0, 0)
        for n, (date, store, _) in enumerate(transactions)
    ]
    sales += sales[::64] * 2
    transactions += [
        ("2015-1-1", 0, 0),
        ("2015-01-01", 1, 99),
        ("2015-01-04", 0, None),
        (None, 2, 50),
    ]
    folder = write_tables(
        tmp_path, {**TINY_TABLES, SALES: sales, TRANSACTIONS: transactions}
    )
    materialized_counts = []

    def spy_materialize(df, **options):
        materialized_df = materialize(df, **options)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(catalog, "_SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(duplicates, "materialize", spy_materialize)
    with recorded_shuffles(spark) as shuffles:
        report = quality.clean_quality_report(spark, folder)
    assert (
        materialized_counts
        and shuffles
        and count_full_shuffles(materialized_counts)
        == count_full_shuffles(shuffles)
        == 0
    )
    assert_matches_sql(report, folder, quality_sql.CLEAN_QUALITY_REPORT)


def test_triplicate_keys_cause_no_false_positives_for_adjacent_keys(table):
    triplicate_keys = [64 * (offset - 32) + offset for offset in range(64)]
    duplicate_keys = [key ^ 5 for key in triplicate_keys[::2]]
    df = table(
        "id long",
        [
            (key,)
            for key in [*range(-2048, 2048), *triplicate_keys * 2, *duplicate_keys]
        ],
    )
    matched_df = key_sets.KeyFilter.of(key_sets.find_duplicate_keys(df, "id")).caught(
        df, "id"
    )
    assert_rows(
        matched_df, [(key,) for key in triplicate_keys * 3 + duplicate_keys * 2]
    )
