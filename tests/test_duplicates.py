import random
from collections import Counter

import pytest
from salesloom.operators.duplicates import (
    count_row_occurrences,
    deduplicate_rows,
    first_per_key,
    last_per_key,
)
from salesloom.runtime.scratch import materialize
from tests.comparison import assert_rows
from tests.sessions import executed_plan, recorded_scans


def _mixed_rows():
    rng = random.Random(3)
    keys = [None, 0, -(2**63), 2**63 - 1, *range(-130, 130)]
    return [(rng.choice(keys), rng.choice(["a", "a", None])) for _ in range(500)]


CASES = {
    "empty": [],
    "all unique": [(key, "a") for key in range(200)],
    "pairs": [(key, "a") for key in [*range(200), 0, 63, 64]],
    "three copies": [(key, "a") for key in [1, 2, 2, 2, 3]],
    "a pair beside three copies": [(key, "a") for key in [1, 1, 2, 2, 2, 3]],
    "same key with different content": [(1, "a"), (1, "b"), (None, "a"), (0, "a")],
    "mixed": _mixed_rows(),
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_counts_row_occurrences(table, rows):
    expected = [(*row, count) for row, count in Counter(rows).items()]
    assert_rows(count_row_occurrences(table("id long, label string", rows)), expected)


@pytest.mark.parametrize("reused", [False, True])
def test_deduplicates_in_single_pass_without_broadcast(spark, table, reused):
    df = materialize(table("id long, label string", CASES["mixed"]))
    with recorded_scans(spark) as scans:
        deduplicated_df = deduplicate_rows(df, reused=reused)
        assert "Broadcast" not in executed_plan(deduplicated_df)
    assert scans == [{"id", "label"}] * (1 + reused)
    assert_rows(deduplicated_df, set(CASES["mixed"]))


def test_keeps_first_occurrence_in_file_order(table):
    df = table(
        "line long, label string", [(3, "a"), (1, "a"), (4, None), (2, None), (5, "b")]
    )
    assert_rows(deduplicate_rows(df, "line"), [(1, "a"), (2, None), (5, "b")])


def test_first_and_last_per_key_preserve_entire_rows(table):
    df = table(
        "key string, at long, tie long, label string",
        [("a", 1, 2, "x"), ("a", 1, 1, None), ("a", 2, 0, None), (None, 5, 5, "y")],
    )
    assert_rows(
        first_per_key(df, ["key"], ["at", "tie"]),
        [("a", 1, 1, None), (None, 5, 5, "y")],
    )
    assert_rows(
        last_per_key(df, ["key"], ["at", "tie"]), [("a", 2, 0, None), (None, 5, 5, "y")]
    )


def test_supports_special_characters_in_column_names(table):
    df = table("`line no.` long, `unit.price` double", [(2, 1.5), (1, 1.5)])
    assert_rows(deduplicate_rows(df, "line no."), [(1, 1.5)])
    last_df = last_per_key(df, ["unit.price"], ["line no."])
    assert last_df.columns == df.columns
    assert_rows(last_df, [(2, 1.5)])
