import contextlib
import datetime
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from salesloom.functions.amounts import sum_amounts, percent, ratio, relative_change
from salesloom.functions.csv_text import (
    split_fields,
    to_boolean,
    to_integer,
    to_number,
    unquote,
)
from salesloom.functions.dates import infer_date, parse_date
from salesloom.functions.statistics import correlation, weighted_mean

MARCH_7 = datetime.date(2015, 3, 7)


@pytest.fixture
def evaluate(table):
    """Apply a column expression to strings and return the results keyed by input string."""

    def apply_expression(expression, texts):
        df = table("text string", [(text,) for text in texts])
        return dict(df.select("text", expression(col("text"))).collect())

    return apply_expression


def test_parse_date_accepts_only_complete_valid_hyphenated_dates(evaluate):
    invalid = [
        *[
            None,
            "",
            "junk",
            "2015",
            "2015-03",
            "2015-02-29",
            "2015-13-01",
            "0000-01-01",
        ],
        *[
            " 2015-03-07",
            "2015-03-07\n",
            "2015-03-07 00:00:00",
            "2015-03-07T",
            "+2015-03-07",
        ],
        *["12015-03-07", "15-03-07", "2015-003-07", "2015/03/07", "２０１５-03-07"],
    ]
    expected = {
        "2015-03-07": MARCH_7,
        "2015-3-7": MARCH_7,
        "2016-02-29": datetime.date(2016, 2, 29),
        "0001-1-1": datetime.date.min,
        **dict.fromkeys(invalid),
    }
    assert evaluate(parse_date, expected) == expected


def test_parse_date_matches_regex_parser_on_mutated_dates(evaluate):
    def parse_with_regex(text):
        match = re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
        with contextlib.suppress(ValueError):
            return datetime.date(*map(int, match.groups())) if match else None

    def mutate(text):
        for index in range(len(text) + 1):
            for char in ["", *"0139-+ T:Z\t\n\0\x7f\xa0"]:
                yield text[:index] + char + text[index:]
                yield text[:index] + char + text[index + 1 :]

    texts = {text for variant in mutate("2015-3-07") for text in mutate(variant)}
    assert evaluate(parse_date, texts) == {
        text: parse_with_regex(text) for text in texts
    }


def test_inferred_dates_are_year_first_or_day_first(evaluate):
    expected = {
        **dict.fromkeys(
            ["2015-3-7", "2015/03/07", "2015.3.07", "07/03/2015", "7-3-2015"], MARCH_7
        ),
        **dict.fromkeys(
            ["03/31/2015", "07/03-2015", "7/3/15", "07.03.2015 ", "30.02.2015", None]
        ),
    }
    assert evaluate(infer_date, expected) == expected


def test_sum_amounts_is_exact_and_order_independent(table):
    rng = random.Random(1)
    amounts = [round(rng.uniform(0, 1e4), 5) for _ in range(2_000)]
    rows = [(sign * amount,) for amount in amounts for sign in (1, -1)] + [
        (0.1,),
        (0.2,),
    ]
    rng.shuffle(rows)
    for n_partitions in (1, 7):
        total = (
            table("x double", rows)
            .repartition(n_partitions)
            .agg(sum_amounts("x"))
            .first()[0]
        )
        assert total == 0.3


@pytest.mark.parametrize("amount", [1e-12, 0.1234567891, 1e200])
def test_sum_amounts_preserves_float_precision_for_edge_cases(table, amount):
    total = (
        table("x double", [(amount,), (amount,), (None,)])
        .agg(sum_amounts("x"))
        .first()[0]
    )
    assert total == pytest.approx(2 * amount, rel=1e-15, abs=0)


def test_rounds_half_away_from_zero_and_returns_null_on_division_by_zero(table):
    df = table(
        "a double, b double", [(1.1, 35.2), (-1.1, 35.2), (8.03, 8.0), (1.0, 0.0)]
    )
    change_pct = F.round(relative_change("a", "b", per=100), 2)
    assert df.select(percent("a", "b"), change_pct).collect() == [
        (3.13, -96.88),
        (-3.13, -103.13),
        (100.38, 0.38),
        (None, None),
    ]
    assert df.select(ratio("a", "b")).collect()[-1] == (None,)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 5), (None, 9), (4, 6)], pytest.approx(0.891042, abs=1e-6)),
        ([(1, 2), (1, 3)], None),
        ([(1, 2), (1, 3), (5, None)], None),
        ([(0.1 + 0.2, 2), (0.3, 3)], None),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_correlation_requires_nonzero_variance_in_both_columns(table, pairs, expected):
    assert (
        table("x double, y long", pairs).agg(correlation("x", "y")).first()[0]
        == expected
    )


def test_weighted_mean_ignores_nulls(table):
    df = table("price double, n long", [(10.0, 3), (20.0, 1), (None, 50)])
    assert df.agg(weighted_mean(col("price"), col("n"))).first()[0] == 12.5


def test_split_fields_validates_quoting_and_field_count(evaluate):
    expected = {
        "a, b ,": ["a", " b ", None],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', None],
        '"""",",",x': ['"', ",", "x"],
        **dict.fromkeys(["a,b", "a,b,c,d", 'a,"b,c', 'a,b"b,c', 'a,"b"b,c', None]),
    }
    assert (
        evaluate(lambda line: transform(split_fields(line, 3), unquote), expected)
        == expected
    )


def test_numbers_and_booleans_are_parsed_strictly(evaluate):
    integers = {
        "7": 7,
        "-07": -7,
        "+7": 7,
        **dict.fromkeys(["7.0", " 7", "1e2", str(2**63)]),
    }
    numbers = {
        "7": 7.0,
        "-.5": -0.5,
        "2.E2": 200.0,
        **dict.fromkeys(["NaN", "1e999", "1f", "."]),
    }
    booleans = {
        "TRUE": True,
        "false": False,
        **dict.fromkeys(["t", "1", "yes", " true"]),
    }
    assert evaluate(to_integer, integers) == integers
    assert evaluate(to_number, numbers) == numbers
    assert evaluate(to_boolean, booleans) == booleans
