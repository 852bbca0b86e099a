"""Strict date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    instr,
    lit,
    make_date,
    month,
    regexp_replace,
    when,
    year,
)

_YEAR = "[0-9]{4}"
_MONTH_OR_DAY = "[0-9]{1,2}"
_YEAR_FIRST = rf"\A({_YEAR})([-/.])({_MONTH_OR_DAY})\2({_MONTH_OR_DAY})\z"
_DAY_FIRST = rf"\A({_MONTH_OR_DAY})([-/.])({_MONTH_OR_DAY})\2({_YEAR})\z"


def parse_date(text: Column) -> Column:
    """Parse the entire string as a `yyyy-M-d` date, or return null if invalid.

    Spark's cast does the parsing and rejects invalid dates. The extra checks, at a third of the
    cost of a regex, reject what the cast tolerates: a sign, a longer year, year 0, surrounding
    spaces and a time component. The appended `T` is only valid after a day, so `yyyy-M` fails.
    """
    is_strict_format = (
        (instr(text, "-") == 5)
        & (text >= "0001")
        & ~(text.contains(" ") | text.contains("T"))
    )
    return when(is_strict_format, concat(text, lit("T")).try_cast("date"))


def infer_date(text: Column) -> Column:
    """Parse a year-month-day or day-month-year date, or return null if invalid.

    The separator may be a hyphen, slash or dot, but both separators must match. Month-first
    formats are not supported, so `07/03/2015` is 7 March.
    """
    hyphenated = regexp_replace(text, _YEAR_FIRST, "$1-$3-$4")
    year_first = regexp_replace(hyphenated, _DAY_FIRST, "$4-$3-$1")
    return coalesce(parse_date(text), parse_date(year_first))


def year_and_month(date_col: str = "date") -> tuple[Column, Column]:
    """Return grouping keys named `year` and `month`."""
    return year(date_col).cast("long").alias("year"), month(date_col).cast(
        "long"
    ).alias("month")


def year_month_key(date_col: str = "date") -> Column:
    """Return an integer `yyyyMM` key such as 201503, or 0 for a null date."""
    return coalesce(year(date_col) * 100 + month(date_col), lit(0))


def within_years(start_year: int, end_year: int, date_col: str = "date") -> Column:
    """Build an inclusive year-range filter, using date bounds to allow predicate pushdown."""
    start = make_date(lit(start_year), lit(1), lit(1))
    end = make_date(lit(end_year), lit(12), lit(31))
    return col(date_col).between(start, end)
