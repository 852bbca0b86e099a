"""Strict parsing of CSV lines in a string column.

Spark's `from_csv` repairs stray quotes and accepts `NaN` or padded numbers. These expressions
return null for any malformed input so that it can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

# Possessive quantifiers keep matching linear on very long lines.
_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column, n_fields: int) -> Column:
    """Split a line, preserving quotes. Return null unless it has `n_fields` well-formed fields."""
    plain_fields = split(line, ",")
    is_well_formed = line.rlike(rf"\A{','.join([_FIELD] * n_fields)}\z")
    matched_fields = regexp_extract_all(concat(line, lit(",")), lit(f"{_FIELD},"), 1)
    return when(line.contains('"'), when(is_well_formed, matched_fields)).when(
        size(plain_fields) == n_fields, plain_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field. Empty fields, quoted or not, become null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def to_integer(text: Column) -> Column:
    """Parse the entire string as a 64-bit integer, or return null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def to_number(text: Column) -> Column:
    """Parse the entire string as a finite decimal number, or return null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def to_boolean(text: Column) -> Column:
    """Parse `true` or `false` case-insensitively, or return null if invalid."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))
