"""Fixed-point arithmetic for monetary amounts stored as doubles.

Floating-point sums depend on row order, so equal totals might not compare equal and a refund
might not cancel its sale. Amounts are therefore scaled to integer units, which doubles sum
exactly up to about 45 billion in currency. Larger totals and higher-precision amounts fall back
to ordinary floating-point accuracy, where a decimal type would overflow or truncate.

Division by zero always returns null.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, when, zeroifnull

# Amounts have up to five decimal places, and a median may fall halfway between two amounts.
_SCALE_FACTOR = 200_000.0


def _to_scaled_units(amount: Column | str) -> Column:
    amount = col(amount) if isinstance(amount, str) else amount
    scaled = amount * _SCALE_FACTOR
    rounded = rint(scaled)
    return when(rounded / _SCALE_FACTOR == amount, rounded).otherwise(scaled)


def sum_amounts(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum the non-null amounts in a group or window, returning null if there are none."""
    scaled_sum = F.sum(_to_scaled_units(amount))
    return (scaled_sum if window is None else scaled_sum.over(window)) / _SCALE_FACTOR


def add_amount(total: Column | str, amount: Column | str, times: str) -> Column:
    """Return `total + amount * times`, treating a null total as 0."""
    return (
        zeroifnull(_to_scaled_units(total)) + _to_scaled_units(amount) * col(times)
    ) / _SCALE_FACTOR


def ratio(amount: Column | str, divisor: Column | str) -> Column:
    return try_divide(_to_scaled_units(amount), _to_scaled_units(divisor))


def percent(amount: Column | str, total: Column | str) -> Column:
    """Return `amount` as a percentage of `total`, rounded half away from zero to two decimals."""
    return F.round(
        try_divide(100 * _to_scaled_units(amount), _to_scaled_units(total)), 2
    )


def relative_change(value: Column | str, base: Column | str, per: int = 1) -> Column:
    """Return the unrounded fractional change from `base` to `value`; `per=100` gives percent."""
    base_units = _to_scaled_units(base)
    return try_divide(per * (_to_scaled_units(value) - base_units), base_units)
