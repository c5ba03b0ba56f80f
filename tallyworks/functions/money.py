"""Exact money arithmetic.

Input amounts are doubles, whose sums depend on row order. They are summed as integer cents
instead, which is exact. Individual amounts are ``bigint`` and totals are decimals, because the
sum over a large table can overflow 64 bits. Ratios are rounded from their exact value, so ties
always round correctly.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

SUM_TYPE = "decimal(38, 0)"
# Division with the first type has scale 19, enough to avoid false rounding ties for any divisor
# below 10^15. The second gives scale 12 and is the fallback for totals that overflow the first.
_DIVISION_TYPES = ("decimal(19, 0)", "decimal(26, 0)")
_LOW_BITS = 18


def is_finite(amount: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(amount) < math.inf


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents. Non-finite values become null so aggregates skip them."""
    return F.when(is_finite(amount), F.rint(as_column(amount) * 100).cast("bigint"))


def sum_cents(cents: ColumnOrName) -> Column:
    """Sum individual amounts in cents as ``SUM_TYPE``; null if there are none.

    Decimal aggregation is several times slower than integer aggregation, so the high and low bits
    are summed separately. This supports 10^13 amounts of magnitude below 10^9 without overflow.
    """
    high_sum = F.sum(F.shiftright(cents, _LOW_BITS)).cast("decimal(19, 0)")
    return (
        high_sum * 2**_LOW_BITS + F.sum(as_column(cents).bitwiseAND(2**_LOW_BITS - 1))
    ).cast(SUM_TYPE)


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to an amount of type double."""
    return as_column(cents).cast("double") / 100


def mean_amount(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean amount, rounded to the nearest cent; null if ``count`` is 0."""
    return from_cents(_rounded_ratio(as_column(total_cents), as_column(count), 0))


def percent_change(cents: ColumnOrName, previous_cents: ColumnOrName) -> Column:
    """Return the percent change to two decimals; null if an input is null or the previous value is 0."""
    previous = as_column(previous_cents)
    return (_rounded_ratio(as_column(cents) - previous, previous, 4) * 100).cast(
        "double"
    )


def _rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    ratios = [
        F.try_divide(numerator.try_cast(dtype), denominator.try_cast(dtype))
        for dtype in _DIVISION_TYPES
    ]
    return F.coalesce(*[F.round(ratio, scale) for ratio in ratios])
