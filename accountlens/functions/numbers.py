"""Money arithmetic and number display text.

Display text is rendered from a double with Java's HALF_EVEN decimal formatting, which
for these values gives the same text as rounding the double itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_total(a: Column, b: Column) -> Column:
    """Exact decimal sum of two money columns; NULL when either is NULL."""
    return a + b


def currency(x: Column) -> Column:
    """'$' and the amount with comma thousands separators and two decimals: '$-1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(x.cast("double"), 2))


def one_decimal(x: Column) -> Column:
    """The value as a double with one decimal and no separators: '12.2'."""
    return F.regexp_replace(F.format_number(x.cast("double"), 1), ",", "")


def whole_number(x: Column) -> Column:
    """The value as a double rounded to a whole number, ties to even, with separators."""
    return F.format_number(x.cast("double"), 0)


def mean_2dp(total: Column, count: Column) -> Column:
    """Exact mean rounded half away from zero to two places, as decimal(10,2).

    The quotient is taken over decimals with 18 fractional digits, so rounding it to two
    places equals rounding the exact fraction for any count below 10^16.
    """
    quotient = F.try_divide(total.cast("decimal(20,0)"), count.cast("decimal(20,0)"))
    return F.round(quotient, 2).try_cast("decimal(10,2)")


def ratio_4dp(part: Column, whole: Column) -> Column:
    """part / whole rounded half away from zero to four places; NULL when whole is 0 or NULL.

    Both sides are widened so the quotient keeps 18 fractional digits; for amounts in
    cents below 10^14 that cannot move a value across a rounding boundary, so the result
    equals rounding the exact fraction.
    """
    quotient = F.try_divide(part.cast("decimal(20,2)"), whole.cast("decimal(20,2)"))
    return F.round(quotient, 4).try_cast("decimal(10,4)")
