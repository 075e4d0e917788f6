"""Sums, means and rates.

Reported metrics use decimal arithmetic, so they do not depend on how rows are partitioned.
Spark's ``avg`` is avoided because it rounds decimals to an intermediate scale and averages
integers as doubles. Either can change how a result near a half-cent boundary is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, as_column, or_default

MONEY = "decimal(20,2)"
AVERAGE = "decimal(12,2)"
RATE = "decimal(20,4)"


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, result_type: str
) -> Column:
    """Divide and round half away from zero; null if the denominator is zero.

    Operands must be counts or amounts with at most two decimal places. They are cast to ``MONEY``
    first, because Spark reduces the result's scale when dividing high-precision decimals.
    """
    quotient = F.try_divide(
        as_column(numerator).cast(MONEY), as_column(denominator).cast(MONEY)
    )
    return quotient.cast(result_type)


def rate(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a ratio rounded to four decimal places; null if the denominator is zero."""
    return safe_divide(numerator, denominator, RATE)


def average_per(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``amount / count`` rounded to two decimal places; null if the count is zero."""
    return safe_divide(amount, count, AVERAGE)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return an unrounded ratio for display, with the denominator clamped to at least 1."""
    clamped_denominator = F.greatest(as_column(denominator).cast("double"), F.lit(1.0))
    return or_default(numerator, 0).cast("double") / clamped_denominator


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY``, replacing null with zero."""
    return or_default(amount, 0).cast(MONEY)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum a group's non-null amounts; null if there are none."""
    return F.sum(amount).cast(MONEY)


def sum_money_or_zero(amount: ColumnOrName) -> Column:
    """Sum a group's non-null amounts; zero if there are none."""
    return money_or_zero(F.sum(amount))


def mean(value: ColumnOrName, result_type: str = AVERAGE) -> Column:
    """Average a group's non-null values, rounding only once; null if there are none."""
    return safe_divide(F.sum(value), F.count(value), result_type)
