"""Exact monetary arithmetic. Amounts stay decimal, so results do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY

_OPERAND_TYPE = "decimal(30,2)"


def total(amount: Column | str) -> Column:
    """Sum an amount and cast it to ``MONEY``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a numeric column without casting it, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient rounded half away from zero to two decimal places, or null if the denominator is 0.

    Spark rounds high-precision decimal quotients to six places, which can turn 0.0049999 into 0.005. Truncating the
    quotient to three places first makes the division exact and avoids double rounding. Both operands may have up to
    two decimal places.
    """
    dividend = numerator.cast(_OPERAND_TYPE)
    divisor = denominator.cast(_OPERAND_TYPE)
    remainder = F.try_mod(dividend, divisor * F.expr("0.001"))
    return F.round(F.try_divide(dividend - remainder, divisor), 2).cast(MONEY)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimal places, or null if ``whole`` is null or 0."""
    return rounded_ratio(part.cast(_OPERAND_TYPE) * 100, whole)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to two decimal places, or null if ``previous`` is null or 0."""
    return percentage(current - previous, previous)
