"""Decimal arithmetic for monetary amounts. Results are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, nullif, try_divide

from tallyhall.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

Number = int | float | Decimal


def decimal_lit(value: Number) -> Column:
    """Return a decimal literal. A float literal would promote the whole expression to double."""
    return lit(Decimal(f"{Decimal(str(value)):f}"))


def percent_of(amount: ColumnOrName, pct: ColumnOrName) -> Column:
    """Return ``pct`` percent of ``amount``, without rounding."""
    return as_column(amount) * as_column(pct) * decimal_lit(0.01)


def round_to_pesos(amount: ColumnOrName) -> Column:
    """Round an amount to whole pesos."""
    return F.round(amount).cast("bigint")


def rounded_quotient(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and round to the nearest integer, returning null if the denominator is zero.

    Spark's decimal division can round to as few as six places, turning 0.4999996 into 0.5 before
    ``round`` is applied. Integer division of twice the numerator avoids this double rounding.
    """
    divisor = nullif(as_column(denominator), lit(0))
    doubled_quotient = call_function("div", as_column(numerator) * 2, divisor)
    return F.round(doubled_quotient * decimal_lit(0.5)).cast("bigint")


def rounded_mean(amount: ColumnOrName) -> Column:
    """Aggregate non-null amounts to their mean, rounded to the nearest integer."""
    return rounded_quotient(F.sum(amount), count(amount))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def unrounded_mean(amount: ColumnOrName) -> Column:
    """Aggregate amounts to their mean as a double, using the exact sum to be order-independent."""
    return safe_divide(F.sum(amount), count(amount))
