"""Numeric column expressions for returns and monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, product, try_divide, when

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"
TRADING_DAYS_PER_YEAR = 252

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite; Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it is invalid.

    A plain cast would also accept Java literals such as ``5d``.
    """
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def return_between(start_twr: Column, end_twr: Column) -> Column:
    """Compute the period return between two cumulative returns; null after a total loss."""
    return try_divide(1 + end_twr, 1 + start_twr) - 1


def growth(return_col: str) -> Column:
    """Aggregate returns into a growth factor, the product of ``1 + return``."""
    return product(1 + col(return_col))


def compound_returns(return_col: str) -> Column:
    """Aggregate returns into a single compounded return."""
    return growth(return_col) - 1


def annualise_volatility(daily_stddev: Column) -> Column:
    """Annualise the standard deviation of trading-day returns."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def zero_amount() -> Column:
    """Return a zero literal cast to ``MONEY_TYPE`` to avoid widening the type of other amounts."""
    return lit(0).cast(MONEY_TYPE)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
