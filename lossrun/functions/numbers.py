"""Numeric expressions that use null as the only missing value.

Spark sorts NaN above every number and propagates it through sums, so doubles pass through
``finite`` before they are compared or aggregated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Matches an ASCII decimal number. Spark's cast also accepts strings such as "1d" and "Infinity".
DECIMAL_NUMBER_PATTERN = (
    r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
)


def column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, column(value))


def parse_number(text: ColumnLike) -> Column:
    """Parse a string as a finite double, returning null if it is invalid."""
    return finite(
        F.when(
            column(text).rlike(DECIMAL_NUMBER_PATTERN), column(text).try_cast("double")
        )
    )


def clip_lower(value: ColumnLike, lower_bound: float) -> Column:
    """Clip values below ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(column(value) < lower_bound, lower_bound).otherwise(column(value))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def holds(condition: ColumnLike) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(value: ColumnLike) -> Column:
    return F.coalesce(value, F.lit(0))


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(100.0 * column(numerator), denominator)


def logistic(log_odds: ColumnLike) -> Column:
    return 1.0 / (1.0 + F.exp(-column(log_odds)))


def log_logistic(log_odds: ColumnLike) -> Column:
    """Compute ``ln(logistic(x))``, numerically stable even if the probability rounds to 0 or 1."""
    return F.least(log_odds, F.lit(0.0)) - F.log1p(F.exp(-F.abs(log_odds)))
