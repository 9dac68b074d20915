"""Aggregates and ratios with the null handling that reports expect."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide


def total(column: Column | str) -> Column:
    """Sum the column in its own numeric type, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def rounded_sum(column: Column | str) -> Column:
    """Sum a double column, rounding to two decimals to mask floating-point differences due to summation order."""
    return F.round(total(column), 2)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def _to_double(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("double")
