"""Numeric expressions that behave the same with and without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, try_divide, when

_NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check that the value is finite and greater than zero."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles, returning null for a zero divisor. Decimal division would lose precision."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    floored_dividend = as_column(dividend) - pmod(dividend, lit(divisor))
    return call_function("div", floored_dividend, lit(divisor))


def ceil_div(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards positive infinity."""
    return floor_div(as_column(dividend) + (divisor - 1), divisor)


def parse_number(text: Column) -> Column:
    """Parse a string in decimal or scientific notation as a double; return null for anything else."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_metric_value(text: Column) -> Column:
    """Parse a metric sample (a number, `NaN`, `+Inf` or `-Inf`) as a double; return null for anything else."""
    return when(text.isin("NaN", "+Inf", "-Inf"), text.try_cast("double")).otherwise(
        parse_number(text)
    )
