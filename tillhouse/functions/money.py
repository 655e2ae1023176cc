"""Exact monetary sums that return zero instead of null for empty or all-null input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, shiftright

from tillhouse.functions.numbers import as_column
from tillhouse.schemas import TOTAL_TYPE

# An amount is below 2^40 cents. With high and low bits summed separately, 2^43 amounts cannot overflow a long.
_HALF_BITS = 20


def sum_amounts(amount: Column | str = "amount", times: Column | int = 1) -> Column:
    """The sum of single amounts, which are decimal(12,2), each counted `times` times.

    Spark adds decimals in a wide buffer that it has to convert for every row. Adding whole cents as
    longs is just as exact and makes a scan with a sum about a third faster.
    """
    cents = rint(as_column(amount).cast("double") * 100).cast("long")
    bit_halves = shiftright(cents, _HALF_BITS), cents.bitwiseAND(2**_HALF_BITS - 1)
    high_sum, low_sum = (
        F.sum(half * times).cast("decimal(19,0)") for half in bit_halves
    )
    return _total_or_zero((high_sum * 2**_HALF_BITS + low_sum) * Decimal("0.01"))


def sum_totals(total: Column | str) -> Column:
    """Sum pre-aggregated totals, which may exceed the range of an individual amount."""
    return _total_or_zero(F.sum(total))


def _total_or_zero(total: Column) -> Column:
    return coalesce(total, lit(0)).cast(TOTAL_TYPE)
