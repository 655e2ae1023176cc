"""Validate sales against the warehouse's non-null and unsigned column types.

Spark has no unsigned integers and reads every file column as nullable, so the constraints are predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from tillhouse.errors import SourceError
from tillhouse.schemas import SALE_COLUMNS, UPPER_LIMITS

UNSIGNED_COLUMNS = ("sale_id", "customer_id", "product_id", "date_id", "quantity")


def is_conforming() -> Column:
    """Return a non-null predicate for the type constraints. Every condition supports Parquet pushdown."""
    not_null_checks = [f"{name} IS NOT NULL" for name in SALE_COLUMNS]
    unsigned_checks = [f"{name} >= 0" for name in UNSIGNED_COLUMNS]
    return expr(
        " AND ".join(
            [
                *not_null_checks,
                *unsigned_checks,
                f"quantity <= {UPPER_LIMITS['quantity']}",
            ]
        )
    )


def type_violations(sales: DataFrame) -> DataFrame:
    """Return one row per distinct sale and invalid column, with the `problem` and the row count in `copies`."""
    invalid_sales = (
        sales.filter(~is_conforming())
        .groupBy(*SALE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    violations = invalid_sales.select(
        "sale_id", inline(array(*map(_violation_struct, SALE_COLUMNS))), "copies"
    )
    return violations.filter(col("problem").isNotNull())


def require_conforming(sales: DataFrame) -> None:
    """Raise `SourceError` if any sale violates the type constraints."""
    invalid_row = sales.filter(~is_conforming()).first()
    if invalid_row is not None:
        raise SourceError(
            f"A sale does not fit the warehouse's types: {invalid_row.asDict()}"
        )


def _violation_struct(name: str) -> Column:
    value = col(name)
    violation = when(value.isNull(), "null")
    if name in UNSIGNED_COLUMNS:
        violation = violation.when(value < 0, "negative")
    if name in UPPER_LIMITS:
        violation = violation.when(value > UPPER_LIMITS[name], "too_large")
    return struct(
        lit(name).alias("column_name"),
        violation.alias("problem"),
        value.cast("long").alias("bad_value"),
    )
