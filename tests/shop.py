"""Shared test helpers and a synthetic shop dataset small enough to verify by hand."""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id

from tillhouse.schemas import (
    CUSTOMERS_SCHEMA,
    DATES_SCHEMA,
    INPUT_SCHEMAS,
    PRODUCTS_SCHEMA,
    SALES_SCHEMA,
)
from tillhouse.sources import files
from tillhouse.sources.inputs import Dimensions, Source, create_inline_table

CUSTOMER_ROWS = [
    (1, "Ada", "Northport"),
    (2, "Bo, Jr.", "Southport"),
    (3, "Cy", "Northport"),
]
PRODUCT_ROWS = [(1, "Books"), (2, "Food")]
DATE_ROWS = [
    (790, 2020, 2),
    (1826, 2022, 12),
    (1827, 2023, 1),
    (1858, 2023, 2),
    (2922, 2025, 12),
]

UNKNOWN_CUSTOMER = (6, 99, 1, 1827, 1, "10.00")
NEGATIVE_QUANTITY = (7, 1, 1, 1827, -1, "20.00")
SALE_ROWS = [
    (1, 1, 1, 790, 1, "100.00"),
    (2, 2, 2, 1826, 2, "400.00"),
    (3, 2, 1, 1827, 3, "600.00"),
    (4, 3, 2, 1858, 9, "600.00"),
    (5, 1, 2, 2922, 1, "1000.00"),
    UNKNOWN_CUSTOMER,
    NEGATIVE_QUANTITY,
]


def from_epoch(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def with_decimal_amounts(rows: Sequence[tuple]) -> list[tuple]:
    """Convert each row's last value, the amount, from a string to a Decimal, preserving nulls."""
    return [(*row[:-1], None if row[-1] is None else Decimal(row[-1])) for row in rows]


def source(
    spark: SparkSession,
    sales: Sequence[tuple] = SALE_ROWS,
    customers: Sequence[tuple] = CUSTOMER_ROWS,
) -> Source:
    dimensions = zip(
        (customers, PRODUCT_ROWS, DATE_ROWS),
        (CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA, DATES_SCHEMA),
    )
    return Source(
        create_inline_table(spark, with_decimal_amounts(sales), SALES_SCHEMA),
        Dimensions(
            *(create_inline_table(spark, rows, schema) for rows, schema in dimensions)
        ),
    )


def make_updates(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a sale updates DataFrame from rows of (update_id, batch_no, issued_at, the six sale columns)."""
    return create_inline_table(
        spark, with_decimal_amounts(rows), INPUT_SCHEMAS["sale_updates"]
    )


def write_legacy_exports(folder: Path) -> None:
    """Write the shop dataset as CSV files, some with legacy, reordered or extra columns."""
    exports = {
        "sales.csv": [SALES_SCHEMA.names, *SALE_ROWS],
        "customers.csv/1.csv": [CUSTOMERS_SCHEMA.names, CUSTOMER_ROWS[0]],
        "customers.csv/2.csv": [
            ("city", "full_name", "customer_id"),
            *(row[::-1] for row in CUSTOMER_ROWS[1:]),
        ],
        "products.csv": [
            ("product_id", "category", "colour"),
            *((*row, "red") for row in PRODUCT_ROWS),
        ],
        "dates.csv": [DATES_SCHEMA.names, *DATE_ROWS],
    }
    (folder / "customers.csv").mkdir(parents=True)
    for name, rows in exports.items():
        with (folder / name).open("w", newline="") as file:
            csv.writer(file).writerows(rows)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add an assertion that fails every task evaluating the DataFrame's rows."""
    return df.repartition(2).filter(
        assert_true(spark_partition_id() < 0, "planted failure").isNull()
    )


@contextmanager
def crash_before_publishing(table_path: str, after: int = 0) -> Iterator[None]:
    """Allow `after` more commits to a table, then fail between writing the data and publishing the version."""
    original_publish = files.publish_text
    allowed_commits = iter(range(after))

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> bool:
        if (
            path.startswith((f"{table_path}/_versions", f"{table_path}/_SUCCESS"))
            and next(allowed_commits, None) is None
        ):
            raise OSError("planted failure")
        return original_publish(spark, path, text)

    with mock.patch.object(files, "publish_text", publish_or_fail):
        yield


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
