"""Generate a reproducible synthetic sales dataset of any size.

Every value is a function of the seed and the row ID, so the output is deterministic regardless of
partitioning or task retries.
"""

from __future__ import annotations

import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, date_add, initcap, lit

from tillhouse.functions.draws import random_choice, draw_integer
from tillhouse.functions.times import date_parts
from tillhouse.schemas import AMOUNT_TYPE
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_format import write_csv, read_success_label

# Standard dataset parameters. A "GB" is a nominal unit of five million sales, not a measured size.
SALES_PER_GB = 5_000_000
SCALES_GB = (1, 10, 100)
SALES_PER_CUSTOMER = 1_000
PRODUCT_COUNT = 10_000
CATEGORIES = ("Electronics", "Clothing", "Food", "Books")
FIRST_DAY = datetime.date(2018, 1, 1)
LAST_DAY = datetime.date(2025, 12, 31)
QUANTITY_RANGE = (1, 9)
CENTS_RANGE = (10_00, 1000_00)
DEFAULT_SEED = 42

# Components of synthetic customer and city names.
_SYLLABLES = (
    "al",
    "bren",
    "cor",
    "da",
    "el",
    "fin",
    "gar",
    "hal",
    "is",
    "jun",
    "kel",
    "lo",
    "mar",
    "nev",
    "os",
)
_CITY_ENDINGS = ("bridge", "field", "ford", "haven", "port", "ton")

_ROWS_PER_TASK = 5_000_000
_SMALLEST_TASK_ROWS = 50_000


def get_sale_count(scale_gb: int) -> int:
    """Return the number of sales for a standard scale. Raise ValueError for any other scale."""
    if scale_gb not in SCALES_GB:
        raise ValueError(f"The scale must be one of {SCALES_GB}, got {scale_gb}.")
    return scale_gb * SALES_PER_GB


def get_customer_count(sale_count: int) -> int:
    """Return the number of customers in a dataset with `sale_count` sales."""
    return max(1, sale_count // SALES_PER_CUSTOMER)


def generate_customers(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers 1 to `count` with synthetic names and cities, which may not be unique."""
    city_suffix = random_choice(col("id"), seed, "city ending", _CITY_ENDINGS)
    return _generate_ids(spark, count).select(
        col("id").alias("customer_id"),
        concat_ws(
            " ",
            _random_word(seed, "given name", 2),
            _random_word(seed, "family name", 3),
        ).alias("customer_name"),
        concat(_random_word(seed, "city", 2), city_suffix).alias("customer_city"),
    )


def generate_products(
    spark: SparkSession, count: int = PRODUCT_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate products 1 to `count`, uniformly distributed across the categories."""
    category = random_choice(col("id"), seed, "category", CATEGORIES)
    return _generate_ids(spark, count).select(
        col("id").alias("product_id"), category.alias("product_category")
    )


def generate_dates(
    spark: SparkSession,
    first: datetime.date = FIRST_DAY,
    last: datetime.date = LAST_DAY,
) -> DataFrame:
    """Generate one row per day from `first` to `last` inclusive, with IDs starting at 1."""
    day = date_add(lit(first), (col("id") - 1).cast("int"))
    return _generate_ids(spark, (last - first).days + 1).select(
        col("id").alias("date_id"), *date_parts(day)
    )


def generate_sales(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate sales 1 to `count` with independent, uniform values and valid foreign keys to the dimensions."""
    random_int = partial(draw_integer, col("id"), seed)
    return _generate_ids(spark, count).select(
        col("id").alias("sale_id"),
        random_int("customer", 1, get_customer_count(count)).alias("customer_id"),
        random_int("product", 1, PRODUCT_COUNT).alias("product_id"),
        random_int("date", 1, (LAST_DAY - FIRST_DAY).days + 1).alias("date_id"),
        random_int("quantity", *QUANTITY_RANGE).cast("int").alias("quantity"),
        (random_int("amount", *CENTS_RANGE).cast("int") * Decimal("0.01"))
        .cast(AMOUNT_TYPE)
        .alias("amount"),
    )


def ensure_dataset(
    spark: SparkSession, root: str, sale_count: int, seed: int = DEFAULT_SEED
) -> str:
    """Write the four source datasets as CSV to a size-specific folder under `root`, and return the folder.

    Datasets that are already complete for this seed are skipped. Partially written datasets are
    rewritten.
    """
    if sale_count < 0:
        raise ValueError(f"The number of sales cannot be negative, got {sale_count}.")
    scale_gb, remainder = divmod(sale_count, SALES_PER_GB)
    folder = f"{root}/{sale_count}-sales" if remainder else f"{root}/{scale_gb}GB"
    datasets = {
        "sales": generate_sales(spark, sale_count, seed),
        "customers": generate_customers(spark, get_customer_count(sale_count), seed),
        "products": generate_products(spark, seed=seed),
        "dates": generate_dates(spark),
    }

    def write_unless_complete(name: str) -> None:
        path = f"{folder}/{name}.csv"
        label = f"seed {seed}"
        if read_success_label(spark, path) != label:
            write_csv(datasets[name], path, label)

    run_concurrently(spark, [partial(write_unless_complete, name) for name in datasets])
    return folder


def _generate_ids(spark: SparkSession, count: int) -> DataFrame:
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _SMALLEST_TASK_ROWS
    )
    return spark.range(
        1, count + 1, numPartitions=max(1, parallelism, count // _ROWS_PER_TASK)
    )


def _random_word(seed: int, stream: str, syllable_count: int) -> Column:
    syllables = (
        random_choice(col("id"), seed, f"{stream} {index}", _SYLLABLES)
        for index in range(syllable_count)
    )
    return initcap(concat(*syllables))
