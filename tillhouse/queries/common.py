"""Base DataFrames and SQL fragments shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.denormalize import loadable_sales, matched_sales
from tillhouse.plans.loads import YEARLY_STORAGE, full_load
from tillhouse.schemas import SALE_COLUMNS, WIDE_COLUMNS
from tillhouse.sources.inputs import open_source, read_source
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import StorageSpec, Table


def loaded_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows a full load would write, computed directly from the inputs."""
    return loadable_sales(*read_source(spark, folder))


def sales_without_customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return `loaded_sales` without the customer name and city, which are expensive to join."""
    return matched_sales(*read_source(spark, folder))


def loaded_table(
    spark: SparkSession, folder: str, storage: StorageSpec = YEARLY_STORAGE
) -> Table:
    """Run a full load of the inputs into a new wide table in a scratch folder and return the table."""
    target = f"{create_scratch_folder(spark)}/sales"
    full_load(open_source(spark, folder), target, storage=storage)
    return Table(spark, target)


SALE_COLUMNS_SQL = ", ".join(SALE_COLUMNS)
WIDE_COLUMNS_SQL = ", ".join(WIDE_COLUMNS)

IS_VALID_SQL = """coalesce(sale_id >= 0 AND customer_id >= 0 AND product_id >= 0 AND date_id >= 0
    AND quantity BETWEEN 0 AND 65535 AND amount IS NOT NULL, false)"""

INNER_JOINS_SQL = "JOIN customer_dim USING (customer_id) JOIN product_dim USING (product_id) JOIN date_dim USING (date_id)"
LEFT_JOINS_SQL = INNER_JOINS_SQL.replace("JOIN", "LEFT JOIN")

LOADED_CTE = f"loaded AS (SELECT {WIDE_COLUMNS_SQL} FROM sale_facts {INNER_JOINS_SQL} WHERE {IS_VALID_SQL})"

VERSIONS_CTE = f"""{LOADED_CTE},
accepted AS (SELECT {WIDE_COLUMNS_SQL}, issued_at, update_id, batch_no FROM sale_updates {INNER_JOINS_SQL} WHERE {IS_VALID_SQL}),
versions AS (FROM accepted UNION ALL BY NAME FROM loaded),
current_versions AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY issued_at DESC NULLS LAST, update_id DESC) = 1
)"""
