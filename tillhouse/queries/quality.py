"""Data quality checks on raw sales: invalid rows, unmatched keys and data skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import audit, estimates
from tillhouse.operators.conform import type_violations
from tillhouse.operators.sampling import exact_sample
from tillhouse.plans.loads import store_conforming
from tillhouse.queries.common import IS_VALID_SQL
from tillhouse.sources.inputs import read_input, read_source
from tillhouse.sources.scratch import create_scratch_folder


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and rejected sales separately, and return all column type violations."""
    table = store_conforming(
        read_input(spark, folder, "sale_facts"), f"{create_scratch_folder(spark)}/sales"
    )
    return type_violations(table.rejected())


CONFORM_TYPES_SQL = """
WITH cells AS (
    SELECT sale_id,
           unnest(['sale_id', 'customer_id', 'product_id', 'date_id', 'quantity', 'amount']) AS column_name,
           unnest([sale_id, customer_id, product_id, date_id, quantity, (amount * 0)::BIGINT]) AS bad_value
    FROM sale_facts
)
SELECT sale_id, column_name,
       CASE WHEN bad_value IS NULL THEN 'null' WHEN bad_value < 0 THEN 'negative' ELSE 'too_large' END AS problem,
       bad_value, count(*) AS copies
FROM cells WHERE bad_value IS NULL OR bad_value < 0 OR (column_name = 'quantity' AND bad_value > 65535)
GROUP BY ALL
"""


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile source row counts and amounts by year and load outcome: loaded, invalid or unmatched."""
    return audit.reconcile_load(*read_source(spark, folder))


LOAD_RECONCILIATION_SQL = f"""
SELECT year,
       CASE WHEN NOT {IS_VALID_SQL} THEN 'invalid'
            WHEN customer_id NOT IN (SELECT customer_id FROM customer_dim) THEN 'unknown_customer'
            WHEN product_id NOT IN (SELECT product_id FROM product_dim) THEN 'unknown_product'
            WHEN year IS NULL THEN 'unknown_date' ELSE 'loaded' END AS outcome,
       count(*) AS row_count, count(DISTINCT sale_id) AS distinct_sales, coalesce(sum(amount), 0) AS total_amount
FROM sale_facts LEFT JOIN date_dim USING (date_id) GROUP BY 1, 2
"""


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in sales or updates that are missing from the dimensions, with the affected revenue."""
    facts, dimensions = read_source(spark, folder)
    return audit.orphan_keys(
        facts, read_input(spark, folder, "sale_updates"), dimensions
    )


ORPHAN_KEYS_SQL = """
WITH sales AS (FROM sale_facts UNION ALL BY NAME FROM sale_updates),
orphans AS (
    SELECT 'customer' AS dimension, customer_id AS missing_id, update_id, amount
    FROM sales ANTI JOIN customer_dim USING (customer_id)
    UNION ALL SELECT 'product', product_id, update_id, amount FROM sales ANTI JOIN product_dim USING (product_id)
    UNION ALL SELECT 'date', date_id, update_id, amount FROM sales ANTI JOIN date_dim USING (date_id)
)
SELECT dimension, missing_id, count(*) - count(update_id) AS fact_rows, count(update_id) AS update_rows,
       coalesce(sum(amount) FILTER (update_id IS NULL), 0) AS fact_amount
FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
"""


def heavy_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer, product and date keys frequent enough to skew a load (at least 0.2% of rows)."""
    return estimates.find_heavy_hitters(read_input(spark, folder, "sale_facts"))


def sample_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return a seeded sample of exactly 10% of the source rows."""
    return exact_sample(read_input(spark, folder, "sale_facts"))


SAMPLE_FRACTION_SQL = """
SELECT * FROM sale_facts
QUALIFY row_number() OVER (ORDER BY md5('42:' || sale_id), sale_id) <= round_even(count(*) OVER () / 10, 0)
"""
