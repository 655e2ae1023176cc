"""Incremental loads of new and corrected sales: appends, upserts and change tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import versions
from tillhouse.operators.audit import monthly_profile
from tillhouse.plans import appends, loads, maintenance, merges, monthly_revenue
from tillhouse.queries.common import (
    IS_VALID_SQL,
    LOADED_CTE,
    INNER_JOINS_SQL,
    SALE_COLUMNS_SQL,
    VERSIONS_CTE,
    WIDE_COLUMNS_SQL,
    loaded_table,
)
from tillhouse.queries.quality import SAMPLE_FRACTION_SQL
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.sources.inputs import Source, read_dimensions, read_input, read_source
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import Table

# 2026-01-01 00:00:00 UTC. A fixed load timestamp keeps the result reproducible.
SAMPLE_STAMP = 1_767_225_600


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the facts and all updates into one timestamped feed, keeping each update's batch number."""
    return versions.union_batches(
        read_input(spark, folder, "sale_facts"),
        read_input(spark, folder, "sale_updates"),
    )


UNION_BATCHES_SQL = f"""
SELECT *, 0::DOUBLE AS update_ts, NULL::BIGINT AS update_id, NULL::INT AS batch_no FROM sale_facts
UNION ALL SELECT {SALE_COLUMNS_SQL}, epoch_us(issued_at) / 1e6, update_id, batch_no FROM sale_updates
"""


def incremental_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append a timestamped 10% sample of the source to a full load, and return the wide table."""
    table = loaded_table(spark, folder)
    appends.append_sample(
        read_source(spark, folder), table.path, update_ts=SAMPLE_STAMP
    )
    return table.read()


INCREMENTAL_APPEND_SQL = f"""
WITH {LOADED_CTE}
SELECT *, 0::DOUBLE AS update_ts FROM loaded
UNION ALL SELECT {WIDE_COLUMNS_SQL}, {SAMPLE_STAMP} FROM ({SAMPLE_FRACTION_SQL}) {INNER_JOINS_SQL} WHERE {IS_VALID_SQL}
"""


def incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all updates into the fully loaded wide table, and return the latest version of each sale."""
    table = loaded_table(spark, folder, loads.MONTHLY_STORAGE)
    merges.merge_updates(
        read_input(spark, folder, "sale_updates"),
        read_dimensions(spark, folder),
        table.path,
    )
    return table.read().drop("update_id")


INCREMENTAL_UPSERT_SQL = f"""
WITH {VERSIONS_CTE} SELECT {WIDE_COLUMNS_SQL}, coalesce(epoch_us(issued_at) / 1e6, 0) AS update_ts FROM current_versions
"""


def append_update_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Append the update batches to a full load one at a time, and return the load report."""
    updates = read_input(spark, folder, "sale_updates")
    dimensions = read_dimensions(spark, folder)
    return appends.append_batches(updates, dimensions, loaded_table(spark, folder).path)


def compact_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the updates, compact the wide table, and return a monthly profile with file counts before and after."""
    table = loaded_table(spark, folder, loads.MONTHLY_STORAGE)
    partition_cols = ["year", "month"]
    updates = read_input(spark, folder, "sale_updates").select(*SALE_COLUMNS)
    appends.append_sales(Source(updates, read_dimensions(spark, folder)), table.path)
    files_before = maintenance.partition_sizes(table).select(
        *partition_cols, col("files").alias("files_before")
    )
    maintenance.compact(table)
    files_after = maintenance.partition_sizes(table).select(
        *partition_cols, col("files").alias("files_after")
    )
    return (
        monthly_profile(table.read())
        .join(files_before, partition_cols)
        .join(files_after, partition_cols)
    )


def reload_one_year(spark: SparkSession, folder: str) -> DataFrame:
    """Reload 2023 with duplicate rows removed, and return a monthly profile of the wide table."""
    table = loaded_table(spark, folder)
    loads.reload_year(read_source(spark, folder), table.path, 2023)
    return monthly_profile(table.read()).drop("min_date_id", "max_date_id")


RELOAD_ONE_YEAR_SQL = f"""
WITH {LOADED_CTE}
SELECT year, month, count(*) AS row_count, count(DISTINCT sale_id) AS distinct_sales, sum(amount) AS revenue
FROM (SELECT * FROM loaded WHERE year <> 2023 UNION ALL SELECT DISTINCT * FROM loaded WHERE year = 2023)
GROUP BY ALL
"""


def append_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much appending the updates, instead of upserting them, overstates each year's totals."""
    facts, dimensions = read_source(spark, folder)
    return versions.append_inflation(
        facts, read_input(spark, folder, "sale_updates"), dimensions
    )


APPEND_INFLATION_SQL = f"""
WITH {VERSIONS_CTE}
SELECT year, appended_rows, appended_revenue, coalesce(sales, 0) AS current_rows,
       coalesce(revenue, 0) AS current_revenue, appended_revenue - current_revenue AS excess_revenue
FROM (SELECT year, count(*) AS appended_rows, sum(amount) AS appended_revenue FROM versions GROUP BY ALL)
LEFT JOIN (SELECT year, count(*) AS sales, sum(amount) AS revenue FROM current_versions GROUP BY ALL) USING (year)
"""


def update_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each update by change type: insert, update, unchanged, stale or rejected."""
    facts, dimensions = read_source(spark, folder)
    return versions.change_feed(
        facts, read_input(spark, folder, "sale_updates"), dimensions
    )


UPDATE_CHANGE_FEED_SQL = f"""
WITH {VERSIONS_CTE}
SELECT feed.update_id, feed.sale_id,
       CASE WHEN feed.update_id NOT IN (SELECT update_id FROM accepted) THEN 'rejected'
            WHEN held.sale_id IS NULL THEN 'insert'
            WHEN held.issued_at > feed.issued_at THEN 'stale'
            WHEN (held.customer_id, held.product_id, held.date_id, held.quantity, held.amount)
               = (feed.customer_id, feed.product_id, feed.date_id, feed.quantity, feed.amount) THEN 'unchanged'
            ELSE 'update' END AS change_type,
       held.amount AS old_amount,
       if(feed.update_id IN (SELECT update_id FROM accepted) AND (held.issued_at > feed.issued_at) IS NOT TRUE,
          feed.amount, held.amount) AS new_amount
FROM sale_updates feed
LEFT JOIN versions held ON held.sale_id = feed.sale_id AND (held.update_id IS NULL OR held.update_id < feed.update_id)
QUALIFY row_number() OVER (PARTITION BY feed.update_id ORDER BY held.issued_at DESC NULLS LAST, held.update_id DESC) = 1
"""


def sale_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each sale's versions and their validity periods."""
    facts, dimensions = read_source(spark, folder)
    history = Table(spark, f"{create_scratch_folder(spark)}/sale_history")
    history.replace(
        versions.version_history(
            facts, read_input(spark, folder, "sale_updates"), dimensions
        )
    )
    return history.read()


SALE_VERSION_HISTORY_SQL = f"""
WITH {VERSIONS_CTE},
issued AS (FROM versions QUALIFY row_number() OVER (PARTITION BY sale_id, issued_at ORDER BY update_id DESC) = 1),
changes AS (
    FROM issued
    QUALIFY ({SALE_COLUMNS_SQL})
        IS DISTINCT FROM lag(({SALE_COLUMNS_SQL})) OVER (PARTITION BY sale_id ORDER BY issued_at NULLS FIRST)
)
SELECT {SALE_COLUMNS_SQL}, row_number() OVER sale::INT AS version_no,
       issued_at AS valid_from, lead(issued_at) OVER sale AS valid_to
FROM changes WINDOW sale AS (PARTITION BY sale_id ORDER BY issued_at NULLS FIRST)
"""


def refresh_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the monthly totals as of each batch, using the latest version of each sale."""
    updates = read_input(spark, folder, "sale_updates")
    path = f"{create_scratch_folder(spark)}/monthly_revenue"
    return monthly_revenue.refresh_monthly_revenue(
        read_source(spark, folder), updates, path
    ).read()


REFRESH_MONTHLY_REVENUE_SQL = f"""
WITH {VERSIONS_CTE},
states AS (
    SELECT batch.batch_no, year, month, amount
    FROM (SELECT DISTINCT batch_no FROM sale_updates) batch
    JOIN versions ON versions.batch_no IS NULL OR versions.batch_no <= batch.batch_no
    QUALIFY row_number() OVER (
        PARTITION BY batch.batch_no, sale_id ORDER BY issued_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT batch_no, year, month, count(*) AS sales, sum(amount) AS revenue FROM states GROUP BY ALL
"""
