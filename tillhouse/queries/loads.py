"""Generate, load and export the wide sales table."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.denormalize import denormalize
from tillhouse.plans import loads
from tillhouse.plans.named_tables import NamedTable
from tillhouse.queries.common import (
    IS_VALID_SQL,
    LOADED_CTE,
    LEFT_JOINS_SQL,
    INNER_JOINS_SQL,
    VERSIONS_CTE,
    WIDE_COLUMNS_SQL,
    loaded_sales,
    loaded_table,
)
from tillhouse.schemas import INT, LONG, TEXT, TOTAL_TYPE, schema_of
from tillhouse.sources.generator import ensure_dataset
from tillhouse.sources.inputs import (
    create_inline_table,
    open_increment,
    open_source,
    read_input,
    read_source,
)
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import Table

_LIFECYCLE = schema_of(
    step_no=INT,
    step_name=TEXT,
    column_count=INT,
    row_count=LONG,
    stamped_rows=LONG,
    revenue=TOTAL_TYPE,
)


def generate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a synthetic CSV dataset with as many sales as the input, then read it back and denormalize it."""
    dataset_dir = ensure_dataset(
        spark,
        create_scratch_folder(spark),
        read_input(spark, folder, "sale_facts").count(),
    )
    return denormalize(*open_source(spark, dataset_dir))


def denormalize_left(spark: SparkSession, folder: str) -> DataFrame:
    """Left join raw sales, including invalid rows, to the dimensions without writing the result."""
    return denormalize(*read_source(spark, folder), how="left")


DENORMALIZE_LEFT_SQL = f"SELECT {WIDE_COLUMNS_SQL} FROM sale_facts {LEFT_JOINS_SQL}"


def denormalize_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join raw sales, including invalid rows, to all three dimensions without writing the result."""
    return denormalize(*read_source(spark, folder))


DENORMALIZE_INNER_SQL = f"SELECT {WIDE_COLUMNS_SQL} FROM sale_facts {INNER_JOINS_SQL}"


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid sales with a matching customer, product and date into a wide table partitioned by year."""
    return loaded_table(spark, folder).read()


FULL_LOAD_SQL = f"WITH {LOADED_CTE} SELECT * FROM loaded"


def rebuild_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the wide table from all valid sales, partitioned by month, with null attributes for unmatched keys."""
    target = f"{create_scratch_folder(spark)}/sales_by_month"
    loads.rebuild_wide_table(
        open_source(spark, folder), target, name="tillhouse_scratch.sales_by_month"
    )
    return Table(spark, target).read()


REBUILD_WIDE_TABLE_SQL = (
    f"SELECT {WIDE_COLUMNS_SQL} FROM sale_facts {LEFT_JOINS_SQL} WHERE {IS_VALID_SQL}"
)


def export_wide_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the loaded sales to CSV and read them back. The round trip is lossless."""
    return loads.export_csv(
        loaded_sales(spark, folder), f"{create_scratch_folder(spark)}/sales"
    )


EXPORT_WIDE_CSV_SQL = FULL_LOAD_SQL


def table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Profile a catalog table after each step: create, load, add a column, append, truncate, reload, append, merge."""
    table = NamedTable(spark, f"tillhouse_scratch.sales_{uuid.uuid4().hex}")
    source = open_source(spark, folder)
    updates = open_increment(spark, folder)
    steps = {
        "create": partial(table.create, f"{create_scratch_folder(spark)}/sales"),
        "load": partial(table.load, source),
        "widen": table.widen,
        "append": partial(table.append, updates),
        "truncate": table.truncate,
        "reload": partial(table.load, source),
        "append_again": partial(table.append, updates),
        "merge": partial(table.merge, updates),
    }
    profiles = []
    for step_no, (step_name, step) in enumerate(steps.items(), 1):
        step()
        profiles.append((step_no, step_name, *table.profile().first()))
    return create_inline_table(spark, profiles, _LIFECYCLE)


TABLE_LIFECYCLE_SQL = f"""
WITH {VERSIONS_CTE},
contents AS (
    SELECT 'loaded' AS content, NULL AS update_id, amount FROM loaded
    UNION ALL SELECT 'appended', update_id, amount FROM versions
    UNION ALL SELECT 'merged', update_id, amount FROM current_versions
)
SELECT step_no, step_name, if(step_no < 3, 11, 12) AS column_count, count(amount) AS row_count,
       count(update_id) AS stamped_rows, coalesce(sum(amount), 0) AS revenue
FROM (VALUES (1, 'create', NULL), (2, 'load', 'loaded'), (3, 'widen', 'loaded'), (4, 'append', 'appended'),
             (5, 'truncate', NULL), (6, 'reload', 'loaded'), (7, 'append_again', 'appended'), (8, 'merge', 'merged'))
     steps(step_no, step_name, content)
LEFT JOIN contents USING (content) GROUP BY step_no, step_name
"""
