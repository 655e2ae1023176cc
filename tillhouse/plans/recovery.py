"""Reprocess rejected sales once late-arriving dimension exports supply their missing customer, product or date."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.denormalize import INVALID, screen_sales
from tillhouse.operators.dimension_exports import latest_dimension
from tillhouse.schemas import ATTRIBUTE_COLUMNS, DIMENSION_IDS, WIDE_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import Dimensions
from tillhouse.sources.scratch import materialize, temporary_results
from tillhouse.sources.table import REJECTION_COLUMN, Table
from tillhouse.task_size import small_tasks

log = logging.getLogger(__name__)


def store_dimensions(spark: SparkSession, dimensions: Dimensions, folder: str) -> None:
    """Initialize the `customers`, `products` and `dates` tables under `folder`, skipping any that already exist."""
    tables = {name: Table(spark, f"{folder}/{name}") for name in DIMENSION_IDS}
    missing_names = [name for name, table in tables.items() if not table.exists()]
    run_concurrently(
        spark,
        [
            partial(tables[name].recreate, getattr(dimensions, name))
            for name in missing_names
        ],
    )


def recover_sales(
    wide_table: Table, dimension_folder: str, parsed_df: DataFrame
) -> DataFrame:
    """Insert new IDs from parsed exports into the dimension tables and load the rejected sales that now match.

    Returns every previously unmatched sale with its currently known attributes and a `recovered` flag. Existing IDs
    keep their attributes, and existing data files are not rewritten. Sales move from the rejected rows into the table
    atomically, so an interrupted or repeated job neither loses nor duplicates them. Updates rejected by a
    merge are also appended, and the next merge deduplicates them against other versions of the same sale.
    """
    spark = wide_table.spark
    with temporary_results(spark):
        lines_df = materialize(parsed_df, "dataset")
        tables = {
            name: Table(spark, f"{dimension_folder}/{name}") for name in DIMENSION_IDS
        }
        jobs = [
            partial(_add_new_ids, table, lines_df, name)
            for name, table in tables.items()
        ]
        dimensions = Dimensions(*run_concurrently(spark, jobs))

    validated_df = screen_sales(
        wide_table.rejected().drop(*ATTRIBUTE_COLUMNS, REJECTION_COLUMN), dimensions
    )
    with small_tasks(validated_df):
        validated_df = materialize(validated_df)
    is_recovered = col(REJECTION_COLUMN).isNull()
    if not validated_df.filter(is_recovered).isEmpty():
        log.info(
            "Recovered %d sales into %s",
            wide_table.readmit(validated_df).notes["rows_written"],
            wide_table.path,
        )
    return validated_df.filter(~col(REJECTION_COLUMN).eqNullSafe(INVALID)).select(
        *WIDE_COLUMNS, is_recovered.alias("recovered")
    )


def _add_new_ids(dimension: Table, lines: DataFrame, name: str) -> DataFrame:
    new_rows_df = materialize(
        latest_dimension(lines, name).join(
            dimension.read(), DIMENSION_IDS[name], "left_anti"
        )
    )
    if not new_rows_df.isEmpty():
        dimension.append(new_rows_df)
    return dimension.read()
