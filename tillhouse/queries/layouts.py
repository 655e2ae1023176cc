"""Store the same sales in different layouts, and compare query results, storage size and performance."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.revenue import sale_aggregates
from tillhouse.plans import experiments, layouts
from tillhouse.queries.common import LOADED_CTE
from tillhouse.schemas import DOUBLE, LONG, TEXT, TOTAL_TYPE, schema_of
from tillhouse.session import run_concurrently
from tillhouse.sources.generator import SALES_PER_GB
from tillhouse.sources.inputs import create_inline_table, open_increment, open_source
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.task_size import small_tasks

log = logging.getLogger(__name__)

_LOAD_REPORT = schema_of(
    layout=TEXT,
    load_type=TEXT,
    scale_gb=DOUBLE,
    rows_loaded=LONG,
    table_rows=LONG,
    table_revenue=TOTAL_TYPE,
    duration_sec=DOUBLE,
    throughput_gbh=DOUBLE,
)


def layout_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Write the normalized layout (one fact table and three dimension tables) and return its wide view."""
    workdir = create_scratch_folder(spark)
    layouts.store_layout(open_source(spark, folder), workdir, "normalized")
    return layouts.wide_view(spark, workdir)


LAYOUT_NORMALIZED_SQL = f"WITH {LOADED_CTE} SELECT * FROM loaded"


def layout_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven-table snowflake layout and return its wide view, including the three lookup keys."""
    workdir = create_scratch_folder(spark)
    layouts.store_layout(open_source(spark, folder), workdir, "snowflake")
    return layouts.wide_view(
        spark, workdir, [lookup.key for lookup in layouts.LOOKUPS.values()]
    )


def layout_query_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the same aggregates per year and category on all three layouts, and log any mismatches."""
    workdir = create_scratch_folder(spark)
    source = open_source(spark, folder)
    run_concurrently(
        spark,
        [
            partial(layouts.store_layout, source, f"{workdir}/{name}", name)
            for name in layouts.LAYOUTS
        ],
    )
    views = {
        name: layouts.wide_view(spark, f"{workdir}/{name}") for name in layouts.LAYOUTS
    }
    aggregates = layouts.aggregate_layout_views(views)
    with small_tasks(aggregates):
        aggregates = materialize(aggregates)
    for year, category in layouts.find_layout_mismatches(aggregates).toLocalIterator():
        log.warning("The layouts disagree on year %s, category %r", year, category)
    return aggregates


LAYOUT_QUERY_AGREEMENT_SQL = f"""
WITH {LOADED_CTE},
answers AS (
    SELECT year, product_category, count(*) AS sales, sum(amount) AS revenue, max(amount) AS max_amount,
           count(DISTINCT customer_city) AS cities, count(DISTINCT month) AS months
    FROM loaded GROUP BY ALL
)
SELECT unnest(['star', 'snowflake', 'normalized']) AS layout, * FROM answers
"""


def layout_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report metrics for each layout's full load and incremental append, with row count and revenue after each."""
    workdir = create_scratch_folder(spark)
    reports = []
    source = open_source(spark, folder)
    updates = open_increment(spark, folder)

    def get_totals(layout: str) -> Row:
        view = layouts.wide_view(spark, f"{workdir}/{layout}")
        with small_tasks(view):
            return view.agg(*sale_aggregates()).first()

    for layout in layouts.LAYOUTS:
        full = layouts.load_layout(source, workdir, layout=layout)
        timing = full.duration_sec, full.throughput_gbh
        reports.append(
            (
                full.layout,
                full.load_type,
                full.scale_gb,
                full.rows_loaded,
                *get_totals(layout),
                *timing,
            )
        )
        incremental = layouts.load_layout(
            updates, workdir, load_type="incremental", layout=layout
        )
        timing = incremental.duration_sec, None
        reports.append(
            (
                incremental.layout,
                incremental.load_type,
                None,
                incremental.rows_inserted,
                *get_totals(layout),
                *timing,
            )
        )
    return create_inline_table(spark, reports, _LOAD_REPORT)


def layout_storage_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Return each layout's file count and size in bytes, with and without LZ4 compression."""
    return experiments.storage_footprint(
        open_source(spark, folder), create_scratch_folder(spark)
    )


def layout_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark each layout on the input sales: load time, mean latency of 60 count queries, throughput and score."""
    source = open_source(spark, folder)
    scale_gb = source.sales.count() / SALES_PER_GB
    return experiments.measure_layouts(source, create_scratch_folder(spark), scale_gb)


def evaluate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new wide table and return the results of three queries, with the load time and mean query time."""
    target = f"{create_scratch_folder(spark)}/sales_by_year"
    evaluation = experiments.evaluate(
        open_source(spark, folder), target, name="tillhouse_scratch.sales_by_year"
    )
    return evaluation.answers.select(
        "query_name",
        col("label").alias("product_category"),
        "answer",
        lit(evaluation.load.duration_sec).alias("load_sec"),
        lit(evaluation.mean_query_sec).alias("mean_query_sec"),
    )
