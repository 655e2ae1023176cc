"""Streaming jobs that process all available files in an input folder and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.common import (
    LOADED_CTE,
    LEFT_JOINS_SQL,
    VERSIONS_CTE,
    WIDE_COLUMNS_SQL,
)
from tillhouse.queries.cpu import BUSY_CTE
from tillhouse.queries.exports import EXPORT_LINES_CTE
from tillhouse.queries.runs import COMPARABLE_CTE
from tillhouse.queries.timings import MEAN_LATENCY_SQL
from tillhouse.queries.updates import INCREMENTAL_UPSERT_SQL
from tillhouse.sources.inputs import read_dimensions, read_source, stream_input
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import Table
from tillhouse.streaming import measurements, sales


def micro_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide table by ingesting sales exports in micro-batches."""
    work_dir = create_scratch_folder(spark)
    exports = stream_input(spark, folder, "csv_files")
    sales.load_export_contents(
        exports,
        read_dimensions(spark, folder),
        f"{work_dir}/sales",
        f"{work_dir}/quarantine",
        f"{work_dir}/progress",
    ).awaitTermination()
    return Table(spark, f"{work_dir}/sales").read()


MICRO_BATCH_LOAD_SQL = f"WITH {EXPORT_LINES_CTE} SELECT file_id, {WIDE_COLUMNS_SQL} FROM sale_lines {LEFT_JOINS_SQL}"


def stream_deduplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the sales stream."""
    work_dir = create_scratch_folder(spark)
    facts = stream_input(spark, folder, "sale_facts")
    sales.deduplicate_sales(
        facts, f"{work_dir}/sales", f"{work_dir}/progress"
    ).awaitTermination()
    return Table(spark, f"{work_dir}/sales").read()


STREAM_DEDUPLICATE_SALES_SQL = "SELECT DISTINCT * FROM sale_facts"


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the sales stream into sale count, revenue and maximum amount per month and category."""
    work_dir = create_scratch_folder(spark)
    facts = stream_input(spark, folder, "sale_facts")
    dimensions = read_dimensions(spark, folder)
    sales.keep_monthly_revenue(
        facts, dimensions, f"{work_dir}/totals", f"{work_dir}/progress"
    ).awaitTermination()
    return Table(spark, f"{work_dir}/totals").read()


STREAM_MONTHLY_REVENUE_SQL = f"""
WITH {LOADED_CTE}
SELECT year, month, product_category, count(*) AS sales, sum(amount) AS revenue, max(amount) AS max_amount
FROM loaded GROUP BY ALL
"""


def stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the update stream into the wide table, keeping the latest version of each sale."""
    work_dir = create_scratch_folder(spark)
    updates = stream_input(spark, folder, "sale_updates")
    sales.apply_updates(
        updates, read_source(spark, folder), f"{work_dir}/sales", f"{work_dir}/progress"
    ).awaitTermination()
    return Table(spark, f"{work_dir}/sales").read().drop("update_id")


STREAM_UPSERT_SQL = INCREMENTAL_UPSERT_SQL


def stream_top_year_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the top ten (year, category) pairs by revenue as updates arrive."""
    work_dir = create_scratch_folder(spark)
    updates = stream_input(spark, folder, "sale_updates")
    sales.keep_top_year_categories(
        updates, read_source(spark, folder), work_dir, f"{work_dir}/progress"
    ).awaitTermination()
    return Table(spark, f"{work_dir}/ranking").read()


STREAM_TOP_YEAR_CATEGORIES_SQL = f"""
WITH {VERSIONS_CTE}
SELECT row_number() OVER (ORDER BY sum(amount) DESC, year, product_category NULLS LAST)::INT AS place,
       year, product_category, sum(amount) AS revenue
FROM current_versions GROUP BY year, product_category ORDER BY place LIMIT 10
"""


def stream_latency_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the timings stream into executions, failures and latency per hourly window and query class."""
    work_dir = create_scratch_folder(spark)
    timings = stream_input(spark, folder, "query_timings")
    measurements.keep_hourly_latency(
        timings, f"{work_dir}/hours", f"{work_dir}/progress"
    ).awaitTermination()
    return Table(spark, f"{work_dir}/hours").read().drop("period")


STREAM_LATENCY_WINDOWS_SQL = """
SELECT to_timestamp(floor(epoch_us(finished_at) / 36e8) * 3600) AS window_start, query_class, count(*) AS executions,
       count(*) - count(sec) AS failures, avg(sec) AS mean_sec, min(sec) AS min_sec, max(sec) AS max_sec
FROM (SELECT *, if(isfinite(duration_sec), duration_sec, NULL) AS sec FROM query_timings) GROUP BY ALL
"""


def stream_run_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Update each run's score as its load report and query timings arrive on separate streams."""
    work_dir = create_scratch_folder(spark)
    runs = stream_input(spark, folder, "load_runs")
    timings = stream_input(spark, folder, "query_timings")
    measurements.keep_scorecard(
        runs, timings, f"{work_dir}/scorecard", f"{work_dir}/progress"
    ).awaitTermination()
    scorecard = Table(spark, f"{work_dir}/scorecard").read()
    return scorecard.select(
        "run_id", "layout", "executions", "query_sec", "throughput_gbh", "score"
    )


STREAM_RUN_SCORECARD_SQL = f"""
WITH {COMPARABLE_CTE}
SELECT run_id, layout, executions, query_sec, scale_gb * 3600e0 / duration_sec AS throughput_gbh,
       0.4 / (duration_sec / 3600) + 0.3 / nullif(query_sec, 0) + 0.3 * throughput_gbh / 100 AS score
FROM comparable JOIN ({MEAN_LATENCY_SQL}) USING (run_id)
"""


def stream_cpu_busy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instance's CPU utilization per time step, updating it as late samples arrive."""
    work_dir = create_scratch_folder(spark)
    samples = stream_input(spark, folder, "metric_samples")
    measurements.keep_cpu_busy(
        samples, work_dir, f"{work_dir}/progress"
    ).awaitTermination()
    return Table(spark, f"{work_dir}/busy").read().drop("hour")


STREAM_CPU_BUSY_SQL = f"WITH {BUSY_CTE} SELECT instance, step_ts, busy_pct FROM busy"
