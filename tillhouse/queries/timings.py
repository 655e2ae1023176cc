"""Latency reports on the query execution log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import latency, latency_models
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_format import write_csv
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)


def latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return latency summary statistics with exact quartiles per query class, and write the timings to CSV."""
    timings = read_input(spark, folder, "query_timings").select(
        "query_class", "duration_sec"
    )
    path = f"{create_scratch_folder(spark)}/timings"
    summary, _ = run_concurrently(
        spark,
        [lambda: latency.latency_summary(timings), lambda: write_csv(timings, path)],
    )
    return summary


LATENCY_SUMMARY_SQL = """
SELECT query_class, count(sec) AS executions, avg(sec) AS mean_sec, stddev_samp(sec) AS stddev_sec,
       min(sec) AS min_sec, quantile_cont(sec, 0.25) AS q25_sec, median(sec) AS median_sec,
       quantile_cont(sec, 0.75) AS q75_sec, max(sec) AS max_sec
FROM (SELECT query_class, if(isfinite(duration_sec), duration_sec, NULL) AS sec FROM query_timings)
WHERE query_class IS NOT NULL GROUP BY ALL
"""


def latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles and tail latency per query class in a single pass."""
    return latency.approximate_quantiles(read_input(spark, folder, "query_timings"))


def mean_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and mean duration of successful executions for each run."""
    return latency.mean_latency(read_input(spark, folder, "query_timings"))


MEAN_LATENCY_SQL = """
SELECT run_id, count(*) AS executions, avg(duration_sec) AS query_sec
FROM query_timings WHERE isfinite(duration_sec) GROUP BY run_id
"""


def latency_by_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean, median and p95 latency per scale, layout and query class, with the ratio to the star layout."""
    return latency.latency_by_layout(
        read_input(spark, folder, "query_timings"),
        read_input(spark, folder, "load_runs"),
    )


LATENCY_BY_LAYOUT_SQL = """
WITH figures AS (
    SELECT scale_gb, layout, query_class, count(*) AS executions, avg(sec) AS mean_sec,
           median(sec) AS median_sec, quantile_cont(sec, 0.95) AS p95_sec
    FROM (SELECT run_id, query_class, duration_sec AS sec FROM query_timings) JOIN load_runs USING (run_id)
    WHERE isfinite(sec) AND query_class IS NOT NULL AND layout IS NOT NULL AND scale_gb IS NOT NULL GROUP BY ALL
)
SELECT figures.*, figures.mean_sec / nullif(star.mean_sec, 0) AS ratio_to_star
FROM figures LEFT JOIN (FROM figures WHERE layout = 'star') star USING (scale_gb, query_class)
"""


def cold_start_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latency ratio of a run's first execution to its later executions, per query class."""
    return latency.cold_start_penalty(read_input(spark, folder, "query_timings"))


COLD_START_PENALTY_SQL = """
WITH runs AS (
    SELECT query_class, list(ln(duration_sec) ORDER BY finished_at, duration_sec DESC) AS x FROM query_timings
    WHERE query_class IS NOT NULL AND duration_sec > 0 AND isfinite(duration_sec) GROUP BY run_id, query_class
)
SELECT query_class, count(*) AS runs, exp(avg(x[1])) AS first_sec, exp(avg(list_avg(x[2:]))) AS later_sec,
       first_sec / later_sec AS penalty
FROM runs WHERE len(x) > 1 GROUP BY query_class
"""


def latency_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster timings to estimate the typical latency of each query in a class, per layout and scale."""
    timings = read_input(spark, folder, "query_timings")
    runs = read_input(spark, folder, "load_runs")
    return latency_models.latency_clusters(timings, runs)


def classify_query_timings(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the query class of each timing, holding out every fifth run and logging the holdout accuracy."""
    timings = read_input(spark, folder, "query_timings")
    runs = read_input(spark, folder, "load_runs")
    classified = latency_models.classify_timings(
        timings, runs, held_out=col("run_id") % 5 == 0
    )
    log.info("Accuracy on the held-out runs: %s", classified.accuracy)
    return classified.timings
