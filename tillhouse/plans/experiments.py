"""Benchmark the warehouse end to end and compare its layouts. A failed stage raises immediately."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit

from tillhouse.functions.money import sum_amounts
from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.scores import round_run_metrics
from tillhouse.operators.revenue import STANDARD_QUERIES
from tillhouse.operators.scoring import run_scorecard, with_score
from tillhouse.plans.layouts import LAYOUTS, layout_tables, store_layout, wide_view
from tillhouse.plans.loads import (
    MONTHLY_STORAGE,
    YEARLY_STORAGE,
    LoadReport,
    recreate_and_load,
)
from tillhouse.plans.suite import union_query_results, time_queries
from tillhouse.schemas import DOUBLE, LONG, TEXT, TOTAL_TYPE, schema_of
from tillhouse.session import run_concurrently
from tillhouse.sources.generator import ensure_dataset, get_sale_count
from tillhouse.sources.inputs import Source, create_inline_table, open_source
from tillhouse.sources.run_history import append_history, read_history
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import LZ4, Table

log = logging.getLogger(__name__)

EVALUATED_QUERIES = ("sales_count", "revenue_for_year", "revenue_by_category")
EVALUATION_REPEATS = 10
EXPERIMENT_SCALES_GB = (1, 10)
COUNT_QUERY_REPEATS = 60
COMPARED_CODECS = (LZ4, "uncompressed")

_MEASURED_RUN_SCHEMA = schema_of(
    layout=TEXT,
    rows_loaded=LONG,
    revenue=TOTAL_TYPE,
    scale_gb=DOUBLE,
    etl_sec=DOUBLE,
    query_sec=DOUBLE,
)


@dataclass(frozen=True)
class Evaluation:
    """Load report, mean query latency and query results for one evaluation."""

    load: LoadReport
    mean_query_sec: float
    answers: DataFrame


def get_or_generate_source(spark: SparkSession, root: str, scale_gb: int) -> Source:
    """Open the standard dataset for `scale_gb` under `root/generated`, generating it if it is missing."""
    return open_source(
        spark, ensure_dataset(spark, f"{root}/generated", get_sale_count(scale_gb))
    )


def evaluate(
    source: Source,
    target: str,
    scale_gb: float | None = None,
    repeats: int = EVALUATION_REPEATS,
    name: str = "tillhouse.sales_by_year",
) -> Evaluation:
    """Recreate and load the year-partitioned wide table, register it in the catalog, and run and time three queries."""
    table = Table(source.sales.sparkSession, target, YEARLY_STORAGE, name)
    load_report = recreate_and_load(source, table, scale_gb)
    wide_df = table.read()
    mean_query_sec = _mean_duration(time_queries(wide_df, EVALUATED_QUERIES, repeats))
    log.info(
        "%d rows at %.1f GB/h; %.3f s per query",
        load_report.rows_loaded,
        load_report.throughput_gbh,
        mean_query_sec,
    )
    results = union_query_results(
        {query: STANDARD_QUERIES[query].answer(wide_df) for query in EVALUATED_QUERIES}
    )
    return Evaluation(load_report, mean_query_sec, results)


def evaluate_scale(
    spark: SparkSession, root: str, scale_gb: int, repeats: int = EVALUATION_REPEATS
) -> Evaluation:
    """Evaluate the warehouse on the standard dataset for `scale_gb`, using `root` as the working directory."""
    return evaluate(
        get_or_generate_source(spark, root, scale_gb),
        f"{root}/sales_by_year",
        scale_gb,
        repeats,
    )


def measure_layouts(
    source: Source,
    root: str,
    scale_gb: float,
    layouts: Sequence[str] = LAYOUTS,
    timed_counts: int = COUNT_QUERY_REPEATS,
) -> DataFrame:
    """Load the source into each layout under `root`, time the load and a row count, and score the runs.

    Layouts run sequentially so that resource contention does not distort the timings. Each run is
    appended to `root/history` as soon as it completes.
    """
    spark = source.sales.sparkSession
    history_path = f"{root}/history"
    runs = []
    log.info(
        "The history has %d earlier runs", read_history(spark, history_path).count()
    )
    for layout in layouts:
        folder = f"{root}/layouts/{layout}"
        etl_sec = store_layout(
            source,
            folder,
            layout,
            MONTHLY_STORAGE,
            keep_unmatched=True,
            scale_gb=scale_gb,
        ).duration_sec

        wide_df = wide_view(spark, folder)
        rows_loaded, revenue = wide_df.agg(count("*"), sum_amounts()).first()
        query_sec = _mean_duration(time_queries(wide_df, ["sales_count"], timed_counts))
        metrics = (layout, rows_loaded, revenue, scale_gb, etl_sec, query_sec)
        run = with_score(create_inline_table(spark, [metrics], _MEASURED_RUN_SCHEMA))
        append_history(run.withColumns(round_run_metrics()), history_path)
        log.info(
            "%s at %g GB: load %.1f s, count %.3f s",
            layout,
            scale_gb,
            etl_sec,
            query_sec,
        )
        runs.append(run)
    return reduce(DataFrame.union, runs)


def layout_experiment(
    spark: SparkSession,
    root: str,
    scales_gb: Sequence[int] = EXPERIMENT_SCALES_GB,
    layouts: Sequence[str] = LAYOUTS,
    timed_counts: int = COUNT_QUERY_REPEATS,
) -> DataFrame:
    """Benchmark the layouts on the standard dataset at each scale."""
    runs = (
        measure_layouts(
            get_or_generate_source(spark, root, scale_gb),
            root,
            scale_gb,
            layouts,
            timed_counts,
        )
        for scale_gb in scales_gb
    )
    return reduce(DataFrame.union, runs)


def record_scores(runs: DataFrame, timings: DataFrame, history_path: str) -> DataFrame:
    """Score externally measured loads, append the new ones to the run history, and return the full scorecard."""
    scorecard = materialize(run_scorecard(runs, timings))
    append_history(scorecard, history_path)
    return scorecard


def storage_footprint(
    source: Source, root: str, codecs: Sequence[str] = COMPARED_CODECS
) -> DataFrame:
    """Write the same valid sales with each layout and codec, and return table counts, file counts and sizes in bytes."""
    spark = source.sales.sparkSession

    def measure_footprint(layout: str, codec: str) -> DataFrame:
        folder = f"{root}/{layout}-{codec}"
        store_layout(
            source,
            folder,
            layout,
            dataclasses.replace(YEARLY_STORAGE, codec=codec),
            keep_unmatched=True,
        )
        tables = layout_tables(spark, folder)
        file_sizes = reduce(
            DataFrame.union, (table.data_files().select("length") for table in tables)
        )
        return file_sizes.agg(
            lit(layout).alias("layout"),
            lit(codec).alias("codec"),
            lit(len(tables)).alias("tables"),
            lit(tables[0].version().notes["rows_written"]).cast("long").alias("sales"),
            count("*").alias("files"),
            coalesce(F.sum("length"), lit(0)).alias("bytes"),
        )

    footprints = run_concurrently(
        spark,
        [
            partial(measure_footprint, layout, codec)
            for layout in LAYOUTS
            for codec in codecs
        ],
    )
    return reduce(DataFrame.union, footprints).withColumn(
        "bytes_per_sale", safe_divide("bytes", "sales")
    )


def _mean_duration(timings: DataFrame) -> float:
    return timings.agg(avg("duration_sec")).first()[0]
