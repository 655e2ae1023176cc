"""Run and benchmark the eight standard queries against any layout's wide view."""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.operators.revenue import QUERY_CLASSES, STANDARD_QUERIES, standard_totals
from tillhouse.plans.loads import export_csv
from tillhouse.schemas import DOUBLE, INT, TEXT, TOTAL_TYPE, schema_of
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import create_inline_table
from tillhouse.sources.scratch import materialize, temporary_results
from tillhouse.sources.table import Table

BENCHMARK_REPEATS = 20

TIMINGS_SCHEMA = schema_of(
    query_class=TEXT, query_name=TEXT, repeat_no=INT, duration_sec=DOUBLE
)

# The common schema for all query results, and the mapping from result columns to it.
_RESULT_SCHEMA = schema_of(
    year=INT, month=INT, label=TEXT, answer=TOTAL_TYPE, mean_amount=DOUBLE
)
_RESULT_COLUMN_ALIASES = {
    "product_category": "label",
    "customer_city": "label",
    "sales_count": "answer",
    "revenue": "answer",
    "max_amount": "answer",
    "revenue_delta": "answer",
}


def query_names(classes: Sequence[str] = QUERY_CLASSES) -> list[str]:
    """Return the names of the standard queries in the given difficulty classes."""
    if not classes or not set(classes) <= set(QUERY_CLASSES):
        raise ValueError(f"The classes must be among {QUERY_CLASSES}, got {classes}.")
    return [
        name for name, query in STANDARD_QUERIES.items() if query.query_class in classes
    ]


def run_suite(
    wide_df: DataFrame, folder: str, classes: Sequence[str] = QUERY_CLASSES
) -> dict[str, DataFrame]:
    """Write each query's result to a table at `<folder>/<query name>` and return the stored results.

    The sales scan and any layout joins run once and are shared by all queries.
    """
    spark = wide_df.sparkSession
    names = query_names(classes)

    def save_result(totals_df: DataFrame, name: str) -> DataFrame:
        query = STANDARD_QUERIES[name]
        table = Table(spark, f"{folder}/{name}")
        return table.read(
            table.recreate(
                query.answer(totals_df.filter(col("by_city") == query.by_city))
            ).number
        )

    with temporary_results(spark):
        shared_totals_df = materialize(standard_totals(wide_df))
        return dict(
            zip(
                names,
                run_concurrently(
                    spark,
                    [partial(save_result, shared_totals_df, name) for name in names],
                ),
            )
        )


def union_query_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union standard query results under a common schema, filling missing columns with nulls."""

    def align_schema(name: str) -> DataFrame:
        result_df = results[name].withColumnsRenamed(_RESULT_COLUMN_ALIASES)
        result_df = result_df.withColumns(
            {
                column: lit(None)
                for column in _RESULT_SCHEMA.names
                if column not in result_df.columns
            }
        )
        return result_df.select(
            lit(STANDARD_QUERIES[name].query_class).alias("query_class"),
            lit(name).alias("query_name"),
            *(col(field.name).cast(field.dataType) for field in _RESULT_SCHEMA),
        )

    return reduce(DataFrame.union, map(align_schema, results))


def time_queries(wide_df: DataFrame, names: Iterable[str], repeats: int) -> DataFrame:
    """Run each query `repeats` times sequentially and return one timing row per execution.

    Every execution is planned and computed from scratch, and the noop sink discards its rows on the executors.
    """
    if repeats < 1:
        raise ValueError(f"At least one repeat is needed, got {repeats}.")
    timings = []
    for name in names:
        query = STANDARD_QUERIES[name]
        noop_writer = query.answer(wide_df).write.format("noop").mode("append")
        for repeat_no in range(1, repeats + 1):
            start_time = time.perf_counter()
            noop_writer.save()
            timings.append(
                (query.query_class, name, repeat_no, time.perf_counter() - start_time)
            )
    return create_inline_table(wide_df.sparkSession, timings, TIMINGS_SCHEMA)


def run_benchmark(
    wide_df: DataFrame,
    target: str,
    repeats: int = BENCHMARK_REPEATS,
    classes: Sequence[str] = QUERY_CLASSES,
) -> DataFrame:
    """Benchmark the standard queries, overwrite `target` with the timings as CSV, and return them."""
    return export_csv(time_queries(wide_df, query_names(classes), repeats), target)
