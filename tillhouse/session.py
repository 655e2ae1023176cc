"""SparkSession setup and default configuration for these jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SPLIT_SKEWED_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# These settings do not affect results; they only improve performance or reduce console output.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One customer can account for a large share of all sales, so always split skewed join partitions.
    SPLIT_SKEWED_JOINS: "true",
    # Use a shuffled hash join for dimensions too large to broadcast, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # 1 MB of compressed sales is 100,000 rows, enough to justify a separate task when cores are idle.
    "spark.sql.files.openCostInBytes": "1m",
    # Streams and repeated loads rerun the same plans, and one pass generates more than the default 100 cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization, even at the cost of an extra shuffle, unless the option is already set."""
    if spark.conf.get(SPLIT_SKEWED_JOINS, None) is None:
        spark.conf.set(SPLIT_SKEWED_JOINS, "true")


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run a few independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
