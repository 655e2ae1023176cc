"""Limit task size for sorted writes and joins, regardless of input size.

Spark divides input files evenly across cores, in splits of up to 128 MB. A split that size holds twelve million sales,
which take over 2 GB when sorted as wide rows. Task size can only be configured per session, so the limits are
lowered temporarily while such a job runs. These settings do not affect results.
"""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, spark_partition_id, xxhash64

from tillhouse.sizes import is_parquet_scan, scanned_bytes

# Target input size per task: about 1.5 million sales.
TASK_BYTES = 16 * 2**20
_SALE_BYTES = 11

# Rows are repartitioned in runs of consecutive rows. This many runs per task keeps task sizes balanced.
_RUNS_PER_TASK = 256

# Inputs that would exceed this task count use larger tasks instead, up to the session's configured limits.
MOST_TASKS = 20_000

# Limits as multiples of the input size per task. The same rows take about twice the space in a shuffle.
_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4,
}
_SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# By default, a join partition is not split until it exceeds five times the median size, regardless of the byte threshold.
_SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"

_SETTINGS = (*_SIZE_LIMITS, _SHUFFLE_PARTS, _SKEW_FACTOR)

_lock = threading.Lock()
_active_context_counts: Counter[JavaObject] = Counter()
_saved_settings: dict[JavaObject, dict[str, str | None]] = {}


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily limit scan and shuffle partition sizes so that tasks computing `rows` fit in memory.

    This does not add a shuffle. Session settings that already produce smaller tasks take precedence.
    """
    spark = rows.sparkSession
    input_bytes = scanned_bytes(rows)
    task_bytes = max(TASK_BYTES, math.ceil(input_bytes / MOST_TASKS))
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _preserve_session_settings(spark):
        with _lock:
            for key, multiplier in _SIZE_LIMITS.items():
                spark.conf.set(
                    key, min(parse_bytes(spark.conf.get(key)), multiplier * task_bytes)
                )
            num_partitions = spark.conf.get(_SHUFFLE_PARTS, None) or spark.conf.get(
                "spark.sql.shuffle.partitions"
            )
            spark.conf.set(
                _SHUFFLE_PARTS,
                max(int(num_partitions), math.ceil(input_bytes / task_bytes)),
            )
            spark.conf.set(
                _SKEW_FACTOR, str(min(float(spark.conf.get(_SKEW_FACTOR)), 1.0))
            )
        yield


def repartition_large_row_groups(rows: DataFrame) -> DataFrame:
    """Repartition a Parquet scan if a task would read over twice the target row count, even under `small_tasks`.

    A single task reads an entire row group regardless of split size, and Spark writes row groups of up to 128 MB.
    Counting an unfiltered scan reads only the footers. Rows are partitioned by their position in the file, which
    avoids skew from frequent values and is deterministic across retries.
    """
    if not is_parquet_scan(rows) or scanned_bytes(rows) <= TASK_BYTES:
        return rows
    with small_tasks(rows):
        total_rows, max_partition_rows = (
            rows.groupBy(spark_partition_id())
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
    rows_per_task = max(TASK_BYTES / _SALE_BYTES, (total_rows or 0) / MOST_TASKS)
    if not total_rows or max_partition_rows <= 2 * rows_per_task:
        return rows
    file_metadata = rows.metadataColumn("_metadata")
    run_length = math.ceil(rows_per_task / _RUNS_PER_TASK)
    partition_key = xxhash64(
        file_metadata["file_path"], floor(file_metadata["row_index"] / run_length)
    )
    return (
        rows.withColumn("_run", partition_key)
        .repartition(math.ceil(total_rows / rows_per_task), "_run")
        .drop("_run")
    )


@contextmanager
def _preserve_session_settings(spark: SparkSession) -> Iterator[None]:
    """Save session settings on first entry and restore them on last exit, since writes may run concurrently."""
    java_session = spark._jsparkSession
    with _lock:
        if not _active_context_counts[java_session]:
            _saved_settings[java_session] = {
                key: spark.conf.get(key, None) for key in _SETTINGS
            }
        _active_context_counts[java_session] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[java_session] -= 1
            if not _active_context_counts[java_session]:
                del _active_context_counts[java_session]
                for key, value in _saved_settings.pop(java_session).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)
