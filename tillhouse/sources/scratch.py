"""Scratch storage in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet. This truncates their lineage, tolerates executor
loss, and gives the planner accurate size statistics, so it broadcasts them only when they are small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.task_size import small_tasks

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = f"{_shared_folder(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"
    fs, hadoop_path = files.locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    The files are deleted when the enclosing `temporary_results` block exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    folder = (
        f"{_temporary_folder.get() or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    )
    # Use small tasks for partitioned writes, because each task sorts its rows.
    with small_tasks(rows) if partition_by else nullcontext():
        rows.write.parquet(folder, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(files.literal(folder))


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete all results materialized inside the block when it exits."""
    folder = create_scratch_folder(spark)
    fs, hadoop_path = files.locate(spark, folder)
    token = _temporary_folder.set(folder)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)
