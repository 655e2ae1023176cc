"""Full loads and CSV export of the wide sales table.

A load makes a single pass over the source: one write stores both the accepted and the rejected rows.
The write is committed atomically, so a failed load leaves the previous version readable.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tillhouse.errors import TableError
from tillhouse.functions.times import SECONDS_PER_HOUR
from tillhouse.operators.conform import is_conforming, require_conforming
from tillhouse.operators.denormalize import (
    INVALID,
    loadable_sales,
    filter_to_year,
    require_unique_ids,
    screen_sales,
)
from tillhouse.operators.dimension_exports import latest_dimensions, find_duplicate_ids
from tillhouse.schemas import SALE_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sizes import can_broadcast
from tillhouse.sources.csv_exports import (
    get_accepted_lines,
    parse_folder,
    get_rejected_lines,
)
from tillhouse.sources.csv_format import read_csv, write_csv
from tillhouse.sources.generator import SALES_PER_GB
from tillhouse.sources.inputs import Source
from tillhouse.sources.scratch import materialize, temporary_results
from tillhouse.sources.table import (
    REJECTION_COLUMN,
    CommitMetadata,
    StorageSpec,
    Table,
    TableVersion,
)
from tillhouse.task_size import repartition_large_row_groups

log = logging.getLogger(__name__)

SORT_KEY = ("date_id", "customer_id", "product_id")
YEARLY_STORAGE = StorageSpec(
    partition_by=("year",), sort_by=SORT_KEY, few_partitions=True
)
MONTHLY_STORAGE = StorageSpec(partition_by=("year", "month"), sort_by=SORT_KEY)

# Optional flag column: the sale is stored, but hidden from readers until its dimension keys resolve.
UNMATCHED = "unmatched"


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a full load. Use `Table.rejected` to read the rejected rows."""

    scale_gb: float
    duration_sec: float
    throughput_gbh: float
    rows_loaded: int
    rows_invalid: int
    rows_unmatched: int
    layout: str = "star"
    load_type: str = "full"


def full_load(
    source: Source,
    target: str,
    scale_gb: float | None = None,
    storage: StorageSpec = YEARLY_STORAGE,
    name: str | None = None,
) -> LoadReport:
    """Overwrite the wide table with the valid sales that match all three dimensions.

    An existing table keeps its definition. If `scale_gb` is omitted, it is derived from the input row count.
    If `name` is given as `database.table`, the table is registered in the catalog under that name.
    """
    start_time = time.perf_counter()
    require_unique_ids(source.dimensions)
    table = Table(source.sales.sparkSession, target, storage, name)
    validated_df = validate_for_storage(
        source, table.version().storage if table.exists() else storage
    )
    return store_and_report(table.replace, validated_df, scale_gb, start_time)


def recreate_and_load(
    source: Source, table: Table, scale_gb: float | None, keep_unmatched: bool = False
) -> LoadReport:
    """Atomically recreate the table with its declared schema and load it. A rejected source leaves it unchanged."""
    start_time = time.perf_counter()
    require_unique_ids(source.dimensions)
    validated_df = validate_for_storage(source, table.storage, keep_unmatched)
    return store_and_report(table.recreate, validated_df, scale_gb, start_time)


def rebuild_wide_table(
    source: Source, target: str, scale_gb: float | None = None, name: str | None = None
) -> LoadReport:
    """Drop and recreate the wide table partitioned by month, keeping valid sales with unmatched dimension keys."""
    table = Table(source.sales.sparkSession, target, MONTHLY_STORAGE, name)
    return recreate_and_load(source, table, scale_gb, keep_unmatched=True)


def load_exports(
    parsed_df: DataFrame,
    target: str,
    audit_path: str,
    scale_gb: float | None = None,
    start_time: float | None = None,
) -> LoadReport:
    """Overwrite the wide table from parsed CSV exports of all four datasets.

    Writes two tables under `audit_path`: `quarantine` holds the rejected files and lines, and
    `repeated_ids` holds the duplicate dimension IDs. The last line is used for each duplicate ID.
    If parsing has already begun, pass its `time.perf_counter` value as `start_time` to include it in the duration.
    """
    start_time = start_time or time.perf_counter()
    spark = parsed_df.sparkSession
    with temporary_results(spark):
        lines_df = materialize(parsed_df, "dataset")
        quarantine_version, duplicates_version, dimensions = run_concurrently(
            spark,
            [
                lambda: Table(spark, f"{audit_path}/quarantine").recreate(
                    get_rejected_lines(lines_df)
                ),
                lambda: Table(spark, f"{audit_path}/repeated_ids").recreate(
                    find_duplicate_ids(lines_df)
                ),
                lambda: latest_dimensions(lines_df),
            ],
        )
        log.info(
            "Quarantined %d files and lines; %d dimension ids are repeated",
            quarantine_version.notes["rows_written"],
            duplicates_version.notes["rows_written"],
        )
        validated_df = screen_sales(
            get_accepted_lines(lines_df, "sales").select(*SALE_COLUMNS), dimensions
        )
        return store_and_report(
            Table(spark, target, YEARLY_STORAGE).replace,
            validated_df,
            scale_gb,
            start_time,
        )


def load_export_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    audit_path: str | None = None,
    scale_gb: float | None = None,
) -> LoadReport:
    """Run `load_exports` on a folder of CSV files. `audit_path` defaults to `<target>_findings`."""
    start_time = time.perf_counter()
    audit_path = audit_path or f"{target.rstrip('/')}_findings"
    with temporary_results(spark):
        return load_exports(
            parse_folder(spark, folder), target, audit_path, scale_gb, start_time
        )


def quarantine_lines(parsed_df: DataFrame, target: str) -> Table:
    """Append rejected files and lines to a quarantine table, skipping those already present."""
    table = Table(parsed_df.sparkSession, target)
    rejected_df = get_rejected_lines(parsed_df)
    if table.exists():
        rejected_df = rejected_df.join(
            table.read(), ["file_id", "line_no"], "left_anti"
        )
    table.append(rejected_df)
    return table


def reload_year(source: Source, target: str, year: int) -> int:
    """Overwrite one year of the wide table with its deduplicated loadable sales and return the row count."""
    require_unique_ids(source.dimensions)
    table = Table(source.sales.sparkSession, target)
    if tuple(table.version().storage.partition_by[:1]) != ("year",):
        raise TableError(f"{target} is not partitioned by year.")
    candidates_df, dimensions = filter_to_year(source, year)
    sales_df = loadable_sales(
        repartition_large_row_groups(candidates_df).dropDuplicates(["sale_id"]),
        dimensions,
    )
    return table.replace_partitions([(year,)], sales_df).notes["rows_written"]


def store_conforming(sales_df: DataFrame, target: str, strict: bool = False) -> Table:
    """Write the sales that conform to the warehouse types. Other rows are rejected, or raise an error if `strict`."""
    if strict:
        require_conforming(sales_df)
    table = Table(sales_df.sparkSession, target)
    table.replace(
        sales_df.withColumn(REJECTION_COLUMN, when(~is_conforming(), INVALID))
    )
    return table


def export_csv(df: DataFrame, target: str) -> DataFrame:
    """Overwrite `target` with a lossless CSV export and return the data read back from it."""
    write_csv(df, target)
    return read_csv(df.sparkSession, [target], df.schema, lineSep="\n")


def validate_for_storage(
    source: Source, storage: StorageSpec, keep_unmatched: bool = False
) -> DataFrame:
    """Run `screen_sales` on partitions small enough for write tasks to sort in memory."""
    return screen_sales(
        repartition_for_sort(*source, storage), source.dimensions, keep_unmatched
    )


def repartition_for_sort(
    sales_df: DataFrame, dimensions: Iterable[DataFrame], storage: StorageSpec
) -> DataFrame:
    """Split large row groups before joins widen the rows, unless a join or the write will shuffle them anyway."""
    shuffles_on_write = storage.partition_by and not storage.few_partitions
    return (
        sales_df
        if shuffles_on_write or not all(map(can_broadcast, dimensions))
        else repartition_large_row_groups(sales_df)
    )


def store_and_report(
    write: Callable[[DataFrame, CommitMetadata], TableVersion],
    validated_df: DataFrame,
    scale_gb: float | None,
    start_time: float,
    layout: str = "star",
    properties: Mapping[str, Any] | None = None,
) -> LoadReport:
    """Write validated sales and return the load metrics, timed from `start_time` (a `time.perf_counter` value)."""
    metrics = write(
        validated_df,
        CommitMetadata(properties or {}, measures=outcome_counts(validated_df)),
    ).notes
    duration = time.perf_counter() - start_time
    if scale_gb is None:
        scale_gb = (metrics["rows_written"] + metrics["rows_rejected"]) / SALES_PER_GB
    report = LoadReport(
        scale_gb=scale_gb,
        duration_sec=duration,
        throughput_gbh=scale_gb / (duration / SECONDS_PER_HOUR),
        rows_loaded=metrics["rows_written"] - metrics["rows_unseen"],
        rows_invalid=metrics["rows_invalid"],
        rows_unmatched=metrics["rows_rejected"]
        - metrics["rows_invalid"]
        + metrics["rows_unseen"],
        layout=layout,
    )
    log.info(
        "Full load, %s: %d rows in %.1f s, %.1f GB/h",
        layout,
        report.rows_loaded,
        duration,
        report.throughput_gbh,
    )
    return report


def outcome_counts(validated_df: DataFrame) -> dict[str, Column]:
    """Return write metrics that count rows rejected as invalid and rows stored with the `UNMATCHED` flag."""
    is_unmatched = col(UNMATCHED) if UNMATCHED in validated_df.columns else lit(False)
    return {
        "rows_invalid": count_if(col(REJECTION_COLUMN) == INVALID),
        "rows_unseen": count_if(is_unmatched),
    }
