"""Upsert new and corrected sales into the wide table, keeping only the latest version of each sale."""

from __future__ import annotations

import dataclasses
import logging
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    struct,
)

from tillhouse.operators.denormalize import (
    loadable_sales,
    require_unique_ids,
    screen_sales,
)
from tillhouse.operators.frames import prefix_columns, union_all
from tillhouse.operators.id_sets import IdSet, build_id_bitmap, build_duplicate_bitmap
from tillhouse.operators.versions import distinct_sales, latest_versions, version_order
from tillhouse.plans.appends import (
    VERSION_COLUMNS,
    IncrementalReport,
    add_version_columns,
    with_version,
)
from tillhouse.plans.loads import MONTHLY_STORAGE
from tillhouse.schemas import WIDE_COLUMNS
from tillhouse.sources.inputs import Dimensions, Source
from tillhouse.sources.scratch import materialize, temporary_results
from tillhouse.sources.table import (
    EMPTY_COMMIT_METADATA,
    REJECTION_COLUMN,
    WHOLE_TABLE,
    Partition,
    CommitMetadata,
    Table,
    TableVersion,
    get_distinct_partitions,
)

log = logging.getLogger(__name__)

# Commit note marking a version of the wide table as having no duplicate sale IDs.
ONE_ROW_PER_SALE = "one_row_per_sale"


def load_first_versions(source: Source, target: str) -> Table:
    """Recreate the wide table from deduplicated loadable sales, partitioned by month and ready for merges."""
    require_unique_ids(source.dimensions)
    table = Table(source.sales.sparkSession, target, MONTHLY_STORAGE)
    with temporary_results(table.spark):
        sales_df = loadable_sales(distinct_sales(source.sales), source.dimensions)
        table.recreate(sales_df, CommitMetadata(notes={ONE_ROW_PER_SALE: True}))
    add_version_columns(table)
    return table


def merge_updates(
    updates_df: DataFrame, dimensions: Dimensions, target: str
) -> IncrementalReport:
    """Merge updates into the wide table, keeping only the latest version of each sale.

    Each row stores its own timestamp and `update_id`, so ties resolve deterministically regardless of the order
    or number of appends and merges. Only partitions with superseded rows are read in full and
    rewritten. After a load or an append, a single scan of the IDs finds duplicate sales.
    """
    start_time = time.perf_counter()
    require_unique_ids(dimensions)
    with temporary_results(updates_df.sparkSession):
        metrics = merge_screened(
            Table(updates_df.sparkSession, target),
            validate_updates(updates_df, dimensions),
        ).notes
    duration = time.perf_counter() - start_time
    report = IncrementalReport(
        duration,
        metrics["rows_inserted"],
        metrics["rows_updated"],
        metrics["rows_rejected"],
    )
    log.info("%s", report)
    return report


def validate_updates(updates_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Materialize the updates in the wide table's schema, each with its rejection reason, if any."""
    versioned_df = with_version(screen_sales(updates_df, dimensions)).withColumn(
        "update_ts", col("issued_ts")
    )
    return materialize(
        versioned_df.select(*WIDE_COLUMNS, *VERSION_COLUMNS, REJECTION_COLUMN)
    )


def merge_screened(
    table: Table,
    arrivals: DataFrame,
    record: CommitMetadata = EMPTY_COMMIT_METADATA,
    held_in: Sequence[Partition] = (WHOLE_TABLE,),
) -> TableVersion:
    """Merge the output of `validate_updates`. `held_in` optionally limits the partitions scanned for existing sales."""
    add_version_columns(table)
    version = table.version()
    is_accepted = col(REJECTION_COLUMN).isNull()
    partition_by = version.storage.partition_by
    accepted_df = arrivals.filter(is_accepted).drop(REJECTION_COLUMN)

    existing_df = table.read_partitions(held_in)
    is_unique = version.notes.get(ONE_ROW_PER_SALE, False)
    candidate_ids = (
        IdSet(build_id_bitmap(accepted_df))
        if is_unique
        else IdSet(build_id_bitmap(accepted_df), build_duplicate_bitmap(existing_df))
    )
    existing_summary_df = (
        candidate_ids.keep(
            existing_df.select("sale_id", *VERSION_COLUMNS, *partition_by)
        )
        .groupBy("sale_id")
        .agg(
            F.max(_recency_order()).alias("recency"),
            count("*").alias("rows"),
            collect_set(struct(*partition_by)).alias("partitions"),
        )
    )
    joined_df = latest_versions(accepted_df).join(
        prefix_columns(existing_summary_df, "held_", keep=["sale_id"]),
        "sale_id",
        "full",
    )
    is_new = col("held_rows").isNull()
    should_upsert = col("update_id").isNotNull() & (
        is_new | (_recency_order() > col("held_recency"))
    )
    changes_df = materialize(
        joined_df.withColumns({"wins": should_upsert, "is_new": is_new}).filter(
            "wins OR held_rows > 1"
        )
    )

    affected_partitions = get_distinct_partitions(
        changes_df.select(inline("held_partitions")), partition_by
    )
    affected_df = table.read_partitions(affected_partitions)
    rejected_df = arrivals.filter(~is_accepted)
    # Update IDs increase through the feed, so this filter skips files that contain only older rejections.
    recent_rejected_df = table.rejected().filter(
        col("update_id") >= rejected_df.agg(F.min("update_id")).scalar()
    )
    output_dfs = [
        IdSet(build_id_bitmap(changes_df)).drop(affected_df),
        changes_df.filter("wins").select(*accepted_df.columns, "is_new"),
        rejected_df.join(
            recent_rejected_df.select("update_id"), "update_id", "left_anti"
        ),
    ]
    if not is_unique:
        output_dfs.append(
            latest_versions(
                IdSet(build_id_bitmap(changes_df.filter("NOT wins"))).keep(affected_df),
                order=_recency_order(),
            )
        )
    record = dataclasses.replace(
        record,
        notes={**record.notes, ONE_ROW_PER_SALE: True},
        measures={
            "rows_inserted": count_if("is_new"),
            "rows_updated": count_if(~col("is_new")),
        },
    )
    return table.replace_partitions(affected_partitions, union_all(output_dfs), record)


def _recency_order() -> Column:
    """Return the version sort key, falling back to the load time for rows appended without `issued_ts`."""
    return version_order(coalesce("issued_ts", "update_ts"))
