"""Streaming jobs for sales and sales corrections.

No job uses a watermark, so late data is never dropped. Every job takes a checkpoint directory
(`progress`) and an optional trigger interval (see `start_stream`).
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructField, StructType

from tillhouse.operators.denormalize import (
    denormalize,
    matched_sales,
    require_unique_ids,
)
from tillhouse.operators.id_sets import IdSet, build_id_bitmap
from tillhouse.operators.revenue import (
    TOP_N,
    rollup_aggregates,
    month_category_totals,
    rank_year_categories,
    sale_aggregates,
)
from tillhouse.operators.versions import (
    distinct_sales,
    first_versions,
    net_changes,
    latest_versions,
    with_fact_version,
    with_update_version,
)
from tillhouse.plans.loads import MONTHLY_STORAGE
from tillhouse.plans.maintenance import compact_small_writes
from tillhouse.plans.merges import load_first_versions, merge_screened, validate_updates
from tillhouse.schemas import SALES_SCHEMA, TEXT, WIDE_SCHEMA
from tillhouse.sources import files
from tillhouse.sources.csv_exports import (
    get_accepted_lines,
    explode_lines,
    lines_of_files,
    parse_lines,
    get_rejected_lines,
)
from tillhouse.sources.inputs import Dimensions, Source, create_inline_table
from tillhouse.sources.scratch import materialize, temporary_results
from tillhouse.sources.table import (
    REJECTION_COLUMN,
    WHOLE_TABLE,
    CommitMetadata,
    Table,
    get_distinct_partitions,
)
from tillhouse.streaming.batches import MicroBatch, ensure_table, start_stream
from tillhouse.streaming.by_id import SalesById

FILES_PER_BATCH = 10_000

_SALES_ONLY = ["sales"]
_FILE_LISTING = "path string, modificationTime timestamp, length long, content binary"
_RANKED_BY = ["year", "product_category"]

# Commit note marking a wide table version whose index covers every partition that contains a sale.
_INDEXED = "indexed"


def load_landed_files(
    spark: SparkSession,
    landing: str,
    dimensions: Dimensions,
    target: str,
    quarantine: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append sales CSV files from a landing directory to the monthly wide table.

    The stream only discovers file paths, at most `FILES_PER_BATCH` per batch. The files are then read in
    splits, so they can be of any size. Unmatched dimension ids produce null attributes.
    """

    def read_lines(batch: MicroBatch) -> DataFrame:
        return lines_of_files(
            spark,
            _list_batch_files(spark, progress, batch.number),
            "sales",
            _SALES_ONLY,
        )

    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
    )
    paths_df = reader.load(landing).select("path")
    return _load_exports(
        paths_df, read_lines, TEXT, dimensions, target, quarantine, progress, interval
    )


def _list_batch_files(
    spark: SparkSession, progress: str, batch_number: int
) -> list[str]:
    """List a batch's files from the checkpoint source log, since the batch DataFrame omits empty files."""
    source_log_glob = (
        f"{files.literal(progress)}/sources/0/{{{batch_number},{batch_number}.compact}}"
    )
    entries_df = (
        spark.read.schema("path string, batchId long")
        .json(source_log_glob)
        .filter(col("batchId") == batch_number)
    )
    return [unquote(entry.path) for entry in entries_df.collect()]


def load_export_contents(
    exports: DataFrame,
    dimensions: Dimensions,
    target: str,
    quarantine: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load sales like `load_landed_files`, from a stream with one file per row (`file_id`, `dataset`, `body`)."""

    def read_lines(batch: MicroBatch) -> DataFrame:
        return explode_lines(batch.rows, _SALES_ONLY)

    file_id_type = exports.schema["file_id"].dataType
    return _load_exports(
        exports,
        read_lines,
        file_id_type,
        dimensions,
        target,
        quarantine,
        progress,
        interval,
    )


def _load_exports(
    stream_df: DataFrame,
    read_lines: Callable[[MicroBatch], DataFrame],
    file_id_type: DataType,
    dimensions: Dimensions,
    target: str,
    quarantine: str,
    progress: str,
    interval: str | None,
) -> StreamingQuery:
    require_unique_ids(dimensions)
    spark = stream_df.sparkSession
    wide_table = ensure_table(
        Table(spark, target, MONTHLY_STORAGE),
        StructType([StructField("file_id", file_id_type), *WIDE_SCHEMA]),
    )
    quarantine_table = Table(spark, quarantine)

    def load_batch(batch: MicroBatch) -> None:
        parsed_df = materialize(parse_lines(read_lines(batch), _SALES_ONLY))
        if batch.is_new_to(quarantine_table):
            quarantine_table.append(get_rejected_lines(parsed_df), batch.record)
        if batch.is_new_to(wide_table):
            sales_df = get_accepted_lines(parsed_df, "sales").drop("line_no")
            wide_table.append(denormalize(sales_df, dimensions, "left"), batch.record)
        compact_small_writes(quarantine_table)
        compact_small_writes(wide_table)

    return start_stream(stream_df, load_batch, progress, interval)


def deduplicate_sales(
    sales: DataFrame, target: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each sale to a table, dropping duplicates however late they arrive.

    Deduplicating against the target table avoids keeping a second copy of every id in a state store. Each
    batch reads only the id column of the matching id range partitions.
    """
    table = SalesById(sales.sparkSession, target)
    if not table.exists():
        table.start_with(create_inline_table(table.spark, [], SALES_SCHEMA))

    def append_new_sales(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            new_sales_df = distinct_sales(batch.rows)
            if table.folders():
                new_sales_df = IdSet(build_id_bitmap(table.rows_for(batch.rows))).drop(
                    new_sales_df
                )
            table.add(new_sales_df, batch.record)

    return start_stream(sales, append_new_sales, progress, interval)


def keep_monthly_revenue(
    sales: DataFrame,
    dimensions: Dimensions,
    target: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the sales count, revenue and maximum amount per month and category.

    Each micro-batch is joined and aggregated as a batch job so that adaptive query execution can handle skewed
    customer keys, which it cannot do in a stateful stream. The small result is then merged into the stored totals.
    """
    spark = sales.sparkSession
    table = ensure_table(
        Table(spark, target),
        month_category_totals(create_inline_table(spark, [], WIDE_SCHEMA)).schema,
    )

    def update_totals(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            batch_totals_df = month_category_totals(
                matched_sales(batch.rows, dimensions)
            )
            table.replace(
                month_category_totals(batch_totals_df.unionByName(table.read())),
                batch.record,
            )

    return start_stream(sales, update_totals, progress, interval)


def apply_updates(
    updates: DataFrame,
    source: Source,
    target: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch of updates into the wide table, initializing it from `source` if it does not exist.

    A narrow index maps each sale id to every month that has contained it, which allows partition pruning.
    The index is updated before each merge, since extra entries are harmless, and is rebuilt if another job
    has added rows to the table.
    """
    wide_table = Table(updates.sparkSession, target)
    index_table = SalesById(updates.sparkSession, f"{target}/sale_index")
    if not wide_table.exists():
        load_first_versions(source, target)

    def merge_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(wide_table):
            return
        version = wide_table.version()
        updates_df = validate_updates(batch.rows, source.dimensions)
        index_entries_df = updates_df.filter(col(REJECTION_COLUMN).isNull()).select(
            "sale_id", *version.storage.partition_by
        )
        if version.notes.get(_INDEXED):
            candidate_partitions = get_distinct_partitions(
                index_table.rows_for(index_entries_df), version.storage.partition_by
            )
            index_table.add(index_entries_df.distinct())
        else:
            candidate_partitions = [WHOLE_TABLE]
            index_table.start_with(
                wide_table.read()
                .select(index_entries_df.columns)
                .union(index_entries_df)
            )
        merge_screened(
            wide_table,
            updates_df,
            CommitMetadata(batch.record.properties, {_INDEXED: True}),
            candidate_partitions,
        )
        compact_small_writes(wide_table)

    return start_stream(updates, merge_batch, progress, interval)


def keep_top_year_categories(
    updates: DataFrame,
    source: Source,
    folder: str,
    progress: str,
    interval: str | None = None,
    places: int = TOP_N,
) -> StreamingQuery:
    """Maintain the `ranking` table under `folder` as corrections shift revenue between years and categories.

    Sibling tables hold the `totals` of all groups and a narrow log of `versions` by sale id. Each batch adds
    its newer versions to the totals and retracts the superseded ones, so no sale is ever rewritten. The
    totals are committed before the log because they are computed from the log's previous state.
    """
    spark = updates.sparkSession
    columns = ["sale_id", "update_ts", "update_id", "amount", *_RANKED_BY]
    ranking_table = Table(spark, f"{folder}/ranking")
    totals_table = Table(spark, f"{folder}/totals")
    versions_table = SalesById(spark, f"{folder}/versions")
    if not totals_table.exists():
        with temporary_results(spark):
            versions_table.start_with(
                with_fact_version(first_versions(*source)).select(columns)
            )
        totals_table.recreate(
            versions_table.read().groupBy(*_RANKED_BY).agg(*sale_aggregates())
        )
    ranking_table.replace(rank_year_categories(totals_table.read(), places))

    def update_totals(updates_df: DataFrame, batch: MicroBatch) -> None:
        existing_df = versions_table.rows_for(updates_df)
        deltas_df = net_changes(
            existing_df,
            updates_df.withColumn("batch_no", lit(batch.number)),
            _RANKED_BY,
        )
        updated_totals_df = (
            totals_table.read()
            .unionByName(deltas_df.drop("batch_no"))
            .groupBy(*_RANKED_BY)
            .agg(*rollup_aggregates())
        )
        totals_table.replace(updated_totals_df.filter("sales > 0"), batch.record)

    def process_batch(batch: MicroBatch) -> None:
        matched_df = with_update_version(matched_sales(batch.rows, source.dimensions))
        updates_df = materialize(latest_versions(matched_df.select(columns)))
        if batch.is_new_to(totals_table):
            update_totals(updates_df, batch)
        if batch.is_new_to(versions_table):
            versions_table.add(updates_df, batch.record)
        ranking_table.replace(rank_year_categories(totals_table.read(), places))

    return start_stream(updates, process_batch, progress, interval)
