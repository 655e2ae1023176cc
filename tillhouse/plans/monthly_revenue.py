"""Incrementally maintain a table of monthly totals from batches of new and corrected sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit

from tillhouse.operators.denormalize import matched_sales
from tillhouse.operators.id_sets import IdSet, build_id_bitmap
from tillhouse.operators.revenue import sale_aggregates
from tillhouse.operators.versions import (
    first_versions,
    net_changes,
    with_update_version,
    union_batches,
)
from tillhouse.schemas import INT, LONG, TOTAL_TYPE, schema_of
from tillhouse.sources.inputs import Source
from tillhouse.sources.scratch import temporary_results
from tillhouse.sources.table import CommitMetadata, Table

MONTHLY_REVENUE_SCHEMA = schema_of(
    batch_no=INT, year=INT, month=INT, sales=LONG, revenue=TOTAL_TYPE
)

_FINISHED_BATCHES = "finished_batches"
_MONTH_KEYS = ["year", "month"]


def refresh_monthly_revenue(
    source: Source, updates_df: DataFrame, target: str
) -> Table:
    """Incrementally refresh the monthly totals, storing one snapshot per batch.

    `updates_df` is the complete feed to date. Deltas from new batches are applied to the preceding snapshot,
    looking up only the sales those batches reference. Rerunning with already processed batches
    is a no-op, and all new batches are applied in a single pass.
    """
    table = Table(updates_df.sparkSession, target)
    if not table.exists():
        table.create(MONTHLY_REVENUE_SCHEMA)
    processed_batches = table.properties().get(_FINISHED_BATCHES, [])
    available_batches = sorted(
        batch_no for (batch_no,) in updates_df.select("batch_no").distinct().collect()
    )
    start_batch = min(set(available_batches) - set(processed_batches), default=None)
    if start_batch is None:
        return table

    is_pending = col("batch_no") >= start_batch
    previous_batch = max(
        (batch_no for batch_no in processed_batches if batch_no < start_batch),
        default=None,
    )
    with temporary_results(table.spark):
        if previous_batch is None:
            baseline_df = (
                first_versions(*source).groupBy(*_MONTH_KEYS).agg(*sale_aggregates())
            )
        else:
            baseline_df = table.read().filter(col("batch_no") == previous_batch)

        affected_ids = IdSet(build_id_bitmap(updates_df.filter(is_pending)))
        accepted_df = matched_sales(updates_df, source.dimensions)
        existing_df = union_batches(
            first_versions(*source, only=affected_ids),
            affected_ids.keep(accepted_df.filter(~is_pending)),
        )
        changes_df = net_changes(
            existing_df,
            with_update_version(accepted_df.filter(is_pending)),
            _MONTH_KEYS,
        )

        deltas_df = changes_df.unionByName(
            baseline_df.withColumn("batch_no", lit(start_batch))
        )
        snapshots_df = _running_totals_by_batch(
            deltas_df, available_batches[available_batches.index(start_batch) :]
        )
        table.replace(
            table.read().filter(~is_pending).unionByName(snapshots_df),
            CommitMetadata({_FINISHED_BATCHES: available_batches}),
        )
    return table


def _running_totals_by_batch(deltas_df: DataFrame, batches: list[int]) -> DataFrame:
    """Compute each month's running totals and forward-fill them across batches with no changes."""

    def is_in_effective_range(batch_no: Column) -> Column:
        return (batch_no >= col("batch_no")) & (
            col("until").isNull() | (batch_no < col("until"))
        )

    window = Window.partitionBy(*_MONTH_KEYS).orderBy("batch_no")
    running_totals_df = deltas_df.withColumns(
        {
            "sales": F.sum("sales").over(window),
            "revenue": F.sum("revenue").over(window),
            "until": lead("batch_no").over(window),
        }
    )
    return running_totals_df.filter("sales > 0").select(
        explode(F.filter(lit(batches), is_in_effective_range)).alias("batch_no"),
        *_MONTH_KEYS,
        "sales",
        "revenue",
    )
