"""Append timestamped rows to the wide table. Nothing is replaced or deduplicated; for upserts, see `merges`."""

from __future__ import annotations

import dataclasses
import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.money import sum_amounts
from tillhouse.functions.times import epoch_seconds
from tillhouse.operators.denormalize import require_unique_ids, screen_sales
from tillhouse.operators.sampling import SAMPLE_FRACTION, SAMPLE_SEED, exact_sample
from tillhouse.operators.versions import DEFAULT_UPDATE_TS
from tillhouse.plans.loads import outcome_counts, validate_for_storage
from tillhouse.schemas import DOUBLE, INT, LONG, TOTAL_TYPE, schema_of
from tillhouse.sources.inputs import Dimensions, Source, create_inline_table
from tillhouse.sources.scratch import materialize, temporary_results
from tillhouse.sources.table import REJECTION_COLUMN, CommitMetadata, Table

log = logging.getLogger(__name__)

BATCH_REPORT = schema_of(
    batch_no=INT,
    rows_read=LONG,
    rows_loaded=LONG,
    table_rows=LONG,
    table_revenue=TOTAL_TYPE,
    duration_sec=DOUBLE,
)

# `update_ts` is the load timestamp. Updates also store their issue time and id, which determine merge precedence.
VERSION_COLUMNS = ("update_ts", "issued_ts", "update_id")

_FINISHED_BATCHES = "finished_batches"


@dataclass(frozen=True)
class IncrementalReport:
    """Duration and row counts of an append or merge."""

    duration_sec: float
    rows_inserted: int
    rows_updated: int
    rows_rejected: int
    layout: str = "star"
    load_type: str = "incremental"


def with_load_timestamp(df: DataFrame, update_ts: float) -> DataFrame:
    """Set `update_ts` on every row to the same load timestamp, in epoch seconds."""
    return df.withColumn("update_ts", lit(float(update_ts)))


def with_version(updates: DataFrame) -> DataFrame:
    """Add `issued_ts`, which is `issued_at` in epoch seconds as stored in the table."""
    return updates.withColumn("issued_ts", epoch_seconds("issued_at"))


def add_update_ts_column(table: Table) -> None:
    """Add `update_ts` to the table schema if it is missing."""
    table.add_column("update_ts", DOUBLE, DEFAULT_UPDATE_TS)


def add_version_columns(table: Table) -> None:
    """Add the `VERSION_COLUMNS` to the table schema. Only `update_ts` is visible to readers."""
    add_update_ts_column(table)
    table.add_column("issued_ts", DOUBLE, hidden=True)
    table.add_column("update_id", LONG, hidden=True)


def append_sales(
    source: Source, target_path: str, update_ts: float | None = None
) -> IncrementalReport:
    """Append valid sales or updates, timestamped with `update_ts` or the current time, and quarantine the rest.

    The `update_ts` column is added to the table on first use.
    """
    start_time = time.perf_counter()
    require_unique_ids(source.dimensions)
    table = Table(source.sales.sparkSession, target_path)
    return append_and_report(
        table,
        validate_for_storage(source, table.version().storage),
        update_ts,
        start_time,
    )


def append_and_report(
    table: Table,
    validated: DataFrame,
    update_ts: float | None,
    start_time: float,
    layout: str = "star",
    properties: Mapping[str, Any] | None = None,
) -> IncrementalReport:
    """Timestamp and append validated rows, and return the load report. `start_time` is a `time.perf_counter` value."""
    add_update_ts_column(table)
    if "issued_at" in validated.columns:
        add_version_columns(table)
        validated = with_version(validated)
    timestamped = with_load_timestamp(
        validated, time.time() if update_ts is None else update_ts
    )
    notes = table.append(
        timestamped,
        CommitMetadata(properties or {}, measures=outcome_counts(validated)),
    ).notes
    loaded = notes["rows_written"] - notes["rows_unseen"]
    rejected = notes["rows_rejected"] + notes["rows_unseen"]
    log.info("Incremental load, %s: %d rows appended to %s", layout, loaded, table.path)
    return IncrementalReport(
        time.perf_counter() - start_time, loaded, 0, rejected, layout
    )


def append_sample(
    source: Source,
    target_path: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    update_ts: float | None = None,
) -> IncrementalReport:
    """Append a seeded sample of the source, to measure the cost of an incremental load."""
    start_time = time.perf_counter()
    with temporary_results(source.sales.sparkSession):
        sample = exact_sample(source.sales, "sale_id", fraction, seed)
        report = append_sales(Source(sample, source.dimensions), target_path, update_ts)
    report = dataclasses.replace(report, duration_sec=time.perf_counter() - start_time)
    log.info("%s", report)
    return report


def append_batches(
    updates: DataFrame, dimensions: Dimensions, target_path: str
) -> DataFrame:
    """Append the uncommitted batches in order, and return a report of all batches in the table.

    A batch's rows and its checkpoint are committed atomically, so a restart resumes from the first
    uncommitted batch. A batch's `update_ts` is its latest `issued_at`, which is stable across restarts. A full
    load clears the checkpoint along with the rows.
    """
    require_unique_ids(dimensions)
    table = Table(updates.sparkSession, target_path)
    add_version_columns(table)
    pending = updates.filter(~col("batch_no").isin(list(_committed_batches(table))))
    batch_ts = dict(
        pending.groupBy("batch_no").agg(epoch_seconds(F.max("issued_at"))).collect()
    )
    if batch_ts:
        with temporary_results(table.spark):
            _append_in_order(
                table,
                materialize(
                    with_version(screen_sales(pending, dimensions)), "batch_no"
                ),
                batch_ts,
            )

    committed = _committed_batches(table).items()
    reports = (
        _batch_report(batch_no, table.version(version_no).notes)
        for batch_no, version_no in committed
    )
    return create_inline_table(table.spark, reports, BATCH_REPORT)


def _committed_batches(table: Table) -> dict[int, int]:
    """Map each committed batch number to the table version that added it."""
    return dict(table.properties().get(_FINISHED_BATCHES, []))


def _append_in_order(
    table: Table, validated: DataFrame, batch_ts: Mapping[int, float]
) -> None:
    """Commit the batches in order. The joins and table totals are computed once rather than per batch."""
    committed = _committed_batches(table)
    row_count, revenue = table.read().agg(count("*"), sum_amounts()).first()
    revenue_added = sum_amounts(
        when(col(REJECTION_COLUMN).isNull(), col("amount"))
    ).cast("string")
    for batch_no, ts in sorted(batch_ts.items()):
        committed[batch_no] = table.version().number + 1
        metadata = CommitMetadata(
            properties={_FINISHED_BATCHES: list(committed.items())},
            notes={"rows_before": row_count, "revenue_before": str(revenue)},
            measures={"revenue_added": revenue_added},
        )
        notes = table.append(
            with_load_timestamp(validated.filter(col("batch_no") == batch_no), ts),
            metadata,
        ).notes
        row_count = row_count + notes["rows_written"]
        revenue = revenue + Decimal(notes["revenue_added"])
        log.info("Appended batch %d: %d rows", batch_no, notes["rows_written"])


def _batch_report(batch_no: int, notes: Mapping[str, Any]) -> tuple:
    rows_loaded = notes["rows_written"]
    rows_read = notes["rows_written"] + notes["rows_rejected"]
    revenue = Decimal(notes["revenue_before"]) + Decimal(notes["revenue_added"])
    return (
        batch_no,
        rows_read,
        rows_loaded,
        notes["rows_before"] + rows_loaded,
        revenue,
        notes["duration_sec"],
    )
