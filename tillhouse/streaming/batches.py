"""Apply each micro-batch of a stream to stored tables exactly once.

Spark may replay the last micro-batch after a restart. Each table therefore stores the last batch id
applied from each stream, committed atomically with the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.operators.frames import join_groups
from tillhouse.session import enable_skew_join_optimization
from tillhouse.sources.scratch import materialize, temporary_results
from tillhouse.sources.table import (
    CommitMetadata,
    StorageSpec,
    Table,
    get_distinct_partitions,
)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. `stream_id` is stable as long as the checkpoint directory is retained."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def record(self) -> CommitMetadata:
        """The metadata to commit with this batch's write to mark the batch as applied."""
        return CommitMetadata({self.stream_id: self.number})

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to `table`."""
        return self.number > table.properties().get(self.stream_id, -1)


def start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    checkpoint_path: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that processes all available data and stops, or triggers every `interval` (e.g. `1 minute`).

    Results materialized by `process_batch` are released after each batch, so the query can run indefinitely.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_results(batch_df.sparkSession):
            process_batch(MicroBatch(batch_df, f"stream-{stream_id}", batch_id))

    # Micro-batches run in a clone of the session, so configure it before starting the query.
    enable_skew_join_optimization(stream_df.sparkSession)
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(handle_batch)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def upsert_aggregates_by_period(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    target_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate, whose number of groups grows over time, into a table.

    The table is partitioned by `period`, which must never change for a group. Each batch rewrites only
    the partitions that contain updated groups. The upsert is idempotent.
    """
    table = ensure_table(
        Table(
            aggregates_df.sparkSession,
            target_path,
            StorageSpec(["period"], sort_by=keys),
        ),
        aggregates_df.schema,
    )

    def upsert_batch(batch: MicroBatch) -> None:
        updates_df = materialize(batch.rows)
        periods = get_distinct_partitions(updates_df, ["period"])
        unchanged_df = join_groups(
            table.read_partitions(periods), updates_df.select(*keys), keys, "left_anti"
        )
        table.replace_partitions(periods, unchanged_df.unionByName(updates_df))

    return start_stream(
        aggregates_df, upsert_batch, checkpoint_path, interval, "update"
    )


def ensure_table(table: Table, schema: StructType) -> Table:
    """Return `table`, creating it empty if it does not exist so that it can be read before the first batch."""
    if not table.exists():
        table.create(schema)
    return table
