"""Merge overlapping range-query responses into a single CPU history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.numbers import floor_div
from tillhouse.functions.times import SECONDS_PER_DAY
from tillhouse.operators.cpu_replies import latest_reports, point_reports
from tillhouse.operators.id_sets import IdSet, build_id_bitmap
from tillhouse.schemas import INT, LONG, schema_of
from tillhouse.sources.scratch import materialize, temporary_results
from tillhouse.sources.table import (
    CommitMetadata,
    StorageSpec,
    Table,
    get_distinct_partitions,
)

PERIOD_SEC = 7 * SECONDS_PER_DAY

_POINTS_STORAGE = StorageSpec(partition_by=("period",), sort_by=("instance", "step_ts"))
_LEDGER_STORAGE = StorageSpec(partition_by=("merge_no",), sort_by=("response_id",))


def merge_responses(responses: DataFrame, folder: str) -> Table:
    """Upsert responses into the history in `folder`, keeping the latest report for each data point.

    Returns the points table. Only the period partitions covered by the responses are rewritten. For
    idempotency, a ledger tracks the responses processed by each merge. The ledger is written first, and
    its entries take effect only once the points are committed with the same merge number.
    """
    spark = responses.sparkSession
    points = Table(spark, f"{folder}/points", _POINTS_STORAGE)
    ledger = Table(spark, f"{folder}/merged_replies", _LEDGER_STORAGE)
    if not ledger.exists():
        ledger.create(schema_of(response_id=LONG, merge_no=INT))
    merge_no = points.properties().get("merge_no", 0) + 1
    with temporary_results(spark):
        if merge_no > 1:
            processed_ids = IdSet(
                build_id_bitmap(
                    ledger.read().filter(col("merge_no") < merge_no), "response_id"
                )
            )
            responses = processed_ids.drop(responses, "response_id")
        ledger.replace_partitions(
            [(merge_no,)],
            responses.select("response_id", lit(merge_no).alias("merge_no")),
        )
        _merge_points(
            points,
            _with_period(latest_reports(point_reports(responses))),
            CommitMetadata({"merge_no": merge_no}),
        )
    return points


def _merge_points(points: Table, reports: DataFrame, metadata: CommitMetadata) -> None:
    if not points.exists():
        points.recreate(reports, metadata)
        return
    incoming = materialize(reports)
    affected_partitions = get_distinct_partitions(
        incoming, _POINTS_STORAGE.partition_by
    )
    merged = latest_reports(
        points.read_partitions(affected_partitions).unionByName(incoming)
    )
    points.replace_partitions(affected_partitions, _with_period(merged), metadata)


def _with_period(reports: DataFrame) -> DataFrame:
    return reports.withColumn("period", floor_div("step_ts", PERIOD_SEC))
