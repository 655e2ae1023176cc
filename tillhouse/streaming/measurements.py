"""Streaming jobs for query timings, load reports and counter samples. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, sequence, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numbers import floor_div, is_finite
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    time_bucket_index,
)
from tillhouse.operators.counters import LOOKBACK_SEC, StepGrid, latest_epoch_second
from tillhouse.operators.cpu import busy_by_instance, idle_samples
from tillhouse.operators.latency import hourly_latency
from tillhouse.operators.load_times import comparable_loads
from tillhouse.operators.scoring import with_score
from tillhouse.plans.maintenance import compact_small_writes
from tillhouse.schemas import DOUBLE, LONG, TEXT, schema_of
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import (
    CommitMetadata,
    StorageSpec,
    Table,
    get_distinct_partitions,
)
from tillhouse.streaming.batches import (
    MicroBatch,
    upsert_aggregates_by_period,
    ensure_table,
    start_stream,
)

_PERIOD_SEC = 30 * SECONDS_PER_DAY
_UTILIZATION_SCHEMA = schema_of(instance=TEXT, step_ts=LONG, busy_pct=DOUBLE, hour=LONG)
_HOURLY_STORAGE = StorageSpec(partition_by=("hour",), cluster_by=("instance",))
_LATEST_SECOND_KEY = "newest_second"


def keep_hourly_latency(
    timings: DataFrame, target: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain execution counts, failure counts and latency per hour and query class, with one state row per group."""
    hourly_df = hourly_latency(timings).withColumn(
        "period", time_bucket_index("window_start", _PERIOD_SEC)
    )
    return upsert_aggregates_by_period(
        hourly_df, ["window_start", "query_class"], target, progress, interval
    )


def keep_scorecard(
    runs: DataFrame,
    timings: DataFrame,
    target: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one scored row per comparable load that has a query timing, regardless of arrival order.

    A stream-stream join would retain every timing in state indefinitely. The streams are unioned and
    aggregated by run instead, so the state is one small row per run.
    """
    loads_df = comparable_loads(runs).select(
        "run_id",
        "layout",
        "scale_gb",
        col("duration_sec").alias("etl_sec"),
        time_bucket_index("started_at", _PERIOD_SEC).alias("period"),
    )
    executions_df = timings.filter(is_finite("duration_sec")).select(
        "run_id", "duration_sec"
    )
    run_metrics_df = (
        loads_df.unionByName(executions_df, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            *(F.max(name).alias(name) for name in loads_df.columns[1:]),
            count("duration_sec").alias("executions"),
            avg("duration_sec").alias("query_sec"),
        )
    )
    scored_df = with_score(
        run_metrics_df.filter("layout IS NOT NULL AND executions > 0")
    )
    return upsert_aggregates_by_period(
        scored_df, ["run_id"], target, progress, interval
    )


def keep_cpu_busy(
    samples: DataFrame, folder: str, progress: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the CPU utilization time series for all samples received, in the `busy` table under `folder`.

    Samples can arrive arbitrarily late, so idle counters are stored in a sibling `samples` table rather
    than a state store. Both tables are partitioned by hour, and each batch recomputes only the affected
    instances and hours.
    """
    spark = samples.sparkSession

    def prepare_idle_samples(df: DataFrame) -> DataFrame:
        return (
            idle_samples(df)
            .filter(is_finite("value"))
            .withColumn("hour", time_bucket_index("ts", SECONDS_PER_HOUR))
        )

    samples_table = ensure_table(
        Table(spark, f"{folder}/samples", _HOURLY_STORAGE),
        prepare_idle_samples(samples).schema,
    )
    utilization_table = ensure_table(
        Table(spark, f"{folder}/busy", _HOURLY_STORAGE), _UTILIZATION_SCHEMA
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(samples_table):
            samples_table.append(prepare_idle_samples(batch.rows), batch.record)
            compact_small_writes(samples_table)
        if batch.is_new_to(utilization_table):
            _recompute_affected_steps(utilization_table, samples_table, batch)

    return start_stream(samples, process_batch, progress, interval)


def _recompute_affected_steps(
    utilization_table: Table, samples_table: Table, batch: MicroBatch
) -> None:
    """Recompute steps with a new sample in their lookback window, and steps the latest timestamp has now passed."""
    trigger_samples_df = idle_samples(batch.rows).select("instance", "ts")
    latest_sec = latest_epoch_second(batch.rows)
    previous_latest_sec = utilization_table.properties().get(_LATEST_SECOND_KEY)
    if previous_latest_sec is not None:
        latest_sec = max(latest_sec, previous_latest_sec)
        lookback_hours = {
            (second // SECONDS_PER_HOUR,)
            for second in (previous_latest_sec - LOOKBACK_SEC, previous_latest_sec)
        }
        lookback_df = samples_table.read_partitions(lookback_hours).filter(
            unix_seconds("ts") >= previous_latest_sec - LOOKBACK_SEC
        )
        trigger_samples_df = trigger_samples_df.union(
            lookback_df.select("instance", "ts")
        )

    hour_range = sequence(
        time_bucket_index("ts", SECONDS_PER_HOUR),
        floor_div(unix_seconds("ts") + LOOKBACK_SEC, SECONDS_PER_HOUR),
    )
    affected_keys_df = materialize(
        trigger_samples_df.select(
            "instance", explode(hour_range).alias("hour")
        ).distinct()
    )
    affected_hours = get_distinct_partitions(affected_keys_df, ["hour"])
    join_keys = ["instance", "hour"]
    input_keys_df = affected_keys_df.union(
        affected_keys_df.withColumn("hour", col("hour") - 1)
    )
    input_df = samples_table.read_partitions(
        {(hour - offset,) for (hour,) in affected_hours for offset in (0, 1)}
    )
    steps_df = busy_by_instance(
        input_df.join(input_keys_df, join_keys, "left_semi"),
        StepGrid.aligned(latest_sec),
    )
    updates_df = steps_df.withColumn(
        "hour", floor_div("step_ts", SECONDS_PER_HOUR)
    ).join(affected_keys_df, join_keys, "left_semi")
    merged_df = (
        utilization_table.read_partitions(affected_hours)
        .join(affected_keys_df, join_keys, "left_anti")
        .unionByName(updates_df.drop("cpus"))
    )
    utilization_table.replace_partitions(
        affected_hours,
        merged_df,
        CommitMetadata({**batch.record.properties, _LATEST_SECOND_KEY: latest_sec}),
    )
