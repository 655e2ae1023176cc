"""Tests for counters and CPU utilisation on hand-checked samples, and for the stored CPU history."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Observation

from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.shop import from_epoch, crash_before_publishing
from tillhouse.operators import counters, cpu
from tillhouse.operators.counters import StepGrid
from tillhouse.plans.cpu_history import merge_responses
from tillhouse.queries.cpu import MERGE_METRIC_RESPONSES_SQL
from tillhouse.schemas import DOUBLE, INPUT_SCHEMAS, LONG, TEXT, schema_of
from tillhouse.sources.inputs import create_inline_table, read_input
from tillhouse.sources.metric_replies import parse_responses, explode_points

CPU_BUSY_SCHEMA = schema_of(instance=TEXT, step_ts=LONG, busy_pct=DOUBLE)


@pytest.fixture(scope="module")
def samples(spark):
    series = {
        ("0", "idle"): {20: 100, 30: 108, 50: 120, 60: 3},
        ("1", "idle"): {20: 50, 30: 56, 50: 70, 60: 75},
        ("2", "idle"): {30: 9},
        ("0", "user"): {20: 1, 30: 3},
    }
    rows = [
        (cpu.CPU_METRIC, "rig", *key, from_epoch(ts), value)
        for key in series
        for ts, value in series[key].items()
    ]
    return create_inline_table(spark, rows, INPUT_SCHEMAS["metric_samples"])


def test_counter_decrease_is_treated_as_reset(samples):
    rates_df = counters.instant_rates(
        counters.select_series(samples, cpu.CPU_METRIC, cpu="0", mode="idle")
    )
    expected = [
        (from_epoch(30), 0.8, False),
        (from_epoch(50), 0.6, False),
        (from_epoch(60), 0.3, True),
    ]
    assert_same_rows(rates_df.select("ts", "rate", "is_reset"), expected)


def test_sample_on_step_boundary_is_included(samples):
    assert_same_rows(
        cpu.busy_by_instance(samples, StepGrid.aligned(89)),
        [("rig", 30, 2, 30.0), ("rig", 60, 2, 60.0)],
    )
    assert_same_rows(
        cpu.cpu_usage(samples, end=60, minutes=1), [("rig", 2, 45.0, True)]
    )


def test_sample_on_lookback_boundary_is_excluded(samples):
    assert_same_rows(
        cpu.busy_by_instance(samples, StepGrid.trailing(380, minutes=1)),
        [("rig", 320, 2, 60.0)],
    )


def test_mean_over_time_skips_nan(spark):
    busy_df = create_inline_table(
        spark,
        [("rig", 0, 10.0), ("rig", 30, math.nan), ("rig", 60, 30.0)],
        CPU_BUSY_SCHEMA,
    )
    assert collect_rows(cpu.mean_over_time(busy_df)) == [("rig", 2, 20.0)]


def test_saturation_episode_spans_hours_and_ends_at_gap_or_below_threshold(spark):
    busy_by_ts = dict.fromkeys(range(3_000, 11_010, 30), 89.9999996)
    busy_by_ts |= {
        3_600: 99.0,
        11_040: 95.0,
        11_070: 96.0,
        11_100: 89.999999,
        11_130: 100.0,
    }
    busy_df = create_inline_table(
        spark,
        [("rig", step_ts, value) for step_ts, value in busy_by_ts.items()],
        CPU_BUSY_SCHEMA,
    )
    assert_same_rows(
        cpu.saturation_episodes(busy_df),
        [("rig", 3_000, 10_980, 99.0), ("rig", 11_040, 11_070, 96.0)],
    )


def test_busy_during_loads_aggregates_steps_within_each_interval(spark):
    busy_by_step = {step: float(step * 7 % 11) for step in range(5, 22) if step != 9}
    intervals = [(first, last) for first in range(3, 24) for last in range(first, 24)]
    busy_df = create_inline_table(
        spark,
        [("rig", 30 * step, value) for step, value in busy_by_step.items()],
        CPU_BUSY_SCHEMA,
    )
    loads, expected = [], []
    for run_id, (first, last) in enumerate(intervals):
        interval_values = [
            value for step, value in busy_by_step.items() if first <= step <= last
        ]
        mean = sum(interval_values) / len(interval_values) if interval_values else None
        loads.append(
            (
                run_id,
                "rig",
                from_epoch(30 * first),
                "full",
                None,
                1,
                30.0 * (last - first),
                1,
            )
        )
        expected.append(
            (
                run_id,
                None,
                len(interval_values),
                mean,
                max(interval_values, default=None),
            )
        )
    assert_same_rows(
        cpu.busy_during_loads(
            busy_df, create_inline_table(spark, loads, INPUT_SCHEMAS["load_runs"])
        ),
        expected,
    )


def test_malformed_responses_are_counted_as_unusable(spark):
    # Synthetic responses: one valid series followed by four malformed ones.
    series = [
        '{"metric": {}, "values": [[1.5, "2"]]}',
        '{"metric": {}, "value": [1, "2"]}',
        '{"metric": {}, "values": [[1]]}',
        '{"metric": {}, "values": [["soon", "2"]]}',
        "null",
    ]
    bodies = [
        '{"status": "success", "data": {"result": [' + series_json + "]}}"
        for series_json in series
    ]
    responses_df = create_inline_table(
        spark,
        [(n, from_epoch(0), body) for n, body in enumerate(bodies)],
        INPUT_SCHEMAS["metric_responses"],
    )
    observation = Observation()
    assert [
        (point.ts, point.value)
        for point in explode_points(
            parse_responses(responses_df, observation)
        ).collect()
    ] == [(1.5, 2.0)]
    assert observation.get == {"unusable": 4}


def test_merge_responses_is_order_independent_idempotent_and_crash_safe(
    spark, odd_folder, tmp_path
):
    responses_df = read_input(spark, odd_folder, "metric_responses")
    merge_responses(responses_df.filter("response_id >= 20"), str(tmp_path))
    with pytest.raises(OSError), crash_before_publishing(f"{tmp_path}/points"):
        merge_responses(responses_df.filter("response_id < 10"), str(tmp_path))
    merge_responses(responses_df.filter("response_id >= 10"), str(tmp_path))
    history_df = (
        merge_responses(responses_df, str(tmp_path))
        .read()
        .select("instance", "step_ts", "busy_pct", "reports")
    )
    assert_matches_sql(history_df, MERGE_METRIC_RESPONSES_SQL, odd_folder)
