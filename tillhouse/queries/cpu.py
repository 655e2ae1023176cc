"""Counter rates and CPU utilisation, from raw samples and from stored range-query responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.operators import counters, cpu, cpu_replies
from tillhouse.plans.cpu_history import merge_responses
from tillhouse.sources.inputs import read_json_payloads, read_input
from tillhouse.sources.metric_replies import parse_responses, explode_points
from tillhouse.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

_INCREASES_CTE = """
samples AS (
    SELECT metric, instance, cpu, mode, ts, epoch_us(ts) AS us, max(value) AS value
    FROM metric_samples WHERE isfinite(value) GROUP BY ALL
),
increases AS (
    SELECT *, lag(us) OVER series AS previous_us, value < lag(value) OVER series AS is_reset,
           if(is_reset, value, value - lag(value) OVER series) AS increase,
           increase / ((us - previous_us) / 1e6) AS rate
    FROM samples WINDOW series AS (PARTITION BY metric, instance, cpu, mode ORDER BY ts)
    QUALIFY previous_us IS NOT NULL
),
newest AS (SELECT floor(epoch_us(max(ts)) / 1e6)::BIGINT AS sec FROM metric_samples)"""

# Explode each sample to the steps whose lookback window contains it, then keep the latest sample per step.
_STEPS_CTE = """
offers AS (
    SELECT *, (us // 30000000 + unnest(range(-2, 12))) * 30 + ({last_step}) % 30 AS step_ts FROM increases
),
step_rates AS (
    SELECT metric, instance, cpu, mode, step_ts, arg_max(rate, us) AS rate FROM offers
    WHERE us <= step_ts * 1000000 AND previous_us > (step_ts - 300) * 1000000 AND step_ts <= ({last_step})
    GROUP BY ALL
),
busy AS (
    SELECT instance, step_ts, count(*) AS cpus, 100 - 100 * avg(rate) AS busy_pct
    FROM step_rates WHERE metric = 'node_cpu_seconds_total' AND mode = 'idle' GROUP BY ALL
)"""

BUSY_CTE = f"{_INCREASES_CTE}, {_STEPS_CTE.format(last_step='SELECT floor(sec / 30)::BIGINT * 30 FROM newest')}"

_POINTS_CTE = r"""
replies AS (
    SELECT response_id, fetched_at,
           if((reply ->> 'status') = 'success' AND json_type(reply, '$.data.result') = 'ARRAY',
              json_extract(reply, '$.data.result[*]'), NULL) AS result
    FROM (SELECT *, if(json_valid(body), body, NULL) AS reply FROM metric_responses)
),
series AS (
    SELECT response_id, fetched_at, generate_subscripts(result, 1)::INT AS series_no, unnest(result) AS one FROM replies
),
pairs AS (
    SELECT * EXCLUDE (pairs), generate_subscripts(pairs, 1)::INT AS point_no, unnest(pairs) AS pair
    FROM (SELECT * EXCLUDE (one), one ->> '$.metric.instance' AS instance, one ->> '$.metric.job' AS job,
                 json_extract(one, '$.values[*]') AS pairs FROM series)
),
points AS (
    SELECT * EXCLUDE (pair), (pair ->> 0)::DOUBLE AS ts,
           if(regexp_full_match(pair ->> 1, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]Inf'),
              try_cast(pair ->> 1 AS DOUBLE), NULL) AS value
    FROM pairs
)"""


def _busy_series(spark: SparkSession, folder: str) -> DataFrame:
    samples = read_input(spark, folder, "metric_samples")
    return cpu.busy_by_instance(
        samples, counters.StepGrid.aligned(counters.latest_epoch_second(samples))
    )


def counter_instant_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-second rate between consecutive samples of each counter, handling counter resets."""
    return counters.instant_rates(read_input(spark, folder, "metric_samples"))


COUNTER_INSTANT_RATE_SQL = f"""
WITH {_INCREASES_CTE} SELECT metric, instance, cpu, mode, ts, rate, is_reset FROM increases
"""


def rate_on_step_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each counter's instant rate at every multiple of 30 seconds, with a five-minute lookback."""
    samples = read_input(spark, folder, "metric_samples")
    return counters.rates_on_grid(
        samples, counters.StepGrid.aligned(counters.latest_epoch_second(samples))
    )


RATE_ON_STEP_GRID_SQL = f"WITH {BUSY_CTE} SELECT * FROM step_rates"


def cpu_busy_by_instance(spark: SparkSession, folder: str) -> DataFrame:
    """Return CPU utilisation per instance and step over the stored samples."""
    return _busy_series(spark, folder)


CPU_BUSY_BY_INSTANCE_SQL = f"WITH {BUSY_CTE} SELECT * FROM busy"


def cpu_mean_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean CPU utilisation per instance over all stored samples."""
    return cpu.mean_over_time(_busy_series(spark, folder))


CPU_MEAN_OVER_TIME_SQL = f"""
WITH {BUSY_CTE} SELECT instance, count(*) AS steps, avg(busy_pct) AS mean_busy_pct FROM busy GROUP BY instance
"""


def cpu_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean CPU utilisation per instance over the ten-minute window ending at the latest sample."""
    samples = read_input(spark, folder, "metric_samples")
    return cpu.cpu_usage(samples, counters.latest_epoch_second(samples))


CPU_USAGE_SQL = f"""
WITH {_INCREASES_CTE}, {_STEPS_CTE.format(last_step="SELECT sec FROM newest")}
SELECT instance, count(*) AS steps, avg(busy_pct) AS mean_busy_pct, instance = min(instance) OVER () AS is_first
FROM busy WHERE step_ts >= (SELECT sec FROM newest) - 600 GROUP BY instance
"""


def cpu_during_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each load run with its instance's mean and peak CPU utilisation during the run."""
    return cpu.busy_during_loads(
        _busy_series(spark, folder), read_input(spark, folder, "load_runs")
    )


CPU_DURING_LOADS_SQL = f"""
WITH {BUSY_CTE}
SELECT run_id, layout, count(busy_pct) AS steps, avg(busy_pct) AS mean_busy_pct, max(busy_pct) AS peak_busy_pct
FROM load_runs LEFT JOIN busy ON busy.instance = load_runs.instance AND isfinite(duration_sec)
    AND (step_ts * 1000000 - epoch_us(started_at)) / 1e6 BETWEEN 0 AND duration_sec
GROUP BY ALL
"""


def cpu_saturation_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which an instance's CPU utilisation stayed at or above 90%."""
    return cpu.saturation_episodes(_busy_series(spark, folder))


CPU_SATURATION_EPISODES_SQL = f"""
WITH {BUSY_CTE},
saturated AS (
    SELECT *, step_ts - 30 * row_number() OVER (PARTITION BY instance ORDER BY step_ts) AS episode
    FROM busy WHERE round(busy_pct, 6) >= 90
)
SELECT instance, min(step_ts) AS first_step, max(step_ts) AS last_step, max(busy_pct) AS peak_busy_pct
FROM saturated GROUP BY instance, episode HAVING count(*) > 1
"""


def cpu_mode_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return CPU time and share per mode in five-minute windows, to distinguish compute from I/O wait."""
    return cpu.mode_shares(read_input(spark, folder, "metric_samples"))


CPU_MODE_SHARES_SQL = f"""
WITH {_INCREASES_CTE},
modes AS (
    SELECT instance, floor(us / 3e8)::BIGINT * 300 AS window_start, mode, sum(increase) AS cpu_seconds
    FROM increases WHERE metric = 'node_cpu_seconds_total' GROUP BY ALL
)
SELECT *, cpu_seconds / nullif(sum(cpu_seconds) OVER (PARTITION BY instance, window_start), 0) AS share FROM modes
"""


def scrape_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which an instance has no samples, making its CPU metrics unreliable."""
    return counters.scrape_gaps(read_input(spark, folder, "metric_samples"))


SCRAPE_GAPS_SQL = """
WITH scrapes AS (
    SELECT instance, ts, lead(ts) OVER (PARTITION BY instance ORDER BY ts) AS next_ts, max(ts) OVER () AS newest
    FROM (SELECT DISTINCT instance, ts FROM metric_samples)
)
SELECT instance, ts AS gap_start, coalesce(next_ts, newest) AS gap_end,
       (epoch_us(gap_end) - epoch_us(ts)) / 1e6 AS gap_sec, next_ts IS NULL AS still_open
FROM scrapes WHERE gap_sec > 15
"""


def scan_metric_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return every data point in the stored responses with its labels, and log the unusable response count."""
    observation = Observation()
    responses = read_json_payloads(spark, folder, "metric_responses").drop("fetched_at")
    points = materialize(explode_points(parse_responses(responses, observation)))
    log.info("Replies: %s", observation.get)
    return points


SCAN_METRIC_MATRIX_SQL = f"""
WITH {_POINTS_CTE} SELECT response_id, series_no, point_no, instance, job, ts, value FROM points
"""


def cpu_usage_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean CPU utilisation of the first series in each stored response."""
    return cpu_replies.first_series_usage(
        read_json_payloads(spark, folder, "metric_responses")
    )


CPU_USAGE_FROM_RESPONSES_SQL = f"""
WITH {_POINTS_CTE}
SELECT response_id,
       CASE WHEN result IS NULL THEN 'unusable' WHEN len(result) = 0 THEN 'no_series' ELSE 'ok' END AS outcome,
       result[1] ->> '$.metric.instance' AS instance, count(value) AS points, avg(value) AS mean_busy_pct
FROM replies LEFT JOIN (SELECT response_id, value FROM points WHERE series_no = 1 AND NOT isnan(value))
    USING (response_id)
GROUP BY ALL
"""


def merge_metric_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping responses into one CPU history table, keeping the latest value for each data point."""
    history = merge_responses(
        read_json_payloads(spark, folder, "metric_responses"),
        create_scratch_folder(spark),
    )
    return history.read().select("instance", "step_ts", "busy_pct", "reports")


MERGE_METRIC_RESPONSES_SQL = f"""
WITH {_POINTS_CTE}
SELECT instance, floor(ts)::BIGINT AS step_ts,
       last(value ORDER BY fetched_at, response_id, series_no, point_no) AS busy_pct, count(*) AS reports
FROM points WHERE instance IS NOT NULL AND isfinite(value) GROUP BY ALL
"""
