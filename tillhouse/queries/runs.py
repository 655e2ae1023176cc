"""Reports on load run metrics and on the saved run histories of earlier experiments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.operators import bootstrap, load_times, scoring, significance
from tillhouse.plans.experiments import record_scores
from tillhouse.queries.timings import MEAN_LATENCY_SQL
from tillhouse.sources.inputs import read_json_payloads, read_input
from tillhouse.sources.run_history import parse_histories
from tillhouse.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

COMPARABLE_CTE = """comparable AS (
    FROM load_runs
    WHERE load_type = 'full' AND layout IS NOT NULL AND scale_gb > 0 AND duration_sec > 0 AND isfinite(duration_sec)
)"""

_NUMBER = "if(json_type(run, '{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(run ->> '{0}' AS DOUBLE), NULL)"

_RUNS_CTE = f"""
arrays AS (
    SELECT history_id, json_extract(if(json_valid(body), body, NULL), '$[*]') AS elements FROM history_files
),
elements AS (
    SELECT history_id, unnest(elements) AS run, generate_subscripts(elements, 1)::INT AS run_no
    FROM arrays WHERE list_bool_and([json_type(element) IS NOT DISTINCT FROM 'OBJECT' FOR element IN elements])
),
runs AS (
    SELECT history_id, run_no,
           if(json_type(run, 'scale_gb') IN ('BIGINT', 'UBIGINT'), try_cast(run ->> 'scale_gb' AS INT), NULL)
               AS scale_gb,
           if(json_type(run, 'schema') = 'VARCHAR', run ->> 'schema', NULL) AS layout,
           {_NUMBER.format("etl_sec")} AS etl_sec, {_NUMBER.format("throughput_gbh")} AS throughput_gbh,
           {_NUMBER.format("query_sec")} AS query_sec, {_NUMBER.format("E")} AS score
    FROM elements
)"""


def _recorded_runs(
    spark: SparkSession, folder: str, tally: Observation | None = None
) -> DataFrame:
    return parse_histories(read_json_payloads(spark, folder, "history_files"), tally)


def run_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each full load's duration, throughput, mean latency and score, and append them to a JSON history."""
    runs = read_input(spark, folder, "load_runs")
    timings = read_input(spark, folder, "query_timings")
    return record_scores(runs, timings, f"{create_scratch_folder(spark)}/history")


RUN_SCORECARD_SQL = f"""
WITH exact AS (
    SELECT run_id, scale_gb, layout, if(isfinite(duration_sec), duration_sec, NULL) AS load_sec, query_sec,
           CASE WHEN load_sec > 0 THEN scale_gb * 3600e0 / load_sec WHEN load_sec <= 0 THEN scale_gb * 0 END AS gbh
    FROM load_runs LEFT JOIN ({MEAN_LATENCY_SQL}) USING (run_id) WHERE load_type = 'full'
)
SELECT run_id, scale_gb, layout, round_even(load_sec, 1) AS etl_sec, round_even(gbh, 1) AS throughput_gbh,
       round_even(query_sec, 3) AS query_sec,
       round_even(0.4 / nullif(load_sec / 3600, 0) + 0.3 / nullif(exact.query_sec, 0) + 0.3 * gbh / 100, 5) AS score
FROM exact
"""


def load_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return each load's throughput in nominal GB per hour and in rows per second."""
    loads = load_times.with_throughput(read_input(spark, folder, "load_runs"))
    return loads.select(
        "run_id", "load_type", "layout", "scale_gb", "throughput_gbh", "rows_per_sec"
    )


LOAD_THROUGHPUT_SQL = """
SELECT run_id, load_type, layout, scale_gb,
       CASE WHEN sec > 0 THEN scale_gb * 3600e0 / sec WHEN sec <= 0 THEN scale_gb * 0 END AS throughput_gbh,
       if(sec > 0, rows_loaded / sec, NULL) AS rows_per_sec
FROM (SELECT *, if(isfinite(duration_sec), duration_sec, NULL) AS sec FROM load_runs)
"""


def load_throughput_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failures and rows per second for full and incremental loads, by layout and scale."""
    return load_times.throughput_summary(read_input(spark, folder, "load_runs"))


LOAD_THROUGHPUT_SUMMARY_SQL = """
SELECT load_type, layout, scale_gb, count(*) AS loads, count(*) FILTER (measured IS NOT TRUE) AS unmeasured_loads,
       coalesce(sum(rows_loaded) FILTER (measured), 0)::BIGINT AS total_rows,
       coalesce(sum(duration_sec) FILTER (measured), 0) AS total_sec, total_rows / nullif(total_sec, 0) AS rows_per_sec
FROM (SELECT *, duration_sec > 0 AND isfinite(duration_sec) AND rows_loaded IS NOT NULL AS measured FROM load_runs)
GROUP BY load_type, layout, scale_gb
"""


def layout_slowdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratio of each layout's median load time to the star layout's, at each scale."""
    return load_times.layout_slowdown(read_input(spark, folder, "load_runs"))


LAYOUT_SLOWDOWN_SQL = f"""
WITH {COMPARABLE_CTE},
medians AS (SELECT scale_gb, layout, count(*) AS runs, median(duration_sec) AS median_sec FROM comparable GROUP BY ALL)
SELECT medians.*, scale_gb * 3600e0 / medians.median_sec AS throughput_gbh,
       medians.median_sec / star.median_sec AS slowdown
FROM medians LEFT JOIN (FROM medians WHERE layout = 'star') star USING (scale_gb)
"""


def load_time_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Flag loads that take over 1.5 times the median duration of the previous five comparable loads."""
    return load_times.load_regressions(read_input(spark, folder, "load_runs"))


LOAD_TIME_REGRESSIONS_SQL = f"""
WITH {COMPARABLE_CTE}
SELECT run_id, count(*) OVER baseline::INT AS baseline_runs, median(duration_sec) OVER baseline AS baseline_sec,
       duration_sec / baseline_sec AS slowdown, coalesce(slowdown > 1.5, false) AS is_regression
FROM comparable
WINDOW baseline AS (
    PARTITION BY instance, layout, scale_gb ORDER BY started_at, run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def concurrent_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Count the loads already running on each load's instance, since contention distorts its measured duration."""
    return load_times.concurrent_loads(read_input(spark, folder, "load_runs"))


CONCURRENT_LOADS_SQL = """
WITH timed AS (SELECT *, epoch_us(started_at) AS us FROM load_runs WHERE duration_sec > 0 AND isfinite(duration_sec))
SELECT this.run_id, this.instance, count(other.run_id) AS already_running
FROM timed this LEFT JOIN timed other ON other.instance = this.instance
    AND (other.us, other.run_id) < (this.us, this.run_id)
    AND other.us + greatest(round_even(other.duration_sec * 1e6, 0), 1) > this.us
GROUP BY ALL
"""


def load_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each layout's load time as a power law of data size, and predict it for 1000 GB."""
    return load_times.load_time_model(read_input(spark, folder, "load_runs"))


LOAD_TIME_MODEL_SQL = f"""
WITH {COMPARABLE_CTE}
SELECT layout, count(*) AS runs,
       if(count(DISTINCT scale_gb) > 1, exp(regr_intercept(ln(duration_sec), ln(scale_gb))), NULL) AS base_sec,
       if(count(DISTINCT scale_gb) > 1, regr_slope(ln(duration_sec), ln(scale_gb)), NULL) AS exponent,
       base_sec * pow(1000, exponent) AS predicted_sec, 1000 * 3600 / predicted_sec AS predicted_gbh
FROM comparable GROUP BY layout
"""


def load_time_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of each layout on load time, controlling for the instance it ran on."""
    return load_times.load_time_factors(read_input(spark, folder, "load_runs"))


def scan_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all saved JSON histories into one typed DataFrame of runs, and log the number of unreadable files."""
    observation = Observation()
    runs = materialize(_recorded_runs(spark, folder, observation))
    log.info("History files: %s", observation.get)
    return runs


SCAN_RUN_HISTORY_SQL = f"WITH {_RUNS_CTE} SELECT * FROM runs"


def compare_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each layout's mean score, load time, throughput and latency, overall and per scale."""
    return scoring.compare_layouts(_recorded_runs(spark, folder))


COMPARE_LAYOUTS_SQL = f"""
WITH {_RUNS_CTE}
SELECT layout, if(grouping(scale_gb) = 1, 'all', 'scale') AS scope, scale_gb, count(*) AS runs,
       avg(score) AS mean_score, avg(etl_sec) AS mean_etl_sec,
       avg(throughput_gbh) AS mean_throughput_gbh, avg(query_sec) AS mean_query_sec
FROM runs WHERE layout IS NOT NULL GROUP BY layout, ROLLUP (scale_gb)
"""


def layout_confidence_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Return 95% bootstrap confidence intervals for each layout's mean score, load time, throughput and latency."""
    return bootstrap.layout_intervals(_recorded_runs(spark, folder))


def layout_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test each pair of layouts for significant differences, per metric and scale (Mann-Whitney U test)."""
    return significance.layout_significance(_recorded_runs(spark, folder))


LAYOUT_SIGNIFICANCE_SQL = f"""
WITH {_RUNS_CTE},
figures AS (
    SELECT scale_gb, measure, layout, value
    FROM runs UNPIVOT (value FOR measure IN (score, etl_sec, throughput_gbh, query_sec))
),
pairs AS (
    SELECT scale_gb, measure, a.layout AS layout_a, b.layout AS layout_b,
           avg(CASE WHEN a.value > b.value THEN 1e0 WHEN a.value = b.value THEN 0.5 ELSE 0 END) AS share_greater
    FROM figures a JOIN figures b USING (scale_gb, measure) WHERE a.layout < b.layout GROUP BY ALL
),
ties AS (
    SELECT pairs.*, value, count(*) AS t, count(*) FILTER (layout = layout_a) AS of_a
    FROM pairs JOIN figures USING (scale_gb, measure) WHERE layout IN (layout_a, layout_b) GROUP BY ALL
),
totals AS (
    SELECT scale_gb, measure, layout_a, layout_b, sum(of_a)::BIGINT AS runs_a, sum(t - of_a)::BIGINT AS runs_b,
           share_greater, sum(t) AS n, if(count(*) > 1, sum(t * t * t - t), NULL) AS tied
    FROM ties GROUP BY ALL
)
SELECT * EXCLUDE (n, tied), (share_greater - 0.5) * sqrt(12 * runs_a * runs_b / (n + 1 - tied / (n * (n - 1)))) AS z,
       coalesce(abs(z) > 1.96, false) AS differs
FROM totals
"""


def efficiency_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each run's throughput and score from its timings, and return them with the recorded score."""
    rescored = scoring.with_score(
        _recorded_runs(spark, folder).withColumnRenamed("score", "recorded_score")
    )
    return rescored.select(
        "history_id", "run_no", "layout", "throughput_gbh", "score", "recorded_score"
    )


EFFICIENCY_ABSOLUTE_SQL = f"""
WITH {_RUNS_CTE}
SELECT history_id, run_no, layout, gbh AS throughput_gbh,
       0.4 / nullif(etl_sec / 3600, 0) + 0.3 / nullif(query_sec, 0) + 0.3 * gbh / 100 AS score, recorded_score
FROM (SELECT * RENAME (score AS recorded_score),
             CASE WHEN etl_sec > 0 THEN scale_gb * 3600e0 / etl_sec WHEN etl_sec <= 0 THEN scale_gb * 0 END AS gbh
      FROM runs)
"""


def normalize_by_max(spark: SparkSession, folder: str) -> DataFrame:
    """Divide each recorded score by the maximum at its scale, since scores are not comparable across scales."""
    runs = materialize(
        _recorded_runs(spark, folder).select(
            "history_id", "run_no", "scale_gb", "layout", "score"
        )
    )
    return scoring.normalize_by_max(runs, "score", "share_of_best", by=["scale_gb"])


NORMALIZE_BY_MAX_SQL = f"""
WITH {_RUNS_CTE}
SELECT history_id, run_no, scale_gb, layout, score,
       score / nullif(max(score) OVER (PARTITION BY scale_gb), 0) AS share_of_best
FROM runs
"""


def efficiency_relative(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recorded run's weighted score, normalized so that the best run scores 1."""
    scored = scoring.relative_efficiency(materialize(_recorded_runs(spark, folder)))
    return scored.select(
        "history_id", "run_no", "layout", "raw_score", "relative_score"
    )


EFFICIENCY_RELATIVE_SQL = f"""
WITH {_RUNS_CTE}
SELECT history_id, run_no, layout,
       0.4 / nullif(etl_sec, 0) + 0.3 / nullif(query_sec, 0) + 0.3 * throughput_gbh AS raw_score,
       raw_score / nullif(max(raw_score) OVER (), 0) AS relative_score
FROM runs
"""


def score_weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the layouts under every combination of weights, in steps of 0.1, to show whether the best one changes."""
    return scoring.weight_sensitivity(_recorded_runs(spark, folder))


SCORE_WEIGHT_SENSITIVITY_SQL = f"""
WITH {_RUNS_CTE},
usable AS (
    SELECT *, unnest(range(11))::INT AS a FROM runs
    WHERE layout IS NOT NULL AND scale_gb IS NOT NULL AND etl_sec > 0 AND query_sec > 0 AND throughput_gbh > 0
),
means AS (
    SELECT a AS load_tenths, b AS query_tenths, 10 - a - b AS throughput_tenths, scale_gb, layout,
           avg((a * 3600 / etl_sec + b / query_sec + (10 - a - b) * throughput_gbh / 100) / 10) AS mean_score
    FROM (SELECT *, unnest(range(11 - a))::INT AS b FROM usable) GROUP BY a, b, scale_gb, layout
)
SELECT *, mean_score / max(mean_score) OVER (PARTITION BY load_tenths, query_tenths, scale_gb) AS relative_score
FROM means
"""
