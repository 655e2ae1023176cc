"""Test scores, latency statistics and models against hand-checked values and brute-force implementations."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, lit, when

from tests.comparison import assert_same_rows, connect, collect_rows
from tests.shop import from_epoch
from tillhouse.functions.scores import ScoreWeights
from tillhouse.operators import bootstrap, latency, latency_models, scoring
from tillhouse.queries import runs, timings
from tillhouse.schemas import DOUBLE, INPUT_SCHEMAS, INT, LONG, TEXT, schema_of
from tillhouse.sources.inputs import create_inline_table, read_input
from tillhouse.sources.run_history import (
    HISTORY_SCHEMA,
    append_history,
    parse_histories,
    read_history,
)

POSITIVE_TIMINGS = (
    "(FROM query_timings WHERE duration_sec > 0 AND isfinite(duration_sec))"
)


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_absolute_scores(spark):
    measurements = [(1, 120, 0.5), (10, 900, 0.25), (1, 0, 0.5), (None, 0, 0.5)]
    schema = schema_of(scale_gb=INT, etl_sec=DOUBLE, query_sec=DOUBLE)
    scored_df = scoring.with_score(create_inline_table(spark, measurements, schema))
    assert_same_rows(
        scored_df.select("throughput_gbh", "score"),
        [(30.0, 12.69), (40.0, 2.92), (0.0, None), (None, None)],
    )


def test_relative_scores_of_inline_runs(spark):
    schema = schema_of(etl_sec=DOUBLE, query_sec=DOUBLE, throughput_gbh=DOUBLE)
    runs_df = create_inline_table(spark, [(2, 0.5, 4), (4, 1.5, 9), (4, 0, 50)], schema)
    assert_same_rows(
        scoring.relative_efficiency(runs_df).drop(*schema.names),
        [(2.0, 2 / 3), (3.0, 1.0), (None, None)],
    )
    reweighted_df = scoring.relative_efficiency(runs_df, ScoreWeights(1, 0, 0))
    assert collect_rows(reweighted_df.select("relative_score")) == [
        (1.0,),
        (0.5,),
        (None,),
    ]


def test_latency_summary(spark):
    rows = [("simple", 1), ("simple", 2), ("simple", 3), ("simple", 10), ("complex", 5)]
    summary_df = latency.latency_summary(
        create_inline_table(
            spark, rows, schema_of(query_class=TEXT, duration_sec=DOUBLE)
        )
    )
    expected_simple = ("simple", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0)
    assert_same_rows(
        summary_df, [expected_simple, ("complex", 1, 5.0, None, *[5.0] * 5)]
    )


def test_history_appends_from_empty_and_reads_legacy_files(spark, tmp_path):
    folder = tmp_path / "history"
    first_run = (1, 1.0, "звезда", 2.0, 3.0, 4.0, 5.0)
    second_run = (2, 10.0, *[None] * 5)
    assert read_history(spark, str(folder)).count() == 0
    append_history(create_inline_table(spark, [first_run], HISTORY_SCHEMA), str(folder))
    append_history(
        create_inline_table(spark, [first_run, second_run], HISTORY_SCHEMA), str(folder)
    )
    (folder / "older.json").write_text(
        json.dumps([{"scale_gb": 100, "schema": "star", "E": 1.5}], indent=2)
    )
    legacy_run = (None, 100.0, "star", None, None, None, 1.5)
    assert_same_rows(
        read_history(spark, str(folder)), [first_run, second_run, legacy_run]
    )
    assert_same_rows(read_history(spark, str(folder / "older.json")), [legacy_run])


def test_unreadable_histories_are_counted(spark):
    # Synthetic history files; three have malformed or missing contents.
    contents = ['[{"E": 1}]', "[]", '[{"E": 1}, {"E"', "", None]
    observation = Observation()
    assert (
        len(
            parse_histories(
                create_inline_table(
                    spark, enumerate(contents), INPUT_SCHEMAS["history_files"]
                ),
                observation,
            ).collect()
        )
        == 1
    )
    assert observation.get == {"unreadable": 3}


def test_approx_quantiles_are_within_rank_error_bounds(spark, folder):
    sql = """SELECT query_class, list_sort(list(duration_sec)) FROM query_timings
             WHERE query_class IS NOT NULL AND isfinite(duration_sec) GROUP BY ALL"""
    durations = dict(connect(folder).sql(sql).fetchall())
    estimates = collect_rows(timings.latency_quantiles_approx(spark, folder))
    assert len(estimates) == 5 * len(durations)
    for query_class, pct, n, estimate in estimates:
        min_rank = max(1, math.floor((pct / 100 - 0.001) * n))
        max_rank = min(n, math.ceil((pct / 100 + 0.001) * n) + 1)
        assert n == len(durations[query_class])
        assert (
            durations[query_class][min_rank - 1]
            <= estimate
            <= durations[query_class][max_rank - 1]
        )


def reference_clusters(folder, iterations):
    sql = f"""SELECT layout, scale_gb, query_class, list_sort(list(ln(timing.duration_sec)))
              FROM {POSITIVE_TIMINGS} timing JOIN load_runs USING (run_id)
              WHERE layout IS NOT NULL AND scale_gb IS NOT NULL AND query_class IN ('simple', 'medium', 'complex')
              GROUP BY ALL"""
    for *group, values in connect(folder).sql(sql).fetchall():
        x, k = np.array(values), 2 if group[2] == "complex" else 3
        centroids = [x[math.ceil(len(x) * (2 * j + 1) / (2 * k)) - 1] for j in range(k)]
        for _ in range(iterations):
            labels = np.abs(x[:, None] - np.array(centroids)).argmin(axis=1)
            centroids = [
                x[labels == j].mean() if j in labels else centroids[j] for j in range(k)
            ]
        yield from (
            (*group, j + 1, int((labels == j).sum()), math.exp(centroids[j]))
            for j in range(k)
            if j in labels
        )


def test_clusters_match_reference_k_means(spark, folder):
    assert_same_rows(
        timings.latency_clusters(spark, folder), reference_clusters(folder, 10)
    )


def test_clusters_match_reference_above_broadcast_threshold(spark, odd_folder):
    inputs = (
        read_input(spark, odd_folder, name) for name in ("query_timings", "load_runs")
    )
    assert_same_rows(
        latency_models.latency_clusters(*inputs, 2, broadcast_groups=0),
        reference_clusters(odd_folder, 2),
    )


def test_classifier_beats_nearest_centroid_baseline_on_held_out_runs(
    spark, medium_folder
):
    classified_pdf = (
        timings.classify_query_timings(spark, medium_folder)
        .toArrow()
        .to_pandas()
        .dropna(subset="query_class")
    )
    classified_pdf["x"] = np.log(classified_pdf["duration_sec"])
    centroids = (
        classified_pdf[~classified_pdf["held_out"]].groupby("query_class")["x"].mean()
    )
    test_pdf = classified_pdf[classified_pdf["held_out"]]
    baseline_predictions = centroids.index[
        np.abs(test_pdf["x"].to_numpy()[:, None] - centroids.to_numpy()).argmin(axis=1)
    ]
    assert len(test_pdf) >= 1_000
    assert (test_pdf["predicted_class"] == test_pdf["query_class"]).mean() > (
        baseline_predictions == test_pdf["query_class"]
    ).mean()


def test_all_valid_timings_are_classified_without_label_leakage(spark, odd_folder):
    classified_df = timings.classify_query_timings(spark, odd_folder)
    is_held_out = col("run_id") % 5 == 0
    expected = (
        connect(odd_folder)
        .sql(f"SELECT *, run_id % 5 = 0 FROM {POSITIVE_TIMINGS}")
        .to_arrow_table()
    )
    assert_same_rows(
        classified_df.dropna(subset="predicted_class").drop("predicted_class"), expected
    )

    relabelled_df = read_input(spark, odd_folder, "query_timings").withColumn(
        "query_class", when(is_held_out, "leaked").otherwise(col("query_class"))
    )
    reclassified = latency_models.classify_timings(
        relabelled_df, read_input(spark, odd_folder, "load_runs"), is_held_out
    )
    assert_same_rows(
        reclassified.timings.drop("query_class"), classified_df.drop("query_class")
    )


def test_prediction_is_null_without_training_rows(spark):
    held_out_df = create_inline_table(
        spark, [(5, from_epoch(0), "simple", 1.0)], INPUT_SCHEMAS["query_timings"]
    )
    empty_runs_df = create_inline_table(spark, [], INPUT_SCHEMAS["load_runs"])
    classified = latency_models.classify_timings(held_out_df, empty_runs_df, lit(True))
    assert collect_rows(classified.timings.select("predicted_class")) == [(None,)]


def test_accuracy_is_computed_on_held_out_rows(spark, odd_folder):
    inputs = (
        read_input(spark, odd_folder, name) for name in ("query_timings", "load_runs")
    )
    classified_df, accuracy = latency_models.classify_timings(
        *inputs, col("run_id") % 2 == 0
    )
    test_rows = classified_df.where("held_out AND query_class IS NOT NULL").collect()
    assert accuracy == pytest.approx(
        np.mean([row.predicted_class == row.query_class for row in test_rows])
    )


def test_load_time_factors_match_dense_ridge_regression(spark, folder):
    sql = f"WITH {runs.COMPARABLE_CTE} SELECT instance, layout, ln(duration_sec / scale_gb) FROM comparable"
    loads = connect(folder).sql(sql).fetchall()
    features = defaultdict(lambda: np.zeros(len(loads)))
    for i, (instance, layout, _) in enumerate(loads):
        features["instance", instance][i] = features["layout", layout][i] = 1
    design = np.array(list(features.values()))
    y = np.array([load[2] for load in loads])
    effects = np.linalg.solve(
        design @ design.T + np.eye(len(design)), design @ (y - y.mean())
    )
    expected = [
        (*key, int(features[key].sum()), math.exp(effect))
        for key, effect in zip(features, effects)
    ]
    assert_same_rows(runs.load_time_factors(spark, folder), expected)


def assert_plausible_interval(values, n, mean, ci_low, ci_high):
    means = np.random.default_rng(0).choice(values, (20_000, len(values))).mean(axis=1)
    bounds = np.percentile(means, [0.5, 6, 94, 99.5])
    tolerance = 1e-9 * np.abs(values).max()
    assert (n, mean) == (len(values), pytest.approx(np.mean(values)))
    assert (
        bounds[0] - tolerance <= ci_low <= bounds[1] + tolerance
        and bounds[2] - tolerance <= ci_high <= bounds[3] + tolerance
    )


def test_layout_confidence_intervals_match_reference_bootstrap(spark, folder):
    sql = f"""SELECT (layout, measure), list(value ORDER BY value) FROM ({runs.SCAN_RUN_HISTORY_SQL})
              UNPIVOT (value FOR measure IN (score, etl_sec, throughput_gbh, query_sec))
              WHERE layout IS NOT NULL GROUP BY layout, measure"""
    groups = dict(connect(folder).sql(sql).fetchall())
    for layout, measure, *interval in collect_rows(
        runs.layout_confidence_interval(spark, folder)
    ):
        assert_plausible_interval(groups.pop((layout, measure)), *interval)
    assert not groups


def test_multi_block_bootstrap_is_correct_and_independent_of_partitioning(spark):
    groups = {1: [1.02**power for power in range(200)] + [3.0] * 400, None: [0.1]}
    df = create_inline_table(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        schema_of(k=LONG, v=DOUBLE),
    )
    results = [
        collect_rows(
            bootstrap.bootstrap_means(df.repartition(n), ["k"], "v", block_values=4)
        )
        for n in (1, 7)
    ]
    assert_same_rows(*results)
    assert (None, 1, 0.1, 0.1, 0.1) in results[0]
    for key, *interval in results[0]:
        assert_plausible_interval(groups[key], *interval)
