"""Tests for quantile sketches against exact quantiles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tillhouse.llm import sketches

PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 1.0)
VALUE_COLUMNS = ("wide", "mostly_zero", "missing")


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(3001, numPartitions=3).selectExpr(
        "CASE WHEN id = 7 THEN 'lone' WHEN id % 3 > 0 THEN 'hot' END AS key",
        "exp(hash(id) / 1e8) AS wide",
        "if(id % 5 < 3, 0, id % 11) AS mostly_zero",
        "double(NULL) AS missing",
    )


def make_sketch(df):
    return sketches.build_sketch(df, "key", {name: col(name) for name in VALUE_COLUMNS})


def collect_quantiles_by_key(sketch):
    return {
        row.key: row
        for row in sketches.estimate_quantiles(
            sketch, "key", VALUE_COLUMNS, PROBABILITIES
        ).collect()
    }


def test_quantiles_are_within_relative_error_bound(rows):
    estimates = collect_quantiles_by_key(make_sketch(rows))
    input_rows = rows.collect()
    assert set(estimates) == {"lone", "hot", None}
    for key, (_, quantiles, n) in estimates.items():
        group_rows = [row for row in input_rows if row.key == key]
        assert n == len(group_rows) and quantiles.missing == [None] * len(PROBABILITIES)
        for name in VALUE_COLUMNS[:2]:
            exact = np.quantile(
                [row[name] for row in group_rows], PROBABILITIES, method="inverted_cdf"
            )
            assert quantiles[name] == pytest.approx(
                exact, rel=1.001 * sketches.RELATIVE_ERROR, abs=0
            )


def test_merged_partial_sketches_match_full_sketch(rows):
    partial_sketches = make_sketch(rows.filter("wide < 3").repartition(5)).union(
        make_sketch(rows.filter("wide >= 3"))
    )
    assert collect_quantiles_by_key(partial_sketches) == collect_quantiles_by_key(
        make_sketch(rows)
    )
