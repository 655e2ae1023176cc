"""Test reports against hand-calculated results on small synthetic datasets."""

from __future__ import annotations

import pytest

from tests import shop
from tests.comparison import assert_same_rows
from tests.odd_inputs import CPU_METRIC
from tests.shop import from_epoch
from tillhouse.operators import (
    audit,
    counters,
    cpu,
    latency,
    load_times,
    revenue,
    significance,
    versions,
)
from tillhouse.operators.denormalize import matched_sales
from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.sources.inputs import create_inline_table


@pytest.fixture
def rows(spark):
    return lambda name, *values: create_inline_table(spark, values, INPUT_SCHEMAS[name])


@pytest.fixture
def feed(spark):
    return shop.make_updates(
        spark,
        (1, 1, from_epoch(100), 3, 2, 1, 1827, 3, "650.00"),
        (2, 1, from_epoch(50), 3, 2, 1, 1827, 3, "1.00"),
        (3, 1, from_epoch(200), 3, 2, 1, 1827, 3, "650.00"),
        (4, 2, from_epoch(200), 8, 1, 1, 790, 1, "5.00"),
        (5, 2, from_epoch(300), 2, 99, 77, 1826, 1, "9.00"),
    )


def test_change_feed(source, feed):
    expected = [
        (1, 3, "update", 600, 650),
        (2, 3, "stale", 650, 650),
        (3, 3, "unchanged", 650, 650),
        (4, 8, "insert", None, 5),
        (5, 2, "rejected", 400, 400),
    ]
    assert_same_rows(
        versions.change_feed(source.sales, feed, source.dimensions), expected
    )


def test_append_inflation(source, feed):
    expected = [
        (2020, 2, 105, 2, 105, 0),
        (2022, 1, 400, 1, 400, 0),
        (2023, 5, 2501, 2, 1250, 1251),
    ]
    assert_same_rows(
        versions.append_inflation(source.sales, feed, source.dimensions).filter(
            "year < 2025"
        ),
        expected,
    )


def test_orphan_keys(source, feed):
    expected = [("customer", 99, 1, 1, 10), ("product", 77, 0, 1, 0)]
    assert_same_rows(audit.orphan_keys(source.sales, feed, source.dimensions), expected)


def test_load_reconciliation(spark):
    expected = [
        (2023, "loaded", 3, 2, 1800),
        (2023, "unknown_customer", 1, 1, 10),
        (2023, "invalid", 1, 1, 20),
    ]
    source_with_duplicate = shop.source(spark, [*shop.SALE_ROWS, shop.SALE_ROWS[2]])
    assert_same_rows(
        audit.reconcile_load(*source_with_duplicate).filter("year = 2023"), expected
    )


def test_top_customers_per_city(source):
    top_customers_df = revenue.top_customers_per_city(
        matched_sales(*source), source.dimensions.customers, places=1
    )
    assert_same_rows(
        top_customers_df,
        [
            ("Northport", 1, 1, "Ada", 1100, 11 / 17),
            ("Southport", 1, 2, "Bo, Jr.", 1000, 1.0),
        ],
    )


def test_category_year_over_year(spark):
    sales_df = spark.sql(
        """VALUES ('Books', 2020, 1, 100), ('Books', 2021, 1, 150), ('Books', 2023, 1, 9), ('Books', 2021, 2, 9),
                  (NULL, 2020, 1, 0), (NULL, 2021, 1, 5) AS sales(product_category, year, month, amount)"""
    )
    expected = [("Books", 2021, 1, 150, 100, 50, 0.5), (None, 2021, 1, 5, 0, 5, None)]
    assert_same_rows(revenue.category_year_over_year(sales_df), expected)


def test_scrape_gaps(rows):
    scrape_times = {"steady": [0, 60, 120, 180], "late": [0, 61, 100]}
    samples_df = rows(
        "metric_samples",
        *(
            ("up", instance, None, None, from_epoch(t), 1.0)
            for instance in scrape_times
            for t in scrape_times[instance]
        ),
    )
    expected = [
        ("late", from_epoch(0), from_epoch(61), 61.0, False),
        ("late", from_epoch(100), from_epoch(180), 80.0, True),
    ]
    assert_same_rows(counters.scrape_gaps(samples_df, gap_sec=60), expected)


def test_cpu_mode_shares(rows):
    cpu_seconds = {"idle": (100.0, 106.0, 109.0), "user": (50.0, 52.0, 1.0)}
    samples = [
        (CPU_METRIC, "rig", "0", mode, from_epoch(10 * n), value)
        for mode in cpu_seconds
        for n, value in enumerate(cpu_seconds[mode], 1)
    ]
    shares_df = cpu.mode_shares(rows("metric_samples", *samples))
    assert_same_rows(
        shares_df.select(shares_df.columns[-3:]),
        [("idle", 9.0, 0.75), ("user", 3.0, 0.25)],
    )


def test_load_regressions_and_concurrent_loads(rows):
    spans = [(0, 10.0), (5, 20.0), (10, 22.5), (40, 31.0)]
    runs_df = rows(
        "load_runs",
        *(
            (run_id, "rig", from_epoch(start), "full", "star", 1, duration, 1)
            for run_id, (start, duration) in enumerate(spans)
        ),
    )
    expected = [
        (0, 0, None, None, False),
        (1, 1, 10.0, 2.0, True),
        (2, 2, 15.0, 1.5, False),
        (3, 3, 20.0, 1.55, True),
    ]
    assert_same_rows(load_times.load_regressions(runs_df), expected)
    assert_same_rows(
        load_times.concurrent_loads(runs_df).drop("instance"),
        [(0, 0), (1, 1), (2, 1), (3, 0)],
    )


def test_cold_start_penalty(rows):
    durations = {1: [8.0, 1.0, 4.0], 2: [2.0, 2.0], 3: [50.0]}
    timings = [
        (run_id, from_epoch(n), "simple", duration)
        for run_id in durations
        for n, duration in enumerate(durations[run_id])
    ]
    assert_same_rows(
        latency.cold_start_penalty(rows("query_timings", *timings)),
        [("simple", 2, 4.0, 2.0, 2.0)],
    )


def test_layout_significance(spark):
    runs_df = spark.sql(
        """SELECT 1 AS scale_gb, layout, score, 7D AS etl_sec, double(NULL) AS throughput_gbh, double(NULL) AS query_sec
           FROM VALUES ('a', 2D), ('a', 3D), ('b', 1D), ('b', 2D), (NULL, 9D) AS runs(layout, score)"""
    )
    expected = [
        (1, "score", "a", "b", 2, 2, 0.875, 0.375 * (48 / 4.5) ** 0.5, False),
        (1, "etl_sec", "a", "b", 2, 2, 0.5, None, False),
    ]
    assert_same_rows(significance.layout_significance(runs_df), expected)
