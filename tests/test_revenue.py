"""Test the standard revenue queries on hand-checked sales and compare estimates with exact results."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, connect, collect_rows
from tillhouse.operators import estimates, forecast, revenue
from tillhouse.operators.denormalize import loadable_sales, filter_to_year
from tillhouse.queries.common import LOADED_CTE, loaded_sales
from tillhouse.queries.quality import heavy_keys_approx
from tillhouse.queries.revenue import (
    distinct_customers_approx,
    revenue_forecast,
    revenue_from_sample,
)


@pytest.fixture(scope="module")
def wide(source):
    return loadable_sales(*source)


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_simple_queries(wide):
    assert collect_rows(revenue.sales_count(wide)) == [(5,)]
    assert collect_rows(revenue.revenue_for_year(wide)) == [(2023, 1200)]
    assert collect_rows(revenue.max_sale_amount(wide)) == [(1000,)]


def test_empty_sales_return_zero_instead_of_null(wide):
    assert collect_rows(revenue.revenue_for_year(wide, 2019)) == [(2019, 0)]
    assert collect_rows(revenue.max_sale_amount(wide.limit(0))) == [(0,)]
    assert collect_rows(revenue.revenue_rollup(wide.limit(0))) == [
        ("total", None, None, None, 0, 0, 0)
    ]


def test_year_missing_from_date_dimension_has_zero_revenue(source):
    assert collect_rows(
        revenue.revenue_for_year(loadable_sales(*filter_to_year(source, 1999)), 1999)
    ) == [(1999, 0)]


def test_max_amount_is_negative_when_all_sales_are_refunds(wide):
    refunds_df = wide.withColumn("amount", -col("amount"))
    assert collect_rows(revenue.max_sale_amount(refunds_df)) == [(-100,)]
    assert (
        revenue.revenue_rollup(refunds_df)
        .filter("grain = 'total'")
        .first()["max_amount"]
        == -100
    )


def test_monthly_revenue_is_sorted_chronologically(wide):
    expected = [
        (2020, 2, 100),
        (2022, 12, 400),
        (2023, 1, 600),
        (2023, 2, 600),
        (2025, 12, 1000),
    ]
    assert collect_rows(revenue.revenue_by_month(wide)) == expected


def test_city_with_mean_equal_to_threshold_is_excluded(wide):
    assert_same_rows(revenue.cities_above_threshold(wide), [("Northport", 1700 / 3)])
    assert revenue.cities_above_threshold(wide, Decimal("499.9999")).count() == 2


def test_ranking_breaks_ties_by_category_name(wide):
    assert collect_rows(revenue.top_year_categories(wide, 2)) == [
        (1, 2025, "Food", 1000),
        (2, 2023, "Books", 600),
    ]


def test_year_over_year_requires_consecutive_years(wide):
    assert collect_rows(revenue.revenue_year_over_year(wide)) == [(2023, 2022, 800)]


def test_approx_distinct_customers_are_within_five_percent(spark, folder):
    sql = f"""WITH {LOADED_CTE}
              SELECT year, month, count(*), count(DISTINCT customer_id) FROM loaded GROUP BY ROLLUP (year, month)"""
    exact_counts = {row[:2]: row[2:] for row in connect(folder).sql(sql).fetchall()}
    for grain, year, month, sales_count, approx_customers in collect_rows(
        distinct_customers_approx(spark, folder)
    ):
        exact_sales, exact_customers = exact_counts.pop((year, month))
        assert grain == ("month" if month else "year" if year else "total")
        assert sales_count == exact_sales and abs(
            approx_customers - exact_customers
        ) <= max(3, 0.05 * exact_customers)
    assert not exact_counts


def test_distinct_customers_are_independent_of_duplicates_and_partitioning(spark):
    sales_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS customer_id", "2023 AS year", "1 AS month"
    )
    baseline_df, with_duplicates_df = (
        estimates.distinct_customers(df)
        for df in (sales_df, sales_df.union(sales_df).repartition(7))
    )
    assert_same_rows(baseline_df.drop("sales"), with_duplicates_df.drop("sales"))


def test_heavy_hitters_match_exact_counts(spark, folder):
    sql = """SELECT name, key, count(*), (SELECT count(*) FROM sale_facts) FROM sale_facts
             UNPIVOT INCLUDE NULLS (key FOR name IN (customer_id, product_id, date_id)) GROUP BY name, key"""
    heavy_hitters = {
        row[:2]: row[2:] for row in collect_rows(heavy_keys_approx(spark, folder))
    }
    for column, key, exact_count, total in connect(folder).sql(sql).fetchall():
        if (column, key) in heavy_hitters:
            estimate, reported_total = heavy_hitters.pop((column, key))
            assert (
                exact_count >= 0.001 * total
                and abs(estimate - exact_count) <= max(1, 0.0005 * total)
                and reported_total == total
            )
        else:
            assert exact_count < 0.002 * total
    assert not heavy_hitters


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(0, 600_000, 1, 6).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 0 THEN -2 WHEN id % 3 > 0 THEN id END AS key"
    )
    heavy_hitters = {
        key: count
        for _, key, count, _ in collect_rows(
            estimates.find_heavy_hitters(keys_df, ["key"])
        )
    }
    assert heavy_hitters == pytest.approx(
        {None: keys_df.filter("key IS NULL").count(), -1: 1_200}, abs=300
    )


def test_sampled_revenue_is_within_error_bounds(spark, folder):
    sql = f"""WITH {LOADED_CTE}, sales AS (
                  SELECT year, product_category, sale_id, count(*) AS c, sum(amount)::DOUBLE AS a
                  FROM loaded GROUP BY ALL)
              SELECT year, product_category, sum(c), sum(c * c), sum(a), sum(a * a) FROM sales GROUP BY ALL"""
    result_df = revenue_from_sample(spark, folder)
    sampled = {row[:2]: row[2:] for row in collect_rows(result_df)}
    for year, category, row_count, count_sum_squares, amount, amount_sum_squares in (
        connect(folder).sql(sql).fetchall()
    ):
        if row_count >= 200 or (year, category) in sampled:
            sample_count, estimate = sampled[year, category]
            assert abs(sample_count - row_count / 10) <= 2 + 1.5 * math.sqrt(
                count_sum_squares
            )
            assert abs(float(estimate) - amount) <= 15 * math.sqrt(amount_sum_squares)
    assert_same_rows(
        estimates.revenue_from_sample(loaded_sales(spark, folder).repartition(5)),
        result_df,
    )


def error_vs_seasonal_naive(sales_df):
    """Return the ratio of the backtest's total absolute error to that of a seasonal naive (prior-year) forecast."""
    totals = collect_rows(
        sales_df.groupBy("product_category", "year", "month").sum("amount")
    )
    actuals = {tuple(key): float(total) for *key, total in totals}
    backtest = [
        row
        for row in collect_rows(forecast.revenue_forecast(sales_df))
        if row[3] is not None
    ]
    assert all(float(actual) == actuals.get((*key,), 0) for *key, actual, _ in backtest)
    error = sum(abs(float(actual) - predicted) for *_, actual, predicted in backtest)
    naive_forecasts = [
        actuals.get((category, year - 1, month), 0)
        for category, year, month, *_ in backtest
    ]
    return error / sum(
        abs(float(row[3]) - naive_forecast)
        for row, naive_forecast in zip(backtest, naive_forecasts)
    )


@pytest.mark.parametrize(
    "name, bound", [("small_folder", 1.1), ("medium_folder", 1), ("large_folder", 1)]
)
def test_forecast_error_vs_seasonal_naive_is_within_bound(spark, request, name, bound):
    assert (
        error_vs_seasonal_naive(loaded_sales(spark, request.getfixturevalue(name)))
        < bound
    )


def test_forecast_preserves_per_category_seasonality(spark):
    sales_df = spark.sql(
        """SELECT string(id % 2) AS product_category, 2018 + int(id div 24) AS year, int(id div 2 % 12) + 1 AS month,
                  if((month <= 6) = (id % 2 = 0), 1000, 100) + pmod(xxhash64(id), 20) AS amount FROM range(168)"""
    )
    assert error_vs_seasonal_naive(sales_df) <= 1.1


def test_forecast_uses_full_history(spark):
    sales_df = spark.sql(
        """SELECT 'Books' AS product_category, int(id div 12) AS year, int(id % 12) + 1 AS month,
                  100 + 10 * year + 10 * greatest(year - 12, 0) AS amount FROM range(240)"""
    )
    assert set(
        collect_rows(
            forecast.revenue_forecast(sales_df)
            .filter("year = 20")
            .select("forecast_revenue")
        )
    ) == {(370.0,)}


def test_forecast_is_empty_without_sales(spark, empty_folder):
    assert revenue_forecast(spark, empty_folder).count() == 0


def test_forecast_captures_trend_and_seasonality_without_lookahead(spark):
    growth_sql = "SELECT NULL, 2020 + int(id div 12), int(id % 12) + 1, (1 + id div 12) * (id % 12 + 1) FROM range(36)"
    sales_df = spark.sql(
        f"{growth_sql} UNION ALL VALUES (NULL, 2023, 1, 999999), ('new', 2023, 5, 7)"
    )
    result_df = forecast.revenue_forecast(
        sales_df.toDF("product_category", "year", "month", "amount")
    )
    expected = [
        (None, 2023, month, 999_999 * (month == 1), 4.0 * month)
        for month in range(1, 13)
    ]
    expected += [("new", 2023, month, 7 * (month == 5), 0.0) for month in range(1, 13)]
    assert_same_rows(result_df.filter("year = 2023"), expected)
    next_year = collect_rows(result_df.filter("year = 2024"))
    assert len(next_year) == 24 and all(
        row[3] is None and math.isfinite(row[4]) for row in next_year
    )
