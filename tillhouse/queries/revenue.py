"""Revenue reports over the loaded sales: those that are valid and match all three dimensions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.operators import estimates, forecast, revenue
from tillhouse.operators.conform import is_conforming
from tillhouse.operators.denormalize import matched_sales, filter_to_year
from tillhouse.plans import suite
from tillhouse.queries.common import (
    LOADED_CTE,
    sales_without_customer_attributes,
    loaded_sales,
    loaded_table,
)
from tillhouse.sources.inputs import read_source
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.table import Table

log = logging.getLogger(__name__)


def sales_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of sales."""
    return revenue.sales_count(sales_without_customer_attributes(spark, folder))


SALES_COUNT_SQL = f"WITH {LOADED_CTE} SELECT count(*) AS sales_count FROM loaded"


def revenue_for_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue for 2023, pruning input that cannot contain that year."""
    return revenue.revenue_for_year(
        matched_sales(*filter_to_year(read_source(spark, folder), revenue.REPORT_YEAR))
    )


REVENUE_FOR_YEAR_SQL = f"""
WITH {LOADED_CTE} SELECT 2023 AS year, coalesce(sum(amount), 0) AS revenue FROM loaded WHERE year = 2023
"""


def max_sale_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum sale amount."""
    return revenue.max_sale_amount(sales_without_customer_attributes(spark, folder))


MAX_SALE_AMOUNT_SQL = (
    f"WITH {LOADED_CTE} SELECT coalesce(max(amount), 0) AS max_amount FROM loaded"
)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per product category."""
    return revenue.revenue_by_category(sales_without_customer_attributes(spark, folder))


REVENUE_BY_CATEGORY_SQL = f"WITH {LOADED_CTE} SELECT product_category, sum(amount) AS revenue FROM loaded GROUP BY ALL"


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per calendar month in chronological order."""
    return revenue.revenue_by_month(sales_without_customer_attributes(spark, folder))


REVENUE_BY_MONTH_SQL = f"""
WITH {LOADED_CTE} SELECT year, month, sum(amount) AS revenue FROM loaded GROUP BY ALL ORDER BY year, month
"""


def cities_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cities whose mean sale amount exceeds 500."""
    return revenue.cities_above_threshold(loaded_sales(spark, folder))


CITIES_ABOVE_THRESHOLD_SQL = f"""
WITH {LOADED_CTE}
SELECT customer_city, sum(amount)::DOUBLE / count(*) AS mean_amount
FROM loaded GROUP BY customer_city HAVING sum(amount) > 500 * count(*)
"""


def top_year_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten (year, category) pairs by revenue."""
    return revenue.top_year_categories(sales_without_customer_attributes(spark, folder))


TOP_YEAR_CATEGORIES_SQL = f"""
WITH {LOADED_CTE}
SELECT row_number() OVER (ORDER BY sum(amount) DESC, year, product_category NULLS LAST)::INT AS place,
       year, product_category, sum(amount) AS revenue
FROM loaded GROUP BY year, product_category ORDER BY place LIMIT 10
"""


def revenue_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year-over-year revenue change for consecutive calendar years."""
    return revenue.revenue_year_over_year(
        sales_without_customer_attributes(spark, folder)
    )


REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH {LOADED_CTE}, yearly AS (SELECT year, sum(amount) AS revenue FROM loaded GROUP BY ALL)
SELECT year, lag(year) OVER by_year AS previous_year, revenue - lag(revenue) OVER by_year AS revenue_delta
FROM yearly WINDOW by_year AS (ORDER BY year) QUALIFY previous_year = year - 1
"""


def query_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all eight standard queries, write each result to its own table, and return their union."""
    return suite.union_query_results(
        suite.run_suite(loaded_sales(spark, folder), create_scratch_folder(spark))
    )


QUERY_SUITE_SQL = f"""
SELECT query_class, query_name, year, month, label, answer::DECIMAL(38, 2) AS answer, mean_amount FROM (
    SELECT 'simple' AS query_class, 'sales_count' AS query_name, NULL::INT AS year, NULL::INT AS month,
           NULL::TEXT AS label, sales_count AS answer, NULL::DOUBLE AS mean_amount
    FROM ({SALES_COUNT_SQL})
    UNION ALL SELECT 'simple', 'revenue_for_year', year, NULL, NULL, revenue, NULL
    FROM ({REVENUE_FOR_YEAR_SQL})
    UNION ALL SELECT 'simple', 'max_sale_amount', NULL, NULL, NULL, max_amount, NULL
    FROM ({MAX_SALE_AMOUNT_SQL})
    UNION ALL SELECT 'medium', 'revenue_by_category', NULL, NULL, product_category, revenue, NULL
    FROM ({REVENUE_BY_CATEGORY_SQL})
    UNION ALL SELECT 'medium', 'revenue_by_month', year, month, NULL, revenue, NULL
    FROM ({REVENUE_BY_MONTH_SQL})
    UNION ALL SELECT 'medium', 'cities_above_threshold', NULL, NULL, customer_city, NULL, mean_amount
    FROM ({CITIES_ABOVE_THRESHOLD_SQL})
    UNION ALL SELECT 'complex', 'top_year_categories', year, NULL, product_category, revenue, NULL
    FROM ({TOP_YEAR_CATEGORIES_SQL})
    UNION ALL SELECT 'complex', 'revenue_year_over_year', year, NULL, NULL, revenue_delta, NULL
    FROM ({REVENUE_YEAR_OVER_YEAR_SQL})
)
"""


def query_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Time 20 runs of each standard query against the stored wide table and write the timings as CSV."""
    return suite.run_benchmark(
        loaded_table(spark, folder).read(), f"{create_scratch_folder(spark)}/timings"
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a rollup of sales count, revenue and maximum amount at six grains."""
    summary = Table(spark, f"{create_scratch_folder(spark)}/revenue_rollup")
    summary.replace(
        revenue.revenue_rollup(sales_without_customer_attributes(spark, folder))
    )
    return summary.read()


REVENUE_ROLLUP_SQL = f"""
WITH {LOADED_CTE}
SELECT CASE grouping(year, month, product_category)
           WHEN 7 THEN 'total' WHEN 3 THEN 'year' WHEN 1 THEN 'month'
           WHEN 6 THEN 'category' WHEN 2 THEN 'year_category' ELSE 'month_category' END AS grain,
       year, month, product_category,
       count(*) AS sales, coalesce(sum(amount), 0) AS revenue, coalesce(max(amount), 0) AS max_amount
FROM loaded GROUP BY ROLLUP (year, month), ROLLUP (product_category)
"""


def category_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each category's monthly revenue with the same month of the previous year."""
    return revenue.category_year_over_year(
        sales_without_customer_attributes(spark, folder)
    )


CATEGORY_YEAR_OVER_YEAR_SQL = f"""
WITH {LOADED_CTE}, monthly AS (SELECT product_category, year, month, sum(amount) AS revenue FROM loaded GROUP BY ALL)
SELECT later.*, earlier.revenue AS previous_revenue, later.revenue - earlier.revenue AS revenue_delta,
       revenue_delta::DOUBLE / nullif(previous_revenue, 0)::DOUBLE AS growth
FROM monthly later JOIN monthly earlier
  ON later.product_category IS NOT DISTINCT FROM earlier.product_category
 AND later.month = earlier.month AND later.year = earlier.year + 1
"""


def top_customers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by revenue in each city, with their share of the city's revenue."""
    sales, (customers, products, dates) = read_source(spark, folder)
    matched = (
        sales.filter(is_conforming())
        .join(products, "product_id", "left_semi")
        .join(dates, "date_id", "left_semi")
    )
    return revenue.top_customers_per_city(matched, customers)


TOP_CUSTOMERS_PER_CITY_SQL = f"""
WITH {LOADED_CTE},
buyers AS (SELECT customer_city, customer_id, customer_name, sum(amount) AS revenue FROM loaded GROUP BY ALL)
SELECT customer_city, row_number() OVER (city ORDER BY revenue DESC, customer_id)::INT AS place,
       customer_id, customer_name, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER city, 0)::DOUBLE AS city_share
FROM buyers WINDOW city AS (PARTITION BY customer_city) QUALIFY place <= 10
"""


def distinct_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct customer counts per month, per year and overall."""
    return estimates.distinct_customers(
        sales_without_customer_attributes(spark, folder)
    )


def revenue_from_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate revenue per year and category from a seeded 10% sample of the sales."""
    return estimates.revenue_from_sample(
        sales_without_customer_attributes(spark, folder)
    )


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next year's monthly revenue per category, backtest on the latest year, and log the backtest error."""
    observation = Observation()
    forecasts = forecast.revenue_forecast(
        sales_without_customer_attributes(spark, folder)
    )
    materialized = materialize(
        forecasts.observe(observation, *forecast.backtest_error())
    )
    log.info("Backtest on the latest year: %s", observation.get)
    return materialized
