"""Check each query's results against its reference SQL, where one is defined."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import shop
from tests.comparison import assert_matches_sql
from tillhouse.operators import ordered
from tillhouse.queries import all_queries

QUERIES = all_queries()
SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name, sql in SQL.items() if sql]

# Queries that use a different execution strategy when their input is large or skewed.
SKEW_SPLIT_QUERIES = [
    "counter_instant_rate",
    "rate_on_step_grid",
    "load_time_regressions",
    "concurrent_loads",
    "update_change_feed",
    "sale_version_history",
    "layout_significance",
]
SHUFFLE_FALLBACK_QUERIES = [
    "revenue_rollup",
    "append_inflation",
    "incremental_upsert",
    "refresh_monthly_revenue",
    "refresh_wide_customers",
    "layout_query_agreement",
    "stream_monthly_revenue",
]


@pytest.fixture(scope="class", params=["odd_folder", "small_folder", "empty_folder"])
def comparisons(request, spark):
    """Compare the selected queries with their SQL concurrently, since a single query would leave most cores idle."""
    folder = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    }

    def compare_with_sql(name):
        assert_matches_sql(QUERIES[name](spark, folder), SQL[name], folder)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in selected_names}


class TestOnWholeFolders:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_sql(self, comparisons, name):
        comparisons[name].result()


@pytest.mark.parametrize("name", SKEW_SPLIT_QUERIES)
def test_query_matches_sql_with_forced_skew_splitting(
    spark, odd_folder, name, monkeypatch
):
    monkeypatch.setattr(ordered, "SHORT_SEQUENCE_ROWS", 5)
    monkeypatch.setattr(ordered, "shuffle_tasks", lambda spark: 24)
    assert_matches_sql(QUERIES[name](spark, odd_folder), SQL[name], odd_folder)


@pytest.mark.parametrize("name", SHUFFLE_FALLBACK_QUERIES)
def test_query_matches_sql_with_broadcast_disabled(spark, odd_folder, name):
    with shop.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(QUERIES[name](spark, odd_folder), SQL[name], odd_folder)
