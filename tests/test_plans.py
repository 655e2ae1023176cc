"""Tests for the physical plan properties that determine how jobs perform at scale."""

from __future__ import annotations

import contextlib
import io
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from tests import shop
from tests.comparison import assert_same_rows
from tillhouse import sizes
from tillhouse.functions.times import time_bucket_index
from tillhouse.operators import counters, cpu, revenue
from tillhouse.operators.denormalize import denormalize, matched_sales, screen_sales
from tillhouse.operators.id_sets import IdSet, build_id_bitmap
from tillhouse.operators.ordered import Sequences
from tillhouse.operators.versions import latest_versions, with_fact_version
from tillhouse.plans import layouts, loads
from tillhouse.queries import all_queries
from tillhouse.queries.common import loaded_sales
from tillhouse.session import SPLIT_SKEWED_JOINS
from tillhouse.sources import files
from tillhouse.sources.inputs import read_input, read_source, stream_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table
from tillhouse.streaming.sales import keep_monthly_revenue

# Lower the thresholds so Spark plans small inputs the way it plans large ones by default.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def executed_plan(spark, df):
    with shop.settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.collect()
        with contextlib.redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture
def plan(spark, small_folder):
    return lambda name: executed_plan(spark, all_queries()[name](spark, small_folder))


def get_last_write_plan(spark):
    """Return the physical plan of the most recent file write from the session's SQL status store."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in reversed(range(executions.size()))
    )
    plan_tree = next(
        plan_text for plan_text in plans if "WriteFiles" in plan_text
    ).partition("\n\n")[0]
    return plan_tree.partition("== Initial Plan ==")[0]


@pytest.fixture
def last_write(spark):
    """Return a function that lists the physical operators of the most recent file write."""
    return lambda: re.findall(r"(\w+) [^(\n]*\(\d+\)", get_last_write_plan(spark))


@pytest.fixture
def skewed(spark, small_folder):
    """Return a skewed source in which a third of the sales share one customer and one date."""
    skewed_key_sql = "if(id % 3 = 0, 1, 1 + pmod(xxhash64(id), {}))"
    sales = spark.range(0, 120_000, 1, 8).selectExpr(
        "id AS sale_id",
        f"{skewed_key_sql.format(5_000)} AS customer_id",
        "1 + pmod(xxhash64(id, 1), 10000) AS product_id",
        f"{skewed_key_sql.format(60)} AS date_id",
        "1 AS quantity",
        "cast(id AS decimal(12, 2)) AS amount",
    )
    return read_source(spark, small_folder)._replace(sales=sales)


@pytest.mark.parametrize("layout", layouts.LAYOUTS)
def test_year_filter_prunes_partitions_in_every_layout(spark, source, tmp_path, layout):
    layouts.store_layout(source, str(tmp_path), layout)
    revenue_df = revenue.revenue_for_year(layouts.wide_view(spark, str(tmp_path)))
    assert re.search(
        r"PartitionFilters: \[[^\]]*year#\d+ = 2023", executed_plan(spark, revenue_df)
    )


@pytest.mark.parametrize("layout", ["normalized", "snowflake"])
def test_keep_unmatched_view_eliminates_unused_dimension_joins(
    spark, source, tmp_path, layout
):
    layouts.store_layout(
        source, str(tmp_path), layout, loads.MONTHLY_STORAGE, keep_unmatched=True
    )
    view = layouts.wide_view(spark, str(tmp_path))
    assert not re.search(
        "Broadcast|Join", executed_plan(spark, revenue.sales_count(view))
    )
    category_plan = executed_plan(spark, revenue.revenue_by_category(view))
    assert "/products/" in category_plan and "/customers/" not in category_plan
    assert_same_rows(revenue.sales_count(view), [(6,)])
    assert_same_rows(
        view,
        denormalize(source.sales.filter("quantity >= 0"), source.dimensions, "left"),
    )


def test_keep_unmatched_view_uses_skew_join_for_hot_customer_key(
    spark, skewed, tmp_path
):
    layouts.store_layout(skewed, str(tmp_path), "normalized", keep_unmatched=True)
    with shop.settings(spark, LARGE_INPUT_CONF):
        city_totals = (
            layouts.wide_view(spark, str(tmp_path))
            .groupBy("customer_city")
            .sum("sale_id", "amount")
        )
        assert re.search(
            r"Join\(skew=true\) \[customer_id", executed_plan(spark, city_totals)
        )


def test_reports_push_down_filters_and_prune_columns(plan):
    plan_text = plan("revenue_by_category")
    assert (
        "GreaterThanOrEqual(sale_id,0)" in plan_text
        and "customer_name" not in plan_text
        and "partial_sum" in plan_text
    )


def test_year_date_range_is_pushed_down_to_sales_scan(plan):
    assert "GreaterThanOrEqual(date_id,1827), LessThanOrEqual(date_id,2191)" in plan(
        "revenue_for_year"
    )


def test_ranking_uses_top_k_operator(plan):
    assert "TakeOrderedAndProject(limit=10" in plan("top_year_categories")


@pytest.mark.parametrize(
    "name", ["revenue_year_over_year", "orphan_keys", "distinct_customers_approx"]
)
def test_sales_are_scanned_once(plan, name):
    assert plan(name).count("sale_facts.parquet") == 1


def test_rollup_scans_sales_once(spark, small_folder):
    assert (
        executed_plan(
            spark, revenue.revenue_rollup(loaded_sales(spark, small_folder))
        ).count("sale_facts")
        == 1
    )


def test_top_customers_per_city_uses_map_side_limit_and_single_scan(plan):
    plan_text = plan("top_customers_per_city")
    assert (
        re.search(r"WindowGroupLimit .* Partial", plan_text)
        and plan_text.count("sale_facts.parquet") == 1
    )


def test_unskewed_series_are_shuffled_and_sorted_once(plan):
    plan_text = plan("counter_instant_rate")
    assert [
        plan_text.count(step)
        for step in ("metric_samples.parquet", "Exchange hash", "Sort [")
    ] == [1, 1, 1]


def test_block_partitioned_window_reuses_exchange_across_branches(spark, small_folder):
    sequences = Sequences(
        counters.SERIES_KEYS, ["ts"], block=time_bucket_index("ts", 60)
    )
    samples = read_input(spark, small_folder, "metric_samples")
    plan_text = executed_plan(
        spark,
        sequences.with_neighbours(
            samples, lambda window: {"before": lag("ts").over(window)}
        ),
    )
    assert (
        plan_text.count("metric_samples.parquet") == 1 and "ReusedExchange" in plan_text
    )


def test_trailing_range_and_label_filters_are_pushed_down(spark, small_folder):
    samples = read_input(spark, small_folder, "metric_samples")
    cpu_usage_df = cpu.busy_by_instance(
        samples, counters.StepGrid.trailing(counters.latest_epoch_second(samples), 10)
    )
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", executed_plan(spark, cpu_usage_df)
    ).group(1)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(mode,idle)",
            "GreaterThan(ts,",
            "LessThanOrEqual(ts,",
        )
    )


@pytest.mark.parametrize(
    "name",
    ["cpu_during_loads", "score_weight_sensitivity", "scan_fact_csv", "scrape_gaps"],
)
def test_plan_has_no_cartesian_join_or_python_udf(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan(name))


def test_json_body_is_parsed_once(plan):
    assert plan("compare_layouts").count("from_json(") == 1


def test_skew_join_is_used_when_customers_are_too_large_to_broadcast(spark, skewed):
    def sum_by_rejection():
        return screen_sales(*skewed).groupBy("rejection").agg(F.sum("amount"))

    expected = sum_by_rejection().collect()
    with shop.settings(spark, LARGE_INPUT_CONF):
        shuffled_df = sum_by_rejection()
        plan_text = executed_plan(spark, shuffled_df)
    assert (
        re.search(r"Join\(skew=true\) \[customer_id", plan_text)
        and "Broadcast" not in plan_text
    )
    assert_same_rows(shuffled_df, expected)


def test_skew_join_is_enabled_unless_explicitly_disabled(spark, skewed):
    def uses_skew_join():
        joined_df = skewed.sales.join(
            sizes.broadcast_if_small(skewed.dimensions.customers), "customer_id", "left"
        )
        return "Join(skew=true)" in executed_plan(
            spark, joined_df.groupBy("customer_id").sum("sale_id", "amount")
        )

    with shop.settings(spark, LARGE_INPUT_CONF | {SPLIT_SKEWED_JOINS: "false"}):
        assert not uses_skew_join()
        spark.conf.unset(SPLIT_SKEWED_JOINS)
        assert (uses_skew_join(), spark.conf.get(SPLIT_SKEWED_JOINS)) == (True, "true")


def test_stream_uses_skew_join_for_hot_customer_key(spark, skewed, tmp_path):
    skewed.sales.write.parquet(f"{tmp_path}/sale_facts.parquet")
    dimensions = skewed.dimensions._replace(
        customers=spark.range(5_001).toDF("customer_id")
    )
    with shop.settings(
        spark,
        LARGE_INPUT_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        sales_stream = stream_input(spark, str(tmp_path), "sale_facts")
        keep_monthly_revenue(
            sales_stream, dimensions, f"{tmp_path}/totals", f"{tmp_path}/progress"
        ).awaitTermination()
    assert "Join(skew=true) LeftSemi" in get_last_write_plan(spark)
    assert (
        Table(spark, f"{tmp_path}/totals").read().agg(F.sum("sales")).first()[0]
        == 120_000
    )


def test_large_customer_dimension_is_broadcast_as_bitmap(spark, skewed, monkeypatch):
    dimensions = skewed.dimensions._replace(
        customers=spark.range(2, 100_000).toDF("customer_id")
    )
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 100_000)
    with shop.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        count_df = revenue.sales_count(matched_sales(skewed.sales, dimensions))
        assert "hashpartitioning" not in executed_plan(spark, count_df)
    assert_same_rows(
        count_df, revenue.sales_count(skewed.sales.filter("customer_id > 1"))
    )


def test_small_file_of_highly_compressed_text_is_not_broadcast(spark, skewed):
    customers = materialize(
        spark.range(100_000).selectExpr(
            "id AS customer_id", "repeat('x', 3000) AS customer_city"
        )
    )
    assert sum(files.size(spark, path) for path in customers.inputFiles()) < 2**20
    assert sizes.can_broadcast(customers.select("customer_id"))
    city_counts = (
        skewed.sales.join(sizes.broadcast_if_small(customers), "customer_id")
        .groupBy("customer_city")
        .count()
    )
    assert "Broadcast" not in executed_plan(spark, city_counts)


def test_skew_join_is_used_when_id_set_is_too_large_to_broadcast(spark, skewed):
    versions = with_fact_version(
        skewed.sales.withColumn("sale_id", expr("if(sale_id % 3 = 0, 0, sale_id)"))
    )
    with shop.settings(
        spark,
        LARGE_INPUT_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        assert "Join(skew=true)" in executed_plan(
            spark, latest_versions(IdSet(build_id_bitmap(versions)).keep(versions))
        )


def test_csv_export_does_not_shuffle_or_sort(skewed, tmp_path, last_write):
    loads.export_csv(skewed.sales, str(tmp_path))
    assert "WriteFiles" in last_write() and not {"Exchange", "Sort"} & set(last_write())


@pytest.mark.parametrize("sales", ["source", "skewed"])
def test_year_partitioned_load_sorts_once_without_shuffle_at_any_size(
    request, sales, tmp_path, last_write
):
    loads.full_load(request.getfixturevalue(sales), str(tmp_path))
    assert [last_write().count(operator) for operator in ("Sort", "Exchange")] == [1, 0]


def test_skewed_month_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    with shop.settings(spark, LARGE_INPUT_CONF):
        report = loads.rebuild_wide_table(skewed, str(tmp_path))
    partition_files = list(
        Path(Table(spark, str(tmp_path)).folders()[0]).glob(
            "year=2018/month=1/*.parquet"
        )
    )
    assert report.rows_loaded == 120_000 and len(partition_files) >= 8
