"""Tests for the star, normalized and snowflake layouts and the experiments that benchmark them."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from tests import shop
from tests.comparison import assert_matches_sql, assert_same_rows, connect, collect_rows
from tillhouse.errors import SourceError
from tillhouse.operators.denormalize import loadable_sales
from tillhouse.operators.revenue import STANDARD_QUERIES
from tillhouse.plans import experiments, layouts, loads, suite
from tillhouse.queries import layouts as queries
from tillhouse.queries.common import IS_VALID_SQL, VERSIONS_CTE
from tillhouse.queries.revenue import QUERY_SUITE_SQL, query_benchmark
from tillhouse.schemas import WIDE_COLUMNS
from tillhouse.sources.run_history import read_history
from tillhouse.sources.table import Table


def test_snowflake_view_has_loaded_sales_and_one_surrogate_key_per_value(
    spark, odd_folder
):
    view = queries.layout_snowflake(spark, odd_folder)
    assert_matches_sql(
        view.select(*WIDE_COLUMNS), queries.LAYOUT_NORMALIZED_SQL, odd_folder
    )
    for lookup in layouts.LOOKUPS.values():
        pairs = {
            (key, tuple(value))
            for key, *value in collect_rows(view.select(lookup.key, *lookup.columns))
        }
        keys, values = map(set, zip(*pairs))
        assert len(pairs) == len(keys) == len(values) and None not in keys


def test_lookup_keys_are_unique_and_stable_despite_hash_collisions_and_repartitioning(
    spark,
):
    cities = spark.range(200).select(
        when(col("id") > 0, col("id").cast("string")).alias("customer_city")
    )
    tables = [
        layouts.build_lookup_table(
            cities.repartition(n), layouts.LOOKUPS["cities"], hash_bits=2
        )
        for n in (1, 5)
    ]
    assert tables[0].select("city_id").distinct().count() == 200
    assert_same_rows(*tables)


def test_reload_replaces_all_tables_atomically(spark, source, tmp_path):
    folder = str(tmp_path)
    updated_source = shop.source(
        spark, shop.SALE_ROWS[:1], [(1, "Renamed", "Eastport")]
    )
    layouts.store_layout(source, folder, "normalized")
    with pytest.raises(OSError), shop.crash_before_publishing(f"{folder}/sales"):
        layouts.store_layout(updated_source, folder, "normalized")
    assert_same_rows(layouts.wide_view(spark, folder), loadable_sales(*source))
    layouts.store_layout(updated_source, folder, "normalized")
    assert_same_rows(layouts.wide_view(spark, folder), loadable_sales(*updated_source))


def test_load_report_has_metrics_for_each_layout(spark, odd_folder):
    sql = f"""WITH {VERSIONS_CTE}, loads AS (
                  SELECT 'full' AS load_type, (SELECT count(*) / 5e6 FROM sale_facts) AS scale_gb,
                         count(*) AS rows_loaded, count(*) AS table_rows, sum(amount) AS table_revenue FROM loaded
                  UNION ALL SELECT 'incremental', NULL, count(update_id), count(*), sum(amount) FROM versions)
              SELECT unnest({list(layouts.LAYOUTS)}) AS layout, * FROM loads"""
    report = queries.layout_load_report(spark, odd_folder)
    assert_matches_sql(report.drop("duration_sec", "throughput_gbh"), sql, odd_folder)
    for load in report.collect():
        assert load.throughput_gbh == (
            load.scale_gb and pytest.approx(load.scale_gb * 3600 / load.duration_sec)
        )


def test_append_adds_new_customers_and_preserves_existing_files_and_keys(
    spark, source, tmp_path
):
    folder = f"{tmp_path}/snowflake"
    new_customers = [(4, "Di", "Eastport"), (5, "Ed", "Northport")]
    layouts.load_layout(source, str(tmp_path), layout="snowflake")
    before_df = layouts.wide_view(spark, folder, ["city_id"])
    original_files = Table(spark, f"{folder}/sales").read().inputFiles()
    incremental_source = shop.source(
        spark, [(10, 4, 1, 790, 1, "1.00"), (11, 5, 1, 790, 1, "2.00")], new_customers
    )
    report = layouts.load_layout(
        incremental_source, str(tmp_path), load_type="incremental", layout="snowflake"
    )

    after_df = layouts.wide_view(spark, folder, ["city_id"])
    assert (report.layout, report.rows_inserted) == ("snowflake", 2)
    assert_same_rows(after_df.filter("sale_id < 10"), before_df)
    assert_same_rows(
        after_df.filter("sale_id >= 10").drop("city_id"),
        loadable_sales(*incremental_source),
    )
    assert Table(spark, f"{folder}/cities").read().count() == 3
    assert set(original_files) < set(
        Table(spark, f"{folder}/sales").read().inputFiles()
    )


def test_evaluation_with_invalid_source_leaves_table_unchanged(spark, source, tmp_path):
    loads.full_load(source, str(tmp_path))
    with pytest.raises(SourceError):
        experiments.evaluate(
            shop.source(spark, customers=shop.CUSTOMER_ROWS * 2), str(tmp_path)
        )
    assert Table(spark, str(tmp_path)).read().count() == 5


def test_query_benchmark_runs_eight_queries_twenty_times(spark, odd_folder):
    execution_counts = query_benchmark(spark, odd_folder).groupBy("query_class").count()
    assert_same_rows(
        execution_counts, [("simple", 60), ("medium", 60), ("complex", 40)]
    )


def test_layout_is_queryable_through_sql_view(spark, source, tmp_path):
    layouts.store_layout(source, str(tmp_path), "snowflake")
    layouts.create_view(spark, str(tmp_path), "wide_sales")
    assert_same_rows(spark.sql("SELECT * FROM wide_sales"), loadable_sales(*source))


def test_find_layout_mismatches_returns_differing_or_missing_groups(source):
    wide_df = loadable_sales(*source)
    views = {
        "star": wide_df,
        "snowflake": wide_df.filter("sale_id <> 1"),
        "normalized": wide_df.union(wide_df.filter("sale_id = 2")),
    }
    assert_same_rows(
        layouts.find_layout_mismatches(layouts.aggregate_layout_views(views)),
        [(2020, "Books"), (2022, "Food")],
    )


def test_suite_overwrites_results_for_selected_query_classes(spark, source, tmp_path):
    wide_df = loadable_sales(*source)
    suite.run_suite(wide_df.limit(1), str(tmp_path), ["simple"])
    suite.run_suite(wide_df, str(tmp_path), ["simple"])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "max_sale_amount",
        "revenue_for_year",
        "sales_count",
    ]
    assert collect_rows(Table(spark, str(tmp_path / "sales_count")).read()) == [(5,)]
    with pytest.raises(ValueError, match="classes"):
        suite.run_suite(wide_df, str(tmp_path), ["hard"])


def test_benchmark_records_every_execution(source, tmp_path):
    timings = suite.run_benchmark(loadable_sales(*source), str(tmp_path), repeats=2)
    expected = [
        (query.query_class, name, repeat)
        for name, query in STANDARD_QUERIES.items()
        for repeat in (1, 2)
    ]
    assert_same_rows(timings.filter("duration_sec > 0").drop("duration_sec"), expected)


def test_evaluation_returns_results_and_timings_for_three_queries(spark, odd_folder):
    result = queries.evaluate_warehouse(spark, odd_folder)
    sql = f"""SELECT query_name, label AS product_category, answer FROM ({QUERY_SUITE_SQL})
              WHERE query_name IN {experiments.EVALUATED_QUERIES}"""
    assert_matches_sql(result.drop("load_sec", "mean_query_sec"), sql, odd_folder)
    ((load_sec, query_sec),) = set(
        collect_rows(result.select("load_sec", "mean_query_sec"))
    )
    assert load_sec > 0 and query_sec > 0


def test_experiment_keeps_unmatched_sales_and_scores_each_layout(spark, odd_folder):
    (valid_totals,) = (
        connect(odd_folder)
        .sql(f"SELECT count(*), sum(amount) FROM sale_facts WHERE {IS_VALID_SQL}")
        .fetchall()
    )
    runs = queries.layout_experiment(spark, odd_folder).collect()
    assert [(run.layout, run.rows_loaded, run.revenue) for run in runs] == [
        (name, *valid_totals) for name in layouts.LAYOUTS
    ]
    for run in runs:
        assert run.throughput_gbh == pytest.approx(run.scale_gb * 3600 / run.etl_sec)
        assert run.score == pytest.approx(
            1440 / run.etl_sec + 0.3 / run.query_sec + 0.003 * run.throughput_gbh
        )


def test_interrupted_experiment_preserves_completed_runs(spark, source, tmp_path):
    with pytest.raises(OSError), shop.crash_before_publishing(
        f"{tmp_path}/layouts/normalized/sales"
    ):
        experiments.measure_layouts(
            source, str(tmp_path), 1, ["star", "normalized"], timed_counts=1
        )
    (run,) = read_history(spark, f"{tmp_path}/history").collect()
    assert (run.layout, run.scale_gb, run.etl_sec) == ("star", 1, round(run.etl_sec, 1))


def test_storage_footprint_includes_all_layout_tables(spark, small_folder):
    sizes = {
        (row.layout, row.codec): row
        for row in queries.layout_storage_footprint(spark, small_folder).collect()
    }
    assert len({row.sales for row in sizes.values()}) == 1
    for layout, table_count in {"star": 1, "normalized": 4, "snowflake": 7}.items():
        compressed, uncompressed = (
            sizes[layout, codec] for codec in experiments.COMPARED_CODECS
        )
        assert (
            compressed.tables == table_count <= compressed.files
            and 0 < compressed.bytes < uncompressed.bytes
        )


def test_ids_and_amounts_are_compactly_encoded_without_compression(
    spark, source, tmp_path
):
    sales = spark.range(0, 50_000, 1, 1).selectExpr(
        "id AS sale_id",
        "1 + id % 3 AS customer_id",
        "1L AS product_id",
        "1826L AS date_id",
        "1 AS quantity",
        "cast(pmod(xxhash64(id), 1000000) / 100 AS decimal(12, 2)) AS amount",
    )
    sizes = experiments.storage_footprint(
        source._replace(sales=sales), str(tmp_path), ["uncompressed"]
    ).collect()
    assert [row.sales for row in sizes] == [50_000] * 3
    assert max(row.bytes_per_sale for row in sizes) < 8
    assert_same_rows(
        layouts.wide_view(spark, f"{tmp_path}/star-uncompressed").select(sales.columns),
        sales,
    )
