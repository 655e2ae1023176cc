"""Tests for appends, merges and maintenance of a stored wide table."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests import shop
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.shop import from_epoch
from tillhouse.operators import versions
from tillhouse.plans import appends, loads, maintenance, merges, monthly_revenue
from tillhouse.queries import updates as queries
from tillhouse.queries.common import VERSIONS_CTE
from tillhouse.schemas import CUSTOMERS_SCHEMA
from tillhouse.sources.inputs import create_inline_table, read_input, read_source
from tillhouse.sources.table import Table

PRICE_CORRECTED = (1, 1, from_epoch(100), 3, 2, 1, 1827, 3, "650.00")
MOVED_TO_2023 = (2, 2, from_epoch(200), 1, 1, 1, 1858, 1, "100.00")
NEW_SALE = (3, 2, from_epoch(200), 8, 1, 1, 1858, 1, "5.00")
REJECTED = (4, 3, from_epoch(300), 2, 99, 1, 1858, 1, "1.00")


@pytest.fixture
def table(spark, source, tmp_path):
    loads.full_load(source, str(tmp_path / "sales"), storage=loads.MONTHLY_STORAGE)
    return Table(spark, str(tmp_path / "sales"))


@pytest.fixture
def feed(spark):
    return shop.make_updates(spark, PRICE_CORRECTED, MOVED_TO_2023, NEW_SALE, REJECTED)


def test_append_sample_preserves_existing_rows_and_files(source, table):
    original_files = set(table.read().inputFiles())
    report = appends.append_sample(source, table.path, fraction=1.0, update_ts=7)
    assert (report.load_type, report.rows_inserted, report.rows_rejected) == (
        "incremental",
        5,
        2,
    )
    assert_same_rows(table.read().groupBy("update_ts").count(), [(0.0, 5), (7.0, 5)])
    assert original_files < set(table.read().inputFiles())


def test_append_batches_resumes_after_failure(source, table, feed):
    appends.add_version_columns(table)
    with pytest.raises(OSError), shop.crash_before_publishing(table.path, after=1):
        appends.append_batches(feed, source.dimensions, table.path)
    assert table.read().count() == 6
    for _ in range(2):
        report = appends.append_batches(feed, source.dimensions, table.path).drop(
            "duration_sec"
        )
        assert collect_rows(report) == [
            (1, 1, 1, 6, 3350),
            (2, 2, 2, 8, 3455),
            (3, 1, 0, 8, 3455),
        ]
    assert_same_rows(
        table.read().groupBy("update_ts").count(), [(0.0, 5), (100.0, 1), (200.0, 2)]
    )


def test_batches_are_reappended_after_full_reload(source, table, feed):
    appends.append_batches(feed, source.dimensions, table.path)
    loads.full_load(source, table.path)
    report = appends.append_batches(feed, source.dimensions, table.path)
    assert table.read().count() == report.tail(1)[0].table_rows == 8


@pytest.mark.parametrize("direction", [1, -1])
def test_merge_after_batch_append_orders_versions_by_update_not_batch(
    spark, source, table, direction
):
    sale_3_updates = [
        (1, 1, from_epoch(100), 3, 2, 1, 1827, 3, "1.00"),
        (2, 1, from_epoch(150), 3, 2, 1, 1827, 3, "2.00"),
    ]
    old_sale_4_update = (3, 1, from_epoch(100), 4, 3, 2, 1858, 9, "3.00")
    latest_update = (4, 1, from_epoch(900), *NEW_SALE[3:])
    batch = [*sale_3_updates, old_sale_4_update, latest_update][::direction]
    appends.append_batches(
        shop.make_updates(spark, *batch), source.dimensions, table.path
    )
    merges.merge_updates(
        shop.make_updates(spark, (5, 2, from_epoch(200), 4, 3, 2, 1858, 9, "4.00")),
        source.dimensions,
        table.path,
    )
    assert_same_rows(
        table.read().filter("sale_id IN (3, 4)").select("sale_id", "amount"),
        [(3, 2), (4, 4)],
    )


def test_merge_after_append_preserves_unaffected_partitions(spark, source, table):
    appends.append_sales(
        shop.source(spark, shop.SALE_ROWS[:1]), table.path, update_ts=1
    )
    original_partitions = set(table.partition_folders())
    merges.merge_updates(
        shop.make_updates(spark, PRICE_CORRECTED), source.dimensions, table.path
    )
    replaced_partitions = {
        folder.partition("/")[2]
        for folder in original_partitions - set(table.partition_folders())
    }
    assert (
        replaced_partitions == {"year=2020/month=2", "year=2023/month=1"}
        and table.read().count() == 5
    )


def test_batch_report_matches_sql(spark, odd_folder):
    sql = f"""WITH {VERSIONS_CTE}
        SELECT batch_no, count(*) AS rows_read,
               (SELECT count(*) FROM accepted WHERE batch_no = feed.batch_no) AS rows_loaded,
               (SELECT count(*) FROM versions WHERE (batch_no > feed.batch_no) IS NOT TRUE) AS table_rows,
               (SELECT sum(amount) FROM versions WHERE (batch_no > feed.batch_no) IS NOT TRUE) AS table_revenue
        FROM sale_updates feed GROUP BY batch_no"""
    assert_matches_sql(
        queries.append_update_batches(spark, odd_folder).drop("duration_sec"),
        sql,
        odd_folder,
    )


def test_merge_moves_sales_across_partitions_and_is_idempotent(source, table, feed):
    reports = [
        merges.merge_updates(feed, source.dimensions, table.path) for _ in range(2)
    ]
    assert [
        (report.rows_inserted, report.rows_updated, report.rows_rejected)
        for report in reports
    ] == [(1, 2, 1), (0, 0, 0)]
    expected = [
        (1, 2023, 100),
        (2, 2022, 400),
        (3, 2023, 650),
        (4, 2023, 600),
        (5, 2025, 1000),
        (8, 2023, 5),
    ]
    assert_same_rows(table.read().select("sale_id", "year", "amount"), expected)
    assert_same_rows(table.rejected().select("update_id").dropna(), [(4,)])


def test_merge_rewrites_only_partitions_with_superseded_rows(spark, source, tmp_path):
    table = merges.load_first_versions(source, str(tmp_path))
    original_partitions = set(table.partition_folders())
    merges.merge_updates(
        shop.make_updates(spark, MOVED_TO_2023), source.dimensions, table.path
    )
    replaced_partitions = sorted(
        folder.partition("/")[2]
        for folder in original_partitions - set(table.partition_folders())
    )
    assert replaced_partitions == ["year=2020/month=2"]
    assert (table.read().count(), table.read().filter("year = 2020").count()) == (5, 0)


def test_merge_after_append_removes_duplicates(spark, source, tmp_path):
    table = merges.load_first_versions(source, str(tmp_path))
    appends.append_sales(source, table.path, update_ts=150)
    merges.merge_updates(
        shop.make_updates(spark, PRICE_CORRECTED, MOVED_TO_2023),
        source.dimensions,
        table.path,
    )
    expected = [(1, 200.0), (2, 150.0), (3, 150.0), (4, 150.0), (5, 150.0)]
    assert_same_rows(table.read().select("sale_id", "update_ts"), expected)


def test_failed_merge_leaves_rows_unchanged(source, table, feed):
    before_df = table.read()
    appends.add_version_columns(table)
    with pytest.raises(OSError), shop.crash_before_publishing(table.path):
        merges.merge_updates(feed, source.dimensions, table.path)
    assert_same_rows(table.read().select(before_df.columns), before_df)


def test_incremental_monthly_revenue_matches_sql_and_is_idempotent(
    spark, odd_folder, tmp_path
):
    source = read_source(spark, odd_folder)
    feed = read_input(spark, odd_folder, "sale_updates")
    for batch_numbers in ([-1], [-1, 7], [-1, 2, 7, 9]):
        received_df = feed.filter(col("batch_no").isin(batch_numbers))
        table = monthly_revenue.refresh_monthly_revenue(
            source, received_df, str(tmp_path)
        )
    assert_matches_sql(table.read(), queries.REFRESH_MONTHLY_REVENUE_SQL, odd_folder)
    published_version = table.version().number
    assert (
        monthly_revenue.refresh_monthly_revenue(source, feed, str(tmp_path))
        .version()
        .number
        == published_version
    )


def test_version_history_supports_point_in_time_reads(source, feed):
    history = versions.version_history(source.sales, feed, source.dimensions)
    totals = [
        versions.as_of(history, lit(from_epoch(epoch_sec)))
        .agg(F.sum("amount"))
        .first()[0]
        for epoch_sec in (99, 100, 200)
    ]
    assert totals == [2700, 2750, 2755]


def test_compaction_preserves_rows_and_writes_one_file_per_month(spark, odd_folder):
    sql = f"""WITH {VERSIONS_CTE}
        SELECT year, month, count(*) AS row_count, count(DISTINCT sale_id) AS distinct_sales, sum(amount) AS revenue,
               min(date_id) AS min_date_id, max(date_id) AS max_date_id,
               count(DISTINCT update_id IS NULL) AS files_before, 1::BIGINT AS files_after
        FROM versions GROUP BY year, month"""
    assert_matches_sql(queries.compact_wide_table(spark, odd_folder), sql, odd_folder)


def test_large_partition_is_compacted_into_sorted_files_near_target_size(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), loads.MONTHLY_STORAGE)
    columns = [
        "2023 AS year",
        "1 AS month",
        "id % 31 AS date_id",
        "xxhash64(id) AS customer_id",
        "id AS product_id",
    ]
    for start in range(0, 40_000, 5_000):
        table.append(spark.range(start, start + 5_000).selectExpr(columns))
    before_df = table.read()
    target_bytes = maintenance.partition_sizes(table).first()["bytes"] // 3 + 1
    with pytest.raises(OSError), shop.crash_before_publishing(table.path):
        maintenance.compact(table, target_bytes)
    assert [maintenance.compact(table, target_bytes) for _ in range(2)] == [1, 0]

    paths = sorted(Path(table.folders()[0]).rglob("*.parquet"))
    keys = [
        key
        for path in paths
        for key in collect_rows(pq.ParquetFile(path).read(list(loads.SORT_KEY)))
    ]
    assert [path.stat().st_size for path in paths] == pytest.approx(
        [target_bytes] * 3, rel=0.35
    )
    assert all(prev_key <= next_key for prev_key, next_key in pairwise(keys))
    assert_same_rows(table.read(), before_df)


def test_large_partition_is_recompacted_after_small_append(spark, tmp_path):
    table = Table(spark, str(tmp_path), loads.MONTHLY_STORAGE)
    columns = [
        "2023 AS year",
        "1 AS month",
        "id % 31 AS date_id",
        "xxhash64(id) AS customer_id",
        "id AS product_id",
    ]
    df = spark.range(40_000).selectExpr(columns)
    table.create(df.schema)
    table.replace_partitions(
        [], df.repartitionByRange(6, *loads.SORT_KEY), arranged=True
    )
    target_bytes = maintenance.partition_sizes(table).first()["bytes"] // 6
    assert maintenance.compact(table, target_bytes) == 0
    table.append(df.limit(40))
    assert [maintenance.compact(table, target_bytes) for _ in range(2)] == [1, 0]


def test_interrupted_customer_refresh_completes_on_retry(spark, source, tmp_path):
    wide_table = Table(spark, str(tmp_path / "sales"))
    customers_table = Table(spark, str(tmp_path / "customers"))
    loads.rebuild_wide_table(source, wide_table.path)
    customers_table.recreate(source.dimensions.customers)
    exported_rows = [shop.CUSTOMER_ROWS[0], (3, "Cy", None), (99, "Late", "Eastport")]
    before_df = wide_table.read()
    exported_df = create_inline_table(spark, exported_rows, CUSTOMERS_SCHEMA)

    with pytest.raises(OSError), shop.crash_before_publishing(wide_table.path):
        maintenance.refresh_customers(wide_table, customers_table, exported_df)
    assert_same_rows(wide_table.read(), before_df)
    assert_same_rows(
        maintenance.refresh_customers(wide_table, customers_table, exported_df),
        [(3,), (99,)],
    )

    assert_same_rows(customers_table.read(), [*exported_rows, shop.CUSTOMER_ROWS[1]])
    assert_same_rows(
        wide_table.read().select(CUSTOMERS_SCHEMA.names).distinct(),
        customers_table.read(),
    )
    assert_same_rows(
        wide_table.read().drop(*CUSTOMERS_SCHEMA.names[1:]),
        before_df.drop(*CUSTOMERS_SCHEMA.names[1:]),
    )
    assert len(set(wide_table.read().inputFiles()) - set(before_df.inputFiles())) == 2
