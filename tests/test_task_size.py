"""Test that each task sorts a bounded number of rows during a write, regardless of input size."""

from __future__ import annotations

from contextlib import ExitStack, nullcontext

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    assert_true,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tests import odd_inputs, shop
from tests.comparison import assert_same_rows
from tillhouse import task_size
from tillhouse.operators.denormalize import loadable_sales
from tillhouse.plans import appends, layouts, loads, merges, recovery
from tillhouse.queries import all_queries
from tillhouse.schemas import CUSTOMERS_SCHEMA, WIDE_SCHEMA
from tillhouse.sources import scratch
from tillhouse.sources.inputs import DATASET_INPUTS, open_source
from tillhouse.sources.table import Table

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
FILE_ROWS = 10
TASK_ROWS = 4 * FILE_ROWS

# By default Spark would broadcast inputs this small, or coalesce their shuffle partitions up to 1 MB.
TINY_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def make_synthetic_sales(spark, num_rows, num_partitions, date_id=1826):
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "id AS sale_id",
        "1 + id % 3 AS customer_id",
        "1 + id % 2 AS product_id",
        f"{date_id}L AS date_id",
        "1 AS quantity",
        "cast(pmod(xxhash64(id), 100000) AS decimal(12, 2)) AS amount",
    )


def rows_per_file(directory, partition_glob="year=*"):
    """Return the row count of each Parquet file.

    All test rows fall into one table partition, so each file holds the rows sorted by one task.
    """
    return [
        pq.read_metadata(path).num_rows
        for path in directory.glob(f"**/{partition_glob}/*.parquet")
    ]


def limit_task_rows(monkeypatch, module, name, max_rows):
    """Patch a module's function so that any task computing more than `max_rows` rows of its result fails."""
    original_func = getattr(module, name)
    row_index_in_task = monotonically_increasing_id() % 2**33
    within_limit = assert_true(
        row_index_in_task < max_rows, "too many rows in one task"
    ).isNull()
    monkeypatch.setattr(
        module, name, lambda *args: original_func(*args).filter(within_limit)
    )


def write_inputs(source, input_dir):
    for name, df in {"sales": source.sales, **source.dimensions._asdict()}.items():
        df.coalesce(4).write.parquet(f"{input_dir}/{DATASET_INPUTS[name]}.parquet")
    return str(input_dir)


@pytest.fixture
def session(spark):
    """Disable per-core input splitting and set the file open cost to 4 MB, so four files fill a task."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    with shop.settings(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        yield spark
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def inputs(session, tmp_path):
    input_dir = tmp_path / "inputs"
    sales = make_synthetic_sales(session, 12 * FILE_ROWS, 12)
    sales.write.parquet(f"{input_dir}/sale_facts.parquet")
    updates = sales.selectExpr(
        "sale_id AS update_id",
        "1 AS batch_no",
        "timestamp_seconds(60) AS issued_at",
        "*",
    )
    updates.write.parquet(f"{input_dir}/sale_updates.parquet")
    for name, dimension in shop.source(session).dimensions._asdict().items():
        dimension.coalesce(1).write.parquet(
            f"{input_dir}/{DATASET_INPUTS[name]}.parquet"
        )
    odd_inputs.add_file(input_dir, "csv_files", [])
    return str(input_dir)


@pytest.fixture
def work(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: f"{tmp_path}/work")
    return tmp_path / "work"


@pytest.fixture
def many_customers(spark, source, work, monkeypatch):
    """Yield a source with 60,000 customers (too many to broadcast) and one sale per customer."""
    monkeypatch.setattr(task_size, "TASK_BYTES", 2**15)
    monkeypatch.setattr("tillhouse.sizes.BROADCAST_BYTES", 50_000)
    sales = make_synthetic_sales(spark, 60_000, 4)
    sales = scratch.materialize(sales.withColumn("customer_id", sales.sale_id))
    customers = (
        spark.range(60_000)
        .selectExpr("id", "hex(hash(id))", "'Oslo'")
        .toDF(*CUSTOMERS_SCHEMA.names)
    )
    with shop.settings(spark, TINY_SHUFFLE_CONF):
        yield source._replace(
            sales=sales, dimensions=source.dimensions._replace(customers=customers)
        )


@pytest.fixture
def one_row_group(spark, source, tmp_path, monkeypatch):
    """Write inputs with 30,000 sales in a single row group. Every third row duplicates the first sale."""
    monkeypatch.setattr(task_size, "TASK_BYTES", 2**15)
    sales = make_synthetic_sales(spark, 30_000, 1).withColumn(
        "sale_id", expr("if(sale_id % 3 = 0, 0, sale_id)")
    )
    sales = sales.withColumns(
        {
            "product_id": 1 + sales.sale_id % 2,
            "amount": sales.sale_id.cast("decimal(12, 2)"),
        }
    )
    return write_inputs(source._replace(sales=sales), tmp_path / "inputs")


@pytest.mark.parametrize(
    "name",
    [
        "full_load",
        "layout_storage_footprint",
        "evaluate_warehouse",
        "incremental_append",
        "layout_load_report",
        "layout_query_agreement",
        "query_benchmark",
        "recover_unmatched_sales",
        "reload_one_year",
    ],
)
def test_rows_per_sort_task_are_bounded(session, inputs, work, name):
    all_queries()[name](session, inputs)
    assert max(rows_per_file(work)) == TASK_ROWS


def test_full_load_with_shuffle_join_scales_task_count_with_input(
    spark, source, work, monkeypatch
):
    monkeypatch.setattr(task_size, "TASK_BYTES", 2**15)
    sales = make_synthetic_sales(spark, 60_000, 4)
    sales = scratch.materialize(sales.withColumn("customer_id", sales.sale_id))
    customers = spark.range(60_000).selectExpr(
        "id AS customer_id", "'Ada' AS customer_name", "'Oslo' AS customer_city"
    )
    large_source = source._replace(
        sales=sales, dimensions=source.dimensions._replace(customers=customers)
    )
    monkeypatch.setattr("tillhouse.sizes.BROADCAST_BYTES", 10_000)
    with shop.settings(spark, TINY_SHUFFLE_CONF):
        loads.full_load(large_source, f"{work}/sales")
    assert max(rows_per_file(work)) < 10_000
    assert_same_rows(
        Table(spark, f"{work}/sales").read(), loadable_sales(*large_source)
    )


def test_full_load_splits_skewed_join_key(spark, many_customers, work):
    sales = many_customers.sales.withColumn(
        "customer_id", expr("if(sale_id % 6 = 0, 1, customer_id)")
    )
    skewed_source = many_customers._replace(sales=sales)
    loads.full_load(skewed_source, f"{work}/sales")
    assert max(rows_per_file(work)) < 10_000
    assert_same_rows(
        Table(spark, f"{work}/sales").read(), loadable_sales(*skewed_source)
    )


def test_layout_load_report_bounds_task_size(
    spark, many_customers, tmp_path, monkeypatch
):
    input_dir = write_inputs(many_customers, tmp_path / "inputs")
    odd_inputs.add_file(tmp_path / "inputs", "sale_updates", [])
    monkeypatch.setattr(layouts, "LAYOUTS", ("normalized",))
    limit_task_rows(monkeypatch, layouts, "wide_view", 20_000)
    report = all_queries()["layout_load_report"](spark, input_dir)
    assert_same_rows(
        report.select("load_type", "table_rows"),
        [("full", 60_000), ("incremental", 60_000)],
    )


def test_layout_query_agreement_bounds_task_size(
    spark, many_customers, tmp_path, monkeypatch
):
    limit_task_rows(monkeypatch, layouts, "wide_view", 20_000)
    results = all_queries()["layout_query_agreement"](
        spark, write_inputs(many_customers, tmp_path / "inputs")
    )
    assert_same_rows(
        results.groupBy("layout").sum("sales"),
        [(name, 60_000) for name in layouts.LAYOUTS],
    )


def test_recover_unmatched_sales_bounds_task_size(
    spark, many_customers, tmp_path, monkeypatch
):
    sales = many_customers.sales.withColumn("product_id", col("product_id") + 100)
    input_dir = write_inputs(many_customers._replace(sales=sales), tmp_path / "inputs")
    odd_inputs.add_file(tmp_path / "inputs", "csv_files", [])
    limit_task_rows(monkeypatch, recovery, "screen_sales", 20_000)
    unmatched_sales = all_queries()["recover_unmatched_sales"](spark, input_dir)
    assert_same_rows(
        unmatched_sales.groupBy("customer_city", "recovered").count(),
        [("Oslo", False, 60_000)],
    )


def test_append_sample_splits_skewed_join_key(spark, many_customers, work):
    sales = many_customers.sales.withColumn(
        "customer_id", expr("if(sale_id % 6 = 0, 1, customer_id)")
    )
    Table(spark, f"{work}/sales", loads.YEARLY_STORAGE).create(WIDE_SCHEMA)
    report = appends.append_sample(
        many_customers._replace(sales=sales), f"{work}/sales", fraction=1
    )
    assert report.rows_inserted == 60_000 and max(rows_per_file(work)) < 10_000


def test_reload_year_splits_skewed_join_key(spark, many_customers, work):
    sales = many_customers.sales.withColumn(
        "customer_id", expr("if(sale_id % 6 = 0, 1, customer_id)")
    )
    Table(spark, f"{work}/sales", loads.YEARLY_STORAGE).create(WIDE_SCHEMA)
    assert (
        loads.reload_year(many_customers._replace(sales=sales), f"{work}/sales", 2022)
        == 60_000
    )
    assert max(rows_per_file(work)) < 10_000


@pytest.mark.parametrize("name", ["query_benchmark", "evaluate_warehouse"])
def test_load_splits_large_row_group(spark, one_row_group, work, name):
    all_queries()[name](spark, one_row_group)
    assert sum(rows_per_file(work)) == 30_000 and max(rows_per_file(work)) < 4_000


@pytest.mark.parametrize(
    ("layout", "keep_unmatched"),
    [("star", False), ("normalized", False), ("normalized", True)],
)
def test_store_layout_splits_large_row_group(
    spark, one_row_group, work, layout, keep_unmatched
):
    source = open_source(spark, one_row_group)
    layouts.store_layout(source, str(work), layout, keep_unmatched=keep_unmatched)
    assert max(rows_per_file(work)) < 4_000
    assert_same_rows(layouts.wide_view(spark, str(work)), loadable_sales(*source))


def test_append_sales_splits_large_row_group(spark, one_row_group, work):
    source = open_source(spark, one_row_group)
    table = Table(spark, str(work), loads.YEARLY_STORAGE)
    table.create(WIDE_SCHEMA)
    appends.append_sales(source, table.path, update_ts=60)
    assert max(rows_per_file(work)) < 4_000
    assert_same_rows(
        table.read(), appends.with_load_timestamp(loadable_sales(*source), 60)
    )


def test_incremental_append_splits_large_row_group(spark, one_row_group, work):
    stored_sales = all_queries()["incremental_append"](spark, one_row_group)
    assert max(rows_per_file(work)) < 4_000
    assert_same_rows(
        stored_sales.groupBy(stored_sales.update_ts > 0).count(),
        [(False, 30_000), (True, 3_000)],
    )


def test_reload_year_splits_large_row_group_before_deduplication(
    spark, one_row_group, work, monkeypatch
):
    source = open_source(spark, one_row_group)
    table = Table(spark, str(work), loads.YEARLY_STORAGE)
    table.create(WIDE_SCHEMA)
    original_drop_duplicates = type(source.sales).dropDuplicates
    rows_per_task = []

    def spy_drop_duplicates(df, keys):
        rows_per_task.extend(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_drop_duplicates(df, keys)

    monkeypatch.setattr(type(source.sales), "dropDuplicates", spy_drop_duplicates)
    assert loads.reload_year(source, table.path, 2022) == 20_001
    assert sum(rows_per_task) == 30_000 and max(rows_per_task) < 4_000
    assert_same_rows(table.read(), loadable_sales(*source).distinct())


def test_repartitions_only_scans_with_oversized_tasks(spark, one_row_group, tmp_path):
    sales = open_source(spark, one_row_group).sales
    sales.write.option("maxRecordsPerFile", 2_000).parquet(f"{tmp_path}/small_groups")
    for df in (
        spark.read.parquet(f"{tmp_path}/small_groups"),
        sales.filter("sale_id < 0"),
        sales.distinct(),
    ):
        assert task_size.repartition_large_row_groups(df) is df


def test_skips_repartition_when_sales_are_shuffled_downstream(spark, one_row_group):
    sales, dimensions = open_source(spark, one_row_group)
    assert loads.repartition_for_sort(sales, dimensions, loads.MONTHLY_STORAGE) is sales
    with shop.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            loads.repartition_for_sort(sales, dimensions, loads.YEARLY_STORAGE) is sales
        )


def test_merge_bounds_task_size_when_rewriting_partition(session, source, tmp_path):
    table = Table(session, str(tmp_path), loads.YEARLY_STORAGE)
    loads.full_load(
        source._replace(sales=make_synthetic_sales(session, 12 * FILE_ROWS, 12)),
        table.path,
    )
    correction = shop.make_updates(
        session, (1, 1, shop.from_epoch(60), 5, 1, 1, 1826, 7, "1.00")
    )
    merges.merge_updates(correction, source.dimensions, table.path)
    assert max(rows_per_file(tmp_path)) == TASK_ROWS
    assert_same_rows(
        table.read().groupBy("quantity").count(), [(1, 12 * FILE_ROWS - 1), (7, 1)]
    )


def test_batch_staging_bounds_task_size(session, inputs, work, monkeypatch):
    monkeypatch.setattr(appends, "temporary_results", nullcontext)
    report = all_queries()["append_update_batches"](session, inputs)
    assert max(rows_per_file(work, "batch_no=*")) == TASK_ROWS
    assert_same_rows(
        report.select("rows_loaded", "table_rows"), [(12 * FILE_ROWS, 24 * FILE_ROWS)]
    )


def test_failed_write_restores_spark_conf(spark, source, tmp_path):
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="planted failure"):
        loads.full_load(
            source._replace(sales=shop.inject_task_failure(source.sales)), str(tmp_path)
        )
    assert spark.conf.getAll == original_conf


def test_respects_smaller_session_split_size(spark, source):
    with shop.settings(spark, {SPLIT_BYTES: "1k"}):
        with task_size.small_tasks(source.sales):
            assert spark.conf.get(SPLIT_BYTES) == "1024"
        assert spark.conf.get(SPLIT_BYTES) == "1k"


def test_task_limits_apply_until_last_overlapping_write_ends(spark, source):
    original_conf = spark.conf.getAll
    with ExitStack() as stack:
        with task_size.small_tasks(source.sales):
            stack.enter_context(task_size.small_tasks(source.sales))
        assert spark.conf.get(SPLIT_BYTES) == str(task_size.TASK_BYTES)
    assert spark.conf.getAll == original_conf
