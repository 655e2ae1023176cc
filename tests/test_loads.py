"""Tests for full loads, CSV exports and the data generator."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, regexp_extract

from tests import odd_inputs, shop
from tests.comparison import assert_same_rows, collect_rows
from tillhouse.errors import SourceError
from tillhouse.plans import loads, recovery
from tillhouse.queries.loads import generate_dataset
from tillhouse.schemas import CUSTOMERS_SCHEMA, DATASET_SCHEMAS, DOUBLE, INPUT_SCHEMAS
from tillhouse.sources import generator
from tillhouse.sources.csv_exports import (
    get_accepted_lines,
    parse_file_contents,
    parse_folder,
)
from tillhouse.sources.inputs import (
    create_inline_table,
    open_source,
    read_validated_input,
    read_input,
)
from tillhouse.sources.table import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "sales"))


@pytest.fixture
def landing(tmp_path):
    """Write the synthetic CSV exports to a landing folder, with file names that sort in ID order."""
    for index, (dataset, body) in enumerate(odd_inputs.EXPORTS):
        path = tmp_path / "landing" / f"{dataset}.csv" / f"{index:03}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((body or "").encode())
    return str(tmp_path / "landing")


def test_full_load_counts_and_quarantines_rejected_rows(source, table):
    report = loads.full_load(source, table.path, scale_gb=10)
    assert (report.rows_loaded, report.rows_invalid, report.rows_unmatched) == (5, 1, 1)
    assert (report.load_type, report.layout) == ("full", "star")
    assert report.throughput_gbh == pytest.approx(36_000 / report.duration_sec)
    assert_same_rows(
        table.rejected().select("sale_id", "rejection"),
        [(6, "unknown_customer"), (7, "invalid")],
    )


def test_reload_overwrites_rows_and_preserves_schema(source, table):
    loads.full_load(source, table.path)
    table.add_column("update_ts", DOUBLE, 0.0)
    original_rows = collect_rows(table.read())
    loads.full_load(source, table.path)
    assert_same_rows(table.read(), original_rows)
    assert table.rejected().count() == 2


def test_files_are_partitioned_sorted_and_compressed(spark, small_folder, table):
    loads.full_load(open_source(spark, small_folder), table.path)
    paths = list(Path(table.folders()[0]).glob("year=20*/*.parquet"))
    assert (
        sum(pq.read_metadata(path).num_rows for path in paths)
        == table.read().count()
        > 0
    )
    for path in paths:
        keys = collect_rows(pq.ParquetFile(path).read(list(loads.SORT_KEY)))
        assert keys == sorted(keys)
        assert (
            pq.read_metadata(path).row_group(0).column(0).compression.startswith("LZ4")
        )


@pytest.mark.parametrize("load", [loads.full_load, loads.rebuild_wide_table])
def test_rejected_or_failed_load_leaves_table_unchanged(spark, source, table, load):
    load(source, table.path)
    original_rows = collect_rows(table.read())
    with pytest.raises(SourceError, match="customer_id 1 is given 2 times"):
        load(
            shop.source(spark, customers=[*shop.CUSTOMER_ROWS, (1, "Twin", None)]),
            table.path,
        )
    with pytest.raises(Exception, match="planted failure"):
        load(source._replace(sales=shop.inject_task_failure(source.sales)), table.path)
    assert_same_rows(table.read(), original_rows)


def test_source_validation_rejects_schema_mismatch_and_missing_input(
    spark, source, tmp_path
):
    source.sales.withColumn("amount", lit(1.5)).write.parquet(
        str(tmp_path / "sale_facts.parquet")
    )
    with pytest.raises(SourceError, match="amount:decimal"):
        read_validated_input(spark, str(tmp_path), "sale_facts")
    with pytest.raises(SourceError, match="is missing"):
        open_source(spark, str(tmp_path / "elsewhere"))


def test_strict_reader_rejects_reordered_columns(spark, tmp_path):
    for dataset, schema in DATASET_SCHEMAS.items():
        (tmp_path / f"{dataset}.csv").write_text(
            ",".join(reversed(schema.names)) + "\n" + ",".join("1" * len(schema))
        )
    with pytest.raises(Exception, match="header"):
        open_source(spark, str(tmp_path)).sales.collect()


def test_csv_dimensions_allow_legacy_reordered_or_extra_columns(
    spark, source, tmp_path
):
    shop.write_legacy_exports(tmp_path)
    for actual, expected in zip(
        open_source(spark, str(tmp_path)).dimensions, source.dimensions
    ):
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)
    (tmp_path / "products.csv").write_text("product_id,category,product_category\n")
    with pytest.raises(SourceError, match="does not name each"):
        open_source(spark, str(tmp_path))


def test_recovered_sales_are_inserted_exactly_once(spark, table, tmp_path):
    source = shop.source(spark, [*shop.SALE_ROWS, (8, 99, 77, 1827, 1, "1.00")])
    dimensions_path = str(tmp_path / "dimensions")
    loads.full_load(source, table.path)
    recovery.store_dimensions(spark, source.dimensions, dimensions_path)
    original_files = set(table.read().inputFiles())
    body = "customer_id,full_name,city\n99,First,\n99,Late,Eastport\n1,Renamed,"
    exports = parse_file_contents(
        create_inline_table(spark, [(1, "customers", body)], INPUT_SCHEMAS["csv_files"])
    )

    def recover():
        return recovery.recover_sales(table, dimensions_path, exports).select(
            "sale_id", "customer_name", "recovered"
        )

    with pytest.raises(OSError), shop.crash_before_publishing(table.path):
        recover()
    assert_same_rows(recover(), [(6, "Late", True), (8, "Late", False)])
    published_version = table.version().number
    assert_same_rows(recover(), [(8, "Late", False)])
    assert (table.version().number, table.read().count()) == (
        published_version,
        6,
    ) and original_files < set(table.read().inputFiles())
    assert_same_rows(
        table.rejected().select("sale_id", "rejection"),
        [(7, "invalid"), (8, "unknown_product")],
    )
    assert_same_rows(
        Table(spark, f"{dimensions_path}/customers").read(),
        [*shop.CUSTOMER_ROWS, (99, "Late", "Eastport")],
    )


def test_reload_year_rewrites_only_target_partition(spark, table):
    duplicated_source = shop.source(spark, shop.SALE_ROWS * 2)
    loads.full_load(duplicated_source, table.path)
    other_year_files = {
        path for path in table.read().inputFiles() if "year=2023" not in path
    }
    assert [
        loads.reload_year(duplicated_source, table.path, 2023) for _ in range(2)
    ] == [2, 2]
    assert_same_rows(
        table.read().groupBy("year").count(),
        [(2020, 2), (2022, 2), (2023, 2), (2025, 2)],
    )
    assert other_year_files < set(table.read().inputFiles())


def test_store_conforming_splits_input_into_valid_and_rejected_rows(source, table):
    with pytest.raises(SourceError, match="'sale_id': 7"):
        loads.store_conforming(source.sales, table.path, strict=True)
    assert not Path(table.path).exists()
    loads.store_conforming(source.sales, table.path)
    assert table.rejected().count() == 1
    assert_same_rows(
        table.read().union(table.rejected().drop("rejection")), source.sales
    )


def test_csv_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    texts = [
        *odd_inputs.TEXTS,
        "\r",
        "\n",
        "\t",
        '"',
        '""',
        ",",
        "#",
        "\\N",
        '\\"',
        "a\x00b",
        "﻿",
        " ",
    ]
    rows = [(customer_id, text, text) for customer_id, text in enumerate(texts)]
    loads.export_csv(
        create_inline_table(spark, [(99, "old", "old")], CUSTOMERS_SCHEMA),
        str(tmp_path),
    )
    exported_df = loads.export_csv(
        create_inline_table(spark, rows, CUSTOMERS_SCHEMA).coalesce(1), str(tmp_path)
    )
    assert_same_rows(exported_df, rows)
    (path,) = tmp_path.glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            CUSTOMERS_SCHEMA.names,
            *([str(key), name or "", city or ""] for key, name, city in rows),
        ]


def test_spark_csv_reader_sees_only_last_complete_export(spark, source, tmp_path):
    for df in (source.sales, source.sales.where("sale_id < 3")):
        loads.export_csv(df, str(tmp_path))
    with pytest.raises(Exception, match="planted failure"):
        loads.export_csv(shop.inject_task_failure(source.sales), str(tmp_path))
    csv_df = spark.read.csv(str(tmp_path), header=True)
    assert (csv_df.columns, csv_df.count()) == (source.sales.columns, 2)


def test_parse_folder_matches_parse_file_contents(spark, odd_folder, landing):
    file_number = regexp_extract("file_id", r"(\d+)\.csv$", 1).cast("long")
    contents_df = read_input(spark, odd_folder, "csv_files")
    assert_same_rows(
        parse_folder(spark, landing).withColumn("file_id", file_number),
        parse_file_contents(contents_df),
    )


def test_line_numbers_are_preserved_across_splits_and_chunks(spark, tmp_path):
    body = "\n".join(
        [
            odd_inputs.SALES_HEADER,
            *(
                f"{line_no},1,1,1,1,1" if line_no % 7 else ""
                for line_no in range(2, 5_002)
            ),
        ]
    )
    (tmp_path / "sales.csv").write_text(body)
    contents_df = create_inline_table(
        spark, [(1, "sales", body)], INPUT_SCHEMAS["csv_files"]
    )
    expected = [(line_no, line_no) for line_no in range(2, 5_002) if line_no % 7]
    with shop.settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        for parsed_df in (
            parse_folder(spark, str(tmp_path), ["sales"]),
            parse_file_contents(contents_df, ["sales"]),
        ):
            assert_same_rows(
                get_accepted_lines(parsed_df, "sales").select("line_no", "sale_id"),
                expected,
            )


def test_load_export_folder_records_quarantined_lines_and_duplicate_ids(
    spark, landing, table
):
    report = loads.load_export_folder(spark, landing, table.path)
    assert (report.rows_loaded, report.rows_unmatched) == (7, 2)
    assert set(
        collect_rows(table.read().where("sale_id = 1").select(CUSTOMERS_SCHEMA.names))
    ) == {(1, 'Q "q"', " x ")}
    reasons = {
        line.reason
        for line in Table(spark, f"{table.path}_findings/quarantine").read().collect()
    }
    assert reasons == {"bad_header", "bad_shape", "missing_value", "bad_number"}
    assert Table(spark, f"{table.path}_findings/repeated_ids").read().count() == 6


def test_quarantine_lines_is_idempotent(spark, odd_folder, table):
    parsed_df = parse_file_contents(
        read_input(spark, odd_folder, "csv_files"), ["sales"]
    )
    original_rows = collect_rows(loads.quarantine_lines(parsed_df, table.path).read())
    assert original_rows
    assert_same_rows(
        loads.quarantine_lines(parsed_df, table.path).read(), original_rows
    )


def test_generated_files_join_without_dropping_rows(spark, small_folder):
    sale_count = read_input(spark, small_folder, "sale_facts").count()
    wide_df = generate_dataset(spark, small_folder)
    assert_same_rows(
        wide_df.select(DATASET_SCHEMAS["sales"].names),
        generator.generate_sales(spark, sale_count),
    )
    assert (
        wide_df.dropna().where("customer_name <> '' AND customer_city <> ''").count()
        == sale_count
    )


def test_generated_values_are_uniform_and_independent(spark):
    sales = generator.generate_sales(spark, 200_000).toArrow().to_pandas().astype(float)
    ranges = {
        "customer_id": (1, 200),
        "product_id": (1, 10_000),
        "date_id": (1, 2_922),
        "quantity": (1, 9),
    }
    assert {name: (sales[name].min(), sales[name].max()) for name in ranges} == ranges
    assert 10 <= sales["amount"].min() < 10.1 and 999.9 < sales["amount"].max() <= 1_000
    assert sales["quantity"].value_counts(normalize=True).tolist() == pytest.approx(
        [1 / 9] * 9, abs=0.005
    )
    assert (sales.corr().abs() > 0.01).sum().tolist() == [1] * 6
    category_counts = dict(
        collect_rows(
            generator.generate_products(spark).groupBy("product_category").count()
        )
    )
    assert category_counts == pytest.approx(
        dict.fromkeys(generator.CATEGORIES, 2_500), abs=200
    )


def test_generated_rows_depend_on_seed_not_partitioning(spark, monkeypatch):
    baseline_rows = collect_rows(generator.generate_sales(spark, 500))
    monkeypatch.setattr(generator, "_ROWS_PER_TASK", 70)
    assert collect_rows(generator.generate_sales(spark, 500)) == baseline_rows
    assert collect_rows(generator.generate_sales(spark, 500, seed=1)) != baseline_rows


def test_generated_dates_match_input_date_dimension(spark, small_folder):
    assert_same_rows(
        generator.generate_dates(spark), read_input(spark, small_folder, "date_dim")
    )


def test_generation_skips_completed_datasets_and_retries_interrupted_ones(
    spark, tmp_path
):
    with pytest.raises(OSError), shop.crash_before_publishing(
        f"{tmp_path}/30-sales/sales.csv"
    ):
        generator.ensure_dataset(spark, str(tmp_path), 30)
    for _ in range(2):
        folder = generator.ensure_dataset(spark, str(tmp_path), 30)
    assert [
        len(list(Path(folder).glob(f"{name}.csv/_new/*"))) for name in DATASET_SCHEMAS
    ] == [2, 1, 1, 1]
    assert open_source(spark, folder).sales.count() == 30


def test_only_standard_scales_are_accepted():
    assert [generator.get_sale_count(scale) for scale in (1, 10, 100)] == [
        5_000_000,
        50_000_000,
        500_000_000,
    ]
    with pytest.raises(ValueError, match="scale"):
        generator.get_sale_count(2)
