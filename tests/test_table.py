"""Test that table commits are atomic and preserve earlier versions."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.comparison import assert_same_rows
from tests.shop import crash_before_publishing, inject_task_failure
from tillhouse.errors import TableError
from tillhouse.plans import maintenance
from tillhouse.plans.maintenance import unused_folders
from tillhouse.schemas import DOUBLE, INT, TEXT, schema_of
from tillhouse.sources import files
from tillhouse.sources.inputs import create_inline_table
from tillhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_results,
)
from tillhouse.sources.table import REJECTION_COLUMN, CommitMetadata, StorageSpec, Table

SCHEMA = schema_of(year=INT, name=TEXT)
ROWS = [(2, "a"), (20, "b"), (None, "c")]


@pytest.fixture
def rows(spark):
    return lambda *values: create_inline_table(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path / "a [table]"), StorageSpec(partition_by=("year",))
    )
    table.recreate(rows(*ROWS))
    return table


def test_missing_table_cannot_be_read_but_can_be_truncated(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "missing"))
    missing_table.truncate()
    with pytest.raises(TableError, match="no table"):
        missing_table.read()


def test_append_matches_columns_by_name_and_keeps_duplicates(table, rows):
    table.append(rows((2, "a")).select("name", "year"))
    assert_same_rows(table.read(), [*ROWS, (2, "a")])


def test_append_raises_on_schema_mismatch(table, rows):
    for invalid_df in (rows().drop("name"), rows().withColumn("year", lit("2"))):
        with pytest.raises(TableError, match="needs the column"):
            table.append(invalid_df)


def test_truncate_preserves_schema_and_create_replaces_it(table):
    table.add_column("stamp", DOUBLE, 0.0)
    table.truncate()
    assert (table.read().columns, table.read().count()) == (
        ["year", "name", "stamp"],
        0,
    )
    table.create(SCHEMA)
    assert table.read().columns == ["year", "name"]


def test_added_column_uses_default_for_existing_rows(table, rows):
    table.add_column("stamp", DOUBLE, 0.0)
    table.add_column("stamp", DOUBLE, 1.0)
    table.append(rows((2, "d")).withColumn("stamp", lit(7.0)))
    table.append(rows((2, "e")))
    assert_same_rows(
        table.read(), [*((*row, 0.0) for row in ROWS), (2, "d", 7.0), (2, "e", 0.0)]
    )


def test_replace_partitions_does_not_rewrite_other_partitions(table, rows):
    untouched_files = [path for path in table.read().inputFiles() if "year=20/" in path]
    table.replace_partitions([(2,), (None,)], rows((2, "new")))
    assert_same_rows(table.read(), [(2, "new"), (20, "b")])
    assert table.read_partitions([(20,)]).inputFiles() == untouched_files


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="planted failure"):
        table.replace(inject_task_failure(rows((3, "lost"))))
    with pytest.raises(OSError), crash_before_publishing(table.path):
        table.append(rows((3, "lost")))
    table.append(rows((4, "kept")))
    assert_same_rows(table.read(), [*ROWS, (4, "kept")])


def test_reads_use_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace(rows((3, "new")))
    assert_same_rows(snapshot_df, ROWS)
    assert_same_rows(table.read(1), ROWS)


def test_concurrent_write_conflict_fails_later_commit(spark, table, rows, monkeypatch):
    def publish_after_concurrent_write(*args):
        monkeypatch.undo()
        Table(spark, table.path).append(rows((3, "rival")))
        return files.publish_text(*args)

    monkeypatch.setattr(files, "publish_text", publish_after_concurrent_write)
    with pytest.raises(TableError, match="Another writer"):
        table.append(rows((4, "slow")))
    assert_same_rows(table.read(), [*ROWS, (3, "rival")])


def test_single_write_stores_valid_rows_rejected_rows_and_metrics(table, rows):
    mixed_df = rows((3, "good"), (3, "bad")).withColumn(
        REJECTION_COLUMN, when(col("name") == "bad", "why")
    )
    metrics = table.append(
        mixed_df, CommitMetadata({"kept": 1}, measures={"last": F.max("name")})
    ).notes
    table.append(rows())
    assert (metrics["rows_written"], metrics["rows_rejected"], metrics["last"]) == (
        1,
        1,
        "good",
    )
    assert table.properties() == {"kept": 1}
    assert_same_rows(table.read(), [*ROWS, (3, "good")])
    assert_same_rows(table.rejected(), [("bad", "why")])


def test_unused_folders_are_listed_and_not_removed(table, rows):
    replaced_folder = f"{table.folders()[0]}/year=2"
    table.replace_partitions([(2,)], rows((2, "new")))
    assert unused_folders(table, kept_versions=2) == []
    assert unused_folders(table, kept_versions=1) == [replaced_folder]
    assert Path(replaced_folder).exists()


def test_catalog_entry_reflects_schema_and_data_changes(spark, table, rows):
    table.register("shop.things")
    assert_same_rows(spark.table("shop.things"), ROWS)
    other_writer = Table(spark, table.path)
    other_writer.add_column("stamp", DOUBLE, 0.0)
    other_writer.add_column("bookkeeping", DOUBLE, hidden=True)
    other_writer.replace_partitions([(2,)], rows((5, "new")))
    other_writer.append(rows((20, "more")).withColumn("stamp", lit(7.0)))
    assert spark.table("shop.things").dtypes == table.read().dtypes
    assert_same_rows(
        spark.table("shop.things"),
        [(5, "new", 0.0), (20, "b", 0.0), (None, "c", 0.0), (20, "more", 7.0)],
    )
    other_writer.truncate()
    assert spark.table("shop.things").count() == 0


def test_write_does_not_reclaim_reassigned_catalog_name(spark, table, rows, tmp_path):
    table.register("shop.moved")
    Table(spark, str(tmp_path / "successor"), name="shop.moved").recreate(
        rows((9, "successor"))
    )
    Table(spark, table.path).append(rows((3, "late")))
    assert_same_rows(spark.table("shop.moved"), [(9, "successor")])


def test_drop_database_does_not_delete_files(spark, table, tmp_path):
    (tmp_path / "neighbour").write_text("kept")
    table.register("passing.things")
    spark.sql("DROP DATABASE passing CASCADE")
    assert (tmp_path / "neighbour").exists()
    assert_same_rows(table.read(), ROWS)


def test_register_does_not_drop_managed_table(spark, table):
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(TableError, match="belongs to another table"):
        table.register("default.precious")
    assert spark.table("default.precious").count() == 3


def test_compaction_merges_small_writes_and_skips_large_ones(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(maintenance, "MOST_WRITES", 2)
    table.replace(spark.range(20_000).selectExpr("2 AS year", "string(id) AS name"))
    large_write_files = set(table.read().inputFiles())
    rejection_reason = when(col("name") == "bad", "why")
    for batch in range(6):
        table.append(
            rows((2, "good"), (2, "bad")).withColumn(
                REJECTION_COLUMN, rejection_reason
            ),
            CommitMetadata({"batch": batch}),
        )
        maintenance.compact_small_writes(table)
        assert (
            len(table.partition_folders()) <= 3
            and len(table.version().rejected_folders) <= 3
        )
    assert large_write_files < set(table.read().inputFiles())
    assert (table.read().count(), table.rejected().count(), table.properties()) == (
        20_006,
        6,
        {"batch": 5},
    )


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark, rows):
    folder = create_scratch_folder(spark)
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    retained_df = materialize(rows(*ROWS))
    with temporary_results(spark):
        temp_df = materialize(rows(*ROWS))
        assert_same_rows(temp_df, ROWS)
        temp_file = temp_df.inputFiles()[0]
    assert not files.exists(spark, temp_file)
    assert_same_rows(retained_df, ROWS)
