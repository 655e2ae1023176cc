"""Test that streaming results match batch results despite out-of-order input, multiple micro-batches and a crash."""

from __future__ import annotations

import random
import re
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import shiftleft

from tests import odd_inputs, shop
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.shop import from_epoch, crash_before_publishing, with_decimal_amounts
from tillhouse.plans import maintenance
from tillhouse.plans.appends import append_sales
from tillhouse.queries import streams
from tillhouse.sources import files
from tillhouse.sources.inputs import read_dimensions, read_source, stream_input
from tillhouse.sources.table import Table
from tillhouse.streaming import by_id, measurements, sales


class StreamHarness:
    """Manage the edge-case input files, output tables and checkpoint of one streaming job in a single folder."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.progress = str(folder / "progress")

    def stream(self, name):
        return stream_input(self.spark, str(self.folder), name)

    def table(self, name):
        return Table(self.spark, str(self.folder / name))

    def play(self, start_query, input_names, crash_table, crash_after=0):
        """Deliver the inputs in two batches, inject a crash during the second, then restart the query twice."""
        shuffled = {
            name: random.Random(3).sample(rows, len(rows))
            for name, rows in odd_inputs.tables().items()
        }
        for name in input_names:
            odd_inputs.add_file(self.folder, name, shuffled[name][::2])
        start_query().awaitTermination()
        for name in input_names:
            odd_inputs.add_file(self.folder, name, shuffled[name][1::2])
        with pytest.raises(StreamingQueryException), crash_before_publishing(
            crash_table.path, crash_after
        ):
            start_query().awaitTermination()
        start_query().awaitTermination()

        # Delete the commit log entry so Spark replays a batch that was already fully applied.
        for entry in (self.folder / "progress" / "commits").glob("*1*"):
            entry.unlink()
        start_query().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_export_contents_are_loaded_exactly_once(spark, odd_folder, feed):
    sales_table = feed.table("sales")
    quarantine = feed.table("quarantine")
    dimensions = read_dimensions(spark, odd_folder)

    def start_query():
        return sales.load_export_contents(
            feed.stream("csv_files"),
            dimensions,
            sales_table.path,
            quarantine.path,
            feed.progress,
        )

    feed.play(start_query, ["csv_files"], sales_table)
    assert_matches_sql(sales_table.read(), streams.MICRO_BATCH_LOAD_SQL, odd_folder)
    assert quarantine.read().count() == quarantine.read().distinct().count() > 0


def test_landed_files_are_loaded_exactly_once(spark, source, feed):
    sales_table = feed.table("sales")
    quarantine = feed.table("quarantine")
    landing_dir = feed.folder / "landing"
    landing_dir.mkdir()
    # Synthetic exports; the first has a malformed line, and the last is empty.
    exports = {
        "a.csv": "1,1,1,790,1,1.00\n2,x,1,790,1,1.00\n",
        "b 100% [final].csv": "3,99,1,790,1,2.00\n",
    }
    exports = {
        name: f"{odd_inputs.SALES_HEADER}\n{lines}" for name, lines in exports.items()
    } | {"c é.csv": ""}
    for name in [*exports, None]:
        if name:
            (landing_dir / name).write_text(exports[name])
        sales.load_landed_files(
            spark,
            str(landing_dir),
            source.dimensions,
            sales_table.path,
            quarantine.path,
            feed.progress,
        ).awaitTermination()
    assert_same_rows(
        sales_table.read().select("sale_id", "customer_name", "year"),
        [(1, "Ada", 2020), (3, None, 2020)],
    )
    assert_same_rows(
        quarantine.read().select("line_no", "reason"),
        [(3, "bad_number"), (1, "bad_header")],
    )


def test_deduplicates_across_restarts(odd_folder, feed):
    table = feed.table("sales")

    def start_query():
        return sales.deduplicate_sales(
            feed.stream("sale_facts"), table.path, feed.progress
        )

    feed.play(start_query, ["sale_facts"], table)
    assert_matches_sql(table.read(), streams.STREAM_DEDUPLICATE_SALES_SQL, odd_folder)


def test_id_lookup_reads_only_matching_range_partitions(spark, feed):
    table = by_id.SalesById(spark, feed.table("sales").path)
    sales_df = spark.range(6).select(
        shiftleft("id", by_id.ID_RANGE_BITS).alias("sale_id"), "id"
    )
    table.start_with(sales_df)
    matched_df = table.rows_for(sales_df.filter("id IN (0, 5)"))
    assert_same_rows(matched_df, sales_df.filter("id IN (0, 5)"))
    assert sorted(re.findall(r"id_range=(\d+)", " ".join(matched_df.inputFiles()))) == [
        "0",
        "5",
    ]


def test_file_listings_per_batch_stay_bounded(spark, feed, monkeypatch):
    monkeypatch.setattr(maintenance, "MOST_WRITES", 3)
    for sale_id in range(9):
        odd_inputs.add_file(
            feed.folder,
            "sale_facts",
            [(sale_id, 1, 1, 1, 1, None), (0, 1, 1, 1, 1, None)],
        )
    table = feed.table("sales")
    file_per_batch_stream = stream_input(
        spark, str(feed.folder), "sale_facts", batch_bytes=1
    )
    with mock.patch.object(files, "_glob", wraps=files._glob) as glob_spy:
        sales.deduplicate_sales(
            file_per_batch_stream, table.path, feed.progress
        ).awaitTermination()
    assert glob_spy.call_count <= table.version().number + 2
    assert table.read().count() == 9 and len(table.partition_folders()) <= 3


def test_streaming_upsert_reads_only_affected_month_partitions(spark, source, feed):
    table = feed.table("sales")

    def apply_update(*update):
        odd_inputs.add_file(feed.folder, "sale_updates", with_decimal_amounts([update]))
        with mock.patch.object(
            sales, "merge_screened", wraps=sales.merge_screened
        ) as merge_spy:
            sales.apply_updates(
                feed.stream("sale_updates"), source, table.path, feed.progress
            ).awaitTermination()
        return sorted(merge_spy.call_args.args[-1])

    apply_update(1, 1, from_epoch(10), 1, 1, 1, 1858, 1, "1.00")
    assert apply_update(2, 1, from_epoch(20), 1, 1, 1, 2922, 1, "2.00") == [
        (2020, 2),
        (2023, 2),
    ]
    # Another job appends a sale without updating the index.
    append_sales(
        shop.source(spark, [(50, 1, 1, 790, 1, "9.00")]), table.path, update_ts=1
    )
    apply_update(3, 1, from_epoch(30), 50, 1, 1, 1827, 1, "3.00")
    assert_same_rows(
        table.read().filter("sale_id IN (1, 50)").select("sale_id", "amount"),
        [(1, 2), (50, 3)],
    )


def test_monthly_revenue(spark, odd_folder, feed):
    table = feed.table("totals")
    dimensions = read_dimensions(spark, odd_folder)

    def start_query():
        return sales.keep_monthly_revenue(
            feed.stream("sale_facts"), dimensions, table.path, feed.progress
        )

    feed.play(start_query, ["sale_facts"], table)
    assert_matches_sql(table.read(), streams.STREAM_MONTHLY_REVENUE_SQL, odd_folder)


def test_stale_update_does_not_overwrite_newer_version(spark, odd_folder, feed):
    table = feed.table("sales")
    source = read_source(spark, odd_folder)

    def start_query():
        return sales.apply_updates(
            feed.stream("sale_updates"), source, table.path, feed.progress
        )

    feed.play(start_query, ["sale_updates"], table)
    assert_matches_sql(
        table.read().drop("update_id"), streams.STREAM_UPSERT_SQL, odd_folder
    )
    assert (
        table.rejected().count()
        == table.rejected().select("update_id").distinct().count()
        > 0
    )


def test_ranking_reflects_sale_updates(spark, odd_folder, feed):
    def start_query():
        updates_stream = feed.stream("sale_updates")
        source = read_source(spark, odd_folder)
        return sales.keep_top_year_categories(
            updates_stream, source, str(feed.folder), feed.progress
        )

    feed.play(start_query, ["sale_updates"], feed.table("versions"))
    assert_matches_sql(
        feed.table("ranking").read(), streams.STREAM_TOP_YEAR_CATEGORIES_SQL, odd_folder
    )


def test_hourly_latency(odd_folder, feed):
    table = feed.table("hours")

    def start_query():
        return measurements.keep_hourly_latency(
            feed.stream("query_timings"), table.path, feed.progress
        )

    feed.play(start_query, ["query_timings"], table)
    assert_matches_sql(
        table.read().drop("period"), streams.STREAM_LATENCY_WINDOWS_SQL, odd_folder
    )


def test_scorecard_handles_timings_and_load_runs_in_any_order(odd_folder, feed):
    table = feed.table("scorecard")
    input_names = ["load_runs", "query_timings"]
    feed.play(
        lambda: measurements.keep_scorecard(
            *map(feed.stream, input_names), table.path, feed.progress
        ),
        input_names,
        table,
    )
    assert_matches_sql(
        table.read().drop("scale_gb", "etl_sec", "period"),
        streams.STREAM_RUN_SCORECARD_SQL,
        odd_folder,
    )


def test_late_samples_correct_earlier_steps(odd_folder, feed):
    def start_query():
        return measurements.keep_cpu_busy(
            feed.stream("metric_samples"), str(feed.folder), feed.progress
        )

    feed.play(start_query, ["metric_samples"], feed.table("busy"))
    assert_matches_sql(
        feed.table("busy").read().drop("hour"), streams.STREAM_CPU_BUSY_SQL, odd_folder
    )


def test_emits_final_steps_for_inactive_instance_when_event_time_advances(feed):
    idle_samples = [
        (odd_inputs.CPU_METRIC, "silent", "0", "idle", from_epoch(second), second / 2)
        for second in (3_550, 3_560)
    ]
    for rows in (
        idle_samples,
        [("other", "loud", None, None, from_epoch(3_630), None)],
        [("other", "loud", None, None, from_epoch(0), 1.0)],
    ):
        odd_inputs.add_file(feed.folder, "metric_samples", rows)
        measurements.keep_cpu_busy(
            feed.stream("metric_samples"), str(feed.folder), feed.progress
        ).awaitTermination()
    assert_same_rows(
        feed.table("busy").read().drop("hour"),
        [("silent", step, 50.0) for step in (3_570, 3_600, 3_630)],
    )
