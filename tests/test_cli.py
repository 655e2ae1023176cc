"""End-to-end CLI tests, from data generation to layout comparison."""

from __future__ import annotations

import inspect
import json

import pytest

from tests import odd_inputs, shop
from tests.comparison import assert_matches_sql, assert_same_rows
from tillhouse import cli
from tillhouse.cli import streams
from tillhouse.queries.updates import REFRESH_MONTHLY_REVENUE_SQL
from tillhouse.sources import generator
from tillhouse.sources.run_history import read_history
from tillhouse.sources.table import Table


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_command


def test_generate_load_append_and_query(run, tmp_path):
    source_path = run("generate", tmp_path, "--sales", 200)
    table_path = tmp_path / "sales"
    run("create-table", table_path)
    assert json.loads(run("load", source_path, table_path))["rows_loaded"] == 200
    assert (
        json.loads(run("append-sample", source_path, table_path))["rows_inserted"] == 20
    )
    assert "|220 " in run("sql", table_path, "SELECT count(*) AS sales FROM sales")
    assert "|220.00" in run(
        "suite", table_path, tmp_path / "results", "--classes", "simple"
    )
    assert (
        json.loads(run("load-exports", source_path, table_path))["rows_loaded"] == 200
    )
    run("truncate", table_path)
    assert "|0 " in run("sql", table_path, "SELECT count(*) AS sales FROM sales")


def test_named_table_lifecycle_with_legacy_exports(spark, run, tmp_path):
    source_path = tmp_path / "source"
    shop.write_legacy_exports(source_path)
    assert run("named-table", "shop.by_name", "truncate") == ""
    for step in ("create", "load", "widen", "widen"):
        run(
            "named-table",
            "shop.by_name",
            step,
            "--source",
            source_path,
            "--path",
            tmp_path / "sales",
        )
    assert "|12|10|5|5400.00|" in run(
        "named-table", "shop.by_name", "append", "--source", source_path
    ).replace(" ", "")
    run("append-sample", source_path, tmp_path / "sales", "--fraction", 1)
    assert spark.table("shop.by_name").count() == 15
    assert (
        json.loads(run("load-layout", source_path, tmp_path, "--layout", "normalized"))[
            "layout"
        ]
        == "normalized"
    )
    assert "|false    |3 " in run(
        "recover",
        source_path,
        tmp_path / "sales",
        tmp_path / "stored",
        "--dimensions",
        source_path,
    )


def test_evaluate_and_experiment_share_generated_data(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(generator, "SALES_PER_GB", 20)
    assert json.loads(run("evaluate", tmp_path, "--repeats", 1))["rows_loaded"] == 20
    run("experiment", tmp_path, "--scales", 1, "--layouts", "star", "--counts", 1)
    assert len(list(tmp_path.glob("generated/1GB/sales.csv/_new/*"))) == 1
    assert "|star  |all  |NULL    |1 " in run("compare", tmp_path / "history")


def test_efficiency_scores_runs_passed_as_arguments(run):
    output = run(
        "efficiency",
        "--run",
        "star,2,1,1",
        "--run",
        "snowflake,4,1,1",
        "--weights",
        1,
        0,
        0,
    )
    assert [line.split("|")[-2].strip() for line in output.splitlines()[3:5]] == [
        "1.0",
        "0.5",
    ]


def test_named_queries_are_listed_run_and_saved(spark, run, small_folder, tmp_path):
    assert "sales_count: The number of sales." in run("list-queries")
    run("query", "top_year_categories", small_folder, "--save", tmp_path)
    assert Table(spark, str(tmp_path)).read().count() == 10


def test_cpu_usage_respects_minutes_option(run, small_folder):
    assert "|3    |" in run("cpu-usage", small_folder, "--minutes", 1)


def test_stream_resumes_from_checkpoint(spark, run, tmp_path):
    for batch in (shop.SALE_ROWS[:3], shop.SALE_ROWS[1:]):
        odd_inputs.add_file(tmp_path, "sale_facts", shop.with_decimal_amounts(batch))
        run(
            "follow", "deduplicate", tmp_path, tmp_path / "sales", tmp_path / "progress"
        )
    assert_same_rows(
        Table(spark, str(tmp_path / "sales")).read(),
        shop.with_decimal_amounts(shop.SALE_ROWS),
    )


@pytest.mark.parametrize("job", streams.JOBS.values(), ids=streams.JOBS)
def test_stream_job_signature_matches_declared_inputs(job):
    assert list(inspect.signature(job.start).parameters)[len(job.inputs) + 1 :][:2] == [
        "progress",
        "interval",
    ]


def test_score_runs_and_merge_replies_are_idempotent(spark, run, odd_folder, tmp_path):
    for _ in range(2):
        run("score-runs", odd_folder, tmp_path / "runs")
    assert (
        read_history(spark, str(tmp_path / "runs"))
        .groupBy("run_id")
        .count()
        .agg({"count": "max"})
        .first()[0]
        == 1
    )
    assert run("merge-replies", odd_folder, tmp_path / "cpu") == run(
        "merge-replies", odd_folder, tmp_path / "cpu"
    )


def test_customers_are_refreshed_from_export(run, odd_folder, tmp_path):
    (tmp_path / "customers.csv").write_text(
        "customer_id,full_name,city\n1,Ada,Eastport\n"
    )
    run("load", odd_folder, tmp_path / "sales")
    output = run(
        "refresh-customers",
        tmp_path,
        tmp_path / "sales",
        tmp_path / "customers",
        "--dimensions",
        odd_folder,
    )
    assert output == "1 customers changed"


def test_monthly_totals_are_refreshed(spark, run, odd_folder, tmp_path):
    run("refresh-totals", odd_folder, tmp_path)
    assert_matches_sql(
        Table(spark, str(tmp_path)).read(), REFRESH_MONTHLY_REVENUE_SQL, odd_folder
    )


def test_conform_strict_mode_rejects_invalid_sales(run, odd_folder, tmp_path):
    with pytest.raises(SystemExit, match="does not fit"):
        run("conform", odd_folder, tmp_path, "--strict")
    assert "too_large" in run("conform", odd_folder, tmp_path)


def test_invalid_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="is missing"):
        run("load", tmp_path, tmp_path / "sales")
    with pytest.raises(SystemExit):
        run("generate", tmp_path, "--scale", 2)
