"""Each command writes its operator's real output. The pages and the personal data are made up."""

from __future__ import annotations

import shutil

import pytest

from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tests.llm.test_packing import tokenizer_file
from tillhouse import cli
from tillhouse.llm.__main__ import main

NOTICE = "Released under the MIT License.\nShare freely\nPX-70001 nobody@example.com"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that runs a command with a new output directory as its last argument and reads the result."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_command(name, *args):
        main([name, *map(str, args), str(tmp_path / name)])
        return spark.read.parquet(
            str(tmp_path / name / ("index" if name == "archive" else ""))
        )

    return run_command


def test_document_commands(spark, run, tmp_path):
    docs_path = str(tmp_path / "docs")
    benchmark_path = str(tmp_path / "benchmark")
    corpus.table(
        spark,
        [
            make_document(1, generate_text(1)),
            make_document(2, generate_text(1)),
            make_document(3, NOTICE, "xx"),
        ],
    ).write.parquet(docs_path)
    corpus.table(spark, [(1, "mit license")], corpus.BENCHMARK_SCHEMA).write.parquet(
        benchmark_path
    )
    (tmp_path / "seeds").write_text("PX-70001\n")
    (licenses_dir := tmp_path / "texts").mkdir()
    (licenses_dir / "Free-1.0.txt").write_text("SHARE\nFREELY.\n")

    assert_same_rows(run("filter-quality", docs_path).select("doc_id"), [(1,), (2,)])
    assert_same_rows(run("deduplicate", docs_path).select("doc_id"), [(1,), (3,)])
    assert_same_rows(
        run("decontaminate", docs_path, benchmark_path).select("doc_id"), [(1,), (2,)]
    )
    masked_df = run("mask", f"--seeds={tmp_path}/seeds", docs_path)
    assert masked_df.filter("doc_id = 3").first().text.endswith("[IDENTIFIER] [EMAIL]")
    assert (
        run("identify-languages", docs_path, docs_path)
        .filter("lang = lang_pred")
        .count()
        == 3
    )
    assert run("scan-licenses", f"--texts={licenses_dir}", docs_path).filter(
        "doc_id = 3"
    ).first().licenses == ["Free-1.0", "MIT"]
    assert run("shard", "--shards=2", docs_path).select("shard").distinct().count() == 2
    assert run("pack", docs_path, tokenizer_file(), 1).first().doc_ids in (
        [1, 2, 3],
        [2, 1, 3],
    )


def test_page_commands(spark, run, tmp_path):
    pages = [
        (page_id, f"http://{host}.example/", "<p>")
        for page_id, host in enumerate("abcd")
    ]
    corpus.table(spark, pages, corpus.PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages")
    )
    (tmp_path / "listed").write_text("https://www.a.example\n")

    run(
        "filter-urls", "--rule=block:b.example", tmp_path / "pages", tmp_path / "listed"
    )
    assert run("archive", tmp_path / "filter-urls").count() == 2
    assert_same_rows(
        run("extract", "--where=url LIKE '%//d.%'", tmp_path / "archive"), pages[3:]
    )

    crawl_dir = shutil.copytree(
        tmp_path / "archive", tmp_path / "crawl", ignore=lambda *_: ["index"]
    )
    main(["index-archive", str(crawl_dir)])
    assert_same_rows(
        spark.read.parquet(f"{crawl_dir}/index"),
        spark.read.parquet(f"{tmp_path}/archive/index"),
    )
