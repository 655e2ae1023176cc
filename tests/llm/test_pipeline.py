"""Every stage's decisions take effect, and clean documents pass unchanged. The personal data is made up."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tests.llm.test_packing import (
    count_valid_sequences,
    expected_pieces,
    tokenizer_file,
)
from tests.shop import crash_before_publishing
from tillhouse.sources.table import Table

BENCHMARK_PASSAGE = generate_text(100, 15)
CLEAN_DOCS = [
    make_document(seed, generate_text(seed, 2_000 if seed == 0 else 80))
    for seed in range(40)
]
LOW_QUALITY_DOCS = [
    make_document(50, generate_text(50).replace(" ", "$$$ ")),
    make_document(51, "buy now " * 50),
]
DUPLICATE_DOCS = [
    make_document(60, CLEAN_DOCS[1][1]),
    make_document(61, CLEAN_DOCS[0][1] + " more"),
]
CONTAMINATED_DOC = make_document(70, f"{generate_text(70)} {BENCHMARK_PASSAGE}")
QUOTING = make_document(71, f"{generate_text(71, 600)} {BENCHMARK_PASSAGE}")
UNQUOTED = make_document(71, f"{generate_text(71, 600)} ")
PERSONAL, MASKED = (
    make_document(80, f"{generate_text(80)} {contact}")
    for contact in ("nobody@example.com", "[EMAIL]")
)
VALID_EDGE_CASE_ROWS = [corpus.EDGE_CASE_ROWS[i] for i in (3, 5, 7, 10)]


@pytest.fixture
def folder(spark, tmp_path):
    corpus.table(
        spark, [(1, BENCHMARK_PASSAGE), (None, None)], corpus.BENCHMARK_SCHEMA
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_filters_cleans_and_packs_documents(spark, folder):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        QUOTING,
        PERSONAL,
        *corpus.EDGE_CASE_ROWS,
    ]
    corpus.table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder)
    expected = expected_pieces(
        [*CLEAN_DOCS, UNQUOTED, MASKED, *VALID_EDGE_CASE_ROWS], tokenizer_file(), 4096
    )
    assert_same_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    assert count_valid_sequences(packed_df, 4096) > 0


@pytest.mark.parametrize(
    "stage, before, after",
    [
        (corpus_pipeline.remove_benchmarks, QUOTING, UNQUOTED),
        (corpus_pipeline.mask_personal, PERSONAL, MASKED),
    ],
    ids=["benchmarks", "personal data"],
)
def test_stage_updates_n_chars_only_for_modified_text(
    spark, folder, stage, before, after
):
    unchanged_rows = [*corpus.EDGE_CASE_ROWS, (1, "miscounted", "en", "web", None)]
    assert_same_rows(
        stage(spark, corpus.table(spark, [before, *unchanged_rows]), folder),
        [after, *unchanged_rows],
    )


def test_pipeline_handles_empty_corpus_and_resumes_after_failure(spark, folder):
    corpus.table(spark, []).write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(OSError), crash_before_publishing(f"{folder}/work/pii"):
        corpus_pipeline.run(spark, folder, f"{folder}/work")
    assert corpus_pipeline.run(spark, folder, f"{folder}/work").count() == 0
    assert [
        Table(spark, f"{folder}/work/{name}").version().number
        for name, _ in corpus_pipeline.STAGES
    ] == [1] * 5
