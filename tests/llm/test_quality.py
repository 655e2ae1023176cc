"""Test quality counts against a Python reference, and test per-group outlier thresholds."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tillhouse.llm import quality, queries
from tillhouse.llm.tables import read_table

BASE_COLUMNS = ["doc_id", *quality.COUNT_COLUMNS[:5], "base_failed"]


def expected_base_counts(doc_id, text, *_):
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#", "\n", "\r\n", "😀 "], k=length))
        for length in range(120)
    ]
    rows = [
        *corpus.EDGE_CASE_ROWS,
        *(make_document(*id_and_text) for id_and_text in enumerate(random_texts)),
    ]
    quality_df = quality.assess_quality(corpus.table(spark, rows))
    assert_same_rows(
        quality_df.select(BASE_COLUMNS), [expected_base_counts(*row) for row in rows]
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_outlier_thresholds_depend_on_source(spark):
    def generate_markup(seed):
        return generate_text(seed).replace(" ", "# ")

    rows = [make_document(seed, generate_text(seed)) for seed in range(200)]
    rows += [
        make_document(seed, generate_markup(seed), source="code")
        for seed in range(200, 240)
    ]
    rows += [
        make_document(300, generate_markup(200)),
        make_document(301, generate_markup(301), source="rare"),
    ]
    rows += [
        make_document(302, generate_text(302), None, None),
        make_document(303, generate_text(303).upper()),
    ]
    # Duplicates of one outlier must not skew the thresholds, even when they make up a third of all rows.
    rows += [make_document(seed, generate_markup(400)) for seed in range(400, 530)]
    rejected_df = (
        quality.assess_quality(corpus.table(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    expected = {doc_id: ["symbols"] for doc_id in (300, 301, *range(400, 530))} | {
        303: ["capitals"]
    }
    assert dict(collect_rows(rejected_df)) == expected


def test_filter_preserves_duplicate_rows_and_all_columns(spark):
    docs = corpus.table(
        spark, [*corpus.EDGE_CASE_ROWS[:-2], make_document(-5, "too short")]
    )
    assert_same_rows(quality.filter_by_quality(docs), docs.filter("length(text) > 100"))


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(corpus.table(spark, [])).count() == 0


def test_query_keeps_high_quality_and_rejects_low_quality_documents(
    spark, medium_folder
):
    quality_df = queries.quality_verdicts(spark, medium_folder)
    documents = collect_rows(read_table(spark, medium_folder, "documents"))
    assert_same_rows(
        quality_df.select(BASE_COLUMNS),
        [expected_base_counts(*row) for row in documents],
    )
    labeled_df = quality_df.filter("NOT base_failed").join(
        read_table(spark, medium_folder, "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(
            labeled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
