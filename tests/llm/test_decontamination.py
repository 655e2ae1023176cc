"""Test the FM-index and benchmark contamination detection against brute-force implementations."""

from __future__ import annotations

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from tillhouse.llm.fm_index import FMIndex, build_suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@given(
    part=st.lists(st.integers(0, 2), max_size=40),
    repeats=st.integers(1, 5),
    phrase=st.lists(st.integers(-1, 3), min_size=1, max_size=4),
)
@settings(deadline=None, database=None)
def test_fm_index_locates_all_occurrences(part, repeats, phrase):
    text = [*part * repeats, 4]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    index = FMIndex(np.array(text))
    (low,), (high,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


def brute_force_contamination(text, items):
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = WORD.findall(corpus.lower_ascii(item_text))
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    matches = list(WORD.finditer(corpus.lower_ascii(text)))
    words, hit_positions, matched_ids = [match[0] for match in matches], set(), set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= ids
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        {"start": matches[run[0]].start(), "end": matches[run[-1]].end()}
        for run in runs
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        spans,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "search",
    [ContaminationConfig(), ContaminationConfig(shard_bytes=900, broadcast_bytes=0)],
    ids=["usual", "tight"],
)
def test_find_contamination_matches_brute_force(spark, search):
    rng = random.Random(4)
    passage = generate_text(1, 30).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:20])),
        (9, "É, b!"),
        (None, "two"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "a " * 20)]
    texts = [
        f"😀 {generate_text(n, 9 * n)} {' - '.join(passage[n % 7 : n]).upper()}"
        for n in range(8, 32)
    ]
    texts += [" ".join(passage[:7]), " ".join(passage[7:14]), "a " * 500]
    texts += [" ".join(rng.choices(["a", "b", "É", "é"], k=40)) for _ in range(10)]
    rows = [
        *corpus.EDGE_CASE_ROWS,
        *(make_document(*id_and_text) for id_and_text in enumerate(texts)),
    ]
    contamination_df = find_contamination(
        corpus.table(spark, rows),
        corpus.table(spark, items, corpus.BENCHMARK_SCHEMA),
        search,
    )
    results = collect_rows(
        contamination_df.select(
            "text", "n_words", "n_hit", "item_ids", "spans", "contaminated"
        )
    )
    assert len(results) == len(rows)
    for text, *result in results:
        assert tuple(result) == brute_force_contamination(text, items)


def test_drops_contaminated_documents_and_strips_smaller_overlaps(spark):
    benchmark_df = corpus.table(spark, [(1, "secret answer")], corpus.BENCHMARK_SCHEMA)
    prefix = "é " * 39
    rows = [
        make_document(1, prefix + "Secret, answer."),
        make_document(2, prefix[2:] + "secret answer"),
        *corpus.EDGE_CASE_ROWS,
    ]
    expected = [(1, prefix + ".", *rows[0][2:]), *corpus.EDGE_CASE_ROWS]
    assert_same_rows(
        decontaminate(corpus.table(spark, rows), benchmark_df),
        corpus.table(spark, expected),
    )


def test_handles_empty_corpus_or_benchmark(spark):
    empty_benchmark_df = corpus.table(spark, [], corpus.BENCHMARK_SCHEMA)
    docs = corpus.table(spark, corpus.EDGE_CASE_ROWS[:1])
    assert_same_rows(decontaminate(docs, empty_benchmark_df), docs)
    assert find_contamination(corpus.table(spark, []), empty_benchmark_df).count() == 0


def test_benchmark_overlap_query_matches_sql(spark, medium_folder):
    overlap_df = queries.benchmark_overlap(spark, medium_folder)
    corpus.assert_matches_sql(overlap_df, queries.BENCHMARK_OVERLAP_SQL, medium_folder)
