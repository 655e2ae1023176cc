"""Test PII rules against reference regexes, and test pattern bootstrapping. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_document
from tillhouse.llm import pii, queries
from tillhouse.llm.tables import read_table
from tillhouse.schemas import TEXT, schema_of


def passes_luhn(digits):
    return (
        sum(
            int(char)
            for i, digit in enumerate(digits[::-1])
            for char in str(int(digit) << i % 2)
        )
        % 10
        == 0
    )


def reference_spans(text):
    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda candidate, digits: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda candidate, digits: max(
            map(int, candidate.split("."))
        )
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda candidate, digits: 14 <= len(digits) <= 19
        and passes_luhn(digits),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda candidate, digits: 10
        <= len(digits)
        <= 15,
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in zip(pii.RULE_KINDS, validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@given(
    st.lists(
        st.sampled_from(
            [*"@.+- (é0a7٣", "a.b", "1.2", "256", "00000", "4111111111111111"]
        ),
        max_size=25,
    )
)
@settings(max_examples=1_500, deadline=None, database=None)
def test_rule_spans_match_reference_regexes(parts):
    assert list(pii.find_rule_spans("".join(parts))) == reference_spans("".join(parts))


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a@", "+1", "a.b-"])
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    pii._find_mentions(unit * 100_000 + " @")
    assert time.process_time() - start_time < 20


@pytest.fixture(scope="module")
def docs(spark):
    texts = [f"Ring us +1 (202) 555-01{number:02} any day" for number in range(90)]
    texts += [f"Ring us 555-02{number:02} any day" for number in range(16)]
    # This pattern has no seed. It is learned from the numbers discovered by the first pattern.
    texts += [f"hotline: 555-02{number:02}" for number in (*range(16), 99)]
    texts += ["😀 555-0299, build 20240101", *["order 1234567 or a@example.com"] * 60]
    texts += ["from 10.0.0.1@example.com to 4111 1111 1111 1111"]
    return corpus.table(
        spark,
        [
            *corpus.EDGE_CASE_ROWS,
            *(make_document(*id_and_text) for id_and_text in enumerate(texts)),
        ],
    )


@pytest.mark.parametrize("iterations, last", [(1, []), (2, ["555-0299"])])
def test_each_bootstrap_iteration_finds_more_identifiers(docs, iterations, last):
    results = collect_rows(
        pii.detect_pii(docs, pii.BootstrapConfig(iterations)).select("text", "spans")
    )
    identifiers = {
        text[span["start"] : span["end"]]
        for text, spans in results
        for span in spans
        if span["kind"] == "identifier"
    }
    assert len(results) == docs.count()
    assert sorted(identifiers) == [
        *(f"555-02{number:02}" for number in range(16)),
        *last,
    ]


def test_masking_replaces_only_pii_spans(spark, docs):
    masked_df = pii.mask_pii(docs)
    assert_same_rows(
        masked_df.filter("doc_id < 0 OR doc_id IS NULL"),
        corpus.table(spark, corpus.EDGE_CASE_ROWS),
    )
    assert dict(
        collect_rows(masked_df.filter("doc_id >= 0").groupBy("text").count())
    ) == {
        "Ring us [PHONE] any day": 90,
        "Ring us [IDENTIFIER] any day": 16,
        "hotline: [IDENTIFIER]": 17,
        "😀 [IDENTIFIER], build 20240101": 1,
        "order 1234567 or [EMAIL]": 60,
        "from [EMAIL] to [CARD]": 1,
    }


def test_seeds_bootstrap_identifiers_not_covered_by_rules(spark):
    texts = [f"patient no. PX-700{number:02} was seen" for number in range(20)]
    texts += ["ask about px-70019", "invoice AB-12345 was paid"]
    docs = corpus.table(
        spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
    )
    seed_values = [
        *(f" px-700{number:02}" for number in range(16)),
        "PX-70000",
        "PX-99999",
        "patient",
        "",
        None,
    ]
    seeds_df = corpus.table(
        spark, [(value,) for value in seed_values], schema_of(value=TEXT)
    )
    masked_df = pii.mask_pii(docs, pii.BootstrapConfig(iterations=1), seeds_df)
    assert dict(collect_rows(masked_df.groupBy("text").count())) == {
        "patient no. [IDENTIFIER] was seen": 20,
        "ask about [IDENTIFIER]": 1,
        "invoice AB-12345 was paid": 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert pii.detect_pii(corpus.table(spark, [])).count() == 0


def test_query_reports_all_rule_spans(spark, medium_folder):
    report = {
        row.doc_id: row for row in queries.personal_data(spark, medium_folder).collect()
    }
    for doc_id, text in collect_rows(
        read_table(spark, medium_folder, "documents").select("doc_id", "text")
    ):
        spans, row = sorted(
            reference_spans(text), key=lambda span: span[0]
        ), report.pop(doc_id)
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in pii.RULE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not report
