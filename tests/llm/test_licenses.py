"""Test that license detection ignores formatting and rejects partial matches. Copyright holders are fictional."""

from __future__ import annotations

import re
import textwrap

from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tillhouse.llm import license_texts, queries
from tillhouse.llm.licenses import known_licenses, scan_licenses
from tillhouse.llm.tables import read_table
from tillhouse.schemas import TEXT, schema_of

KNOWN_LICENSES_SCHEMA = schema_of(license_id=TEXT, text=TEXT)


def run_license_scan(spark, rows, licenses_df):
    result_df = scan_licenses(corpus.table(spark, rows), licenses_df)
    return result_df.selectExpr("text", "array_join(licenses, ',')", "is_license")


def test_matches_license_variants_but_not_modified_terms(spark):
    wrapped = textwrap.fill(license_texts.MIT.replace("sublicense", "sub-licence"), 50)
    header = textwrap.indent(
        f"Copyright 2020 Nobody\n{license_texts.APACHE_HEADER.replace('http', 'https')}",
        "# ",
    )
    expected = [
        (
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2001-2020 Nobody Ltd.\r\n{wrapped.upper()}",
            "MIT",
            True,
        ),
        (f"© Someone\n{license_texts.MIT}", "MIT", True),
        (header, "Apache-2.0", True),
        (license_texts.MIT.replace("free of charge", "for a fee"), "", False),
        (
            f"{generate_text(1)}\nLicensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: MIT",
            "CC-BY-NC-4.0,MIT",
            False,
        ),
        (
            f"{generate_text(2)}\n\nReleased under the Mozilla Public\nLicense, version 2.0\n\n{generate_text(3)}",
            "MPL-2.0",
            False,
        ),
        ("Not licensed under the MIT License.", "", False),
        ("Copyright 2020 Nobody", "", False),
    ]
    rows = [*(make_document(1, text) for text, *_ in expected), *corpus.EDGE_CASE_ROWS]
    expected += [(row[1], "", False) for row in corpus.EDGE_CASE_ROWS]
    assert_same_rows(run_license_scan(spark, rows, known_licenses(spark)), expected)


def test_detects_source_headers_and_bsd_clause_variants(spark):
    def make_source_file(header):
        comment = textwrap.indent(
            f"Copyright 2020 Nobody\n\n{header}", " * ", lambda line: True
        )
        return f"/*\n{comment}\n */\nint x;"

    def make_bsd_license(*markers):
        clauses = map(" ".join, zip(markers, license_texts.BSD_CLAUSES))
        return "\n\n".join(
            [
                license_texts.BSD_GRANT,
                *clauses,
                license_texts.BSD_DISCLAIMER.replace("HOLDER", "OWNER"),
            ]
        )

    lgpl_header = license_texts.GNU_HEADER.format(
        work="library", name="Lesser General", version="2.1"
    )
    expected = [
        (make_source_file(license_texts.APACHE_HEADER), "Apache-2.0", False),
        (make_source_file(license_texts.MPL_HEADER), "MPL-2.0", False),
        (make_source_file(lgpl_header), "LGPL-2.1-or-later", False),
        (make_source_file(lgpl_header.replace("2.1", "9")), "", False),
        (make_bsd_license("-", "-"), "BSD-2-Clause", True),
        (
            f"BSD 3-Clause License\n\nCopyright (c) 2020, Nobody\n\n{make_bsd_license('(1)', '(2)', '(3)')}",
            "BSD-3-Clause",
            True,
        ),
        (make_bsd_license("1."), "", False),
    ]
    assert_same_rows(
        run_license_scan(
            spark,
            [make_document(1, text) for text, *_ in expected],
            known_licenses(spark),
        ),
        expected,
    )


def test_accepts_custom_license_table(spark):
    license_rows = [
        ("B", "Do & share"),
        ("A", "do and share!"),
        (None, "x"),
        ("C", None),
        ("D", "?"),
    ]
    licenses_df = corpus.table(spark, license_rows, KNOWN_LICENSES_SCHEMA)
    rows = [
        make_document(1, "DO AND SHARE"),
        make_document(1, "DO AND SHARE"),
        make_document(2, "x"),
        make_document(3, ""),
    ]
    expected = [("DO AND SHARE", "A,B", True)] * 2 + [("x", "", False), ("", "", False)]
    assert_same_rows(run_license_scan(spark, rows, licenses_df), expected)


def test_handles_empty_corpus_or_license_table(spark):
    assert run_license_scan(spark, [], known_licenses(spark)).count() == 0
    assert collect_rows(
        run_license_scan(
            spark,
            [make_document(1, "x")],
            corpus.table(spark, [], KNOWN_LICENSES_SCHEMA),
        )
    ) == [("x", "", False)]


def test_query_finds_all_license_notices(spark, medium_folder):
    documents = collect_rows(
        read_table(spark, medium_folder, "documents").select("doc_id", "text")
    )
    notice_pattern = re.compile(
        r"(?m)^(?:(?:Licensed|Released|This work is licensed) under .*|All rights reserved)\.$"
    )
    expected = [
        (doc_id, len(set(notice_pattern.findall(text)))) for doc_id, text in documents
    ]
    assert any(count for _, count in expected)
    assert_same_rows(
        queries.document_licenses(spark, medium_folder).select("doc_id", "n_licenses"),
        expected,
    )
