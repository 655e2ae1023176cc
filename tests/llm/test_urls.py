"""Tests for URL rules, canonicalization and the blocklist. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tillhouse.llm.urls import (
    BloomFilterConfig,
    UrlRule,
    canonicalize_url,
    classify_urls,
)

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
]


def pages(spark, urls):
    return corpus.table(spark, [(None, url, None) for url in urls], corpus.PAGES_SCHEMA)


def test_url_variants_are_canonicalized(spark):
    expected = {
        "HTTPS://user@WWW.Example.com:443/a//b/index.html?z=1&utm_source=x&a=2#top": "example.com/a/b?a=2&z=1",
        "http://example.com./a/b/?ref=x": "example.com/a/b",
        "http://example.com:8080/A?": "example.com:8080/A",
        "http://example.com": "example.com",
        "example.com/a": None,
        "file:///a": None,
    }
    assert (
        dict(
            collect_rows(
                pages(spark, expected).select("url", canonicalize_url(col("url")))
            )
        )
        == expected
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = [
        (
            "http://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://b.net/", "example.net", "", None, "allow"),
        ("http://magnet/", "magnet", "/", None, "allow"),
        (
            "http://É.example.com/de/\nx",
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        *[("https://www.example.com/spam/", "www.example.com", "/spam/", None, "block")]
        * 30,
        ("example.com/spam", "", "", None, "allow"),
        ("http://a.org/" + "b" * 100_000, "a.org", "/" + "b" * 100_000, None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = [
        "http://example.com/spam",
        "http://example.com/spam#1",
        "http://a.example.net/en/1?x",
        "",
        None,
    ]
    classified_df = classify_urls(
        pages(spark, [row[0] for row in expected]), pages(spark, blocklist), RULES
    )
    assert_same_rows(
        classified_df.filter("row = 'extra'").select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "size",
    [BloomFilterConfig(), BloomFilterConfig(max_blocks=1)],
    ids=["roomy", "overfull"],
)
def test_bloom_filter_false_positives_do_not_affect_verdicts(spark, size):
    urls = [f"http://example.org/{i}" for i in range(3_000)]
    classified_df = classify_urls(
        pages(spark, urls), pages(spark, urls[::3]), size=size
    )
    expected = [(url, "allow" if i % 3 else "block") for i, url in enumerate(urls)]
    assert_same_rows(classified_df.select("url", "verdict"), expected)


def test_handles_empty_pages_or_blocklist(spark):
    urls_df = pages(spark, ["http://example.org/"])
    empty_df = pages(spark, [])
    assert collect_rows(classify_urls(urls_df, empty_df).select("verdict")) == [
        ("allow",)
    ]
    assert classify_urls(empty_df, urls_df).count() == 0
