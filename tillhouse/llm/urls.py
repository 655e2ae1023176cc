"""Allow or block URLs using a small rule set and a blocklist of any size.

Rules take precedence. Any other URL is blocked if its canonical form is on the blocklist. A blocked Bloom filter
built from the blocklist rules out most URLs map-side. Only candidate matches are shuffled into an exact hash join
with the blocklist, which removes the false positives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import lower_ascii, text_or_empty, row_struct
from tillhouse.llm.joins import salted_left_join, unwrap_rows
from tillhouse.sources.scratch import materialize

# Capture groups: host, path and query string.
URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER = "^(?i)(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each.
BLOCK_WORDS = 8


class UrlRule(NamedTuple):
    """A rule to `allow` or `block` URLs on a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


class BloomFilterConfig(NamedTuple):
    """Bloom filter sizing: `bits_per_url`, capped at `max_blocks` 64-byte blocks to limit the broadcast size.

    Beyond the cap, a larger blocklist causes more false positives and more work for the exact join, but the verdicts
    are unaffected.
    """

    bits_per_url: float = 16
    max_blocks: int = 2**21


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, `www.`, default port, fragment, tracking parameters, index page and trailing slash,
    lowercases the host, and sorts the remaining query parameters.
    """
    host = regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")
    path = regexp_replace(
        regexp_replace(_path(url), "//+", "/"), r"/(index\.(html?|php))?$", ""
    )
    params = split(regexp_extract(url, URL_PARTS, 3), "&")
    canonical_params = sort_array(
        F.filter(params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER))
    )
    return when(
        host != "",
        concat_ws(
            "?", concat(host, path), nullif(array_join(canonical_params, "&"), lit(""))
        ),
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    size: BloomFilterConfig = BloomFilterConfig(),
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and the `verdict` to `pages`. Both inputs need a `url` column.

    The longest matching rule applies, with ties broken by rule order. A URL that is null or has no `://` gets an empty
    host and path and is allowed. In the blocklist, such URLs and duplicates are ignored.
    """
    url = text_or_empty("url")
    blocked_urls = materialize(
        blocklist.select(canonicalize_url(url).alias("canonical")).dropna().distinct()
    )
    parsed = pages.select(
        row_struct(),
        url.alias("url"),
        _extract_host(url).alias("host"),
        _path(url).alias("path"),
    )
    with_rules = parsed.withColumn("ruling", _match_longest_rule(rules))
    canonical = when(col("ruling").isNull(), canonicalize_url(col("url")))
    probed = _probe_bloom_filter(
        with_rules.withColumn("canonical", canonical), blocked_urls, size
    )

    candidates = probed.filter("possible")
    non_candidates = probed.filter("NOT possible")
    candidate_counts = candidates.groupBy("canonical").agg(count("*").alias("uses"))
    lookup = candidate_counts.join(
        blocked_urls.withColumn("is_listed", lit(True)).hint("shuffle_hash"),
        "canonical",
        "left",
    )
    checked = salted_left_join(
        candidates, materialize(lookup), "canonical"
    ).unionByName(non_candidates, allowMissingColumns=True)
    verdict = coalesce(
        "ruling.verdict", when(col("is_listed"), "block").otherwise("allow")
    )
    return unwrap_rows(
        checked,
        host=col("host"),
        path=col("path"),
        rule=col("ruling.rule"),
        verdict=verdict,
    )


def _probe_bloom_filter(
    df: DataFrame, blocked_urls: DataFrame, size: BloomFilterConfig
) -> DataFrame:
    """Build a Bloom filter and add `possible`, which is false if `canonical` is definitely not in `blocked_urls`."""
    n_blocks = min(
        size.max_blocks,
        max(
            1, math.ceil(blocked_urls.count() * size.bits_per_url / (64 * BLOCK_WORDS))
        ),
    )
    block = pmod(xxhash64("canonical"), lit(n_blocks)).alias("block")
    bits = {
        f"word_{word_index}": _bloom_bit(word_index)
        for word_index in range(BLOCK_WORDS)
    }
    bloom = materialize(
        blocked_urls.groupBy(block).agg(
            *(bit_or(bit).alias(name) for name, bit in bits.items())
        )
    )
    all_bits_set = reduce(
        and_, (col(name).bitwiseAND(bit) != 0 for name, bit in bits.items())
    )
    might_contain = coalesce(
        col("canonical").isNotNull() & all_bits_set, lit(False)
    ).alias("possible")
    return (
        df.withColumn("block", block)
        .join(broadcast(bloom), "block", "left")
        .select(*df.columns, might_contain)
    )


def _extract_host(url: Column) -> Column:
    return lower_ascii(regexp_extract(url, URL_PARTS, 1))


def _path(url: Column) -> Column:
    return regexp_extract(url, URL_PARTS, 2)


def _bloom_bit(word_index: int) -> Column:
    """Return a URL's single-bit mask for one word of its block, selected by six bits of a second hash."""
    return expr(
        f"shiftleft(1L, int(shiftright(xxhash64(1, canonical), {6 * word_index}) & 63))"
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
