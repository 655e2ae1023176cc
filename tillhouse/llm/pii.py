"""Find personal data by rules, and more of it by the contexts in which the rules found some.

The rules' matches are the seeds, and so are any identifiers that the caller knows, such as some account numbers. The
words around every identifier-like token are its patterns, which makes a graph of patterns and instances over the whole
corpus. Confidence flows through it in turns: a pattern is as good as the share of its instances that are personal data
of one kind, and an instance as good as its best pattern.
So "call me on _" is learned from international numbers, and then finds the local ones.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    lower,
    md5,
    struct,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.arrays import chunk_by_size
from tillhouse.llm.expressions import row_key, text_or_empty
from tillhouse.llm.joins import wrap_rows_with_key, salted_left_join, unwrap_rows
from tillhouse.sources.scratch import materialize

RULE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"
KINDS = (*RULE_KINDS, LEARNED_KIND)

# Anchor emails on the @ and IP addresses on their first digit, so long runs of letters or digits are scanned only once.
EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate identifiers: numbers written in digit groups, or tokens containing an @ or digits.
CANDIDATE_PATTERN = re.compile(
    r"(?<![\w@])(?:\(?[0-9][0-9 ().-]{4,38}[0-9]|(?=[\w.+/-]{0,99}[0-9@])[\w@][\w.@+/-]{3,98}\w)(?![\w@])"
)
CANDIDATE_DIGITS = 5
CONTEXT_TOKEN = re.compile(r"[^\W\d_]+|[:=#]")
CONTEXT_CHARACTERS = 60

CHUNK_BYTES = 2**20
SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}
SPANS_TYPE = pa.list_(pa.struct(SPAN_FIELDS))
MENTION_TYPE = pa.struct(
    SPAN_FIELDS | {"value": pa.string(), "patterns": pa.list_(pa.string())}
)


class BootstrapConfig(NamedTuple):
    """Settings for scoring context patterns.

    A pattern is trusted once its score reaches `min_confidence`. Scores are smoothed with `prior` extra non-PII
    instances, so a few chance matches are not enough. Instances discovered in one iteration contribute to pattern
    scores in the next, for up to `iterations` rounds.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    prior: float = 2.0


def detect_pii(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add `spans`: structs of `start`, `end` (in code points) and `kind`, sorted by start and then by `KINDS` order.

    Rule-based spans may overlap each other. Learned spans have the kind `identifier` and never overlap another span; a
    value discovered once is tagged wherever it occurs. Null and empty texts have no spans. Duplicate values and
    documents count only once toward a pattern's score.

    `seeds` holds any number of known identifiers in a `value` column. They are matched case-insensitively against whole
    tokens that contain an @ or at least five digits. Other values, nulls and duplicates are ignored.
    """
    spans = arrow_udf(_list_spans, from_arrow_type(SPANS_TYPE))(
        _prefilter_text("row.text"), "learned"
    )
    return unwrap_rows(_with_learned_spans(docs, config, seeds), spans=spans)


def mask_pii(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Replace each PII span with its kind, e.g. `[EMAIL]`, merging overlapping spans. Texts without PII are unchanged."""
    masked = arrow_udf(_mask_texts, "string")(_prefilter_text("row.text"), "learned")
    return unwrap_rows(
        _with_learned_spans(docs, config, seeds), text=coalesce(masked, "row.text")
    )


def find_rule_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield `(start, end, kind)` for each valid email address, IP address, card number and phone number."""
    min_start = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, domain.end(), "email"
    for match in IP_PATTERN.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield *match.span(), "ip"
    for match in CARD_PATTERN.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield *match.span(), "card"
    for match in PHONE_PATTERN.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield *match.span(), "phone"


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _find_mentions(text: str) -> list[tuple]:
    """Return the rule matches (seeds) and candidate identifiers in a text. Candidates have a kind of None."""
    spans = list(find_rule_spans(text))
    seed_mask = bytearray(len(text))
    for start, end, _ in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    for match in CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        if not any(seed_mask[start:end]) and (
            "@" in match[0] or len(_extract_digits(match[0])) >= CANDIDATE_DIGITS
        ):
            spans.append((start, end, None))
    return [
        (
            start,
            end,
            kind,
            text[start:end].lower(),
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in spans
    ]


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from the tokens on a span's line: one before, two before, one on each side, and two after."""
    before = CONTEXT_TOKEN.findall(
        text[max(0, start - CONTEXT_CHARACTERS) : start].rpartition("\n")[2].lower()
    )
    after = CONTEXT_TOKEN.findall(
        text[end : end + CONTEXT_CHARACTERS].partition("\n")[0].lower()
    )
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            mentions = pa.array(
                [_find_mentions(text) for text in batch["text"][chunk].to_pylist()],
                pa.list_(MENTION_TYPE),
            )
            keys = batch["key"][chunk].take(mentions.value_parent_indices())
            yield pa.RecordBatch.from_struct_array(mentions.flatten()).append_column(
                "key", keys
            )


def _prefilter_text(name: str) -> Column:
    """Null out texts that contain no digit or @, to avoid sending them to Python workers."""
    return when(col(name).rlike("[0-9@]"), text_or_empty(name))


def _with_learned_spans(
    docs: DataFrame, config: BootstrapConfig, seeds: DataFrame | None
) -> DataFrame:
    """Return each `row` with its `learned` spans. Rule-based spans are far more numerous and cheaper to recompute."""
    texts = docs.select(
        row_key().alias("key"), _prefilter_text("text").alias("text")
    ).where("text IS NOT NULL")
    schema = f"start long, end long, kind string, value string, patterns array<string>, key {dict(texts.dtypes)['key']}"
    # Hash the values so that only their digests are written to the scratch folder.
    mentions = materialize(
        texts.mapInArrow(_extract_mentions, schema)
        .withColumn("instance", md5("value"))
        .drop("value")
    )

    candidates = mentions.where(col("kind").isNull()).select(
        "key", "start", "end", "instance"
    )
    accepted = salted_left_join(
        candidates, _score_instances(mentions, config, seeds), "instance"
    ).where("confidence > 0")
    learned = accepted.groupBy("key").agg(
        collect_set(array("start", "end")).alias("learned")
    )
    return wrap_rows_with_key(docs, row_key()).join(materialize(learned), "key", "left")


def _score_instances(
    mentions: DataFrame, config: BootstrapConfig, seeds: DataFrame | None
) -> DataFrame:
    """Compute each instance's `confidence`. Seeds score 1, and other instances with no trusted pattern score 0."""
    edges = materialize(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    instance_kinds = mentions.select("instance", "kind")
    if seeds is not None:
        instance_kinds = instance_kinds.union(
            seeds.select(md5(lower(trim(text_or_empty("value")))), lit(LEARNED_KIND))
        )
    instances = materialize(
        instance_kinds.groupBy("instance")
        .agg(count("*").alias("uses"), F.min("kind").alias("kind"))
        .withColumn("confidence", col("kind").isNotNull().cast("double"))
    )
    is_trusted = col("confidence") >= config.min_confidence
    for _ in range(config.iterations):
        patterns = materialize(
            _score_patterns(
                salted_left_join(edges, instances, "instance"), config.prior
            )
        )
        if patterns.where(is_trusted).isEmpty():
            break
        trusted_edges = salted_left_join(edges, patterns, "pattern").where(is_trusted)
        instances = materialize(
            instances.unionByName(trusted_edges, allowMissingColumns=True)
            .groupBy("instance")
            .agg(
                F.max("uses").alias("uses"),
                F.max(struct("confidence", "kind")).alias("best"),
            )
            .select("instance", "uses", "best.*")
        )
    return instances


def _score_patterns(scored_edges: DataFrame, prior: float) -> DataFrame:
    """Return each pattern with its highest-scoring `kind` and the corresponding `confidence`."""
    support = {
        kind: F.sum(when(col("kind") == kind, col("confidence")).otherwise(0.0))
        for kind in KINDS
    }
    scores = (
        struct(
            (total / (count("*") + prior)).alias("confidence"), lit(kind).alias("kind")
        )
        for kind, total in support.items()
    )
    scored = scored_edges.groupBy("pattern").agg(
        count("*").alias("uses"), greatest(*scores).alias("best")
    )
    return scored.select("pattern", "uses", "best.*")


def _iter_all_spans(
    texts: pa.Array, learned: pa.Array
) -> Iterator[tuple[str, list[tuple[int, int, str]]]]:
    for text, learned_spans in zip(texts, learned):
        text = text.as_py() or ""
        spans = [
            *find_rule_spans(text),
            *((start, end, LEARNED_KIND) for start, end in learned_spans.as_py() or ()),
        ]
        yield text, sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _list_spans(texts: pa.Array, learned: pa.Array) -> pa.Array:
    return pa.array([spans for _, spans in _iter_all_spans(texts, learned)], SPANS_TYPE)


def _mask_texts(texts: pa.Array, learned: pa.Array) -> pa.Array:
    def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
        parts, cursor = [], 0
        for start, end, kind in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    return pa.array(
        [
            mask(text, spans) if spans else None
            for text, spans in _iter_all_spans(texts, learned)
        ],
        pa.string(),
    )
