"""Quality rules whose thresholds adapt to each language and source. Built-in functions only.

One scan measures the texts. Mergeable quantile sketches then give the quartiles of each signal per group, and
a document is rejected when a signal lies far outside them. Unlike a cut at a fixed percentile, such fences
reject nothing from a source that has no outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    min_by,
    named_struct,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.text import evaluate_once
from tillhouse.llm.expressions import (
    WORD_PATTERN,
    let,
    shingles,
    text_or_empty,
    row_struct,
    split_words,
)
from tillhouse.llm.joins import salted_left_join
from tillhouse.llm.sketches import estimate_quantiles, build_sketch
from tillhouse.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


class QualitySignal(NamedTuple):
    """A ratio of two counts. `least_spread` stands in for the distance of the quartiles where they coincide."""

    count: str
    per: str
    least_spread: float
    low_is_bad: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.6, low_is_bad=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.15),
}
_SKETCHED_COUNTS = sorted(
    {name for signal in SIGNALS.values() for name in (signal.count, signal.per)}
)


class OutlierConfig(NamedTuple):
    """How thresholds are learned.

    A fence lies `width` interquartile distances beyond the quartiles of the document's group. A group with fewer
    than `min_texts` texts is merged with those that differ only in the last of `groups`, and so on. A whole
    corpus with fewer has no fences.
    """

    groups: Sequence[str] = ("lang", "source")
    width: float = 3.0
    min_texts: int = 30


def assess_quality(
    docs: DataFrame, fences: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Give each row `doc_id`, the `COUNTS`, `base_failed`, `kept`, and the `outliers` among its signals.

    `base_failed` marks texts that are useless anywhere: under ten words, null and empty ones among them, or over a
    fifth of the words in repeated five-word windows. Texts under ten words do not shape the fences, and copies shape
    them once. A null language or source is a group like any other. A signal exactly on its fence passes.
    """
    measured = materialize(
        _compute_text_stats(docs, fences.groups).withColumn("row", struct("row.doc_id"))
    )
    return _apply_quality_rules(measured, measured, fences).select(
        "row.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def filter_by_quality(
    docs: DataFrame, fences: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """The rows that `assess_quality` keeps, with all their columns.

    A first scan takes only the counts behind the signals. A second judges each text where it is read, so the texts
    are joined with one row per group and not with one per document.
    """
    signals = materialize(
        _compute_text_stats(docs, fences.groups, _SKETCHED_COUNTS).drop("row")
    )
    return (
        _apply_quality_rules(_compute_text_stats(docs, fences.groups), signals, fences)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    measured: DataFrame, signals: DataFrame, fences: OutlierConfig
) -> DataFrame:
    judged = salted_left_join(
        measured.withColumn("group", col("groups")[0]),
        _compute_group_quartiles(signals, fences.min_texts),
        "group",
    )
    outliers = array_compact(
        array(*(when(_is_outlier(name, fences.width), name) for name in SIGNALS))
    )
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    judged = judged.withColumns(
        {"outliers": outliers, "base_failed": (col("n_words") < MIN_WORDS) | repetitive}
    )
    return judged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def _group_key(columns: Sequence[str]) -> Column:
    return xxhash64(to_json(struct(lit(len(columns)), *columns)))


def _compute_text_stats(
    docs: DataFrame, groups: Sequence[str], names: Sequence[str] = COUNT_COLUMNS
) -> DataFrame:
    """Each `row` with some counts, a hash of its text, and its `groups`, from its own to the whole corpus."""
    nested = array(
        *(_group_key(groups[:depth]) for depth in range(len(groups), -1, -1))
    )
    texts = docs.select(
        row_struct(), nested.alias("groups"), text_or_empty().alias("text")
    )
    parsed = texts.withColumns(
        {
            "words": split_words(col("text")),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(
            shingles(col("words"), REPEAT_WINDOW), _count_repeated_words
        ),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    wanted = evaluate_once(array(*(counts[name].cast("long") for name in names))).alias(
        "counts"
    )
    counted = parsed.select("row", "groups", xxhash64("text").alias("content"), wanted)
    return counted.withColumns(
        {name: col("counts")[place] for place, name in enumerate(names)}
    ).drop("counts")


def _count_repeated_words(windows: Column) -> Column:
    """The number of words that lie in a window which occurs more than once."""

    def repeated_places(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                get(ordered, at - 1)["window"], get(ordered, at + 1)["window"]
            )

        return sort_array(F.filter(ordered, has_twin)["place"])

    def covered(places: Column) -> Column:
        fresh = transform(
            places,
            lambda place, at: least(place - get(places, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(fresh, lit(0), lambda total, more: total + more)

    placed = transform(
        windows, lambda each, at: named_struct(lit("window"), each, lit("place"), at)
    )
    all_differ = size(array_distinct(windows)) == size(windows)
    return when(all_differ, 0).otherwise(
        let(let(sort_array(placed), repeated_places), covered)
    )


def _signal_ratio(name: str) -> Column:
    return try_divide(SIGNALS[name].count, SIGNALS[name].per)


def _compute_group_quartiles(measured: DataFrame, min_texts: int) -> DataFrame:
    """For each `group`, the `quartiles` of the narrowest group around it that has enough texts."""
    texts = (
        measured.filter(col("n_words") >= MIN_WORDS)
        .select("content", "groups", *_SKETCHED_COUNTS)
        .distinct()
    )
    values = {"n_words": col("n_words")} | {
        name: _signal_ratio(name) for name in SIGNALS
    }
    sketches = build_sketch(
        texts.withColumn("wider", explode("groups")), "wider", values
    )
    found = estimate_quantiles(sketches, "wider", list(values), (0.25, 0.75)).filter(
        col("n") >= min_texts
    )
    learned = materialize(
        found.withColumnsRenamed({"n": "uses", "quantiles": "quartiles"})
    )
    sizes = measured.groupBy("groups").count()
    choices = sizes.select(
        col("groups")[0].alias("group"),
        "count",
        posexplode("groups").alias("depth", "wider"),
    )
    narrowest = min_by("quartiles", when(col("quartiles").isNotNull(), col("depth")))
    chosen = salted_left_join(choices, learned, "wider").groupBy("group")
    return materialize(
        chosen.agg(F.max("count").alias("uses"), narrowest.alias("quartiles"))
    )


def _is_outlier(name: str, width: float) -> Column:
    """Ratios of a short text vary more by chance, so its fences widen with the square root of its shortness."""
    low = col(f"quartiles.{name}")[0]
    high = col(f"quartiles.{name}")[1]
    shortness = greatest(try_divide(col("quartiles.n_words")[0], "n_words"), lit(1.0))
    margin = (
        width * greatest(high - low, lit(SIGNALS[name].least_spread)) * sqrt(shortness)
    )
    return (_signal_ratio(name) > high + margin) | (
        lit(SIGNALS[name].low_is_bad) & (_signal_ratio(name) < low - margin)
    )
