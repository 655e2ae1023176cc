"""Identify languages by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of one to three characters. A text is assigned the language whose profile
is nearest to its own by out-of-place distance: the sum of its n-grams' rank differences between the two profiles.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from tillhouse.llm.arrays import concat_ranges, chunk_texts
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.sharing import broadcast_value
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"

# Each n-gram is packed into one signed 64-bit integer, which fits exactly three 21-bit code points.
CODE_POINT_BITS = 21
MAX_NGRAM_LENGTH = 3
SPACE = ord(" ")

CHUNK_BYTES = 2**20

# Enough for 1,000 languages at the default profile size. Every task holds all profiles in memory.
MAX_PROFILE_ROWS = 1_000_000


class LanguageProfiles(NamedTuple):
    """The entries of all profiles, sorted by n-gram. `owners` holds each entry's index into `languages`."""

    languages: list[str]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray


def learn_profiles(labelled_df: DataFrame, profile_size: int = 1000) -> DataFrame:
    """Return the `profile_size` most frequent n-grams across each language's texts as `lang`, `gram` and `rank`.

    Rows with a null `lang` are ignored, and texts are not deduplicated. Frequency ties are broken by code points.
    """
    texts_df = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    counts_df = (
        texts_df.mapInArrow(_count_ngrams_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .sum("n")
    )
    # Spark keeps only each task's top rows per language before it shuffles for this window.
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(desc("sum(n)"), "gram")
    )
    top_ngrams_df = counts_df.withColumn("place", row_number).filter(
        col("place") <= profile_size
    )
    return materialize(
        top_ngrams_df.select("lang", "gram", (col("place") - 1).alias("rank"))
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, max_doc_ngrams: int = 400
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 (no shared n-grams) to 1 (all n-gram ranks match).

    Only the `text` column is used. If it has no letters or there are no profiles, the result is `und` with score 0.
    Ties between languages are broken alphabetically.
    """
    model = broadcast_value(docs.sparkSession, _collect_profiles(profiles))

    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            _find_nearest_language(code_points, model.value, max_doc_ngrams)
            for chunk in chunk_texts(texts, CHUNK_BYTES)
            for code_points in _normalize_letters(chunk.to_pylist())
        ]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in every filter on its result.
    prediction = arrow_udf(predict, "lang string, score double").asNondeterministic()(
        text_or_empty()
    )
    predicted_df = docs.withColumn("score", prediction)
    return predicted_df.withColumn("lang_pred", col("score.lang")).withColumn(
        "score", col("score.score")
    )


def _normalize_letters(texts: list[str]) -> Iterator[np.ndarray]:
    """Yield each text as lowercase code points, with one space around each run of letters and marks.

    A text with no letters yields an empty array.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    categories = np.zeros(code_points.max(initial=0) + 1, "S1")
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        categories[code_point] = unicodedata.category(chr(code_point))[0]
    is_letter = (categories == b"L")[code_points]
    in_word = np.isin(categories, [b"L", b"M"])[code_points]
    symbols = np.where(in_word, code_points, SPACE).astype(np.int64)
    keep_mask = in_word | np.roll(in_word, 1)
    start = 0
    for text in padded:
        text_slice = slice(start, start + len(text))
        keep_mask[start] = True
        yield (
            symbols[text_slice][keep_mask[text_slice]]
            if is_letter[text_slice].any()
            else symbols[:0]
        )
        start = text_slice.stop


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ngrams = [code_points]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << CODE_POINT_BITS | code_points[length:])
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in chunk_texts(
                batch["text"].filter(pc.equal(batch["lang"], language)), CHUNK_BYTES
            ):
                ngrams, counts = _count_ngrams(
                    np.concatenate(list(_normalize_letters(chunk.to_pylist())))
                )
                # Drop n-grams that span two texts. Consecutive spaces occur only at text boundaries.
                boundary_bigram = SPACE << CODE_POINT_BITS | SPACE
                bigram_modulus = 2 ** (2 * CODE_POINT_BITS)
                within_text = (ngrams % bigram_modulus != boundary_bigram) & (
                    ngrams >> CODE_POINT_BITS != boundary_bigram
                )
                languages = pa.repeat(language, int(within_text.sum()))
                yield pa.record_batch(
                    {
                        "lang": languages,
                        "gram": ngrams[within_text],
                        "n": counts[within_text],
                    }
                )


def _collect_profiles(profiles: DataFrame) -> LanguageProfiles:
    if profiles.count() > MAX_PROFILE_ROWS:
        raise ValueError(
            f"The profiles have over {MAX_PROFILE_ROWS} rows. Is `lang` really a language code?"
        )
    table = profiles.toArrow().sort_by("gram")
    languages = sorted(set(table["lang"].to_pylist()))
    language_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    ranks = table["rank"].to_numpy()
    return LanguageProfiles(
        languages,
        int(ranks.max(initial=0)) + 1,
        table["gram"].to_numpy(),
        language_indices,
        ranks,
    )


def _find_nearest_language(
    code_points: np.ndarray, profiles: LanguageProfiles, max_doc_ngrams: int
) -> tuple[str, float]:
    if not len(code_points) or not profiles.languages:
        return UNDETERMINED, 0.0
    ngrams, counts = _count_ngrams(code_points)
    doc_ngrams = ngrams[np.argsort(-counts, kind="stable")[:max_doc_ngrams]]
    starts, ends = (
        profiles.grams.searchsorted(doc_ngrams, side) for side in ("left", "right")
    )
    entries = concat_ranges(starts, ends - starts)
    doc_ranks = np.repeat(np.arange(len(doc_ngrams)), ends - starts)
    # The penalty for an n-gram missing from a profile exceeds any possible rank difference.
    missing_penalty = max(max_doc_ngrams, profiles.size)
    similarities = missing_penalty - np.abs(profiles.ranks[entries] - doc_ranks)
    distances = missing_penalty * len(doc_ngrams) - np.bincount(
        profiles.owners[entries], similarities, len(profiles.languages)
    )
    nearest = int(distances.argmin())
    return profiles.languages[nearest], float(
        1 - distances[nearest] / (missing_penalty * len(doc_ngrams))
    )
