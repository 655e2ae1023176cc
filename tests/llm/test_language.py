"""Test language profiles and distances against a Python reference, and check accuracy on held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

import regex

from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_text
from tillhouse.llm import queries
from tillhouse.llm.language import identify_languages, learn_profiles
from tillhouse.llm.tables import read_table

SYLLABLES = {
    "aa": ["ta", "ri", "mo"],
    "bb": ["schö", "keit", "ung"],
    "cc": ["жи", "ло", "ва"],
}


def ranks(texts, profile_size):
    counts = Counter()
    for text in texts:
        if regex.search(r"\p{L}", text or ""):
            normalized = " ".join(
                ["", *regex.findall(r"[\p{L}\p{M}]+", text.lower()), ""]
            )
            counts.update(
                normalized[i : i + n]
                for n in (1, 2, 3)
                for i in range(len(normalized) - n + 1)
            )
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda g: (-counts[g], len(g), g))[:profile_size]
        )
    }


def test_predictions_match_python_reference(spark):
    rows = [
        make_document(n, generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(5)
    ]
    rows += [
        make_document(n, generate_text(n, 30, SYLLABLES["aa"]), "twin")
        for n in range(5)
    ]
    rows += [
        *corpus.EDGE_CASE_ROWS,
        make_document(9, "12 + 3 ́", "aa"),
        make_document(10, "ЖИЛО", None),
    ]
    docs = corpus.table(spark, rows)
    profiles = {
        lang: ranks([row[1] for row in rows if row[2] == lang], 40)
        for lang in (*SYLLABLES, "twin", "en")
    }

    def expected_prediction(text):
        if not (doc_profile := ranks([text], 25)):
            return text, "und", 0.0
        distance, lang = min(
            (
                sum(
                    abs(profile[ngram] - rank) if ngram in profile else 40
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        return text, lang, 1 - distance / (40 * len(doc_profile))

    predictions_df = identify_languages(docs, learn_profiles(docs, 40), 25)
    assert_same_rows(
        predictions_df.select("text", "lang_pred", "score"),
        [expected_prediction(row[1]) for row in rows],
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_df = corpus.table(spark, [])
    profiles = learn_profiles(empty_df)
    assert identify_languages(empty_df, profiles).count() == 0
    predictions_df = identify_languages(
        corpus.table(spark, [make_document(1, "words")]), profiles
    )
    assert collect_rows(predictions_df.select("lang_pred", "score")) == [("und", 0.0)]


def test_accuracy_on_held_out_documents(spark, medium_folder):
    labels_df = read_table(spark, medium_folder, "documents").select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, medium_folder)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and sum(is_correct) >= 0.98 * len(is_correct)
