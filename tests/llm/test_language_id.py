from __future__ import annotations

import random
from collections import Counter

import pytest

from rosterlake.llm import language_id, queries
from tests.llm.support import (
    SYLLABLES,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset

TRAINING_DOCS = [
    (doc_id, generate_text(random.Random(doc_id), 60, language), language)
    for doc_id, language in enumerate([*SYLLABLES] * 10)
]


@pytest.fixture(scope="module")
def profiles() -> language_id.LanguageProfiles:
    invalid_rows = [(90, None, "xx"), (91, "12 !", "xx"), (None, "zzz", None)]
    return language_id.fit_language_profiles(
        documents(TRAINING_DOCS + invalid_rows), size=400
    )


def ranked_ngrams(text: str) -> list[str]:
    """Return n-grams by descending frequency, breaking ties by hash (reimplemented here)."""

    def hash_ngram(ngram: str) -> int:
        value = 0
        for character in ngram:
            value = (value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
        return value >> 16

    padded = [f" {word} " for word in text.split()]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], hash_ngram(ngram)))


def test_scores_match_reference_out_of_place_distance(profiles):
    reference_profiles = {
        language: ranked_ngrams(
            " ".join(row[1] for row in TRAINING_DOCS if row[2] == language)
        )[:400]
        for language in SYLLABLES
    }
    texts = [
        generate_text(random.Random(n), n, language)
        for n in (3, 20, 200)
        for language in SYLLABLES
    ]

    def predict_language(text: str) -> tuple:
        ngrams = ranked_ngrams(text)[:100]
        distance, language = min(
            (
                sum(
                    abs(profile.index(g) - rank) if g in profile else 400
                    for rank, g in enumerate(ngrams)
                ),
                name,
            )
            for name, profile in reference_profiles.items()
        )
        return language, pytest.approx(1 - distance / (400 * len(ngrams)))

    predictions = language_id.identify_languages(
        documents(enumerate(texts)), profiles, 100
    )

    assert list(profiles.ngrams) == ["de", "en", "fr"]
    for row in predictions.collect():
        assert (row.lang_pred, row.score) == predict_language(row.text)


def test_identifies_and_filters_edge_case_texts(profiles):
    rng = random.Random(0)
    mostly_german = (
        f"{generate_text(rng, 3000, 'en')} {generate_text(rng, 60_000, 'de')}"
    )
    rows = [(1, None), (2, ""), (3, "12 ... ́"), (4, mostly_german), (5, "СЛОВО")]
    rows += [(None, "EAUMENT, ÉQUE!")] * 2

    predictions = language_id.identify_languages(
        with_clashing_columns(documents(rows)), profiles
    )

    assert to_multiset(
        predictions.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == to_multiset(
        [
            (1, "und", False),
            (2, "und", False),
            (3, "und", False),
            (4, "de", True),
            (5, "de", False),
        ]
        + [(None, "fr", True)] * 2
    )
    assert_extra_columns_unchanged(predictions, "lang_pred", "score")

    filtered = language_id.filter_known_languages(
        with_clashing_columns(documents(rows)), profiles
    )
    assert to_multiset(filtered.select("doc_id")) == to_multiset(
        [(4,), (None,), (None,)]
    )
    assert_extra_columns_unchanged(filtered)


def test_empty_profiles_predict_undetermined_and_drop_no_rows():
    empty_profiles = language_id.fit_language_profiles(documents([]))
    docs = documents([(1, "some text")])

    assert language_id.identify_languages(docs, empty_profiles).first()[-2:] == (
        "und",
        0,
    )
    assert language_id.filter_known_languages(docs, empty_profiles).count() == 1
    assert language_id.identify_languages(documents([]), empty_profiles).collect() == []


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth = queries.read_table(spark, sample_dir, "documents")

    held_out = queries.rank_order_languages(spark, sample_dir).filter("held_out")

    rows = held_out.join(ground_truth, "doc_id").select("lang", "lang_pred").collect()
    assert sum(row.lang == row.lang_pred for row in rows) > 0.98 * len(rows) > 100
