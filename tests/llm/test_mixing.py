from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rosterlake.llm import mixing, queries
from rosterlake.llm.mixing import MixTargets
from rosterlake.runtime import materialize
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, create_df, get_physical_plan

LABELLED_DOCS = [
    (doc_id, generate_text(random.Random(doc_id), 40 + doc_id % 30, language), language)
    for doc_id, language in enumerate(["en", "en", "en", "en", "de", "fr"] * 40)
]
# Very short bilingual documents, so the classifier's posteriors are highly uncertain.
MIXED_LANGUAGE_DOCS = [
    (
        1000 + n,
        f"{generate_text(random.Random(n), 1, lang_a)} {generate_text(random.Random(-n), 1, lang_b)}",
    )
    for n, (lang_a, lang_b) in enumerate(
        [("en", "de"), ("en", "fr"), ("de", "fr")] * 60
    )
]
EDGE_CASE_DOCS = [
    (2000, None),
    (2001, " "),
    (None, "thing"),
    (2002, "ung " * 50_000),
    (3, "ei"),
    LABELLED_DOCS[4],
]


@pytest.fixture(scope="module")
def classifier() -> mixing.DomainClassifier:
    labels = [(row[0], row[2]) for row in LABELLED_DOCS] + [
        (None, "en"),
        (1, None),
        (999, "absent"),
    ]
    return mixing.fit_domain_classifier(
        documents(LABELLED_DOCS), create_df("doc_id bigint, label string", labels)
    )


def expected_tokens(plan) -> dict[str, float]:
    return dict(
        mixing.domain_totals(plan).select("domain", "expected_tokens").collect()
    )


def test_expected_tokens_match_targets(classifier):
    targets = MixTargets({"en": 2, "nowhere": 5}, budget=0.5)

    plan = mixing.plan_mix(
        documents(LABELLED_DOCS + MIXED_LANGUAGE_DOCS), classifier, targets
    )

    plan_by_id = {row.doc_id: row for row in plan.collect()}
    total_tokens = sum(
        len(row[1].split()) for row in LABELLED_DOCS + MIXED_LANGUAGE_DOCS
    )
    target_tokens = {
        "en": total_tokens / 4,
        "de": total_tokens / 8,
        "fr": total_tokens / 8,
    }
    assert expected_tokens(plan) == pytest.approx(target_tokens, rel=0.002)
    assert all(
        plan_by_id[doc_id].domain == language for doc_id, _, language in LABELLED_DOCS
    )
    assert all(
        sum(row.posteriors.values()) == pytest.approx(1) for row in plan_by_id.values()
    )
    assert all(
        row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in plan_by_id.values()
    )


def test_resampling_uses_no_shuffle_join_or_python_udf(classifier):
    resampled = mixing.resample_documents(
        materialize(documents(LABELLED_DOCS)), classifier, MixTargets()
    )

    assert not re.search("Exchange|Join|Python|AS table#", get_physical_plan(resampled))


def test_infeasible_targets_converge_to_constrained_least_squares(classifier):
    targets = MixTargets({"de": 1}, other_weight=0, max_rate=2)

    rows = mixing.plan_mix(
        documents(MIXED_LANGUAGE_DOCS), classifier, targets
    ).collect()

    posteriors = np.array(
        [[row.posteriors[name] for name in classifier.domains] for row in rows]
    )
    tokens = posteriors * [[row.n_tokens] for row in rows]
    target_tokens = np.array([tokens.sum(), 0, 0])
    available_tokens = tokens.sum(axis=0)
    optimal_rates = np.ones(len(rows))
    for _ in range(200):
        for i, doc_tokens in enumerate(tokens):
            gradient = doc_tokens @ (
                (optimal_rates @ tokens - target_tokens) / available_tokens
            )
            optimal_rates[i] = np.clip(
                optimal_rates[i]
                - gradient / (doc_tokens @ (doc_tokens / available_tokens)),
                0,
                2,
            )

    rates = np.array([row.rate for row in rows])
    losses = [
        ((solution @ tokens - target_tokens) ** 2 / available_tokens).sum()
        for solution in (rates, optimal_rates)
    ]
    assert (rates.min(), rates.max()) == (0, 2)
    assert losses[0] == pytest.approx(losses[1], rel=0.005)
    assert sum(0.05 < max(row.posteriors.values()) < 0.95 for row in rows) > 20


def test_resampled_row_counts_match_planned_copies(classifier):
    docs = with_clashing_columns(documents(LABELLED_DOCS + EDGE_CASE_DOCS))
    targets = MixTargets(budget=0.3)
    plan = mixing.plan_mix(docs, classifier, targets).collect()

    resampled = mixing.resample_documents(docs, classifier, targets)

    id_counts = to_multiset(resampled.select("doc_id"))
    plan_by_id = {row.doc_id: row for row in plan}
    assert id_counts == to_multiset(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )
    assert {0, 1, 2} <= {row.copies for row in plan}
    assert [plan_by_id[n].n_tokens for n in (2000, 2001, None, 2002)] == [
        0,
        0,
        1,
        50_000,
    ]
    assert (
        plan_by_id[2000].domain,
        plan.count(plan_by_id[4]),
        plan_by_id[4].n_tokens,
    ) == ("de", 2, 44)
    assert resampled.columns == docs.columns
    assert_extra_columns_unchanged(resampled)


def test_unlabelled_corpus_is_treated_as_single_domain():
    untrained_classifier = mixing.fit_domain_classifier(
        documents(MIXED_LANGUAGE_DOCS), create_df("doc_id bigint, label string", [])
    )

    plan = mixing.plan_mix(
        documents(MIXED_LANGUAGE_DOCS), untrained_classifier, MixTargets()
    )

    assert plan.select("domain", "rate", "copies").distinct().collect() == [
        ("unknown", 1, 1)
    ]
    assert (
        mixing.resample_documents(
            documents([]), untrained_classifier, MixTargets()
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixTargets({"en": -1})


def test_corpus_mix_matches_production_weights(spark, sample_dir):
    totals = expected_tokens(queries.soft_domain_mix(spark, sample_dir))

    weights = {domain: tokens / totals["de"] for domain, tokens in totals.items()}
    expected = {"en": 2, "de": 1, "fr": 1, "es": 1, "low_quality": 0.25}
    assert weights == pytest.approx(expected, rel=0.005)
