"""Tests for pairwise quality ranking. The low-quality texts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import avg, col

from rosterlake.llm import quality, queries
from rosterlake.runtime import materialize
from tests.llm.support import (
    LABEL_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import create_df


def make_noisy_text(seed: int, share: float) -> str:
    rng = random.Random(seed)
    return " ".join(word + "#$" * (rng.random() < share) for word in words(rng, 300))


CORPUS = [
    (doc_id, make_noisy_text(doc_id, share=doc_id % 4 == 0)) for doc_id in range(200)
]
QUALITY_LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]


def test_ranking_fit_on_adjacent_pairs_orders_held_out_documents():
    rows = [
        (doc_id, make_noisy_text(doc_id, share=doc_id % 5 / 4)) for doc_id in range(100)
    ]
    features_df = materialize(quality.quality_features(documents(rows)))
    pairs = [(doc_id, doc_id + 1) for doc_id in range(50) if doc_id % 5 < 4] + [
        (None, 1),
        (1, 999),
    ]

    ranking = quality.fit_ranking(
        features_df, create_df("winner bigint, loser bigint", pairs)
    )

    held_out_df = features_df.filter("doc_id >= 50").orderBy(
        -ranking.strength(col("features"))
    )
    noise_levels = [row.doc_id % 5 for row in held_out_df.collect()]
    assert noise_levels == sorted(noise_levels)


def test_default_cutoff_is_inferred_from_label_distribution():
    edge_case_labels = [(None, 0), (100, None), (101, 7), (999, 0), QUALITY_LABELS[1]]

    scored_df = quality.score_quality(
        documents(CORPUS), create_df(LABEL_SCHEMA, QUALITY_LABELS + edge_case_labels)
    )

    assert {row.doc_id for row in scored_df.collect() if row.score < 0.7} == set(
        range(0, 200, 4)
    )


def test_applies_explicit_quantile_cutoff_and_scores_edge_case_rows():
    edge_case_rows = [
        (200, None),
        (201, ""),
        (202, generate_text(random.Random(0), 100_000)),
        (None, "no id"),
    ]
    docs_df = with_clashing_columns(documents([*CORPUS, *edge_case_rows, CORPUS[1]]))

    scored_rows = quality.score_quality(
        docs_df, create_df(LABEL_SCHEMA, QUALITY_LABELS), 0.6, pass_score=0.5
    ).collect()

    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 205 and all(0 <= row.score <= 1 for row in scored_rows)
    assert sum(row.score < 0.5 for row in scored_rows) == pytest.approx(
        0.6 * 205, abs=2
    )
    assert scores[200] == scores[201]
    assert len({row.score for row in scored_rows if row.doc_id == 1}) == 1


@pytest.mark.parametrize("labels", [[], [(0, 0), (4, 0)]])
def test_all_documents_pass_without_preference_pairs(labels):
    scored_df = quality.score_quality(
        documents(CORPUS[:9]), create_df(LABEL_SCHEMA, labels)
    )

    assert [row.score > 0.7 for row in scored_df.collect()] == [True] * 9


def test_empty_input_returns_no_rows():
    assert (
        quality.score_quality(
            documents([]), create_df(LABEL_SCHEMA, QUALITY_LABELS)
        ).collect()
        == []
    )


def test_classifies_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")

    held_out_df = (
        queries.pairwise_quality(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )

    pass_rates = dict(held_out_df.groupBy("quality").agg(avg("predicted")).collect())
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.15
