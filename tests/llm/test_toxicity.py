"""Tests for toxicity scoring. The insults and group names are made-up nonsense words."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from rosterlake.llm import queries, toxicity
from tests.llm.support import (
    LABEL_SCHEMA,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df

# Each paired insult is toxic for only one group, so a linear bag-of-words model cannot fit the labels.
PHRASE_LABELS = {
    "blorp zibs": 1,
    "blorp vorks": 0,
    "grunk vorks": 1,
    "grunk zibs": 0,
    "snarf": 1,
    "": 0,
}


def make_labelled_docs(doc_ids: range) -> list[tuple]:
    phrases = zip(doc_ids, itertools.cycle(PHRASE_LABELS.items()))
    return [
        (doc_id, f"{generate_text(random.Random(doc_id), 30)} {phrase}", label)
        for doc_id, (phrase, label) in phrases
    ]


@pytest.fixture(scope="module")
def model() -> toxicity.FactorizationMachine:
    rows = make_labelled_docs(range(600))
    labels = [(doc_id, label) for doc_id, _, label in rows] + [
        (None, 1),
        (1, None),
        (600, 0),
    ]
    doc_rows = [row[:2] for row in rows] + [(600, None), (None, "blorp"), rows[0][:2]]
    return toxicity.fit_toxicity(
        with_clashing_columns(documents(doc_rows)), create_df(LABEL_SCHEMA, labels)
    )


def test_learns_pairwise_term_interactions(model):
    held_out_rows = make_labelled_docs(range(1000, 1120))

    scored_df = toxicity.score_toxicity(
        documents(row[:2] for row in held_out_rows), model
    )

    predictions = {row.doc_id: int(row.score >= 0.5) for row in scored_df.collect()}
    assert predictions == {doc_id: label for doc_id, _, label in held_out_rows}


def test_linear_time_log_odds_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    fm_model = toxicity.FactorizationMachine(
        np.arange(6), np.array([-2.0]), rng.random(6), rng.random((6, 3))
    )
    terms = [0, 2, 3, 5]

    log_odds, _ = fm_model.log_odds(np.ones(4, int), np.array(terms), 2)

    interaction_sum = sum(
        a @ b for a, b in itertools.combinations(fm_model.factors[terms], 2)
    )
    assert log_odds == pytest.approx(
        [-2, -2 + fm_model.weights[terms].sum() + interaction_sum]
    )


def test_document_length_does_not_change_classification(model):
    long_text = generate_text(random.Random(0), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} «SNARF»!"),
        (None, "snarf😀"),
    ]

    scored_df = toxicity.score_toxicity(with_clashing_columns(documents(rows)), model)

    scores = dict(scored_df.select("doc_id", "score").collect())
    assert 0 < scores[1] == scores[2] <= scores[3] < 0.5 < min(scores[4], scores[None])
    assert_extra_columns_unchanged(scored_df, "score")


def test_model_fit_without_labels_predicts_non_toxic():
    untrained_model = toxicity.fit_toxicity(documents([]), create_df(LABEL_SCHEMA, []))

    assert (
        toxicity.score_toxicity(documents([(1, "snarf")]), untrained_model)
        .first()
        .score
        < 0.5
    )
    assert toxicity.score_toxicity(documents([]), untrained_model).collect() == []


def test_classifies_held_out_documents(spark, large_dir):
    labels_df = queries.read_table(spark, large_dir, "labels")

    held_out_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )

    flag_rates = dict(held_out_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01
