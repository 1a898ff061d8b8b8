"""Toxicity scores from a factorization machine over hashed terms (Rendle, 2010).

A text's log-odds are the sum of a bias, a weight for each term, and the dot product of the factor
vectors for each pair of terms. Pairwise interactions capture what a linear model cannot, such as an
insult that is abusive only alongside the mention of a group. Weights and factors are nonnegative
and sparse, so non-toxic words neither offset an insult nor accumulate to a high score in long texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode_outer,
    log10,
    sort_array,
    sqrt,
)

from rosterlake.llm.batches import (
    flatten_to_bytes,
    to_list_array,
    parent_indices,
    sigmoid,
    hash_spans,
    find_spans,
    value_counts,
    make_text_udf,
)
from rosterlake.llm.rows import stratified_sample, sanitized_text
from rosterlake.runtime import materialize_with_metrics, temporary_tables

_STEM_BYTES = 4
_MAX_INTERACTION_TERMS = 256
_TRAINING_STEPS = 150
# Pseudocount: a term needs this many more toxic than non-toxic texts to flag a text on its own.
_DOUBT = 6
_LEARNING_RATES = {"bias": 0.3, "weights": 0.5, "factors": 0.15}


class _TrainingSample(NamedTuple):
    """The text index and term index of each occurrence, and the label of each text."""

    texts: np.ndarray
    terms: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. Row i of `weights` and `factors` is for the i-th sorted hash in `terms`."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(
        self, text_indices: np.ndarray, term_indices: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds and factor sum, given distinct (text, term) index pairs."""
        factor_sums = _sum_rows_by_group(
            self.factors, term_indices, text_indices, n_texts
        )
        # Pairwise interactions in linear time: (squared sum - self-interactions) / 2.
        net_weights = self.weights - (self.factors**2).sum(axis=1) / 2
        return (
            self.bias
            + np.bincount(text_indices, net_weights[term_indices], n_texts)
            + (factor_sums**2).sum(axis=1) / 2,
            factor_sums,
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_terms(texts)
        term_indices = np.searchsorted(self.terms, hashes)
        in_vocab = np.flatnonzero(np.append(self.terms, 0)[term_indices] == hashes)
        pairs, _ = value_counts(
            parent_indices(offsets)[in_vocab] << 32 | term_indices[in_vocab]
        )
        return pa.array(
            sigmoid(self.log_odds(pairs >> 32, pairs & 0xFFFFFFFF, len(texts))[0])
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 10_000,
    max_terms: int = 2048,
    rank: int = 8,
    penalty: float = 0.5,
) -> FactorizationMachine:
    """Train a model on `labels` (`doc_id`, `label`), where 1 is toxic and 0 is non-toxic.

    Training uses the full text of at most `rows_per_label` documents per label, and the `max_terms`
    terms most associated with toxicity. `penalty` is the L1 regularization strength. Other labels,
    null ids and ids with no matching document are ignored, and an id with both labels is an example
    of both classes. Without toxic examples, every text gets the same score, below 0.5.
    """
    with temporary_tables(documents.sparkSession):
        sample = stratified_sample(labels.filter("label IN (0, 1)"), rows_per_label)
        terms_udf = make_text_udf(
            lambda texts: to_list_array(*_hash_terms(texts)), "array<bigint>"
        )
        examples, counts = materialize_with_metrics(
            documents.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .select(
                "doc_id",
                "label",
                array_distinct(terms_udf(sanitized_text())).alias("terms"),
            ),
            total=count("*"),
            toxic=count_if(col("label") == 1),
        )
        occurrences = examples.select(
            "doc_id", "label", explode_outer("terms").alias("term")
        )
        vocab = _select_informative_terms(
            occurrences, counts["toxic"], counts["total"], max_terms
        )
        train_table = (
            occurrences.join(
                broadcast(vocab.withColumn("kept", col("term"))), "term", "left"
            )
            .groupBy("doc_id", "label")
            .agg(sort_array(collect_set("kept")).alias("terms"))
            .toArrow()
            .sort_by([("doc_id", "ascending"), ("label", "ascending")])
        )
    return _fit_factorization_machine(
        train_table["terms"].combine_chunks(),
        train_table["label"].to_numpy(),
        rank,
        penalty,
    )


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed over each document's full text.

    Null or empty text gets the bias-only score, which is the minimum. Repeated terms count once.
    Rows are scored independently, so document ids and duplicates have no effect.
    """
    return documents.withColumn(
        "score", make_text_udf(model.scores, "double")(sanitized_text())
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened term hashes and each text's offset into them.

    Each lowercased alphanumeric word produces two terms: the word itself, and a prefix that serves
    as a stem shared with its inflected and compound forms.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    is_word_byte = (
        (data >= 0x80) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    )
    # These UTF-8 lead bytes cover quotes, dashes, spaces, symbols and emoji, which act as delimiters.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
            False
        )
    starts, ends, word_offsets = find_spans(is_word_byte, offsets)
    stem_ends = np.minimum(ends, starts + _STEM_BYTES)
    hashes = np.column_stack(
        [hash_spans(data, starts, ends), hash_spans(data, starts, stem_ends)]
    )
    return hashes.ravel().view(np.int64), 2 * word_offsets


def _select_informative_terms(
    occurrences: DataFrame, n_toxic: int, n_total: int, max_terms: int
) -> DataFrame:
    """Select the terms most overrepresented in toxic documents, ranked by z-score.

    Frequent terms get a small bonus, since a term in a predictive pair may be neutral on its own.
    """
    prior = (n_toxic + 1) / (n_total + 2)
    z_score = (F.sum("label") - count("*") * prior) / sqrt(
        count("*") * prior * (1 - prior)
    )
    term_scores = (
        occurrences.dropna(subset="term")
        .groupBy("term")
        .agg(
            (z_score + log10(count("*")) / 2).alias("merit"),
            F.sum("label").alias("toxic"),
        )
    )
    return (
        term_scores.filter("toxic > 1")
        .orderBy(desc("merit"), "term")
        .limit(max_terms)
        .select("term")
    )


def _fit_factorization_machine(
    term_lists: pa.ListArray, labels: np.ndarray, rank: int, penalty: float
) -> FactorizationMachine:
    """Fit a linear model, initialize the factors from its residuals, then train both jointly."""
    hashes, term_indices = np.unique(
        term_lists.flatten().to_numpy(), return_inverse=True
    )
    sample = _TrainingSample(
        pc.list_parent_indices(term_lists).to_numpy(), term_indices, labels
    )
    bias = np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)])
    linear_model = FactorizationMachine(
        hashes, bias, np.zeros(len(hashes)), np.zeros((len(hashes), 0))
    )
    _run_adam(linear_model, sample, penalty)
    model = replace(linear_model, factors=_init_factors(linear_model, sample, rank))
    _run_adam(model, sample, penalty)
    return replace(model, weights=_boost_toxic_term_weights(model, sample))


def _boost_toxic_term_weights(
    model: FactorizationMachine, sample: _TrainingSample
) -> np.ndarray:
    """Boost predictive terms found almost only in toxic texts, so each can flag a text on its own.

    Insults tend to co-occur, so the regularized fit gives each only part of the weight it needs.
    """
    doc_counts = np.bincount(sample.terms, minlength=len(model.terms))
    toxic_counts = np.bincount(
        sample.terms, sample.labels[sample.texts], len(model.terms)
    )
    standalone_weights = (
        np.log((toxic_counts + 0.5) / (doc_counts - toxic_counts + _DOUBT)) - model.bias
    )
    should_boost = (model.weights > 0.1) & (toxic_counts >= 0.98 * doc_counts)
    return np.maximum(model.weights, np.where(should_boost, standalone_weights, 0))


def _init_factors(
    linear_model: FactorizationMachine, sample: _TrainingSample, rank: int
) -> np.ndarray:
    """Initialize one factor for each of the term pairs the linear model underpredicts most.

    Near-zero initialization would fail, because the penalty dominates every gradient there.
    """
    text_indices, term_indices, labels = sample
    residuals = labels - sigmoid(
        linear_model.log_odds(text_indices, term_indices, len(labels))[0]
    )
    term_residuals = np.bincount(
        term_indices, residuals.clip(min=0)[text_indices], len(linear_model.terms)
    )
    candidates = np.argsort(-term_residuals, kind="stable")[:_MAX_INTERACTION_TERMS]
    term_to_column = np.full(len(linear_model.terms), len(candidates))
    term_to_column[candidates] = np.arange(len(candidates))
    doc_term_matrix = np.zeros((len(labels), len(candidates) + 1), np.float32)
    doc_term_matrix[text_indices, term_to_column[term_indices]] = 1
    gains = np.triu(
        (doc_term_matrix.T * residuals.astype(np.float32)) @ doc_term_matrix, 1
    )[:-1, :-1]

    factors = np.zeros((len(linear_model.terms), rank))
    for factor in factors.T:
        if gains.max(initial=0) > 0:
            best_pair = list(np.unravel_index(gains.argmax(), gains.shape))
            factor[candidates[best_pair]] = 1
            gains[best_pair], gains[:, best_pair] = 0, 0
    return factors


def _run_adam(
    model: FactorizationMachine, sample: _TrainingSample, penalty: float
) -> None:
    """Minimize regularized logistic loss with Adam, keeping weights and factors nonnegative."""
    text_indices, term_indices, labels = sample
    means = dict.fromkeys(_LEARNING_RATES, 0.0)
    variances = dict.fromkeys(_LEARNING_RATES, 0.0)
    for step in range(1, _TRAINING_STEPS + 1):
        log_odds, factor_sums = model.log_odds(text_indices, term_indices, len(labels))
        errors = sigmoid(log_odds) - labels
        term_errors = np.bincount(term_indices, errors[text_indices], len(model.terms))
        factor_errors = _sum_rows_by_group(
            errors[:, None] * factor_sums, text_indices, term_indices, len(model.terms)
        )
        other_factor_sums = model.factors.sum(axis=0) - model.factors
        gradients = {
            "bias": errors.sum(),
            "weights": term_errors + penalty,
            "factors": factor_errors
            - term_errors[:, None] * model.factors
            + penalty * (other_factor_sums + 1),
        }
        for name, gradient in gradients.items():
            means[name] += (gradient - means[name]) * max(0.1, 1 / step)
            variances[name] += (gradient**2 - variances[name]) * max(0.05, 1 / step)
            learning_rate = _LEARNING_RATES[name] * (1 - step / _TRAINING_STEPS)
            params = getattr(model, name)
            params -= learning_rate * means[name] / (np.sqrt(variances[name]) + 1e-3)
            if name != "bias":
                params.clip(min=0, out=params)


def _sum_rows_by_group(
    values: np.ndarray, rows: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum `values[rows]` by group, one column at a time."""
    sums = np.zeros((n_groups, values.shape[1]))
    for column in np.flatnonzero(values.any(axis=0)):
        sums[:, column] = np.bincount(groups, values[:, column].take(rows), n_groups)
    return sums
