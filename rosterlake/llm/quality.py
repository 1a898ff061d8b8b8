"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's *strength* is a weighted sum of its text features. The probability that one document is
preferred to another is the sigmoid of their difference in strength. Preferences only determine
relative strength, so the pass threshold is set afterwards, at a quantile of the corpus strengths.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sequence,
    when,
    xxhash64,
)

from rosterlake.llm.batches import (
    flatten_to_bytes,
    is_whitespace,
    to_list_array,
    lower_ascii,
    parent_indices,
    sigmoid,
    hash_spans,
    find_spans,
    is_run_start,
    value_counts,
    make_text_udf,
)
from rosterlake.llm.rows import stratified_sample, sanitized_text
from rosterlake.runtime import keeps_only_result, materialize, materialize_with_metrics

# The frequency of each byte class in a text is one feature. An extra class covers all other bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n\r",
    b".,",
    b"!?",
    b"'\"()-:;",
    b"#$%&*+=@^_`~",
    b"|/\\<>[]{}\t",
)
NUM_FEATURES = len(_BYTE_CLASSES) + 12

# Strengths are clipped and quantized to bound the size of their histogram.
_STRENGTH_STEP, _MAX_STRENGTH = 0.001, 100.0


@dataclass(frozen=True)
class RankingModel:
    """Computes strength as the dot product of `weights` and `quality_features`, minus `centre`."""

    weights: tuple[float, ...]
    centre: float

    def strength(self, features: Column) -> Column:
        weighted_sum = sum(
            features[i] * weight for i, weight in enumerate(self.weights)
        )
        limit = lit(_MAX_STRENGTH)
        clipped = greatest(least(weighted_sum - self.centre, limit), -limit)
        return rint(clipped / _STRENGTH_STEP) * _STRENGTH_STEP


@keeps_only_result
def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    pass_score: float = 0.7,
    rows_per_label: int = 10_000,
) -> DataFrame:
    """Return each document's `doc_id`, `strength` and a 0-1 `score` that increases with strength.

    `labels` (`doc_id`, `label`) marks high-quality documents 1 and low-quality ones 0. Training
    uses at most `rows_per_label` of each. The bottom `drop_share` of the corpus scores below
    `pass_score`; by default this is the low-quality fraction estimated from the labels.

    Null text is scored as empty text, identical texts get identical scores, and tied strengths fall
    on the same side of the threshold. Documents with null ids or labels are excluded from training
    but still scored. If either class is missing, there are no pairs and every document passes.
    """
    features = materialize(quality_features(documents))
    sample = stratified_sample(labels.filter("label IN (0, 1)"), rows_per_label)
    model = fit_ranking(features, preferences_from_labels(sample))
    scored = features.select(
        "doc_id", model.strength(F.col("features")).alias("strength")
    )
    histogram = scored.groupBy("strength").count().toArrow().sort_by("strength")
    strengths, counts = (column.to_numpy() for column in histogram.columns)
    if drop_share is None:
        drop_share = (
            _low_quality_probability(scored, sample, strengths)
            @ counts
            / max(counts.sum(), 1)
        )
    threshold = _weighted_quantile(
        strengths, counts, drop_share if any(model.weights) else 0
    )
    odds_against = (1 - pass_score) / pass_score * exp(threshold - F.col("strength"))
    return scored.withColumn("score", 1 / (1 + odds_against))


def quality_features(documents: DataFrame) -> DataFrame:
    """Return each `doc_id` with byte-class, length and repetition `features` of its full text."""
    features_udf = make_text_udf(_extract_features, "array<float>")
    return documents.select("doc_id", features_udf(sanitized_text()).alias("features"))


def preferences_from_labels(sample: DataFrame, pairs_per_row: int = 2) -> DataFrame:
    """Pair each row of a `stratified_sample` with opposite-label rows as (`winner`, `loser`)."""
    label_counts = {0: 1, 1: 1} | dict(sample.groupBy("label").count().collect())
    opposite_count = when(F.col("label") == 1, label_counts[0]).otherwise(
        label_counts[1]
    )
    pairings = sample.withColumn(
        "turn", explode(sequence(lit(1), lit(pairs_per_row)))
    ).select(
        F.col("doc_id").alias("challenger"),
        (1 - F.col("label")).alias("label"),
        (pmod(xxhash64("doc_id", "turn"), opposite_count) + 1).alias("place"),
    )
    return pairings.join(sample, ["label", "place"]).selectExpr(
        "if(label = 1, doc_id, challenger) AS winner",
        "if(label = 1, challenger, doc_id) AS loser",
    )


def fit_ranking(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 1.0,
) -> RankingModel:
    """Fit a model on at most `max_pairs` distinct id pairs, with an L2 `penalty` on the weights."""
    pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs, metrics = materialize_with_metrics(pairs, count=count("*"))
    sample_key = pmod(xxhash64("winner", "loser"), lit(max(metrics["count"], 1)))
    pairs = (
        pairs.filter(sample_key < 2 * max_pairs)
        .orderBy(sample_key, "winner", "loser")
        .limit(max_pairs)
    )
    pairs = materialize(pairs)
    ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    train_features = features.join(broadcast(ids), "doc_id", "semi")
    train_features = train_features.groupBy("doc_id").agg(F.min("features"))
    rows = (
        pairs.join(train_features.toDF("winner", "better"), "winner")
        .join(train_features.toDF("loser", "worse"), "loser")
        .toArrow()
        .sort_by([("winner", "ascending"), ("loser", "ascending")])
    )
    if not rows:
        return RankingModel((0.0,) * NUM_FEATURES, 0.0)
    winners, losers = (
        np.stack(rows[col].to_numpy(), dtype=float) for col in ("better", "worse")
    )
    scale = np.sqrt(((winners - losers) ** 2).mean(axis=0)) + 0.01
    weights = (
        _fit_logistic((winners - losers) / scale, np.ones(len(rows)), penalty) / scale
    )
    return RankingModel(tuple(weights.tolist()), float(np.median(winners @ weights)))


def _fit_logistic(
    signed_features: np.ndarray, sample_weight: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps on rows premultiplied by +1/-1 labels."""

    def loss(weights: np.ndarray) -> float:
        return (
            sample_weight @ np.logaddexp(0, -signed_features @ weights)
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(100):
        residuals = sigmoid(-signed_features @ weights)
        gradient = penalty * weights - (sample_weight * residuals) @ signed_features
        hessian = (
            signed_features.T * (sample_weight * residuals * (1 - residuals))
        ) @ signed_features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _low_quality_probability(
    scored: DataFrame, sample: DataFrame, strengths: np.ndarray
) -> np.ndarray:
    """Estimate the probability of low quality at each strength by logistic regression.

    The sample is reweighted to match the label counts before sampling.
    """
    rows = (
        scored.join(broadcast(sample), "doc_id")
        .groupBy("label", "place", "label_size")
        .agg(F.min("strength").alias("strength"))
        .toArrow()
        .sort_by([("label", "ascending"), ("place", "ascending")])
    )
    labels = rows["label"].to_numpy().astype(int)
    sample_weight = (
        rows["label_size"].to_numpy() / np.bincount(labels, minlength=2)[labels]
    )
    inputs = np.column_stack([rows["strength"].to_numpy(), np.ones(len(rows))])
    slope, intercept = _fit_logistic(
        inputs * (1 - 2 * labels)[:, None], sample_weight, 0.001
    )
    return sigmoid(slope * strengths + intercept)


def _weighted_quantile(
    strengths: np.ndarray, counts: np.ndarray, quantile: float
) -> float:
    """Return the midpoint between adjacent strengths that best approximates `quantile`."""
    cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
    split_index = np.abs(cumulative_counts - quantile * cumulative_counts[-1]).argmin()
    edges = [strengths.min(initial=0) - 1, *strengths, strengths.max(initial=0) + 1]
    return float(edges[split_index] + edges[split_index + 1]) / 2


def _extract_features(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    n_docs = len(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_id
    class_counts = np.bincount(
        parent_indices(offsets) * n_classes + byte_to_class.take(data),
        minlength=n_docs * n_classes,
    )
    lengths = np.diff(offsets)
    class_freqs = class_counts.reshape(n_docs, n_classes).T / (lengths + 20)
    columns = [*np.sqrt(class_freqs), np.log1p(lengths).clip(max=12)]
    lowercased = lower_ascii(data)
    for span_mask in (~is_whitespace(data), data != ord("\n")):
        columns += _span_features(lowercased, *find_spans(span_mask, offsets))
    values = np.column_stack(columns).astype(np.float32).ravel()
    return to_list_array(values, np.arange(n_docs + 1) * NUM_FEATURES)


def _span_features(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Compute mean length, short-span ratio and three repetition ratios for words or lines."""
    doc_indices = parent_indices(offsets)
    n_docs = len(offsets) - 1
    span_counts = np.diff(offsets)
    hashes = (hash_spans(data, starts, ends) >> 16).view(np.int64)
    is_consecutive_repeat = ~is_run_start(doc_indices << 48 | hashes)
    keys, occurrences = value_counts(doc_indices << 48 | hashes)
    max_repeats = np.zeros(n_docs, np.int64)
    np.maximum.at(max_repeats, keys >> 48, occurrences - 1)
    # Add pseudocounts to avoid extreme ratios for very short texts.
    smoothed_counts = span_counts + 3
    return [
        np.log1p(
            np.bincount(doc_indices, ends - starts, n_docs) / np.maximum(span_counts, 1)
        ).clip(max=8),
        (np.bincount(doc_indices, ends - starts <= 3, n_docs) + 1) / smoothed_counts,
        np.bincount(keys >> 48, occurrences - 1, n_docs) / smoothed_counts,
        max_repeats / smoothed_counts,
        np.bincount(doc_indices, is_consecutive_repeat, n_docs) / smoothed_counts,
    ]
