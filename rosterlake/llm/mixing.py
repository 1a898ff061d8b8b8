"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. A document of n tokens sampled at rate r contributes r * n * posterior expected tokens to
each domain. Projected gradient descent finds the nonnegative rates that minimize the squared error
between the domain totals and their targets. Everything runs as DataFrame expressions, and each
gradient step is a single aggregation that returns a few numbers per domain.

A document's rate depends only on its posteriors and the recorded gradient steps. Sampling can
therefore run as a second pass that classifies each row map-side, so text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    collect_list,
    count_if,
    element_at,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    zip_with,
)

from rosterlake.llm.batches import WHITESPACE
from rosterlake.llm.rows import stratified_sample, pack_row, uniform, unpack_row
from rosterlake.runtime import (
    materialize,
    materialize_with_metrics,
    spooled,
    temporary_tables,
)

UNKNOWN_DOMAIN = "unknown"

# The classifier is sent to every task, so cap the rows and columns of its matrix of doubles.
WORD_BUCKETS, MAX_DOMAINS = 1 << 16, 64

_SMOOTHING = 0.05
_STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class MixTargets:
    """Relative domain weights for a mix sized at `budget` times the corpus token count.

    Domains missing from `weights` default to `other_weight`, and keys that match no label are
    ignored. `max_rate` caps the sampling rate of each document.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    budget: float = 1.0
    max_rate: float = 8.0

    def __post_init__(self):
        if (
            min(self.other_weight, self.budget, self.max_rate, *self.weights.values())
            < 0
        ):
            raise ValueError("weights, budget and max_rate must not be negative")

    def tokens(self, domains: Sequence[str], corpus_tokens: float) -> list[float]:
        weights = [self.weights.get(domain, self.other_weight) for domain in domains]
        return [
            self.budget * corpus_tokens * weight / (sum(weights) or 1)
            for weight in weights
        ]


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. `likelihoods` holds one array of log-likelihoods by bucket and domain."""

    domains: list[str]
    likelihoods: DataFrame

    def classify(self, documents: DataFrame) -> DataFrame:
        """Return each packed `row` with `n_tokens` and a posterior `p<i>` for each domain i."""
        log_likelihoods = aggregate(
            "words",
            lit([0.0] * len(self.domains)),
            lambda acc, word: zip_with(
                acc, F.col("table")[_hash_bucket(word)], lambda a, b: a + b
            ),
        )
        # Words are far from independent, so scale by the square root of the word count.
        temperature = sqrt(greatest("n_tokens", lit(1)))
        logits = (
            F.col("sums")[i] - array_max("sums") for i in range(len(self.domains))
        )
        odds = _domain_columns("odds", self.domains)
        base_cols = ["row", "n_tokens"]
        return (
            pack_row(documents, words=_split_words())
            .withColumn("n_tokens", F.size("words").cast("bigint"))
            # Referenced only once, so it is inlined into `sums` and never materialized per row.
            .withColumn("table", self.likelihoods.scalar())
            .select(*base_cols, log_likelihoods.alias("sums"))
            .select(
                *base_cols,
                *_alias_by_index(
                    "odds", [exp(logit / temperature) for logit in logits]
                ),
            )
            .withColumn("total", sum(odds))
            .select(
                *base_cols,
                *_alias_by_index("p", [column / F.col("total") for column in odds]),
            )
        )


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, rows_per_domain: int = 2_000
) -> DomainClassifier:
    """Fit a classifier on hashed word counts from at most `rows_per_domain` documents per label.

    `labels` has columns `doc_id` and `label`. Null ids, null labels and ids with no matching
    document are ignored. If there are no labelled words, the only domain is `unknown`.
    """
    labels = labels.withColumn("label", F.col("label").cast("string"))
    sample = stratified_sample(labels, rows_per_domain)
    domains = sorted(
        label for (label,) in sample.select("label").distinct().take(MAX_DOMAINS + 1)
    )
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"there are more than {MAX_DOMAINS} domains")
    count_cols = {name: f"n{i}" for i, name in enumerate(domains or [UNKNOWN_DOMAIN])}
    counts, totals = materialize_with_metrics(
        documents.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("label", explode(_split_words()).alias("word"))
        .groupBy(_hash_bucket(F.col("word")).alias("bucket"))
        .agg(
            *(
                count_if(F.col("label") == name).alias(col)
                for name, col in count_cols.items()
            )
        ),
        **{col: F.sum(col) for col in count_cols.values()},
    )
    freqs = {
        name: F.col(col) / totals[col]
        for name, col in count_cols.items()
        if totals[col]
    }
    freqs = freqs or {UNKNOWN_DOMAIN: lit(1.0)}
    # Unlike additive smoothing, smoothing towards the mean frequency is not biased by domain size.
    mean = sum(freqs.values()) / len(freqs)
    log_probs = [
        coalesce(log(freq + _SMOOTHING * mean), lit(0.0)) for freq in freqs.values()
    ]
    buckets = documents.sparkSession.range(WORD_BUCKETS).toDF("bucket")
    buckets = buckets.join(counts, "bucket", "left")
    table = sort_array(collect_list(struct("bucket", array(*log_probs).alias("logs"))))[
        "logs"
    ]
    return DomainClassifier(
        list(freqs), materialize(buckets.agg(table.alias("likelihoods")))
    )


def plan_mix(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling rate and copy count for each input row.

    `n_tokens` is the word count, `posteriors` maps each domain to its probability and `domain` is
    the most likely one, with ties broken by name. `rate` is the fitted sampling rate, and `copies`
    is that rate stochastically rounded using a hash of `seed`, the id and the text. Duplicate rows
    are all counted and get identical results. Null ids are treated like any other id. Null or
    blank text gets a uniform posterior and adds no tokens. Infeasible targets are approximated.
    """
    posteriors = array(*_domain_columns("p", classifier.domains))
    domains = lit(classifier.domains)
    argmax = array_position(posteriors, array_max(posteriors)).cast("int")
    classified = classifier.classify(documents).withColumn("draw", _uniform_draw(seed))
    posteriors_df = materialize(
        classified.withColumn("doc_id", F.col("row.doc_id")).drop("row")
    )
    return _with_copy_counts(
        posteriors_df, posteriors_df, classifier.domains, targets
    ).select(
        "doc_id",
        "n_tokens",
        element_at(domains, argmax).alias("domain"),
        map_from_arrays(domains, posteriors).alias("posteriors"),
        "rate",
        "copies",
    )


def resample_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, unchanged, according to its `plan_mix` copy count, which may be zero."""
    classified = classifier.classify(documents).withColumn("draw", _uniform_draw(seed))
    with spooled(classified.drop("row", "draw")) as posteriors_df:
        plan = _with_copy_counts(classified, posteriors_df, classifier.domains, targets)
    return unpack_row(plan.withColumn("use", explode(array_repeat(lit(0), "copies"))))


def domain_totals(plan: DataFrame) -> DataFrame:
    """Aggregate a `plan_mix` result into corpus, expected and sampled token counts per domain."""
    exploded = plan.select("n_tokens", "rate", "copies", explode("posteriors"))
    tokens = F.col("n_tokens") * F.col("value")
    return exploded.groupBy(F.col("key").alias("domain")).agg(
        F.sum(tokens).alias("corpus_tokens"),
        F.sum(tokens * F.col("rate")).alias("expected_tokens"),
        F.sum(tokens * F.col("copies")).alias("drawn_tokens"),
    )


def _split_words() -> Column:
    """Split `text` on whitespace.

    Literal replacements followed by a single-character split are much faster than a regex.
    """
    text = coalesce("text", lit(""))
    for character in WHITESPACE.replace(" ", ""):
        text = replace(text, lit(character), lit(" "))
    return array_remove(split(text, " "), "")


def _hash_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(WORD_BUCKETS))


def _alias_by_index(prefix: str, columns: Sequence[Column]) -> list[Column]:
    return [column.alias(f"{prefix}{i}") for i, column in enumerate(columns)]


def _domain_columns(prefix: str, domains: Sequence[str]) -> list[Column]:
    return [F.col(f"{prefix}{i}") for i in range(len(domains))]


def _uniform_draw(seed: int) -> Column:
    return uniform("row.doc_id", "row.text", seed=seed)


def _with_copy_counts(
    df: DataFrame, posteriors_df: DataFrame, domains: list[str], targets: MixTargets
) -> DataFrame:
    """Add `rate` and `copies` to `df` by replaying gradient steps fitted on `posteriors_df`."""
    with temporary_tables(df.sparkSession):
        steps = _run_gradient_descent(posteriors_df, domains, targets)
    rates = aggregate(
        lit(steps).cast("array<array<double>>"),
        _initial_rates(targets),
        lambda state, step: _apply_gradient_step(
            state, step, _domain_columns("p", domains), targets
        ),
    )
    return df.withColumn("rate", rates["rate"]).withColumn(
        "copies", expr("int(rate + draw)")
    )


def _initial_rates(targets: MixTargets) -> Column:
    initial_rate = lit(float(min(targets.budget, targets.max_rate)))
    return struct(initial_rate.alias("rate"), initial_rate.alias("previous"))


def _apply_gradient_step(
    state: Column, step: Column, posteriors: list[Column], targets: MixTargets
) -> Column:
    """Apply one update. `step` holds each domain's relative error, followed by the momentum."""
    lookahead = state["rate"] + step[len(posteriors)] * (
        state["rate"] - state["previous"]
    )
    updated = lookahead - sum(
        posterior * step[i] for i, posterior in enumerate(posteriors)
    )
    projected = least(greatest(updated, lit(0.0)), lit(float(targets.max_rate)))
    return struct(projected.alias("rate"), state["rate"].alias("previous"))


def _run_gradient_descent(
    df: DataFrame,
    domains: list[str],
    targets: MixTargets,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> list[list[float]]:
    """Run accelerated projected gradient descent (Beck and Teboulle, 2009) and return its steps.

    Each domain's squared error is normalized by its corpus token count, and each document's step by
    its own token count. This makes the gradient's Lipschitz constant 1, so no line search is
    needed. Stops when the totals plateau or the error is within `tolerance` times the corpus token
    count.
    """
    posteriors = _domain_columns("p", domains)

    def compute_totals(rate: Column) -> list[float]:
        sums = (F.sum(rate * F.col("n_tokens") * posterior) for posterior in posteriors)
        return [total or 0.0 for total in df.agg(*sums).first()]

    df = df.withColumns(_fields(_initial_rates(targets)))
    domain_sizes = compute_totals(lit(1.0))
    target_totals = targets.tokens(domains, sum(domain_sizes))
    abs_tol = tolerance * sum(domain_sizes)
    totals = prev_totals = [
        min(targets.budget, targets.max_rate) * size for size in domain_sizes
    ]
    steps = []
    steps_since_restart = 0
    prev_loss = math.inf
    while len(steps) < max_steps and math.dist(totals, target_totals) > abs_tol:
        if steps_since_restart > 2 and math.dist(totals, prev_totals) < abs_tol / 10:
            break
        loss = sum(
            (total - target) ** 2 / (size or 1)
            for total, target, size in zip(totals, target_totals, domain_sizes)
        )
        steps_since_restart = steps_since_restart + 1 if loss <= prev_loss else 1
        prev_loss = loss
        momentum = (steps_since_restart - 1) / (steps_since_restart + 2)
        errors = [
            (total + momentum * (total - prev) - target) / max(size, 1.0)
            for total, prev, target, size in zip(
                totals, prev_totals, target_totals, domain_sizes
            )
        ]
        steps.append([*errors, momentum])
        state = _apply_gradient_step(
            struct("rate", "previous"), lit(steps[-1]), posteriors, targets
        )
        df = df.withColumns(_fields(state))
        if len(steps) % _STEPS_PER_TABLE == 0:
            df = materialize(df)
        prev_totals, totals = totals, compute_totals(F.col("rate"))
    return steps


def _fields(state: Column) -> dict[str, Column]:
    return {name: state[name] for name in ("rate", "previous")}
