"""Frequency-based anomaly scoring for employee rows that pass validation.

Each signal counts the rows that share a feature value, such as a name shape, and compares that
count with a typical row's. Scores are in bits: 3 means eight times rarer, or more frequent, than
typical. The baseline therefore comes from the table itself.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    floor,
    inline,
    isnull,
    length,
    lit,
    log,
    log2,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from rosterlake.functions.columns import all_matches, fold_text
from rosterlake.functions.datetimes import to_utc_form
from rosterlake.model import DIMENSIONS, EMPLOYEES, Entity
from rosterlake.operators.joins import lookup, lookup_all
from rosterlake.operators.quality import with_validation_errors
from rosterlake.operators.reports import count_dimension_ids
from rosterlake.runtime import materialize

# Signals below this threshold are normal variation and do not contribute to the score.
_MIN_BITS = 4.0
# A department or job missing from its dimension table scores as 256 times rarer than typical.
_UNLISTED_BITS = 8.0


class _Signal(NamedTuple):
    trait: Column
    # If true, flag unusually frequent values, such as placeholders, instead of rare ones.
    when_crowded: bool = False
    # Optional grouping column. Rows are compared only within their group.
    peers: str | None = None


def score_anomalies(
    tables: Mapping[Entity, DataFrame], review_threshold: float = 8.0
) -> DataFrame:
    """Return distinct valid employee rows with an anomaly `score` and its contributing `reasons`.

    `needs_review` is true when the score is at least `review_threshold` bits.
    """
    signals = _build_signals()
    valid_df = (
        with_validation_errors(tables[EMPLOYEES], EMPLOYEES)
        .filter(col("errors") == "")
        .drop("errors")
    )
    features = {
        f"{name}_trait": xxhash64(signal.trait, _peer_group(signal))
        for name, signal in signals.items()
    }
    features_df = materialize(valid_df.distinct().withColumns(features))
    outliers_df = materialize(_find_rare_traits(features_df, signals))

    lookups, signal_scores = {}, {}
    for name in signals:
        signal_df = outliers_df.filter(col("signal") == name).select("trait", "bits")
        lookups[f"{name}_trait"] = signal_df.toDF(f"{name}_trait", name)
        signal_scores[name] = col(name)
    for entity in DIMENSIONS:
        lookups[entity.foreign_key] = count_dimension_ids(tables[entity], entity)
        signal_scores[f"unlisted_{entity.label}"] = when(
            isnull(entity.name), _UNLISTED_BITS
        )

    score = sum(coalesce(value, lit(0.0)) for value in signal_scores.values())
    reasons = all_matches(
        {name: value.isNotNull() for name, value in signal_scores.items()}
    )
    scored_df = lookup_all(features_df, lookups).select(
        *EMPLOYEES.columns, F.round(score, 3).alias("score"), reasons.alias("reasons")
    )
    return scored_df.withColumn("needs_review", col("score") >= review_threshold)


def _build_signals() -> dict[str, _Signal]:
    name = col("name")
    datetime_text = col("datetime")
    return {
        "odd_name_shape": _Signal(_name_shape(name)),
        "odd_name_length": _Signal(floor(log(4.0, length(name) / 2))),
        "repeated_name": _Signal(fold_text(name), when_crowded=True),
        "rare_year": _Signal(substring(datetime_text, 1, 4)),
        "repeated_time": _Signal(to_utc_form(datetime_text), when_crowded=True),
        "rare_job_for_department": _Signal(col("job_id"), peers="department_id"),
    }


def _name_shape(name: Column) -> Column:
    """Return a name's distinct word shapes: one symbol per run of capitals, letters or digits.

    Word count and joining hyphens or apostrophes are ignored, as they do not indicate an anomaly.
    """
    for pattern, symbol in (
        (r"[\p{L}\p{M}&&\P{Lu}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "9"),
    ):
        name = regexp_replace(name, pattern, symbol)
    words = split(regexp_replace(name, "A['’]", ""), "[ '’-]")
    return sort_array(array_distinct(words))


def _peer_group(signal: _Signal) -> Column:
    return col(signal.peers) if signal.peers else lit(0).cast("bigint")


def _find_rare_traits(df: DataFrame, signals: Mapping[str, _Signal]) -> DataFrame:
    """Return (signal, trait, bits) for frequency outliers, counting all signals in one shuffle."""
    observations = [
        struct(
            lit(name).alias("signal"),
            _peer_group(signal).alias("peers"),
            col(f"{name}_trait").alias("trait"),
        )
        for name, signal in signals.items()
    ]
    features_df = df.select(inline(array(*observations)))
    counts_df = materialize(features_df.groupBy("signal", "peers", "trait").count())
    baseline_df = counts_df.groupBy("signal", "peers").agg(
        expr("sum(count * log2(count)) / sum(count)").alias("typical")
    )
    log_ratio = log2("count") - col("typical")
    high_frequency_signals = [
        name for name, signal in signals.items() if signal.when_crowded
    ]
    bits = when(col("signal").isin(high_frequency_signals), log_ratio).otherwise(
        -log_ratio
    )
    return (
        lookup(counts_df, baseline_df, ["signal", "peers"], "inner")
        .select("signal", "trait", F.round(bits, 6).alias("bits"))
        .filter(col("bits") >= _MIN_BITS)
    )
