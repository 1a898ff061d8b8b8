"""Link posted employees to live records with different ids, using learned match weights.

The model follows Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each agreement level of
a field has a match weight of log2(m / u) bits, where m is its probability for two records of the
same person and u for two random records. m is estimated from posted and live records with the same
id. u is computed over all pairs from value counts, without generating the pairs.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    log2,
    nullif,
    posexplode,
    regexp_extract_all,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from rosterlake.functions.columns import any_of, first_match, fold_text
from rosterlake.functions.datetimes import to_utc_form
from rosterlake.model import union_all
from rosterlake.operators.identity import one_edit_matches
from rosterlake.operators.joins import join_group_aggregates, lookup
from rosterlake.operators.merge import last_per_key
from rosterlake.operators.multisets import count_copies
from rosterlake.runtime import run_in_parallel, materialize

# Agreement levels per field, strongest first, mapped to the column that must match at that level.
# Non-identical names are joined on a blocking key instead: the live spelling or a name token.
LEVELS = {
    "name": {
        "equal": "name",
        "one_edit": "name",
        "shared_word": "name",
        "different": None,
    },
    "time": {"equal": "instant", "same_day": "day", "different": None},
    "department": {"equal": "department_id", "different": None},
    "job": {"equal": "job_id", "different": None},
}

_COMPARISON_COLUMNS = ("name", "instant", "department_id", "job_id")
_FREQUENCY_COLUMNS = ("instant", "day", "department_id", "job_id")
_BLOCKING_RULES = ("equal", "shared_word", "different")

# All combinations of agreement levels for the non-name fields. Rows store an index into this list,
# whose order also breaks ties between links of equal weight.
_FIELDS = [field for field in LEVELS if field != "name"]
_AGREEMENT_PATTERNS = sorted(itertools.product(*(LEVELS[field] for field in _FIELDS)))

Level = tuple[str, str]


@dataclass(frozen=True)
class LinkageInputs:
    """Posted and live records, normalized for comparison.

    `spellings` maps each posted `name` to every `live_name` within edit distance 1. `words` holds
    each name token (`word`) found on both sides. Both include `posted_rows` and `live_rows` counts.
    """

    posted: DataFrame
    live: DataFrame
    spellings: DataFrame
    words: DataFrame

    @classmethod
    def prepare(cls, posted: DataFrame, live: DataFrame) -> LinkageInputs:
        posted, live = run_in_parallel(
            live.sparkSession,
            [
                lambda: _prepare_for_comparison(posted),
                lambda: _prepare_for_comparison(live),
            ],
        )
        token_counts = _count_by_side(
            *(df.select(_explode_name_tokens()) for df in (posted, live))
        )
        shared_tokens = token_counts.filter("posted_rows > 0 AND live_rows > 0")
        tasks = [
            lambda: materialize(_match_name_variants(posted, live)),
            lambda: materialize(shared_tokens),
        ]
        return cls(posted, live, *run_in_parallel(live.sparkSession, tasks))


@dataclass(frozen=True)
class LinkageModel:
    m: dict[Level, float]
    u: dict[Level, float]
    live_rows: int

    def weight(self, field: str, level: str) -> float:
        """Return the match weight in bits, never below a weaker level's (`link` relies on this)."""
        levels = list(LEVELS[field])
        return max(
            math.log2(self.m[field, weaker_level] / self.u[field, weaker_level])
            for weaker_level in levels[levels.index(level) :]
        )


def fit(inputs: LinkageInputs) -> LinkageModel:
    m_counts, (u_counts, live_rows) = run_in_parallel(
        inputs.live.sparkSession,
        [lambda: _count_same_id_levels(inputs), lambda: _count_all_pair_levels(inputs)],
    )
    return LinkageModel(
        _smoothed_probabilities(m_counts), _smoothed_probabilities(u_counts), live_rows
    )


def link(
    inputs: LinkageInputs, model: LinkageModel, min_probability: float = 0.9
) -> DataFrame:
    """Return the most likely matching live record with a different id for each posted id.

    For each agreement pattern that can reach the threshold, even with different names, live records
    are grouped by the agreeing columns and each posted record is joined to its group. Two ids per
    group are enough to find a different id, so the best match is exact and no pairs are enumerated,
    however many people share a name or a hire time.
    """
    prior = -math.log2(max(model.live_rows, 1))
    min_weight = math.log2(min_probability / (1 - min_probability)) - prior
    patterns = _qualifying_patterns(model, min_weight)

    # Term frequency adjustment: down-weight common names and tokens, such as placeholders.
    # Token frequencies vary so widely that rare tokens are also up-weighted.
    term_frequency = col("live_rows") / max(model.live_rows, 1)
    tf_penalty = when(
        col("route") == "shared_word",
        log2(term_frequency / model.u["name", "shared_word"]),
    ).otherwise(greatest(log2(term_frequency / model.u["name", "equal"]), lit(0)))
    name_weight = coalesce(
        *(
            when(col("name_agreement") == level, model.weight("name", level))
            for level in LEVELS["name"]
        )
    )
    # A cohort with one hire timestamp (a bulk intake or a placeholder) tends to share department
    # and job too, so cap the three fields' combined weight at that of cohort membership. Exclude
    # two rows from the cohort size, as they may be the posted person under both ids.
    cohorts = inputs.live.groupBy("instant").agg((F.count("*") - 2).alias("others"))
    cohort_cap = when(_agreement("time") != "different", -prior - log2("others"))
    posted = materialize(lookup(inputs.posted, cohorts.filter("others > 0"), "instant"))
    probes = (
        _block_posted_records(posted, inputs)
        .select(
            "id", "name_agreement", "route", "live_rows", "others", inline(patterns)
        )
        .withColumn(
            "weight", F.round(name_weight - tf_penalty + least("weight", cohort_cap), 6)
        )
        .filter((col("weight") >= min_weight) & isnotnull("group"))
        .select(
            "name_agreement", "pattern", "weight", "group", col("id").alias("posted_id")
        )
    )
    # Only a shared name or token can increase a pattern's weight.
    different_name_weight = F.round(
        model.weight("name", "different") + col("weight"), 6
    )
    blocked_live = (
        _block_live_records(inputs.live)
        .select("id", "route", inline(patterns))
        .filter((col("route") != "different") | (different_name_weight >= min_weight))
    )
    id_bounds = F.min("id").alias("first_id"), F.max("id").alias("last_id")
    candidates = (
        join_group_aggregates(materialize(probes), blocked_live, "group", *id_bounds)
        .withColumn("live_id", coalesce(nullif("first_id", "posted_id"), "last_id"))
        .filter(col("live_id") != col("posted_id"))
    )
    order_by = ["weight", "live_id", "name_agreement", "pattern"]
    best_matches = last_per_key(
        candidates, ["posted_id"], order_by, ["posted_id", *order_by]
    )
    agreements = [_agreement(field).alias(f"{field}_agreement") for field in _FIELDS]
    links = best_matches.select(
        "posted_id", "live_id", "name_agreement", *agreements, "weight"
    )
    return links.withColumn(
        "probability", 1 / (1 + F.pow(lit(2), -col("weight") - prior))
    )


def _prepare_for_comparison(employees: DataFrame) -> DataFrame:
    """Normalize and deduplicate the records that have an id and a name.

    `instant` is the UTC hire time as a yyyyMMddHHmmss integer, far more compact than the string.
    """
    digits = translate(to_utc_form(col("datetime")), "-T:Z", "")
    normalized = employees.filter(isnotnull("id") & (trim("name") != "")).select(
        "id",
        fold_text(col("name")).alias("name"),
        digits.cast("bigint").alias("instant"),
        "department_id",
        "job_id",
    )
    return materialize(normalized.distinct())


def _value(column: str, prefix: str = "") -> Column:
    """Resolve a column named in `LEVELS`. `day` is derived on demand to avoid shuffling it."""
    return (
        expr(f"{prefix}instant DIV 1000000")
        if column == "day"
        else col(prefix + column)
    )


def _count_by_side(posted: DataFrame, live: DataFrame) -> DataFrame:
    """Count `posted_rows` and `live_rows` per distinct row of two same-schema DataFrames."""
    return count_copies(posted, live).toDF(*posted.columns, "posted_rows", "live_rows")


def _match_name_variants(posted: DataFrame, live: DataFrame) -> DataFrame:
    name_counts = materialize(
        _count_by_side(posted.select("name"), live.select("name"))
    )
    sides = (
        name_counts.filter(f"{c} > 0").select("name", c)
        for c in ("posted_rows", "live_rows")
    )
    fuzzy_matches = one_edit_matches(*sides).withColumnRenamed(
        "other_name", "live_name"
    )
    exact_matches = name_counts.withColumn("live_name", col("name"))
    return exact_matches.unionByName(fuzzy_matches).filter(
        "posted_rows > 0 AND live_rows > 0"
    )


def _tokenize_name(name_column: str) -> Column:
    return array_distinct(regexp_extract_all(name_column, lit(r"([\p{L}\p{M}]+)")))


def _explode_name_tokens() -> Column:
    return explode(_tokenize_name("name")).alias("word")


def _with_blocking_key(df: DataFrame, rule: str, name_key: Column) -> DataFrame:
    """Add the blocking rule and key. A rule is named for the strongest name agreement it finds."""
    return df.withColumns({"route": lit(rule), "name_key": name_key})


def _block_posted_records(posted: DataFrame, inputs: LinkageInputs) -> DataFrame:
    name_matches = lookup(posted, inputs.spellings, "name", "inner")
    token_matches = lookup(
        posted.select("*", _explode_name_tokens()), inputs.words, "word", "inner"
    )
    blocked_dfs = [
        _with_blocking_key(name_matches, "equal", col("live_name")),
        _with_blocking_key(token_matches, "shared_word", col("word")),
        _with_blocking_key(posted, "different", lit("")),
    ]
    level = when(col("name") != col("live_name"), "one_edit").otherwise(col("route"))
    return union_all(blocked_dfs).withColumn("name_agreement", level)


def _block_live_records(live: DataFrame) -> DataFrame:
    blocked_dfs = [
        _with_blocking_key(live, "equal", col("name")),
        _with_blocking_key(
            live.select("*", _explode_name_tokens()), "shared_word", col("word")
        ),
        _with_blocking_key(live, "different", lit("")),
    ]
    return union_all(blocked_dfs)


def _count_same_id_levels(inputs: LinkageInputs) -> dict[Level, float]:
    """Count live records at each agreement level against one posted record with the same id."""
    deduplicated = last_per_key(
        inputs.posted, ["id"], _COMPARISON_COLUMNS, ["id", *_COMPARISON_COLUMNS]
    )
    pairs = lookup(
        inputs.live,
        deduplicated.select("id", struct("*").alias("posted")),
        "id",
        "inner",
    )
    counts = {}
    for field, levels in LEVELS.items():
        conditions = {
            level: _value(column) == _value(column, "posted.") if column else lit(True)
            for level, column in levels.items()
        }
        if "one_edit" in conditions:
            conditions["one_edit"] = levenshtein("name", "posted.name", 1) == 1
            conditions["shared_word"] = arrays_overlap(
                _tokenize_name("name"), _tokenize_name("posted.name")
            )
        counts |= {
            (field, level): count_if(first_match(conditions) == level)
            for level in levels
        }
    return dict(zip(counts, pairs.agg(*counts.values()).first()))


def _count_all_pair_levels(inputs: LinkageInputs) -> tuple[dict[Level, float], int]:
    """Return the number of (posted, live) pairs per agreement level, and the live record count."""
    # Every pair agrees on the trailing constant, which gives the total pair count.
    unpivoted = posexplode(array(*map(_value, _FREQUENCY_COLUMNS), lit(0))).alias(
        "position", "value"
    )
    pair_count = F.sum(col("posted_rows").cast("double") * col("live_rows")).alias(
        "pairs"
    )
    totals = (
        _count_by_side(
            inputs.posted.select(unpivoted).dropna(),
            inputs.live.select(unpivoted).dropna(),
        )
        .groupBy("position")
        .agg(pair_count, F.sum("live_rows").alias("live_rows"))
        .collect()
    )
    exact_counts = {
        (*_FREQUENCY_COLUMNS, None)[row.position]: row.pairs for row in totals
    }
    exact_counts["name"] = (
        inputs.spellings.filter("name = live_name").agg(pair_count).first().pairs or 0
    )
    # A pair is counted once per shared token, which slightly underestimates the weight.
    fuzzy_levels = {"one_edit": inputs.spellings, "shared_word": inputs.words}
    fuzzy_levels = {
        level: df.agg(pair_count).first().pairs or 0
        for level, df in fuzzy_levels.items()
    }

    counts = {}
    for field, levels in LEVELS.items():
        stronger_count = 0
        for level, column in levels.items():
            cumulative = max(
                fuzzy_levels.get(level, exact_counts.get(column, 0)), stronger_count
            )
            counts[field, level], stronger_count = (
                cumulative - stronger_count,
                cumulative,
            )
    return counts, max((row.live_rows for row in totals), default=0)


def _smoothed_probabilities(counts: dict[Level, float]) -> dict[Level, float]:
    """Convert counts to per-field probabilities, with Laplace smoothing to avoid zeros."""
    return {
        (field, level): (count + 1)
        / sum(counts[field, lvl] + 1 for lvl in LEVELS[field])
        for (field, level), count in counts.items()
    }


def _agreement(field: str) -> Column:
    """Return the agreement level of `field` in a row's `pattern`."""
    return lit([levels[_FIELDS.index(field)] for levels in _AGREEMENT_PATTERNS])[
        col("pattern")
    ]


def _qualifying_patterns(model: LinkageModel, min_weight: float) -> Column:
    """Build an array of agreement patterns that can reach `min_weight` under a row's blocking rule.

    `group` hashes the record's values in the columns that must agree, and is null if any of them is
    null. Full agreement is always included, so the array is never empty.
    """
    patterns = {rule: [] for rule in _BLOCKING_RULES}
    for pattern_index, levels in enumerate(_AGREEMENT_PATTERNS):
        field_levels = dict(zip(_FIELDS, levels))
        weight = sum(
            model.weight(field, level) for field, level in field_levels.items()
        )
        columns = [
            "route",
            "name_key",
            *filter(None, (LEVELS[f][field_levels[f]] for f in _FIELDS)),
        ]
        values = [_value(column) for column in columns]
        is_complete = ~any_of(map(isnull, values))
        pattern = struct(
            when(is_complete, xxhash64(lit(pattern_index), *values)).alias("group"),
            lit(weight).alias("weight"),
            lit(pattern_index).alias("pattern"),
        )
        for rule, rule_patterns in patterns.items():
            if (
                set(levels) == {"equal"}
                or model.weight("name", rule) + weight >= min_weight
            ):
                rule_patterns.append(pattern)
    return coalesce(
        *(when(col("route") == rule, array(*patterns[rule])) for rule in patterns)
    )
