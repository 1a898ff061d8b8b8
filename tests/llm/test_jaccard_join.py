from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import jaccard_join, queries, shingles
from rosterlake.llm.shingles import SimilarityConfig
from rosterlake.runtime import materialize
from tests import support
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.support import to_multiset


def shingle_set(text: str | None, size: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_jaccard_join(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    sets = [shingle_set(row[1], similarity.words) for row in rows]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for (a, set_a), (b, set_b) in itertools.combinations(enumerate(sets), 2):
        min_size, max_size = sorted((len(set_a), len(set_b)))
        if not min_size or 100 * min_size < similarity.percent * max_size:
            continue
        overlap = len(set_a & set_b)
        if 100 * overlap >= similarity.percent * (min_size + max_size - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    member_ids = [[rows[member][0] for member in component] for component in components]
    component_ids = [min(set(ids) - {None}, default=None) for ids in member_ids]
    return [
        (row[0], len(doc_shingles), *rest)
        for row, doc_shingles, *rest in zip(rows, sets, component_ids, degrees)
    ]


def make_near_duplicate_docs() -> list[tuple]:
    """Generate clusters of chained edits near the threshold, shared passages and edge cases."""
    rng, texts = random.Random(4), []
    passage = generate_text(rng, 60)
    for length, num_variants in [(12, 8), (40, 12), (90, 70), (300, 10)]:
        cluster = [words(rng, length)]
        for _ in range(num_variants):
            variant = list(rng.choice(cluster))
            pos = rng.randrange(len(variant))
            variant[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
            cluster.append(variant)
        texts += [" ".join(member) for member in cluster]
    texts += [
        f"{passage} {generate_text(rng, suffix_length)}" for suffix_length in range(30)
    ]
    long_text = generate_text(rng, 30_000)
    texts += [long_text, long_text + " end"]
    texts += [None, None, "", " \n", "a", "A", "a b", "a\tB", "É", "é"]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[20]),
        (None, "no id"),
        (5, "same id"),
    ]


@pytest.mark.parametrize(
    ("similarity", "block_nodes", "broadcast_limit"),
    [
        (SimilarityConfig(3, 90), 512, "10m"),
        (SimilarityConfig(5, 80), 7, "-1"),
        (SimilarityConfig(1, 50), 40, "10m"),
    ],
)
def test_components_and_link_counts_match_brute_force(
    similarity, block_nodes, broadcast_limit
):
    rows = make_near_duplicate_docs()

    with support.settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        components = jaccard_join.jaccard_components(
            with_clashing_columns(documents(rows)), similarity, block_nodes
        )

    assert to_multiset(components) == to_multiset(
        brute_force_jaccard_join(rows, similarity)
    )


def test_saturated_bloom_filter_does_not_change_result(monkeypatch):
    monkeypatch.setattr("rosterlake.llm.rows.FILTER_WORDS", 1)
    rows = make_near_duplicate_docs()
    similarity = SimilarityConfig(3, 80)

    components = jaccard_join.jaccard_components(documents(rows), similarity)

    assert to_multiset(components) == to_multiset(
        brute_force_jaccard_join(rows, similarity)
    )


def test_corpus_components_match_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "documents").collect()

    components = queries.near_duplicate_components(spark, sample_dir)

    assert to_multiset(components) == to_multiset(
        row[:3] for row in brute_force_jaccard_join(rows, SimilarityConfig(3, 90))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 100), st.integers(1, 400), st.integers(0, 100), st.randoms())
def test_sets_at_threshold_share_a_prefix_filter_key(
    percent, overlap, split_percent, rng
):
    similarity = SimilarityConfig(percent=percent)
    num_unshared = similarity.largest_partner(overlap) - overlap
    split_index = overlap + num_unshared * split_percent // 100
    hashes = np.arange(overlap + num_unshared, dtype=np.uint64) << 8
    # Worst case for prefix filtering: every unshared shingle is rarer than the shared ones.
    counts = np.zeros(shingles._NUM_COUNTERS, np.uint32)
    counts[shingles._counter_index(hashes[:overlap])] = rng.randint(1, 9)

    set_a = hashes[:split_index]
    set_b = np.concatenate([hashes[:overlap], hashes[split_index:]])
    keys = [
        set(shingles._prefix_filter_keys(doc_hashes, counts, similarity))
        for doc_hashes in (set_a, set_b)
    ]

    assert keys[0] & keys[1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAb \n\x0b\xa0", max_size=30), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_intersection_sizes(texts, size):
    hashed_sets = [
        set(hashes.tolist()) for hashes in SimilarityConfig(size).sets(pa.array(texts))
    ]

    raw_sets = [shingle_set(text, size) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed_sets, raw_sets)
    )
    assert actual == expected


@pytest.mark.parametrize("block_nodes", [512, 5])
def test_keeps_one_unmodified_row_per_component(block_nodes):
    rows = make_near_duplicate_docs()
    docs = with_clashing_columns(documents(rows))

    deduped = jaccard_join.drop_near_duplicates(docs, block_nodes=block_nodes)

    reference = brute_force_jaccard_join(rows, SimilarityConfig(5, 80))
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(rows, reference)
        if doc_id == component_id
    }
    assert deduped.columns == docs.columns
    assert to_multiset(deduped.select("doc_id", "text")) == to_multiset(expected)
    assert_extra_columns_unchanged(deduped)


def test_texts_are_shuffled_once_when_dropped_ids_cannot_be_broadcast():
    docs = materialize(documents([(1, "a b"), (1, "a b"), (2, "A b"), (3, "c")]))

    with support.settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped = jaccard_join.drop_near_duplicates(docs)
        plan = support.get_physical_plan(deduped)

    assert sorted(row.doc_id for row in deduped.collect()) == [1, 3]
    assert plan.count("Exchange hashpartitioning") == 2


def test_large_near_duplicate_cluster_is_compared_only_with_anchors(spark, monkeypatch):
    rng = random.Random(8)
    original_overlaps = jaccard_join._overlaps
    base_text = generate_text(rng, 100)
    num_comparisons = spark.sparkContext.accumulator(0)

    def spy_overlaps(doc_shingles, candidates):
        num_comparisons.add(len(candidates))
        return original_overlaps(doc_shingles, candidates)

    monkeypatch.setattr(jaccard_join, "_overlaps", spy_overlaps)
    docs = documents((doc_id, f"{base_text} page {doc_id}") for doc_id in range(5000))

    components = jaccard_join.jaccard_components(docs, count_links=False)

    assert components.groupBy("component_id").count().collect() == [(0, 5000)]
    assert 4999 <= num_comparisons.value < 15_000


def test_empty_input_returns_empty_result():
    assert jaccard_join.jaccard_components(documents([])).collect() == []


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
