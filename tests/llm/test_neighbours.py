from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from rosterlake.llm import neighbours, queries
from rosterlake.llm.hilbert import hilbert_keys
from rosterlake.llm.neighbours import IndexSettings
from tests.llm.support import with_clashing_columns
from tests.support import create_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@10, asserting that each query has ten ranked results with exact distances."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        query_results = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, ids, scores = map(list, zip(*query_results))
        assert ranks == list(range(1, 11)) and scores == sorted(scores)
        assert scores == pytest.approx(distances[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[:10]))
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_adjacent_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))

    keys = hilbert_keys(cells, bits)

    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_window_has_high_recall_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 32))[np.arange(4000) % 200] + rng.normal(
        0, 0.1, (4000, 32)
    )
    df = create_df(VECTOR_SCHEMA, enumerate(vectors.tolist())).repartition(4)
    settings = IndexSettings(window=30, block_rows=100)

    results = neighbours.nearest_neighbours(
        df, df.filter("vec_id < 200"), settings=settings
    )

    assert recall(results.collect(), vectors, range(200)) > 0.95


def test_window_calibrated_on_probe_queries_generalizes():
    vectors = np.random.default_rng(1).normal(size=(3000, 24))
    df = create_df(VECTOR_SCHEMA, enumerate(vectors.tolist())).repartition(4)
    settings = IndexSettings(probe_queries=40, fit_rows=500, block_rows=256)

    results = neighbours.nearest_neighbours(
        df, df.filter("vec_id < 400"), settings=settings
    )

    assert 0.92 < recall(results.collect(), vectors, range(400)) < 1


def test_block_size_does_not_change_result():
    df = create_df(
        VECTOR_SCHEMA,
        enumerate(np.random.default_rng(2).normal(size=(600, 12)).tolist()),
    )
    query_df = df.filter("vec_id < 150")

    small_block_results, large_block_results = (
        neighbours.nearest_neighbours(
            df, query_df, settings=IndexSettings(window=25, block_rows=n)
        )
        for n in (7, 1000)
    )

    assert sorted(small_block_results.collect()) == sorted(
        large_block_results.collect()
    )


def test_block_size_is_bounded_by_memory_and_parallelism():
    settings = IndexSettings()

    assert settings.rows_per_block(10**9, 64, tasks=2000) == 65_536
    assert settings.rows_per_block(10**9, 4096, tasks=2000) == 1024
    assert settings.rows_per_block(10**6, 64, tasks=2000) == 1000


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (3, [9.0, 9.0]), *enumerate(invalid_vectors, 100)]
    df = with_clashing_columns(create_df(VECTOR_SCHEMA, rows))

    results = neighbours.nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 100")
    )

    assert sorted(results.collect()) == [(0, 1, 1, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]


def test_external_query_finds_duplicate_vectors_across_blocks():
    df = create_df(VECTOR_SCHEMA, [(vec_id, [1.0, 2.0]) for vec_id in range(500)])
    query_df = create_df(VECTOR_SCHEMA, [(-1, [4.0, 6.0])])

    results = neighbours.nearest_neighbours(
        df, query_df, 2, IndexSettings(block_rows=16)
    )

    assert sorted(results.collect()) == [(-1, 1, 0, 5.0), (-1, 2, 1, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates_returns_empty_result(rows):
    df = create_df(VECTOR_SCHEMA, rows)

    assert neighbours.nearest_neighbours(df, df).collect() == []


def test_recall_on_corpus_embeddings(spark, large_dir):
    rows = (
        queries.read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = np.array([row.embedding for row in rows])

    results = queries.hilbert_neighbours(spark, large_dir).collect()

    assert recall(results, vectors, range(0, len(rows), 100)) >= 0.9
