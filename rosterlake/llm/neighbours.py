"""Approximate nearest neighbour search using shifted Hilbert curves.

Vectors and queries are range-partitioned together by each curve's key, which gives every point a
position among the vectors. Each query is compared with the vectors in a window around its position
on each curve, and the top candidates from all windows are merged by exact Euclidean distance.

The required window size depends on the data, from a few rows for clustered vectors to much of the
table for noise. It is therefore calibrated by running an exact search for a sample of queries and
choosing the smallest window that reaches the target recall.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from rosterlake.llm.batches import Batches, to_list_array, is_run_start
from rosterlake.llm.hilbert import HilbertCurves
from rosterlake.llm.rows import uniform
from rosterlake.operators.running import with_running_aggregate
from rosterlake.runtime import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
    shuffle_partitions,
)

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RUN_KEY = ["curve", "block", "is_query"]

# Approximate number of query-vector pairs per matrix multiplication when searching a block.
_TILE_PAIRS = 1 << 20


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the Hilbert curve index.

    The curves are fitted on `fit_rows` vectors, and the window is calibrated to `recall` on
    `probe_queries` queries. Setting `window` (rows on each side of a query) skips calibration. A
    task holds one block at a time, capped at `block_rows` vectors and `block_bytes` as doubles.
    """

    curves: int = 8
    axes: int = 10
    recall: float = 0.96
    window: int | None = None
    fit_rows: int = 10_000
    probe_queries: int = 200
    block_rows: int = 1 << 16
    block_bytes: int = 32 << 20
    seed: int = 0

    def rows_per_block(self, vectors: int, dim: int, tasks: int) -> int:
        """Return the largest block size that fits the limits without leaving tasks idle.

        Larger blocks are preferred because a query is replicated to every block in its window.
        """
        max_rows = min(self.block_rows, self.block_bytes // (8 * dim))
        return max(min(max_rows, vectors * self.curves // (4 * tasks)), 1)


@keeps_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate `k` nearest vectors: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the Euclidean
    distance in double precision. Ties go to the smaller id, and a query never matches its own id.
    Rows are dropped if the id is null, or if the vector is null, is all zeros, has non-finite
    values or differs from the most common dimension. Rows are deduplicated by id, keeping the
    smallest vector. A query gets all vectors if there are fewer than `k`, and empty inputs give an
    empty result.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dim, _ = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
    points, counts = materialize_with_metrics(
        vectors.withColumn("is_query", lit(False))
        .union(queries.withColumn("is_query", lit(True)))
        .filter(size("embedding") == dim)
        .groupBy("is_query", "vec_id")
        .agg(F.min("embedding").alias("embedding")),
        vectors=count_if(~col("is_query")),
        queries=count_if("is_query"),
    )
    if not (counts["queries"] and counts["vectors"]):
        return _top_k_matches(
            vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k
        )
    vectors = points.filter("NOT is_query")
    queries = points.filter("is_query")
    sample = _to_matrix(
        _sample_rows(vectors, counts["vectors"], settings.fit_rows)["embedding"]
    )
    curves = HilbertCurves.fit(sample, settings.curves, settings.axes, settings.seed)
    positions = _curve_positions(points, curves)
    window = settings.window
    if window is None:
        probes = _sample_rows(queries, counts["queries"], settings.probe_queries)
        window = _window_for_recall(
            settings.recall, _exact_neighbours(vectors, probes, k), positions
        )
    indexed = points.join(positions, ["is_query", "vec_id"])
    block_rows = settings.rows_per_block(
        counts["vectors"], dim, shuffle_partitions(indexed.sparkSession)
    )
    return _top_k_matches(_search(indexed, max(window, 2 * k), k, block_rows), k)


class _VectorBlock:
    """An in-memory block of vectors that supports exact search."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["vec_id"].to_numpy()
        self.vectors = _to_matrix(batch["embedding"])
        self.squares = (self.vectors**2).sum(axis=1)

    def nearest(
        self, queries: pa.RecordBatch, centres: np.ndarray, window: int, k: int
    ) -> pa.RecordBatch:
        """Return each query's `k` nearest vectors within `window` rows of its centre.

        `centres` must be sorted in ascending order.
        """
        query_ids = queries["vec_id"].to_numpy()
        points = _to_matrix(queries["embedding"])
        candidates = itertools.chain.from_iterable(
            self._shortlists(points[tile], centres[tile], window, k + 1)
            for tile in self._tiles(centres, window)
        )
        ids, scores = zip(
            *map(partial(self._rerank, k=k), query_ids, points, candidates)
        )
        columns = [
            np.repeat(query_ids, list(map(len, ids))),
            *map(np.concatenate, (ids, scores)),
        ]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    def _tiles(self, centres: np.ndarray, window: int) -> Iterator[slice]:
        """Yield slices of consecutive queries whose windows mostly overlap."""
        max_queries = max(_TILE_PAIRS // min(3 * window, len(self.ids)), 1)
        start = 0
        ends = np.searchsorted(centres, centres + window // 2, "right")
        while start < len(centres):
            tile = slice(start, min(ends[start], start + max_queries))
            yield tile
            start = tile.stop

    def _shortlists(
        self, points: np.ndarray, centres: np.ndarray, window: int, top_n: int
    ) -> Iterator[np.ndarray]:
        """Yield each window's top candidate rows using dot products, allowing for rounding."""
        starts, stops = (centres + np.array([[-window], [window + 1]])).clip(
            0, len(self.ids)
        )
        span = slice(starts[0], stops[-1])
        tile_scores = -2 * points @ self.vectors[span].T
        max_sq_norm = self.squares[span].max(initial=0)
        tile_scores += self.squares[span]
        for point, scores, start, stop in zip(points, tile_scores, starts, stops):
            scores = scores[start - span.start : stop - span.start]
            cutoff = (
                np.partition(scores, top_n - 1)[top_n - 1]
                if len(scores) > top_n
                else np.inf
            )
            yield start + np.flatnonzero(
                ~(scores > cutoff + 1e-9 * (max_sq_norm + point @ point))
            )

    def _rerank(
        self, query_id: int, point: np.ndarray, indices: np.ndarray, k: int
    ) -> tuple:
        indices = indices[self.ids[indices] != query_id]
        ids = self.ids[indices]
        scores = np.sqrt(((self.vectors[indices] - point) ** 2).sum(axis=1))
        top_k = np.lexsort((ids, scores))[:k]
        return ids[top_k], scores[top_k]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = df.select(col("vec_id").cast("bigint"), "embedding")
    return df.filter(isnotnull("vec_id") & is_finite & is_nonzero)


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _sample_rows(df: DataFrame, row_count: int, limit: int) -> pa.RecordBatch:
    """Sample at most `limit` of the `row_count` rows deterministically by hashing their ids."""
    sample_key = uniform("vec_id", seed=2)
    sample = (
        df.filter(sample_key * row_count < 2 * limit + 100)
        .orderBy(sample_key)
        .limit(limit)
    )
    return sample.toArrow().combine_chunks().to_batches()[0]


def _curve_positions(points: DataFrame, curves: HilbertCurves) -> DataFrame:
    """Compute each point's `position` on each `curve` as the number of preceding vectors."""

    def compute_keys(embeddings: pa.Array) -> pa.Array:
        keys = curves.keys(_to_matrix(embeddings))
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    curve_keys = arrow_udf(compute_keys, "array<bigint>")("embedding").alias("keys")
    entries = materialize(points.select("is_query", "vec_id", curve_keys)).selectExpr(
        "is_query",
        "vec_id",
        "posexplode(keys) AS (curve, key)",
        "if(is_query, 0L, 1L) AS rows",
    )
    # Include the id in the sort key so that many identical vectors don't skew the range partitions.
    sort_cols = ["key", "vec_id", "rows"]
    positions = with_running_aggregate(
        entries, ["curve"], sort_cols, F.sum, "rows", "position"
    )
    return materialize(
        positions.select("is_query", "vec_id", "curve", "position").fillna(0)
    )


def _exact_neighbours(vectors: DataFrame, queries: pa.RecordBatch, k: int) -> DataFrame:
    """Run a brute-force search for a bounded set of queries, one batch of vectors at a time."""

    def search(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield _VectorBlock(batch).nearest(
                queries, np.zeros(len(queries), int), len(batch), k
            )

    return _top_k_matches(vectors.mapInArrow(search, _MATCH_SCHEMA), k)


def _window_for_recall(
    recall: float, ground_truth: DataFrame, positions: DataFrame
) -> int:
    """Return the smallest window that reaches `recall`, counting neighbours found on any curve."""
    endpoints = ground_truth.select(
        "query_id", "rank", posexplode(array("vec_id", "query_id"))
    )
    endpoints = endpoints.selectExpr(
        "query_id", "rank", "pos = 1 AS is_query", "col AS vec_id"
    )
    gaps = (
        positions.join(broadcast(endpoints), ["is_query", "vec_id"])
        .groupBy("query_id", "rank", "curve")
        .agg((F.max("position") - F.min("position")).alias("gap"))
        .toArrow()
        .group_by(["query_id", "rank"])
        .aggregate([("gap", "min")])
    )
    return int(np.quantile(gaps["gap_min"], recall, method="higher")) if gaps else 0


def _search(indexed: DataFrame, window: int, k: int, block_rows: int) -> DataFrame:
    """Replicate each query to the blocks its window overlaps, then search each block.

    A block's vectors are buffered in memory, while its queries are streamed.
    """
    radius = when(col("is_query"), window).otherwise(0)
    first, last = (
        floor((col("position") + sign * radius) / block_rows) for sign in (-1, 1)
    )
    blocks = indexed.withColumn(
        "block", explode(sequence(greatest(first, lit(0)), last))
    )

    def search(batches: Batches) -> Batches:
        for _, runs in itertools.groupby(_iter_runs(batches), lambda run: run[0][:2]):
            vector_batches, block = [], None
            for (_, _, is_query), batch in runs:
                if not is_query:
                    vector_batches.append(batch)
                elif vector_batches:
                    block = block or _VectorBlock(pa.concat_batches(vector_batches))
                    centres = (
                        batch["position"].to_numpy()
                        - vector_batches[0]["position"][0].as_py()
                    )
                    yield block.nearest(batch, centres, window, k)

    ordered = blocks.repartition("curve", "block").sortWithinPartitions(
        *_RUN_KEY, "position"
    )
    return ordered.mapInArrow(search, _MATCH_SCHEMA)


def _iter_runs(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = [np.asarray(batch[name]) for name in _RUN_KEY]
        starts = np.flatnonzero(np.any([is_run_start(key) for key in keys], axis=0))
        for start, end in itertools.pairwise([*starts, len(batch)]):
            yield tuple(key[start] for key in keys), batch[start:end]


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct matches for each query.

    `dense_rank` lets tasks prune before the shuffle even when several curves find the same vector.
    """
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()
