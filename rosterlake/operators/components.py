"""Connected components of a graph of ids.

Each iteration first contracts edges locally within bounded partitions, which resolves most
components immediately. Components that span partitions are then reduced by the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), whose
iteration count is logarithmic in the length of a chain. No step collects a node's adjacency list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from rosterlake.operators.joins import lookup
from rosterlake.runtime import materialize, materialize_with_metrics

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, edges_per_task: int = 2_000_000
) -> DataFrame:
    """Map each node to the smallest node id in its component.

    Input and output have the non-null bigint columns `child` and `parent`, with child > parent.
    The smallest node of a component never appears as a `child` in the output.
    """
    while True:
        edges, metrics = materialize_with_metrics(edges.distinct(), edges=count("*"))
        num_partitions = max(1, math.ceil(metrics["edges"] / edges_per_task))
        # Range partitioning colocates a node's edges but can split a skewed node across tasks.
        partitioned_edges = edges.repartitionByRange(num_partitions, "parent", "child")
        edges = materialize(
            partitioned_edges.mapInArrow(
                _make_contraction_task(), "child bigint, parent bigint"
            ).distinct()
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _make_contraction_task() -> Callable[[Batches], Batches]:
    """Build the task function, nested so it pickles by value for executors without this package."""

    def contract_partition(batches: Batches) -> Batches:
        endpoints = [np.stack([batch["child"], batch["parent"]]) for batch in batches]
        if not endpoints:
            return
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        left, right = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        is_child = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"child": nodes[is_child], "parent": nodes[root[is_child]]}
        )

    return contract_partition


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form stars: every child has one parent and no children."""
    return (
        edges.select(posexplode(array("parent", "child")).alias("is_child", "node"))
        .groupBy("node")
        .agg(((F.max("is_child") == 1) & (count("*") > 1)).alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _smallest_parents(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("child").alias(key)).agg(
        F.min(edges.parent).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its smallest parent."""
    joined_df = lookup(edges, _smallest_parents(edges, "parent"), "parent")
    return joined_df.select("child", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and its other parents, to its smallest parent."""
    return lookup(
        edges, _smallest_parents(edges, "child"), "child", "inner"
    ).selectExpr("if(parent = smallest, child, parent) AS child", "smallest AS parent")
