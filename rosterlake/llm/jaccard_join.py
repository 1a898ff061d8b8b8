"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one *node*, so duplicates add no comparisons.
2. Each node has a few blocking keys, each made of a size band and a rare shingle. Matching nodes
   share at least one key. The smallest node for a key is its *anchor*, and nodes with the same
   anchor form a neighbourhood. Near-duplicates share most keys but only a few anchors, so candidate
   pairs are never materialized.
3. Neighbourhoods are partitioned into tiles of bounded size. Within a tile, nodes of compatible
   sizes are compared using hashed bitmaps, whose Hamming distance gives an upper bound on the
   overlap (Sandes et al., "Bitmap Filter", 2020).
4. Sorted shingles are fetched and intersected only for nodes that still have a candidate match.
   A tile returns one row per node, with its link (match) count and a node it is connected to.

Counting links requires comparing all pairs of near-duplicates. Finding connected components is
cheaper: members of a large neighbourhood are first compared with its anchor, and those that match
are marked *settled* and never compared with each other. A near-duplicate cluster of any size then
takes linear time.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rosterlake.llm import shingles
from rosterlake.llm.batches import Batches, batched, offsets_of, iter_rows
from rosterlake.llm.rows import (
    build_bloom_filter,
    pack_row,
    split_by_bloom_filter,
    unpack_row,
)
from rosterlake.llm.shingles import SimilarityConfig
from rosterlake.model import union_all
from rosterlake.operators.components import connected_components
from rosterlake.operators.joins import lookup, with_group_minimum
from rosterlake.runtime import keeps_only_result, materialize

BLOCK_NODES = 512
_BLOCK_SHINGLES = 1 << 20
_RESULT_BATCH_ROWS = 1 << 16

_CANDIDATE_SCHEMA = "anchor bigint, node bigint, size bigint, is_settled boolean"
_LINK_SCHEMA = "anchor bigint, node bigint, root bigint, links bigint"


class _TileMember(NamedTuple):
    """A node in a tile. The last three fields are populated only for exact verification."""

    block: int
    node: int
    size: int
    bitmap: bytes
    is_settled: bool
    copies: int = 0
    earlier_anchors: list[int] | None = None
    shingles: bytes = b""


class _Tile(NamedTuple):
    """One block of a neighbourhood, or two to cross-compare. Members are in ascending size order."""

    anchor: int
    is_across: bool
    members: list[_TileMember]


def jaccard_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and, if `count_links`, `n_links`.

    `component_id` is the smallest id in the row's connected component, and `n_links` is the number
    of other rows it matches. Texts that are null or have no words never match. Duplicate rows match
    each other. Rows with null or duplicate ids are compared normally, and a component with only
    null ids has a null id. Other columns are ignored. Empty input produces an empty result.
    """
    components = _similarity_join(
        documents, similarity, block_nodes, count_links
    ).select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return the row with the smallest id from each of the `jaccard_components`, unchanged.

    Null ids sort last. Rows whose text is null or has no words are always kept.
    """
    matched = _similarity_join(
        documents, similarity, block_nodes, count_links=False
    ).filter("n_links > 0")
    has_words = col("text").rlike(r"[^\x20\x09-\x0D]")
    candidates, unmatched = split_by_bloom_filter(
        documents, materialize(build_bloom_filter(matched)), has_words
    )
    keys_to_drop = materialize(
        matched.filter("identity != first").select("identity").distinct()
    )
    # Deduplicating first removes hot keys, and the join reuses that shuffle of the texts.
    # Reuse requires the join key type to match the materialized key exactly, including nullability.
    join_key = _row_sort_key().cast(keys_to_drop.schema["identity"].dataType)
    deduplicated = pack_row(candidates, identity=join_key).dropDuplicates(["identity"])
    return unpack_row(deduplicated.join(keys_to_drop, "identity", "left_anti")).union(
        unmatched
    )


def _row_sort_key() -> Column:
    """Build a key that sorts by id (nulls last) and distinguishes texts with the same id."""
    return expr(
        "struct(doc_id IS NULL AS lacks_id, doc_id, xxhash64(text) AS text_hash)"
    )


@keeps_only_result
def _similarity_join(
    documents: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
    count_links: bool,
) -> DataFrame:
    """Compute each row's connected component and link count.

    Without `count_links`, pairs that are already connected are skipped, so `n_links` undercounts.
    """
    signatures = materialize(
        documents.select(
            _row_sort_key().alias("identity"),
            shingles.shingle_signature(documents, similarity).alias("set"),
        ).select(monotonically_increasing_id().alias("node"), "identity", "set.*")
    )
    nodes = materialize(
        signatures.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("node").alias("node"),
            F.min("identity").alias("first"),
            count("*").alias("copies"),
            first("bitmap").alias("bitmap"),
        )
    )
    members = _build_neighbourhoods(signatures).join(
        nodes.select("node", "size", "bitmap"), "node"
    )
    members = members.withColumn("is_settled", lit(False))

    def find_matches(candidate_members: DataFrame, only_once: bool) -> DataFrame:
        shingled = _with_shingles(
            candidate_members, nodes, documents, similarity, only_once
        )
        verify = partial(
            _verify_candidates, similarity=similarity, count_links=count_links
        )
        return materialize(
            _map_tiles(
                shingled,
                _count_blocks(candidate_members, block_nodes),
                verify,
                _LINK_SCHEMA,
            )
        )

    matches = []
    block_counts = _count_blocks(members, block_nodes)
    if not count_links and not block_counts.isEmpty():
        oversized = lookup(members.drop("bitmap"), block_counts, "anchor", "left_semi")
        # Mark all non-anchor nodes as settled so that each is compared only with the anchor.
        oversized = materialize(
            oversized.withColumn("is_settled", expr("node != anchor"))
        )
        matches.append(find_matches(oversized, only_once=False))
        anchor_matches = (
            matches[0]
            .select("anchor", "node", lit(True).alias("is_settled"))
            .distinct()
        )
        members = (
            members.drop("is_settled")
            .join(anchor_matches, ["node", "anchor"], "left")
            .fillna(False)
        )
        block_counts = _count_blocks(members, block_nodes)
    candidates = _map_tiles(
        members,
        block_counts,
        partial(_filter_candidates, similarity=similarity),
        _CANDIDATE_SCHEMA,
    )
    matches.append(find_matches(materialize(candidates.distinct()), only_once=True))

    components = _resolve_components(nodes, union_all(matches))
    results = lookup(
        signatures.select("identity", "size", "digest"), components, "digest"
    )
    return results.select(
        "identity.doc_id",
        "identity",
        col("size").alias("n_shingles"),
        coalesce("first", "identity").alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _build_neighbourhoods(signatures: DataFrame) -> DataFrame:
    """Pair each `anchor` with every `node` under its keys, including itself. Omit singletons."""
    postings = signatures.select("node", explode("keys").alias("key"))
    return materialize(
        with_group_minimum(postings, "key", "node", "anchor")
        .filter("node != anchor")
        .select("anchor", explode(array("anchor", "node")).alias("node"))
        .distinct()
    )


def _with_shingles(
    members: DataFrame,
    nodes: DataFrame,
    documents: DataFrame,
    similarity: SimilarityConfig,
    only_once: bool,
) -> DataFrame:
    """Add the columns needed for exact verification, shingling one document per node."""
    # The collected set is bounded because a node has fewer anchors than shingles.
    memberships = collect_set(struct("anchor", "is_settled")).alias("places")
    candidate_nodes = materialize(
        nodes.join(members.groupBy("node").agg(memberships), "node")
    )
    candidate_documents, _ = split_by_bloom_filter(
        documents, build_bloom_filter(candidate_nodes.select("first.doc_id"))
    )
    texts = candidate_documents.select(
        _row_sort_key().alias("first"), "text"
    ).dropDuplicates(["first"])
    earlier_anchors = F.filter(
        "places.anchor", lambda other: (other < col("anchor")) & only_once
    )
    # Shingle after the join: a text is smaller than its shingle set, and a saturated Bloom filter
    # lets every row through.
    return (
        candidate_nodes.join(texts, "first")
        .withColumn("shingles", shingles.serialized_shingles(similarity))
        .select("*", inline("places"))
        .withColumn("earlier_anchors", earlier_anchors)
    )


def _resolve_components(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `n_links` and the component's `first` row for each `digest` with at least one link."""
    edges = matches.filter("node != root").select(
        greatest("node", "root").alias("child"), least("node", "root").alias("parent")
    )
    parents = connected_components(edges).withColumnRenamed("child", "node")
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = materialize(
        nodes.join(link_counts, "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .join(parents, "node", "left")
        .select("digest", "first", "n_links", coalesce("parent", "node").alias("root"))
    )
    representatives = linked_nodes.groupBy("root").agg(F.min("first").alias("first"))
    return lookup(linked_nodes.drop("first"), representatives, "root").drop("root")


def _count_blocks(members: DataFrame, block_nodes: int) -> DataFrame:
    """Count `open` and `settled` blocks per anchor, omitting anchors that fit in one open block."""

    def count_required_blocks(condition: Column) -> Column:
        shingle_count = F.sum(when(condition, col("size")))
        return ceil(
            greatest(count_if(condition) / block_nodes, shingle_count / _BLOCK_SHINGLES)
        )

    block_counts = members.groupBy("anchor").agg(
        count_required_blocks(~col("is_settled")).alias("open"),
        count_required_blocks(col("is_settled")).alias("settled"),
    )
    return materialize(block_counts.filter("open > 1 OR settled > 0"))


def _map_tiles(
    members: DataFrame,
    block_counts: DataFrame,
    func: Callable[[_Tile], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Partition the neighbourhoods into tiles and apply `func` to each tile.

    Every pair within a neighbourhood is covered exactly once, unless both nodes are settled.
    """
    block_expr = "if(is_settled, open + pmod(xxhash64(node), settled), pmod(xxhash64(node), open))"
    n_tiles = expr("if(is_settled, open, open + settled)")
    column_names = StructType.fromDDL(schema).names
    tiled = (
        lookup(members, block_counts, "anchor")
        .fillna({"open": 1, "settled": 0})
        .withColumn("block", expr(block_expr))
        .withColumn("other", explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1))))
        .select(
            "anchor",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            "block",
            *(field for field in _TileMember._fields if field in members.columns),
        )
    )

    def process_partition(batches: Batches) -> Batches:
        tiles = (
            _Tile(anchor, low != high, [_TileMember(*row[3:]) for row in group])
            for (anchor, low, high), group in itertools.groupby(
                iter_rows(batches), lambda row: row[:3]
            )
        )
        for rows in batched(
            itertools.chain.from_iterable(map(func, tiles)), _RESULT_BATCH_ROWS
        ):
            yield pa.record_batch(list(map(pa.array, zip(*rows))), names=column_names)

    tile_keys = ["anchor", "low", "high"]
    partitioned = tiled.repartition(*tile_keys).sortWithinPartitions(*tile_keys, "size")
    return partitioned.mapInArrow(process_partition, schema)


def _iter_candidates(
    tile: _Tile, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member's index with the later indices that pass the size and bitmap filters."""
    sizes = np.array([member.size for member in tile.members])
    ends = np.searchsorted(sizes, similarity.largest_partner(sizes), "right").tolist()
    ranges = [(index, end) for index, end in enumerate(ends) if end > index + 1]
    if not ranges:
        return
    blocks = np.array([member.block for member in tile.members])
    n_words = len(tile.members[ranges[0][0]].bitmap) // 8
    bitmaps = np.zeros((len(sizes), n_words), np.uint64)
    for i in range(ranges[0][0], ranges[-1][1]):
        segments = np.frombuffer(tile.members[i].bitmap, np.uint64).reshape(-1, n_words)
        np.bitwise_xor.reduce(segments, out=bitmaps[i])
    for index, end in ranges:
        window = slice(index + 1, end)
        size_sums = sizes[index] + sizes[window]
        hamming_distances = np.bitwise_count(bitmaps[window] ^ bitmaps[index]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = similarity.links((size_sums - hamming_distances) // 2, size_sums)
        if tile.is_across:
            is_candidate &= blocks[window] != blocks[index]
        if is_candidate.any():
            yield index, index + 1 + np.flatnonzero(is_candidate)


def _filter_candidates(tile: _Tile, similarity: SimilarityConfig) -> Iterator[tuple]:
    has_candidate = np.zeros(len(tile.members), bool)
    for index, candidates in _iter_candidates(tile, similarity):
        has_candidate[index] = has_candidate[candidates] = True
    for member in itertools.compress(tile.members, has_candidate):
        yield tile.anchor, member.node, member.size, member.is_settled


def _verify_candidates(
    tile: _Tile, similarity: SimilarityConfig, count_links: bool
) -> Iterator[tuple]:
    shingle_sets = [
        np.frombuffer(member.shingles, np.uint64) for member in tile.members
    ]
    sizes = np.array([member.size for member in tile.members])
    row_counts = np.array([member.copies for member in tile.members])
    already_compared = _shares_earlier_anchor(tile.members)
    roots = np.arange(len(shingle_sets))
    link_counts = np.zeros(len(shingle_sets), np.int64)
    for index, candidates in _iter_candidates(tile, similarity):
        candidates = candidates[
            ~already_compared[index, candidates]
            & (count_links | (roots[candidates] != roots[index]))
        ]
        if not len(candidates):
            continue
        overlaps = _overlaps(
            shingle_sets[index], [shingle_sets[other] for other in candidates]
        )
        matches = candidates[
            similarity.links(overlaps, sizes[index] + sizes[candidates])
        ]
        link_counts[index] += row_counts[matches].sum()
        link_counts[matches] += row_counts[index]
        roots[np.isin(roots, roots[matches])] = roots[index]
    for i in np.flatnonzero(link_counts):
        member, root = tile.members[i], tile.members[roots[i]]
        yield tile.anchor, member.node, root.node, int(link_counts[i])


def _shares_earlier_anchor(members: list[_TileMember]) -> np.ndarray:
    """Return a boolean matrix marking the pairs of members that share an earlier anchor.

    Each pair is counted only in its first neighbourhood.
    """
    indices_by_anchor: dict[int, list[int]] = {}
    for index, member in enumerate(members):
        for anchor in member.earlier_anchors:
            indices_by_anchor.setdefault(anchor, []).append(index)
    shares_anchor = np.zeros((len(members), len(members)), bool)
    for indices in indices_by_anchor.values():
        shares_anchor[np.ix_(indices, indices)] = True
    return shares_anchor


def _overlaps(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of the sorted array `own` with each array in `others`."""
    other_values = np.concatenate(others)
    is_shared = (
        own.take(np.searchsorted(own, other_values), mode="clip") == other_values
    )
    return np.add.reduceat(
        is_shared, offsets_of(list(map(len, others)))[:-1], dtype=np.int64
    )
