"""Multiset table comparison: row order is ignored, duplicates count, and equality is null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    least,
    lit,
    sequence,
    sha2,
    shiftleft,
    shiftright,
)

from rosterlake.functions.columns import row_hash
from rosterlake.runtime import shuffle_partitions

_COPIES_PER_TASK = 100_000
_SEEDS = (1, 2)


def count_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in the two tables as `old_copies` and `new_copies`."""
    return (
        old.withColumn("_is_new", lit(False))
        .unionByName(new.withColumn("_is_new", lit(True)))
        .groupBy(*old.columns)
        .agg(
            count_if(~col("_is_new")).alias("old_copies"),
            count_if("_is_new").alias("new_copies"),
        )
    )


def difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count changed, with the change in `delta`."""
    delta = (col("new_copies") - col("old_copies")).alias("delta")
    return count_copies(old, new).select(*old.columns, delta).filter(col("delta") != 0)


def overlap_aggregates() -> list[Column]:
    """Build aggregates over `count_copies` output that count kept, added and removed rows."""
    old = col("old_copies")
    new = col("new_copies")
    overlap = least(old, new)
    metrics = {
        "rows_kept": overlap,
        "rows_added": new - overlap,
        "rows_removed": old - overlap,
    }
    return [
        coalesce(F.sum(metric), lit(0)).alias(name) for name, metric in metrics.items()
    ]


def apply_difference(old: DataFrame, diff_df: DataFrame) -> DataFrame:
    """Apply `difference` output to `old`. Heavily duplicated rows are exploded across tasks."""
    row_counts = (
        old.withColumn("delta", lit(1))
        .unionByName(diff_df)
        .groupBy(*old.columns)
        .agg(F.sum("delta").alias("_copies"))
        .filter(col("_copies") > 0)
    )
    chunks = row_counts.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(_COPIES_PER_TASK)))
    )
    chunk_end = least("_copies", col("_first") + (_COPIES_PER_TASK - 1))
    return (
        chunks.repartition(shuffle_partitions(old.sparkSession), *old.columns, "_first")
        .withColumn("_copy", explode(sequence("_first", chunk_end)))
        .select(*old.columns)
    )


def compute_fingerprint(df: DataFrame, diff_df: DataFrame | None = None) -> str:
    """Compute the `fingerprint` of `df`, optionally as if `diff_df` had been applied.

    The underlying hash sums are additive, so this avoids the shuffle in `apply_difference`.
    """
    weighted_df = df.withColumn("delta", lit(1))
    if diff_df is not None:
        weighted_df = weighted_df.unionByName(diff_df)
    return weighted_df.agg(fingerprint(df.columns, col("delta"))).first()[0]


def fingerprint(columns: Sequence[str], copies: Column) -> Column:
    """Build a checksum aggregate for a multiset of rows, with negligible collision risk.

    Sums two independent 64-bit hashes of each row, weighted by `copies`. Sums are order-independent
    and can be computed per partition, and duplicate rows do not cancel out as they would with XOR.
    """
    return sha2(concat_ws(":", *_hash_sums(columns, copies)), 256)


def _hash_sums(columns: Sequence[str], copies: Column) -> list[Column]:
    """Sum row hashes in 16-bit chunks to avoid integer overflow for up to 2^48 rows."""
    return [
        coalesce(
            F.sum(shiftright(shiftleft(hash_col, bit_offset), 48) * copies), lit(0)
        )
        for hash_col in (row_hash(columns, seed) for seed in _SEEDS)
        for bit_offset in range(0, 64, 16)
    ]
