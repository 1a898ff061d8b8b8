"""Operators for merging rows into a table by id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from rosterlake.operators.joins import lookup, shared_keys
from rosterlake.operators.multisets import count_copies


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the last row for each key, as ordered by `order`.

    Uses an aggregate instead of a window so partial aggregation reduces hot keys before shuffling.
    """
    last_row = max_by(struct(*columns), struct(*order))
    return df.groupBy(*keys).agg(last_row.alias("last")).select("last.*")


def upsert(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert changes by id, replacing all matching target rows or inserting if none match.

    `changes_df` must have one row per id and should be materialized because it is read twice.
    The `action` column marks each output row as 'kept', 'updated' or 'inserted'.
    """
    unchanged_df = lookup(
        target_df, changes_df.select("id"), "id", "left_anti"
    ).withColumn("action", lit("kept"))
    matched_ids = shared_keys(target_df, changes_df, "id").withColumn(
        "action", lit("updated")
    )
    return unchanged_df.unionByName(
        changes_df.join(matched_ids, "id", "left").fillna({"action": "inserted"})
    )


def find_missing_rows(live_df: DataFrame, backup_df: DataFrame) -> DataFrame:
    """Return distinct backup rows whose id is missing from the live table, flagged `is_restored`.

    Only ids are shuffled to find the missing ones, which are usually few enough to broadcast.
    """
    id_counts = count_copies(backup_df.select("id"), live_df.select("id"))
    missing_df = lookup(
        backup_df,
        id_counts.filter(col("new_copies") == 0).select("id"),
        "id",
        "left_semi",
    )
    return missing_df.distinct().withColumn("is_restored", lit(True))
