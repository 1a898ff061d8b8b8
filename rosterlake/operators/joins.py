"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    equal_null,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rosterlake.functions.datetimes import MICROS_PER_SECOND, epoch_micros, floor_divide
from rosterlake.runtime import fits_broadcast, materialize, shuffle_partitions

_KEY_SAMPLE_FRACTION = 0.02
# Chunks are hash-partitioned across tasks, so they must be small to balance the load.
_CHUNKS_PER_TASK = 8

_SLICE_MICROS = 60 * MICROS_PER_SECOND


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key (inner, left, left_semi or left_anti).

    A table within the session's broadcast threshold is broadcast to avoid shuffling `rows`. A table
    that may exceed it is materialized first to get its actual size. If it is still too large, the
    join is salted.
    """
    return _lookup(rows, table, [on] if isinstance(on, str) else list(on), how, rows)


def lookup_all(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply a left `lookup` per join key, without executing earlier joins to detect hot keys."""
    joined = rows
    for key, table in tables.items():
        joined = _lookup(joined, table, [key], "left", rows)
    return joined


def join_group_aggregates(
    rows: DataFrame, members: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Inner-join `rows` to the `aggregates` of `members` grouped by `key`.

    Unlike `lookup`, this reuses the aggregation's partitioning, so the groups are neither
    materialized nor reshuffled. Aggregates for the few hot keys are broadcast instead.
    `rows` should be materialized, as it is scanned three times.
    """
    rows, members = mark_hot_keys(key, rows, members)
    hot_groups = materialize(members.filter("is_hot").groupBy(key).agg(*aggregates))
    groups = members.groupBy(key).agg(*aggregates)
    non_hot_joined = _repartition_for_join(rows.filter("NOT is_hot"), key).join(
        groups, key
    )
    return non_hot_joined.unionByName(rows.join(broadcast(hot_groups), key)).drop(
        "is_hot"
    )


def mark_hot_keys(key: str, rows: DataFrame, *other_dfs: DataFrame) -> list[DataFrame]:
    """Add `is_hot` to each DataFrame, flagging keys frequent enough in `rows` to cause skew."""
    hot_keys = broadcast(_hot_keys(rows, [key]).select("_key"))
    return [
        df.join(hot_keys, xxhash64(key) == col("_key"), "left")
        .withColumn("is_hot", isnotnull("_key"))
        .drop("_key")
        for df in (rows, *other_dfs)
    ]


def shared_keys(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of `batch` that also exist in the larger `history` table.

    A small batch is broadcast to avoid shuffling `history`. For a large batch, the distinct keys of
    `history` are shuffled once, so hot keys need no salting.
    """
    history_keys = history.select(key)
    batch_keys = _materialize_for_size_stats(batch.select(key).distinct())
    if fits_broadcast(batch_keys):
        return history_keys.join(broadcast(batch_keys), key, "left_semi").distinct()
    return history_keys.distinct().join(_repartition_for_join(batch_keys, key), key)


def filter_to_key_range(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter `rows` to the key range of `table`. Unlike a join, this allows file skipping."""
    # Collect the bounds first, because subqueries are not pushed down to the Parquet reader.
    min_key, max_key = table.agg(F.min(key), F.max(key)).first()
    return rows.filter(col(key).between(min_key, max_key))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def with_group_minimum(
    rows: DataFrame, key: str, value_column: str, output_column: str
) -> DataFrame:
    """Add `output_column` with the minimum non-null `value_column` for each row's key.

    Most keys need one shuffle and a window. The few hot keys are pre-aggregated so that their rows
    do not have to be shuffled to a single partition.
    """
    hot_rows = rows.join(
        broadcast(_hot_keys(rows, [key])), xxhash64(key) == col("_key")
    )
    hot_minimums = materialize(
        hot_rows.groupBy(key).agg(F.min(value_column).alias(output_column))
    )
    window = Window.partitionBy(key, when(isnotnull(output_column), col(value_column)))
    return rows.join(broadcast(hot_minimums), key, "left").withColumn(
        output_column, coalesce(output_column, F.min(value_column).over(window))
    )


def first_event_after(
    rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """As-of join each row to the earliest strictly later `event` with the same key.

    `event` is a struct of the event's non-key columns, or null if there is no match. Ties between
    simultaneous events go to the smallest, compared in column order.
    """
    row_position = epoch_micros(col(row_time))
    event_position = epoch_micros(col(event_time))
    return _find_next_event(rows, events, key, row_position + 1, event_position)


def last_event_until(
    rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Like `first_event_after`, but join the latest event at or before each row."""
    row_position = epoch_micros(col(row_time))
    event_position = epoch_micros(col(event_time))
    return _find_next_event(rows, events, key, -row_position, -event_position)


def _lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    sample_source: DataFrame,
) -> DataFrame:
    table = _materialize_for_size_stats(table)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    return _salted_join(rows, table, keys, how, _hot_keys(sample_source, keys))


def _materialize_for_size_stats(table: DataFrame) -> DataFrame:
    """Materialize a table that may exceed the broadcast threshold to get its actual size."""
    return table if fits_broadcast(table) else materialize(table)


def _repartition_for_join(rows: DataFrame, key: str) -> DataFrame:
    """Repartition one side of a join so that AQE does not coalesce the join's partitions.

    AQE coalesces by compressed size, but narrow rows take many times that in a hash table or sort.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), key)


def _hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return each hashed `_key` with more than one chunk of rows, and its salt count `_salts`.

    There are fewer hot keys than chunks, and the chunk count depends on the session, not the data.
    """
    num_chunks = shuffle_partitions(rows.sparkSession) * _CHUNKS_PER_TASK
    # Sampling only affects partitioning; every row still takes part in the join.
    counts = (
        rows.sample(_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys).alias("_key"))
        .count()
    )
    chunk_size = counts.agg(ceil(F.sum("count") / num_chunks)).scalar()
    salt_counts = counts.select("_key", ceil(col("count") / chunk_size).alias("_salts"))
    return materialize(salt_counts.filter(col("_salts") > 1))


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Join with `hot_keys` salted, replicating the lookup table's rows for those keys only.

    AQE skew handling is not enough, because it does not split a hot key when the next step groups
    by that key.
    """

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.join(broadcast(hot_keys), xxhash64(*keys) == col("_key"), "left")
        return df.withColumn("_salt", salt).drop("_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    # The partition id spreads exact duplicates. Unlike a random salt, it is stable across retries.
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map|variant)\b", dtype)
    ]
    row_hash = xxhash64(spark_partition_id(), *hashable_columns)
    row_salt = when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    joined = add_salt(rows, row_salt).join(
        add_salt(table, all_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def _find_next_event(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_position: Column,
    event_position: Column,
) -> DataFrame:
    """Find the event with the smallest position at or after each row's, without a range join.

    Each key's timeline is split into one-minute slices. One window runs within each slice, and
    another over per-slice aggregates propagates events across slices, so no task sorts a whole key.
    """
    rows = rows.withColumn("_position", row_position)
    payload = struct(*(column for column in events.columns if column != key)).alias(
        "event"
    )
    timeline = (
        events.withColumn("_position", event_position)
        .select(key, "_position", struct("_position", payload).alias("_next"))
        .unionByName(rows.select(key, "_position", lit(True).alias("_is_asked")), True)
        .filter(isnotnull(key))
        .groupBy(key, "_position")
        .agg(F.min("_next").alias("_next"), F.max("_is_asked").alias("_is_asked"))
        .withColumn("_slice", floor_divide(col("_position"), _SLICE_MICROS))
    )
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    propagated_events = (
        timeline.groupBy(key, "_slice")
        .agg(F.min("_next").alias("_next"), F.max("_is_asked").alias("_is_needed"))
        .withColumn("_next", F.min("_next").over(later_slices_window))
        .filter("_is_needed")
        .drop("_is_needed")
    )
    within_slice_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(desc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_events = (
        timeline.unionByName(propagated_events, allowMissingColumns=True)
        .withColumn("_next", F.min("_next").over(within_slice_window))
        .filter("_is_asked")
        .select(key, "_position", "_next.event")
    )
    return lookup(rows, next_events, [key, "_position"]).drop("_position")
