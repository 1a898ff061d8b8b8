from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from rosterlake.operators import joins, merge
from rosterlake.operators.running import with_running_aggregate
from rosterlake.runtime import materialize
from tests.support import at, to_multiset, create_df, get_physical_plan, settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def timeline() -> tuple[list[tuple], list[tuple]]:
    """Generate rows and events with ties, null keys, and timestamps around minute boundaries."""
    rng = random.Random(1)
    timestamps = [
        at(minute * 60 + offset)
        for minute in (-9, 0, 1, 2, 999)
        for offset in (-1e-6, 0, 1e-6, 30)
    ]
    rows = [(rng.choice([1, 2, 3, None]), rng.choice(timestamps)) for _ in range(200)]
    events = [
        (rng.choice([1, 1, 2, None]), rng.choice(timestamps), i) for i in range(30)
    ]
    return rows, events


def joined(join_fn, rows: list[tuple], events: list[tuple]):
    left_df = create_df("k int, t timestamp_ntz", rows)
    events_df = create_df("k int, t timestamp_ntz, n int", events)
    return to_multiset(join_fn(left_df, events_df, "k", "t", "t"))


def test_first_event_after_matches_brute_force(timeline):
    rows, events = timeline

    def find_expected(key, timestamp):
        later = [(t, n) for k, t, n in events if key and k == key and t > timestamp]
        return min(later, default=None)

    assert joined(joins.first_event_after, rows, events) == to_multiset(
        (*row, find_expected(*row)) for row in rows
    )


def test_last_event_until_matches_brute_force(timeline):
    rows, events = timeline

    def find_expected(key, timestamp):
        earlier = [(t, n) for k, t, n in events if key and k == key and t <= timestamp]
        return max(earlier, key=lambda event: (event[0], -event[1]), default=None)

    assert joined(joins.last_event_until, rows, events) == to_multiset(
        (*row, find_expected(*row)) for row in rows
    )


def test_lookup_broadcasts_small_table_without_shuffle(spark):
    plan = get_physical_plan(
        joins.lookup(spark.range(1000), create_df("id bigint, v int", [(1, 1)]), "id")
    )

    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END AS k"
    )
    df = spark.range(4000).selectExpr("id % 9 AS n", key_expr)
    lookup_df = create_df(
        "k bigint, v string", [(7, "a"), (7, "b"), (11, "c"), (None, "d"), (999, "e")]
    )

    with settings(NO_BROADCAST_CONF):
        assert to_multiset(joins.lookup(df, lookup_df, "k", how)) == to_multiset(
            df.join(lookup_df, "k", how)
        )


def test_salted_lookup_distributes_exact_duplicates_across_partitions(spark):
    df = spark.range(0, 90_000, 1, 64).selectExpr("if(id % 3 = 0, 7, id) AS id")

    with settings(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = joins.lookup(df, spark.range(90_000).withColumn("v", lit(1)), "id")
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).sum("v").collect()
        )

    assert sum(partition_sizes.values()) == 90_000
    assert max(partition_sizes.values()) < 7500


def test_multiple_salted_lookups_match_plain_joins(spark):
    df = spark.range(2000).selectExpr("id % 2 AS a", "nullif(id % 3, 0) AS b")
    lookup_dfs = {
        key: create_df(f"{key} bigint, {key}_name string", [(1, key)]) for key in "ab"
    }
    expected_df = df.join(lookup_dfs["a"], "a", "left").join(
        lookup_dfs["b"], "b", "left"
    )

    with settings(NO_BROADCAST_CONF):
        assert to_multiset(joins.lookup_all(df, lookup_dfs)) == to_multiset(expected_df)


def test_join_group_aggregates_shuffles_each_side_once_and_avoids_skew(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 7, nullif(id, 1)) AS key"
    )
    members_df = spark.range(20_000).selectExpr("nullif(id DIV 2, 2) AS key", "id")
    min_id = F.min("id").alias("least")

    with settings(NO_BROADCAST_CONF):
        result_df = joins.join_group_aggregates(df, members_df, "key", min_id)
        plan = get_physical_plan(result_df)
        max_partition_size = (
            result_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert to_multiset(result_df) == to_multiset(
        df.join(members_df.groupBy("key").agg(min_id), "key")
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert max_partition_size < 5000


def test_shared_keys_shuffles_each_side_once_for_large_batch(spark):
    history_df = spark.range(3000).selectExpr("if(id % 3 = 0, 7, nullif(id, 1)) AS id")
    batch_df = create_df("id bigint", [(7,), (7,), (8,), (9,), (None,)])

    with settings(NO_BROADCAST_CONF):
        shared_keys_df = joins.shared_keys(history_df, batch_df, "id")
        plan = get_physical_plan(shared_keys_df)

    assert to_multiset(shared_keys_df) == to_multiset([(7,), (8,)])
    assert plan.count("Exchange hashpartitioning") == 2 and "_salt" not in plan


def test_large_upsert_avoids_partition_skew(spark):
    live_df = spark.range(20_000)
    changes_df = spark.range(16_000, 24_000)

    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_rows = (
            merge.upsert(live_df, changes_df)
            .withColumn("task", spark_partition_id())
            .collect()
        )

    expected_actions = ["kept"] * 16_000 + ["updated"] * 4000 + ["inserted"] * 4000
    assert to_multiset(row[:2] for row in merged_rows) == to_multiset(
        enumerate(expected_actions)
    )
    assert (
        max(
            to_multiset(
                [row.task] for row in merged_rows if row.action != "kept"
            ).values()
        )
        < 2000
    )


def test_key_range_filter_is_pushed_down_to_parquet(spark):
    filtered_df = joins.filter_to_key_range(
        materialize(spark.range(100)), spark.range(40, 60, 10), "id"
    )

    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,50)" in get_physical_plan(
            filtered_df
        )


def test_group_minimum_avoids_skew_on_hot_key(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 7) AS key", "id AS value"
    )

    with settings(NO_BROADCAST_CONF):
        result_df = joins.with_group_minimum(df, "key", "value", "least")
        max_partition_size = (
            result_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert to_multiset(result_df.select("key", "least").distinct()) == to_multiset(
        df.groupBy("key").min("value")
    )
    assert max_partition_size < 5000


def test_running_sum_accumulates_across_range_partitions(spark):
    df = spark.range(3000).selectExpr("nullif(id % 2, 0) AS key", "id", "1 AS one")

    with settings(NO_BROADCAST_CONF):
        rows = with_running_aggregate(
            df, ["key"], ["id"], F.sum, "one", "before"
        ).collect()

    assert {row.id: row.before for row in rows} == {
        n: n // 2 or None for n in range(3000)
    }
