"""Per-caller metrics for rejected records, retries and request quota usage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    make_dt_interval,
    min_by,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    when,
    window,
)

from rosterlake.functions.datetimes import time_bucket
from rosterlake.operators.requests import is_rejected, validate_records
from rosterlake.operators.running import with_running_aggregate
from rosterlake.runtime import keeps_only_result

LOAD_CALL, INSERT_CALL = "load_csv", "insert_data"

REQUESTS_PER_MINUTE = 2
RETRY_GAP_SECONDS = 600

BODY_KEY = ("caller", "body_digest")
BURST_SCHEMA = (
    "caller string, body_digest binary, "
    "first_request_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, attempts bigint"
)

MINUTE_KEY = ("caller", "minute_start")
USAGE_SCHEMA = (
    "caller string, minute_start timestamp_ntz, requests bigint, "
    "earliest array<struct<received_at: timestamp_ntz, request_id: bigint>>"
)

_ARRIVAL_ORDER = ("received_at", "request_id")


def count_rule_violations(requests: DataFrame) -> DataFrame:
    """Count rejected records per caller, table and `rule`, with first and last seen times."""
    return (
        validate_records(requests)
        .filter(is_rejected())
        .withColumn("rule", explode(split("errors", ",")))
        .groupBy("caller", "table_name", "rule")
        .agg(
            count("*").alias("records"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def sliding_reject_rates(requests: DataFrame, days: int = 7) -> DataFrame:
    """Compute per-caller counts and reject rates over sliding windows starting at midnight UTC."""
    return (
        validate_records(requests, keep_empty=True)
        .groupBy(window("received_at", f"{days} days", "1 day"), "caller")
        .agg(
            count_if("opens_request").alias("requests"),
            count("record_no").alias("records"),
            count_if(is_rejected()).alias("rejected"),
        )
        .selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            "try_divide(rejected, records) AS reject_rate",
        )
    )


def with_body_digest(requests: DataFrame) -> DataFrame:
    """Drop null bodies and replace the rest with 32-byte digests to shrink shuffles and state."""
    digest = unhex(sha2("body", 256)).alias("body_digest")
    return requests.filter(isnotnull("body")).select(*_ARRIVAL_ORDER, "caller", digest)


def retry_gap() -> Column:
    """Return the maximum interval between consecutive requests in a burst."""
    return make_dt_interval(secs=lit(RETRY_GAP_SECONDS))


def aggregate_burst_parts(attempts: DataFrame) -> DataFrame:
    """Pre-aggregate `with_body_digest` output by caller, body and time bucket.

    Buckets are `retry_gap` wide, so all requests in a bucket belong to the same burst. A body that
    is retried continuously is reduced to one row per bucket before any shuffle on the body key.
    """
    bucket = time_bucket(col("received_at"), RETRY_GAP_SECONDS).alias("slot")
    return (
        attempts.groupBy(*BODY_KEY, bucket)
        .agg(
            min_by("request_id", struct(*_ARRIVAL_ORDER)).alias("first_request_id"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("attempts"),
        )
        .drop("slot")
    )


def merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Merge partial bursts of the same caller and body that overlap or are within `retry_gap`.

    The first row of each burst holds its totals. The other rows get null `attempts` as a tombstone,
    retracting any burst that started there before a late request moved its start earlier.
    """
    time_window = Window.partitionBy(*BODY_KEY).orderBy("first_at", "first_request_id")
    previous_end = F.max("last_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_window = Window.partitionBy(*BODY_KEY, "burst")
    return (
        partial_bursts.withColumn(
            "starts",
            previous_end.isNull() | (col("first_at") > previous_end + retry_gap()),
        )
        .withColumn("burst", count_if("starts").over(time_window))
        .withColumns(
            {
                "last_at": F.max("last_at").over(burst_window),
                "attempts": when(col("starts"), F.sum("attempts").over(burst_window)),
            }
        )
        .drop("starts", "burst")
    )


def with_minute_start(requests: DataFrame) -> DataFrame:
    return requests.withColumn("minute_start", window("received_at", "1 minute").start)


def update_usage(usage: DataFrame, new_requests: DataFrame, quota: int) -> DataFrame:
    """Update the request count and the earliest `quota + 1` requests per caller and minute.

    Spark applies the limit to each partition before the shuffle, so a traffic spike adds few rows.
    """
    stored_df = usage.select(*MINUTE_KEY, inline("earliest"))
    arrival_window = Window.partitionBy(*MINUTE_KEY).orderBy(*_ARRIVAL_ORDER)
    earliest_df = (
        stored_df.unionByName(new_requests.select(*stored_df.columns))
        .withColumn("place", row_number().over(arrival_window))
        .filter(col("place") <= quota + 1)
        .select(*MINUTE_KEY, struct(*_ARRIVAL_ORDER).alias("request"))
    )
    counts_df = usage.select(*MINUTE_KEY, "requests").union(
        new_requests.select(*MINUTE_KEY, lit(1))
    )
    return (
        counts_df.unionByName(earliest_df, allowMissingColumns=True)
        .groupBy(*MINUTE_KEY)
        .agg(
            F.sum("requests").alias("requests"),
            sort_array(collect_list("request")).alias("earliest"),
        )
    )


def find_quota_breaches(usage: DataFrame, quota: int) -> DataFrame:
    """Return the `update_usage` rows that exceed the quota, with the first excess request's id."""
    first_excess = col("earliest")[quota].request_id.alias("first_excess_id")
    return usage.filter(col("requests") > quota).select(
        *MINUTE_KEY, "requests", first_excess
    )


def endpoint_calls(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per load or insert, with `endpoint`, `call_id`, `caller` and `called_at`."""
    loads = files.select(
        lit(LOAD_CALL), "file_id", lit(None).cast("string"), "uploaded_at"
    )
    inserts = requests.select(
        lit(INSERT_CALL), "request_id", "caller", "received_at"
    ).distinct()
    return loads.union(inserts).toDF("endpoint", "call_id", "caller", "called_at")


@keeps_only_result
def pace(calls: DataFrame, quotas: Mapping[str, int]) -> DataFrame:
    """Rate-limit `endpoint_calls` output, adding `is_breach` and the first allowed `send_minute`.

    Each minute has `quota` numbered slots. A call gets the first slot of its minute or the slot
    after the previous call's, whichever is later. This equals its queue position plus the running
    maximum of (first slot - position), so no single task has to scan a whole queue.
    """
    if min(quotas.values()) < 1:
        raise ValueError("a quota must allow at least one call a minute")
    partition_cols = ["endpoint", "caller"]
    order_cols = ["called_at", "call_id"]
    quota = coalesce(
        *(when(col("endpoint") == name, limit) for name, limit in quotas.items())
    )
    df = calls.withColumns({"minute": time_bucket(col("called_at"), 60), "one": lit(1)})
    df = with_running_aggregate(
        df, [*partition_cols, "minute"], order_cols, F.sum, "one", "place_in_minute"
    )
    df = with_running_aggregate(
        df, partition_cols, order_cols, F.sum, "one", "place"
    ).fillna(0)
    df = df.withColumn("lead", col("minute") * quota - col("place"))
    df = with_running_aggregate(
        df, partition_cols, order_cols, F.max, "lead", "earlier_lead"
    )
    delay_slots = greatest("lead", "earlier_lead") - col("lead")
    send_minute = col("minute") + call_function("div", delay_slots, quota)
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    return df.select(
        *calls.columns,
        (col("place_in_minute") >= quota).alias("is_breach"),
        (epoch + send_minute * expr("INTERVAL 1 MINUTE")).alias("send_minute"),
    )
