"""Streaming queries that monitor how callers use the insert endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rosterlake.operators import callers
from rosterlake.operators.joins import join_null_safe
from rosterlake.operators.requests import deduplicate_requests
from rosterlake.runtime import spooled
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.tables import KeyedTable
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming import runner


def reject_rates(warehouse: Warehouse) -> KeyedTable:
    schema = (
        "window_start timestamp_ntz, caller string, "
        "requests bigint, records bigint, rejected bigint, reject_rate double"
    )
    return KeyedTable(
        warehouse.folder / "reject_rates", schema, ["window_start", "caller"]
    )


def start_reject_rates(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `reject_rates`, upserting only the windows that each micro-batch changes."""
    windowed_rates = callers.sliding_reject_rates(requests)
    upsert = reject_rates(warehouse).upsert
    return runner.start(
        warehouse, "reject_rates", windowed_rates, upsert, every, "update"
    )


def retry_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the stored retry bursts with two or more attempts."""
    bursts = _burst_table(warehouse).read().filter(col("attempts") > 1)
    return bursts.select(
        "first_request_id", "caller", "first_at", "last_at", "attempts"
    )


def start_retry_bursts(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `retry_bursts`, including bursts that are still open.

    Spark's session windows either emit a session only after the watermark closes it, or re-emit
    all sessions in every batch. Instead, each batch is merged with only the stored bursts it can
    extend: those with a matching body key that ended at most one retry gap before its earliest
    request.
    """
    burst_table = _burst_table(warehouse)

    def upsert_bursts(attempts: DataFrame, batch_id: int) -> None:
        cutoff = attempts.agg(F.min("received_at") - callers.retry_gap()).scalar()
        recent_bursts = burst_table.read(col("last_at") >= cutoff)
        body_keys = attempts.select(*callers.BODY_KEY).distinct()
        matched_bursts = join_null_safe(
            recent_bursts, body_keys, callers.BODY_KEY, "left_semi"
        )
        partial_bursts = matched_bursts.unionByName(
            callers.aggregate_burst_parts(attempts)
        )
        burst_table.upsert(callers.merge_bursts(partial_bursts), batch_id)

    attempts = deduplicate_requests(callers.with_body_digest(requests))
    return runner.start(warehouse, "retry_bursts", attempts, upsert_bursts, every)


def quota_breaches(warehouse: Warehouse) -> KeyedTable:
    schema = "caller string, minute_start timestamp_ntz, requests bigint, first_excess_id bigint"
    return KeyedTable(warehouse.folder / "quota_breaches", schema, callers.MINUTE_KEY)


def start_quota_breaches(
    warehouse: Warehouse,
    requests: DataFrame,
    quota: int = callers.REQUESTS_PER_MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `quota_breaches` from each caller's request count and first requests per minute."""
    usage = KeyedTable(
        warehouse.folder / "quota_usage", callers.USAGE_SCHEMA, callers.MINUTE_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        recent_usage = usage.read(
            col("minute_start") >= batch.agg(F.min("minute_start")).scalar()
        )
        minute_keys = batch.select(*callers.MINUTE_KEY).distinct()
        previous_usage = join_null_safe(
            recent_usage, minute_keys, callers.MINUTE_KEY, "left_semi"
        )
        with spooled(
            callers.update_usage(previous_usage, batch, quota)
        ) as updated_usage:
            # Write usage last, so a replay after a partial failure recomputes the same rows.
            quota_breaches(warehouse).upsert(
                callers.find_quota_breaches(updated_usage, quota), batch_id
            )
            usage.upsert(updated_usage, batch_id)

    unique_requests = callers.with_minute_start(
        deduplicate_requests(requests.drop("body"))
    )
    return runner.start(
        warehouse, "quota_breaches", unique_requests, process_batch, every
    )


def stream_reject_rate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each caller's record reject rate over sliding seven-day windows."""
    warehouse = Warehouse(spark, output_dir)
    start_reject_rates(
        warehouse, _read_request_stream(spark, input_dir)
    ).awaitTermination()
    return reject_rates(warehouse).read()


def stream_retry_bursts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect callers resending a body under new request ids, which inserts duplicate records."""
    warehouse = Warehouse(spark, output_dir)
    start_retry_bursts(
        warehouse, _read_request_stream(spark, input_dir)
    ).awaitTermination()
    return retry_bursts(warehouse)


def stream_quota_breaches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the minutes in which a caller exceeded its quota of two insert requests."""
    warehouse = Warehouse(spark, output_dir)
    start_quota_breaches(
        warehouse, _read_request_stream(spark, input_dir)
    ).awaitTermination()
    return quota_breaches(warehouse).read()


def _burst_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.folder / "retry_bursts", callers.BURST_SCHEMA, ["first_request_id"]
    )


def _read_request_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).stream("insert_requests")
