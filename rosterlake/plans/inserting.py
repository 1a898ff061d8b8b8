"""Validate JSON insert requests and apply their records to the live tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from rosterlake.functions.datetimes import timestamp_literal
from rosterlake.functions.rules import STANDARD_RULES, Rules
from rosterlake.model import (
    ENTITIES,
    STACKED_COLUMNS,
    TABLE_NAMES,
    Entity,
    with_all_table_columns,
    unstack_table,
)
from rosterlake.operators import callers, lineage, merge
from rosterlake.operators import requests as posted
from rosterlake.operators.replies import build_replies
from rosterlake.operators.snapshots import ConsistentCut
from rosterlake.runtime import (
    run_in_parallel,
    spooled,
    stores_its_result,
    temporary_tables,
)
from rosterlake.sources.folders import Folder
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.tables import Table
from rosterlake.sources.warehouse import ORIGIN_COLUMNS, Warehouse

_BATCH_PREFIX = "insert-"


def reject_log(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "insert_rejects",
        "request_id bigint, list_name string, record_no int, errors string, record_json string",
    )


def outcome_log(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "insert_outcomes",
        "request_id bigint, received_at timestamp_ntz, status int, outcome string, "
        "successful_records bigint, inserted bigint, rejected bigint",
    )


def insert_requests(
    warehouse: Warehouse, requests: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Run `apply_requests` and return each request's status and reply, including all errors."""
    apply_requests(warehouse, requests, rules)
    return build_replies(requests, rules)


def apply_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    rules: Rules = STANDARD_RULES,
    loaded_at: Mapping[str, datetime] | None = None,
) -> None:
    """Append valid records to the live tables, and log rejected records and request outcomes.

    Idempotent per request id. Records received before their table's `loaded_at` time are skipped,
    because that load would have overwritten them. All output is written once to a journal entry
    whose partitions are then moved into the tables, so the next call can recover from an
    interrupted run.
    """
    recover_pending_inserts(warehouse)
    with temporary_tables(warehouse.spark), _journal(warehouse).until_done() as entry:
        unprocessed_df = outcome_log(warehouse).lacking(requests, "request_id")
        validated_df = with_all_table_columns(
            posted.validate_records(unprocessed_df, keep_empty=True, rules=rules)
        )
        with _journal(warehouse).staging() as staging:
            routed_df = validated_df.withColumn("to", _destination(loaded_at or {}))
            routed_df.write.partitionBy("to").parquet(staging.path)
            staged_df = Table(
                staging, validated_df.schema.toNullable().toDDL()
            ).read_batches([staging])
            if staging.glob("to=*"):
                posted.build_responses(staged_df).write.parquet(
                    (staging / "to=outcomes").path
                )
            staging.publish_as(entry)
        _commit_journal_entry(warehouse, entry)
    for name, table in _destinations(warehouse).items():
        table.compact(ORIGIN_COLUMNS if name in TABLE_NAMES else None)


def recover_pending_inserts(warehouse: Warehouse) -> None:
    """Commit journal entries left pending by an interrupted `apply_requests` call."""
    for outcomes_dir in _journal(warehouse).glob("pending-*/to=outcomes"):
        _commit_journal_entry(warehouse, outcomes_dir.parent)


def log_rejects(warehouse: Warehouse, judged: DataFrame) -> DataFrame:
    """Append rejected records for requests not yet in the reject log, and return the full log."""
    reject_table = reject_log(warehouse)
    reject_table.append(
        reject_table.lacking(posted.rejected_records(judged), "request_id")
    )
    return reject_table.read()


def consistent_cut(
    warehouse: Warehouse, until: datetime = datetime.max
) -> ConsistentCut:
    """Return a zero-copy snapshot of the live tables, excluding uncommitted insert batches.

    Each request is either fully included or fully excluded, even during concurrent inserts.
    Requests received after `until` are excluded.
    """
    outcome_table = outcome_log(warehouse)
    within_cutoff = isnull("received_at") | (
        col("received_at") <= timestamp_literal(until)
    )

    def read_committed_rows(entity: Entity) -> DataFrame:
        table = warehouse.live(entity)
        batch_dirs = [
            folder
            for name, folder in table.batches().items()
            if name in committed
            or not name.startswith(_BATCH_PREFIX)
            or outcome_table.has_batch(name)
        ]
        return (
            table.read_batches(batch_dirs, ORIGIN_COLUMNS)
            .filter(within_cutoff)
            .select(*entity.columns)
        )

    while True:
        committed = outcome_table.batches()
        tables = {entity: read_committed_rows(entity) for entity in ENTITIES}
        # Retry if a batch was committed during the read, as it may appear in only some tables.
        if outcome_table.batches().keys() == committed.keys():
            return ConsistentCut(
                tables,
                outcome_table.read_batches(committed.values()).filter(within_cutoff),
            )


def upsert_requests(
    warehouse: Warehouse, requests: DataFrame, rules: Rules = STANDARD_RULES
) -> None:
    """Upsert the latest valid record per id into the live tables, and log rejected records."""

    def upsert_table(entity: Entity, changes_df: DataFrame) -> None:
        table = warehouse.live(entity)
        table.replace(merge.upsert(table.read(), unstack_table(changes_df, entity)))

    with spooled(posted.validate_records(requests, rules=rules)) as validated_df:
        latest_df = merge.last_per_key(
            validated_df.filter(posted.is_valid()),
            keys=["table_name", "id"],
            order=posted.ARRIVAL_ORDER,
            columns=["table_name", *STACKED_COLUMNS],
        )
        with spooled(latest_df) as changes_df:
            upsert_tasks = [
                partial(upsert_table, entity, changes_df) for entity in ENTITIES
            ]
            run_in_parallel(
                warehouse.spark,
                [*upsert_tasks, partial(log_rejects, warehouse, validated_df)],
            )


def insert_append_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the valid posted records to the live tables, and return the three final tables."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir).seed(inputs.live_tables())
    apply_requests(warehouse, inputs.requests())
    return warehouse.stacked()


@stores_its_result
def insert_upsert_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid posted records by id, so retries and corrections do not create duplicates."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir).seed(inputs.live_tables())
    upsert_requests(warehouse, inputs.requests())
    return warehouse.stacked("action string")


def insert_split_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode request bodies into records tagged with their target table, preserving JSON types."""
    return posted.describe_records(Inputs(spark, input_dir).requests())


def insert_integer_coercion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the coerced value or rejection reason for each posted integer field."""
    return posted.coerce_integer_fields(Inputs(spark, input_dir).requests())


@stores_its_result
def insert_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log every rejected record with all of its rule violations."""
    validated_df = posted.validate_records(Inputs(spark, input_dir).requests())
    return log_rejects(Warehouse(spark, output_dir), validated_df)


def insert_reject_causes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rule violations per caller to help prioritize fixes."""
    return callers.count_rule_violations(Inputs(spark, input_dir).requests())


def insert_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each request's status with its actual inserted and rejected record counts."""
    requests = Inputs(spark, input_dir).requests()
    return posted.build_responses(
        posted.validate_records(requests, keep_empty=True)
    ).drop("received_at")


def insert_reply_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each request's full reply: message, accepted records and errors per rejected record."""
    replies_df = build_replies(Inputs(spark, input_dir).requests())
    return replies_df.select("request_id", "status", "message", "error_list", "reply")


def pace_endpoint_calls(
    spark: SparkSession,
    input_dir: str,
    load_quota: int = callers.REQUESTS_PER_MINUTE,
    insert_quota: int = callers.REQUESTS_PER_MINUTE,
) -> DataFrame:
    """Find load and insert calls over their rate limit, and the earliest minute each could run."""
    inputs = Inputs(spark, input_dir)
    calls_df = callers.endpoint_calls(inputs.read("upload_files"), inputs.requests())
    return callers.pace(
        calls_df, {callers.LOAD_CALL: load_quota, callers.INSERT_CALL: insert_quota}
    )


def insert_ignored_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect schema drift by counting the request keys that inserts silently drop."""
    return posted.count_ignored_keys(Inputs(spark, input_dir).requests())


def insert_resubmissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which rejected employee records were later corrected and which remain unresolved."""
    return lineage.find_reject_corrections(Inputs(spark, input_dir).requests())


def late_arriving_dimensions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find departments and jobs that did not yet exist when a posted employee referenced them."""
    inputs = Inputs(spark, input_dir)
    return lineage.find_missing_dimension_references(
        inputs.requests(), inputs.departments(), inputs.jobs()
    )


def _journal(warehouse: Warehouse) -> Folder:
    return warehouse.folder / "insert_journal"


def _destination(loaded_at: Mapping[str, datetime]) -> Column:
    destination = when(posted.is_rejected(), "rejects").when(
        isnull("record_no"), "nowhere"
    )
    for name, load_time in loaded_at.items():
        is_before_load = col("received_at") < timestamp_literal(load_time)
        destination = destination.when(
            (col("table_name") == name) & is_before_load, "nowhere"
        )
    return destination.otherwise(col("table_name"))


def _destinations(warehouse: Warehouse) -> dict[str, Table]:
    """Return target tables in commit order; outcomes go last to mark a batch as fully committed."""
    live_tables = {entity.name: warehouse.live(entity) for entity in ENTITIES}
    return live_tables | {
        "rejects": reject_log(warehouse),
        "outcomes": outcome_log(warehouse),
    }


def _commit_journal_entry(warehouse: Warehouse, entry: Folder) -> None:
    for name, table in _destinations(warehouse).items():
        if (partition_dir := entry / f"to={name}").exists():
            table.take_in(partition_dir, entry.name.replace("pending-", _BATCH_PREFIX))
