"""Jobs that restore tables from backups."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from rosterlake.functions.datetimes import timestamp_literal
from rosterlake.functions.rules import STANDARD_RULES, Rules
from rosterlake.model import (
    EMPLOYEES,
    ENTITIES,
    TABLE_NAMES,
    Entity,
    get_entity,
    union_all,
)
from rosterlake.operators import merge, multisets, snapshots
from rosterlake.operators.joins import lookup
from rosterlake.plans import backup, inserting
from rosterlake.runtime import run_in_parallel, spooled, stores_its_result
from rosterlake.sources.archives import decode_archives
from rosterlake.sources.backups import (
    CUT_MANIFEST_SCHEMA,
    BackupFolder,
    BackupSource,
    date_stamp,
)
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Mode = Literal["append", "replace", "missing"]

# Default target for `restore_point_in_time`: the start of the migration's last day.
ROLLBACK_TIMESTAMP = datetime(2022, 1, 31)
# Time of the mid-migration daily backup that the recovery drill starts from.
RECOVERY_DRILL_TIMESTAMP = datetime(2022, 1, 15, 8)


@dataclass(frozen=True)
class RestoreResult:
    """Outcome of a restore. If no backup was found, `stamp` is None and nothing was written."""

    table_name: str
    stamp: str | None
    rows_restored: int


def restore_table(
    warehouse: Warehouse,
    backups: BackupSource,
    table_name: str,
    mode: Mode = "append",
    as_of: datetime | None = None,
    once: bool = False,
) -> RestoreResult:
    """Atomically restore a table from all shards of its latest snapshot.

    'append' adds the snapshot to the live table, duplicating rows present in both. 'replace'
    overwrites the table. 'missing' inserts only rows whose IDs are no longer in the table. With
    `once`, a snapshot already restored with that flag is skipped, making retries idempotent.
    """
    entity = get_entity(table_name)
    snapshot = backups.latest(entity, as_of)
    if snapshot is None:
        log.warning("no backup found for %s", table_name)
        return RestoreResult(table_name, None, 0)

    table = warehouse.live(entity)
    batch_id = f"restore-{snapshot.stamp}" if once else None
    if mode == "append":
        row_count = table.append(snapshot.rows, batch_id)
    elif mode == "replace":
        row_count = table.replace(snapshot.rows, batch_id)
    elif mode == "missing":
        row_count = table.append(
            merge.find_missing_rows(table.read(), snapshot.rows), batch_id
        )
    else:
        raise ValueError(f"unknown mode {mode!r}")
    log.info(
        "restored %d rows of %s from snapshot %s", row_count, table_name, snapshot.stamp
    )
    return RestoreResult(table_name, snapshot.stamp, row_count)


def preview(live: DataFrame, entity: Entity, backups: BackupSource) -> DataFrame:
    """Summarize the impact of restoring the latest snapshot. A null `stamp` means a no-op.

    Both 'append' and 'replace' add `rows_regained` (distinct rows missing from the table) and
    `surplus_copies` (the snapshot's additional duplicates). 'append' also duplicates
    `rows_doubled`, while 'replace' drops `rows_lost`.
    """
    snapshot = backups.latest(entity)
    dfs_to_compare = (live, snapshot.rows) if snapshot else (live.limit(0),) * 2
    live_count = col("old_copies")
    backup_count = col("new_copies")
    duplicated = least(live_count, backup_count)
    recovered = (live_count == 0).cast("int")
    metrics = {
        "rows_doubled": duplicated,
        "rows_regained": recovered,
        "surplus_copies": backup_count - duplicated - recovered,
        "rows_lost": live_count - duplicated,
    }
    return multisets.count_copies(*dfs_to_compare).agg(
        lit(entity.name).alias("table_name"),
        lit(snapshot and snapshot.stamp).cast("string").alias("stamp"),
        *(coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in metrics.items()),
    )


def roll_back(
    warehouse: Warehouse,
    backups: BackupSource,
    table_names: Sequence[str] = TABLE_NAMES,
    moment: datetime | None = None,
) -> list[RestoreResult]:
    """Overwrite tables with their latest backups as of `moment`, which defaults to now."""
    moment = moment or datetime.now(timezone.utc)
    restore = partial(restore_table, warehouse, backups, mode="replace", as_of=moment)
    return run_in_parallel(
        warehouse.spark, [partial(restore, name) for name in table_names]
    )


def restore_changes(
    warehouse: Warehouse,
    table_name: str,
    full_backups: BackupSource,
    backups: BackupFolder,
    run_date: date,
) -> RestoreResult:
    """Rebuild a table by applying the incremental backup for `run_date` to its base snapshot.

    The table is overwritten only if the result matches the fingerprint recorded at backup time.
    """
    entity = get_entity(table_name)
    stamp = date_stamp(run_date)
    table = warehouse.live(entity)
    manifest = backups.increment_manifest(entity, stamp).read().first()
    if manifest is None:
        raise FileNotFoundError(f"{table_name} has no incremental backup of {stamp}")

    def verify_fingerprint(rebuilt_df: DataFrame) -> None:
        if multisets.compute_fingerprint(rebuilt_df) != manifest.fingerprint:
            raise RuntimeError(
                f"snapshot {manifest.base_stamp} of {table_name} has been altered"
            )

    base = manifest.base_created_at and full_backups.latest(
        entity, manifest.base_created_at
    )
    changes = backups.increment(entity, stamp).read_version(manifest.version)
    df = multisets.apply_difference(
        base.rows if base else table.read_batches([]), changes
    )
    return RestoreResult(
        table_name, stamp, table.replace(df, before_publish=verify_fingerprint)
    )


def recover(
    warehouse: Warehouse,
    backups: BackupFolder,
    requests: DataFrame,
    run_date: date | None = None,
    rules: Rules = STANDARD_RULES,
) -> None:
    """Seed an empty warehouse from the latest `export_cut` backup and replay unapplied requests.

    The backup's manifest is recorded first, so a resumed recovery uses the same backup even if
    newer ones exist. The outcome log is also restored for the requests that the backup covers.
    """
    checkpoint = warehouse.table("recovered_from", CUT_MANIFEST_SCHEMA)
    manifest = backups.last_cut_manifest(run_date)
    if manifest is None:
        raise FileNotFoundError(
            f"{backups.folder.path} has no consistent backup to recover from"
        )
    if not checkpoint.batches() and any(
        warehouse.live(entity).batches() for entity in ENTITIES
    ):
        raise FileExistsError(f"{warehouse.folder.path} already holds tables")
    checkpoint.replace(manifest, "seed")
    snapshot = backups.read_cut(checkpoint.read().collect())
    warehouse.seed(snapshot.tables)
    inserting.outcome_log(warehouse).replace(snapshot.outcomes, "seed")
    inserting.apply_requests(warehouse, requests, rules)


def restore_archives(
    warehouse: Warehouse, files: DataFrame, entity: Entity = EMPLOYEES
) -> tuple[DataFrame, DataFrame]:
    """Save and return the records from valid Avro files and the names of corrupt files.

    If any part of a file is corrupt, all of its records are excluded.
    """
    with spooled(decode_archives(files, entity)) as decoded:
        corrupt = decoded.dropna(subset="damage").groupBy("object_name")
        corrupt = warehouse.save(
            "damaged_archives", corrupt.agg(F.min("damage").alias("damage"))
        )
        valid_records = lookup(
            decoded.drop("damage"), corrupt, "object_name", "left_anti"
        )
        return warehouse.save(f"archived_{entity.name}", valid_records), corrupt


@stores_its_result
def restore_latest_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each table's most recently created backup to it, and return the final tables."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir).seed(inputs.live_tables())
    restore = partial(restore_table, warehouse, inputs.backups(), once=True)
    run_in_parallel(spark, [partial(restore, name) for name in TABLE_NAMES])
    return warehouse.stacked()


@stores_its_result
def restore_point_in_time(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    moment: datetime = ROLLBACK_TIMESTAMP,
) -> DataFrame:
    """Roll back all three tables to their latest backups as of `moment`, and return them."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir).seed(inputs.live_tables())
    roll_back(warehouse, inputs.backups(), moment=moment)
    return warehouse.stacked()


@stores_its_result
def restore_missing_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore missing employees from the latest backup without duplicating or reverting rows."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir).seed({EMPLOYEES: inputs.employees()})
    restore_table(warehouse, inputs.backups(), EMPLOYEES.name, mode="missing")
    return (
        warehouse.live(EMPLOYEES)
        .read("is_restored boolean")
        .fillna({"is_restored": False})
    )


def restore_preview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run a restore of each table, counting the rows it would duplicate, recover or drop."""
    inputs = Inputs(spark, input_dir)
    tables = inputs.live_tables()
    backups = inputs.backups()
    tasks = [partial(preview, df, entity, backups) for entity, df in tables.items()]
    return union_all(run_in_parallel(spark, tasks))


@stores_its_result
def restore_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = backup.CUTOVER_DATE,
) -> DataFrame:
    """Run an employee table recovery drill from the latest snapshot and an incremental backup."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    backups = BackupFolder.within(warehouse.folder)
    backup.export_incremental(
        inputs.employees(), EMPLOYEES, inputs.backups(), backups, run_date
    )
    restore_changes(warehouse, EMPLOYEES.name, inputs.backups(), backups, run_date)
    return warehouse.live(EMPLOYEES).read()


def restore_and_replay_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    moment: datetime = RECOVERY_DRILL_TIMESTAMP,
) -> DataFrame:
    """Back up a warehouse at `moment` and return a copy rebuilt from the backup and request log."""
    inputs = Inputs(spark, input_dir)
    recovered = Warehouse(spark, output_dir)
    backups = BackupFolder.within(recovered.folder)
    if backups.last_cut_manifest() is None:
        source = Warehouse(spark, (recovered.folder / "lost").path).seed(
            inputs.live_tables()
        )
        received_by_cutoff = col("received_at") <= timestamp_literal(moment)
        inserting.apply_requests(source, inputs.requests().filter(received_by_cutoff))
        backup.export_cut(inserting.consistent_cut(source), backups, moment.date())
    recover(recovered, backups, inputs.requests())
    return recovered.stacked("request_id bigint")


def restore_request_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each restore request to its backup as of the request time, or mark it not found."""
    inputs = Inputs(spark, input_dir)
    return snapshots.restore_outcomes(inputs.read("restore_requests"), inputs.backups())


@stores_its_result
def restore_avro_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each archived Avro file with its writer schema and quarantine corrupt files."""
    files = Inputs(spark, input_dir).read("archive_files")
    records, corrupt_files = restore_archives(Warehouse(spark, output_dir), files)
    return union_all(
        [
            records.withColumn("is_damaged", lit(False)),
            corrupt_files.selectExpr(
                "object_name", "0L AS record_no", "true AS is_damaged"
            ),
        ]
    )
