"""Write dated table snapshots and audit existing ones."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from rosterlake.functions.datetimes import timestamp_literal
from rosterlake.model import (
    DEPARTMENTS,
    EMPLOYEES,
    JOBS,
    TABLE_NAMES,
    Entity,
    get_entity,
)
from rosterlake.operators import multisets, snapshots
from rosterlake.operators.snapshots import ConsistentCut
from rosterlake.plans.inserting import apply_requests, consistent_cut
from rosterlake.runtime import run_in_parallel, create_small_df, stores_its_result
from rosterlake.sources.backups import (
    COVERED_REQUESTS,
    BackupFolder,
    BackupSource,
    date_stamp,
    today,
)
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.tables import Table
from rosterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BACKUP_ORDER = (DEPARTMENTS, EMPLOYEES, JOBS)

# Number of daily, weekly and monthly snapshots to retain.
RETENTION = MappingProxyType({"day": 7, "week": 4, "month": 12})

# Default run date for jobs on an input directory: the day after the migration's last upload.
CUTOVER_DATE = date(2022, 2, 1)
# The daily backup runs at 08:00; this is the first run of the migration month.
FIRST_BACKUP_TIMESTAMP = datetime(2022, 1, 1, 8)


@dataclass(frozen=True)
class Export:
    """Metadata for a completed snapshot export."""

    table_name: str
    stamp: str
    row_count: int
    location: str


def export_table(
    tables: Mapping[Entity, DataFrame],
    table_name: str,
    backups: BackupFolder,
    run_date: date | None = None,
) -> Export:
    """Write a table's snapshot for `run_date` (default today), overwriting only that snapshot."""
    entity = get_entity(table_name)
    stamp = date_stamp(run_date)
    snapshot = backups.snapshot(entity, stamp)
    export = Export(
        entity.name, stamp, snapshot.replace(tables[entity]), snapshot.location().uri
    )
    log.info(
        "exported %d rows of %s to %s", export.row_count, entity.name, export.location
    )
    return export


def export_all(
    tables: Mapping[Entity, DataFrame],
    backups: BackupFolder,
    run_date: date | None = None,
) -> DataFrame:
    """Export tables sequentially and return the manifest. A failure keeps completed snapshots."""
    run_date = run_date or today()
    manifest = []
    for step, entity in enumerate(BACKUP_ORDER, 1):
        export = export_table(tables, entity.name, backups, run_date)
        manifest.append({"table_name": entity.name, "step": step} | asdict(export))
    schema = (
        "table_name string, step int, stamp string, row_count bigint, location string"
    )
    return create_small_df(backups.folder.spark, manifest, schema)


def export_cut(
    cut: ConsistentCut, backups: BackupFolder, run_date: date | None = None
) -> DataFrame:
    """Run `export_all` on a consistent cut without blocking concurrent inserts.

    Each request is in all three snapshots or in none. The outcomes of included requests are stored
    with the snapshots so that recovery knows which to replay, and are counted in the result. The
    four parts become visible to recovery only after the manifest that references them is written.
    """
    run_date = run_date or today()
    stamp = date_stamp(run_date)
    exports = export_all(cut.tables, backups, run_date)
    request_count = backups.part(COVERED_REQUESTS, stamp).replace(cut.outcomes)
    parts = [
        {
            "stamp": stamp,
            "part": name,
            "version": backups.part(name, stamp).location().name,
        }
        for name in (*TABLE_NAMES, COVERED_REQUESTS)
    ]
    _write_manifest(backups.cut_manifest(stamp), parts)
    return exports.withColumn("requests", lit(request_count).cast("bigint"))


def export_incremental(
    live_rows: DataFrame,
    entity: Entity,
    full_backups: BackupSource,
    backups: BackupFolder,
    run_date: date | None = None,
) -> Table:
    """Write an incremental backup of a table's changes since its latest full snapshot.

    The changes are published only after verifying that applying them to the base snapshot rebuilds
    the table. The manifest records the exact base snapshot and the fingerprint expected on restore.
    """
    base = full_backups.latest(entity)
    stamp = date_stamp(run_date)
    base_rows = base.rows if base else live_rows.limit(0)
    increment = backups.increment(entity, stamp)
    expected_fingerprint = multisets.compute_fingerprint(live_rows)

    def verify(changes: DataFrame) -> None:
        if multisets.compute_fingerprint(base_rows, changes) != expected_fingerprint:
            raise RuntimeError(
                f"{increment.folder.path} would not rebuild {entity.name}"
            )

    change_count = increment.replace(
        multisets.difference(base_rows, live_rows), before_publish=verify
    )
    manifest_entry = {
        "table_name": entity.name,
        "base_stamp": base and base.stamp,
        "base_created_at": base and base.created_at,
        "version": increment.location().name,
        "fingerprint": expected_fingerprint,
    }
    _write_manifest(backups.increment_manifest(entity, stamp), [manifest_entry])
    log.info(
        "exported %d changed rows of %s to %s",
        change_count,
        entity.name,
        increment.folder.path,
    )
    return increment


def backup_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = CUTOVER_DATE,
) -> DataFrame:
    """Export the employee table to a dated Avro snapshot, and return the rows read back from it."""
    backups = BackupFolder(spark, output_dir)
    export = export_table(
        Inputs(spark, input_dir).live_tables(), EMPLOYEES.name, backups, run_date
    )
    rows = backups.snapshot(EMPLOYEES, export.stamp).read()
    return rows.select(lit(export.stamp).alias("stamp"), "*")


def backup_all_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = CUTOVER_DATE,
) -> DataFrame:
    """Run the daily backup of all three tables and return its manifest."""
    tables = Inputs(spark, input_dir).live_tables()
    return export_all(tables, BackupFolder(spark, output_dir), run_date)


def backup_during_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = FIRST_BACKUP_TIMESTAMP,
) -> DataFrame:
    """Take a point-in-time backup of all three tables while applying later requests concurrently.

    Returns the manifest: each snapshot's `row_count`, the number of `requests` that all three
    contain, and each table's `live_rows` count after the later requests are applied.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir).seed(inputs.live_tables())
    backups = BackupFolder.within(warehouse.folder)
    is_after_cutoff = col("received_at") > timestamp_literal(as_of)

    apply_requests(warehouse, inputs.requests().filter(~is_after_cutoff))
    backup_task = partial(
        export_cut, consistent_cut(warehouse, as_of), backups, as_of.date()
    )
    ingest_task = partial(
        apply_requests, warehouse, inputs.requests().filter(is_after_cutoff)
    )
    manifest, _ = run_in_parallel(spark, [backup_task, ingest_task])

    row_counts = (
        warehouse.stacked().groupBy("table_name").agg(count("*").alias("live_rows"))
    )
    return (
        manifest.drop("step", "location")
        .join(row_counts, "table_name", "left")
        .fillna(0)
    )


@stores_its_result
def backup_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = CUTOVER_DATE,
) -> DataFrame:
    """Back up only the employee rows whose occurrence count changed since the latest snapshot."""
    inputs = Inputs(spark, input_dir)
    backups = BackupFolder(spark, output_dir)
    return export_incremental(
        inputs.employees(), EMPLOYEES, inputs.backups(), backups, run_date
    ).read()


def find_latest_backup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each table's most recently created backup in the backup listing."""
    return snapshots.latest_backups(Inputs(spark, input_dir).backups().shards())


def backup_schedule_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit the daily backups for missing days, missing shards, empty snapshots and size jumps."""
    return snapshots.audit_schedule(Inputs(spark, input_dir).backups())


def backup_retention_plan(
    spark: SparkSession, input_dir: str, retention: Mapping[str, int] = RETENTION
) -> DataFrame:
    """Report which snapshots a daily/weekly/monthly retention policy keeps. Nothing is deleted."""
    return snapshots.plan_retention(Inputs(spark, input_dir).backups(), retention)


@stores_its_result
def backup_fingerprints(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fingerprint every snapshot and live table to verify copies and detect redundant backups."""
    inputs = Inputs(spark, input_dir)
    manifest = snapshots.fingerprint_snapshots(inputs.backups(), inputs.live_tables())
    return Warehouse(spark, output_dir).save("backup_manifest", manifest)


def _write_manifest(manifest: Table, rows: list[dict]) -> None:
    manifest.replace(create_small_df(manifest.folder.spark, rows, manifest.schema))
