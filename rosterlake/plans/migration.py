"""End-to-end migration: ingest uploads and requests, test backup and restore, then report."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlake.model import ENTITIES, union_all
from rosterlake.operators.reports import QUARTERS
from rosterlake.plans import backup, dataset, inserting, loading, restore
from rosterlake.runtime import run_in_parallel
from rosterlake.sources.backups import BackupFolder
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def migrate(
    warehouse: Warehouse,
    inputs: Inputs,
    backups: BackupFolder,
    run_date: date | None = None,
) -> DataFrame:
    """Load, insert, back up, truncate and restore the tables, then return both report views.

    Rerun to resume after an interruption. Completed stages are skipped, and retrying an
    incomplete stage does not duplicate its appends.
    """
    stages = {
        "load": lambda: loading.load_uploads(warehouse, inputs.uploads()),
        "insert": lambda: inserting.apply_requests(warehouse, inputs.requests()),
        "back_up": lambda: backup.export_all(
            warehouse.live_tables(), backups, run_date
        ),
        "empty": lambda: _truncate_tables(warehouse),
        "restore": lambda: _restore_tables(warehouse, backups),
    }
    dataset.set_up(warehouse)
    for name, run_stage in stages.items():
        success_marker = warehouse.folder / "_finished_stages" / name
        if not success_marker.exists():
            run_stage()
            success_marker.create()
        log.info("migration stage %s is finished", name)
    return _read_reports(warehouse)


def migration_end_to_end(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full migration into an empty warehouse, and return both reports."""
    warehouse = Warehouse(spark, output_dir).with_own_database()
    backups = BackupFolder.within(warehouse.folder)
    return migrate(warehouse, Inputs(spark, input_dir), backups, backup.CUTOVER_DATE)


def _truncate_tables(warehouse: Warehouse) -> None:
    for entity in ENTITIES:
        warehouse.live(entity).truncate()


def _restore_tables(warehouse: Warehouse, backups: BackupFolder) -> None:
    restore_once = partial(restore.restore_table, warehouse, backups, once=True)
    run_in_parallel(
        warehouse.spark, [partial(restore_once, entity.name) for entity in ENTITIES]
    )


def _read_reports(warehouse: Warehouse) -> DataFrame:
    views = {
        "per_quarter": "employees_hired_per_quarter",
        "above_average": "departments_above_average_hires",
    }
    return union_all(
        warehouse.spark.table(f"{warehouse.database}.{view}").withColumn(
            "report", lit(report)
        )
        for report, view in views.items()
    ).select("report", "id", "department", "job", *QUARTERS, "hired")
