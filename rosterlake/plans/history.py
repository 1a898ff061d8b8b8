"""Table history and lineage jobs, reconstructed from logs and backups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.model import DEPARTMENTS, EMPLOYEES
from rosterlake.operators import history, lineage, reports
from rosterlake.runtime import stores_its_result
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.warehouse import Warehouse


@stores_its_result
def replay_operations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the employee table by replaying loads, inserts and restores in chronological order.

    The result is written in a single overwrite, so reruns are idempotent.
    """
    inputs = Inputs(spark, input_dir)
    rebuilt_df = lineage.replay(
        inputs.uploads(),
        inputs.requests(),
        inputs.read("restore_requests"),
        inputs.backups(),
    )
    table = Warehouse(spark, output_dir).live(EMPLOYEES)
    table.replace(rebuilt_df)
    return table.read("origin string, origin_id bigint")


def inserts_lost_to_truncate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find accepted employee inserts that were overwritten by a later truncate-and-load."""
    inputs = Inputs(spark, input_dir)
    return lineage.find_overwritten_inserts(inputs.requests(), inputs.uploads())


def row_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each live employee row to the latest file and the latest request that contained it."""
    inputs = Inputs(spark, input_dir)
    return lineage.trace_row_lineage(
        inputs.employees(), inputs.uploads(), inputs.requests()
    )


@stores_its_result
def employee_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a history table with validity periods from the daily employee snapshots."""
    periods_df = history.validity_periods(Inputs(spark, input_dir).backups())
    return Warehouse(spark, output_dir).save("employee_history", periods_df)


def dimension_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List departments and jobs added, removed or renamed between backups, and who is affected."""
    inputs = Inputs(spark, input_dir)
    return history.label_changes(inputs.backups(), inputs.employees())


def report_as_of_backups(
    spark: SparkSession, input_dir: str, year: int = reports.REPORT_YEAR
) -> DataFrame:
    """Recompute the above-average report from each day's backups, to show how it was restated."""
    backups = Inputs(spark, input_dir).backups()
    hires_df = reports.hires(backups.stamped_rows(EMPLOYEES), year)
    counts_df = reports.count_by_department(hires_df, by=["stamp"])
    return reports.select_above_average(
        counts_df, backups.stamped_rows(DEPARTMENTS), by=["stamp"]
    )
