"""Streaming jobs that incrementally update the two hiring reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlake.model import DEPARTMENTS, EMPLOYEES, JOBS, Entity
from rosterlake.operators import reports
from rosterlake.operators.requests import valid_employees
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.tables import Table
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming import runner


def quarterly_report(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "hires_per_quarter",
        "year int, department string, job string, q1 bigint, q2 bigint, q3 bigint, q4 bigint",
    )


def above_average_report(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "departments_above_average", "id bigint, department string, hired bigint"
    )


def start_quarterly_report(
    warehouse: Warehouse,
    requests: DataFrame,
    tables: Mapping[Entity, DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Seed `quarterly_report` from existing employees, then add each micro-batch's hire counts."""
    report = quarterly_report(warehouse)

    def count_hires(hires: DataFrame) -> DataFrame:
        return reports.count_by_quarter(
            hires, tables[DEPARTMENTS], tables[JOBS], by=["year"]
        )

    def merge_batch(hires: DataFrame, batch_id: int) -> None:
        totals = reports.sum_quarters(
            report.read().unionByName(count_hires(hires)), by=["year"]
        )
        report.replace(totals, f"stream-{batch_id}")

    report.replace(count_hires(reports.hires(tables[EMPLOYEES])), "seed")
    hires = reports.hires(valid_employees(requests))
    hires = hires.select("year", "quarter", "department_id", "job_id")
    return runner.start(warehouse, "quarterly_report", hires, merge_batch, every)


def start_above_average_report(
    warehouse: Warehouse,
    employees: DataFrame,
    departments: DataFrame,
    year: int = reports.REPORT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite `above_average_report` after each micro-batch from running per-department counts.

    Every hire changes the average, so a department can drop out even if its count is unchanged.
    """

    def overwrite_report(counts: DataFrame, batch_id: int) -> None:
        above_average = reports.select_above_average(counts, departments).drop(
            "average"
        )
        above_average_report(warehouse).replace(above_average, f"stream-{batch_id}")

    counts = reports.count_by_department(reports.hires(employees, year))
    return runner.start(
        warehouse, "above_average_report", counts, overwrite_report, every, "complete"
    )


def stream_hires_per_quarter(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update quarterly hire counts by year, department and job from the insert request stream."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    requests = inputs.stream("insert_requests")
    start_quarterly_report(warehouse, requests, inputs.live_tables()).awaitTermination()
    return quarterly_report(warehouse).read()


def stream_departments_above_average(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the report of departments with above-average hiring from the employee stream."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    employees = inputs.stream(EMPLOYEES.name)
    start_above_average_report(
        warehouse, employees, inputs.departments()
    ).awaitTermination()
    return above_average_report(warehouse).read()
