"""Reports and dashboard tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, substring

from rosterlake.functions.datetimes import is_utc_form
from rosterlake.model import DEPARTMENTS, EMPLOYEES, JOBS, Entity
from rosterlake.operators import reports, trends
from rosterlake.operators.joins import lookup, shared_keys
from rosterlake.operators.reports import REPORT_YEAR
from rosterlake.operators.requests import valid_employees
from rosterlake.runtime import (
    run_in_parallel,
    materialize,
    stores_its_result,
    temporary_tables,
)
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.tables import PartitionedTable, Table
from rosterlake.sources.warehouse import Warehouse

_COUNT_KEY = ("year", "quarter", "department_id", "job_id")


def hire_details_table(warehouse: Warehouse) -> PartitionedTable:
    schema = (
        "id bigint, name string, hired_at timestamp_ntz, year int, quarter int, "
        "department_id bigint, department string, job_id bigint, job string"
    )
    return PartitionedTable(warehouse.folder / "hire_details", schema, "year")


def publish_hires(
    warehouse: Warehouse, tables: dict[Entity, DataFrame], year: int | None = None
) -> None:
    """Overwrite hire details for one or all years and quarantine rows without a valid timestamp."""
    employees = tables[EMPLOYEES]
    details = reports.hire_details(employees, tables[DEPARTMENTS], tables[JOBS], year)
    undated_hires = employees.filter(isnull("datetime") | ~is_utc_form(col("datetime")))
    years = None if year is None else [year]
    run_in_parallel(
        warehouse.spark,
        [
            lambda: hire_details_table(warehouse).replace(details, only=years),
            lambda: warehouse.save("undated_hires", undated_hires),
        ],
    )


def quarterly_counts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "quarterly_counts",
        "year int, quarter int, department_id bigint, job_id bigint, "
        "hires bigint, last_batch string",
    )


def seed_quarterly_counts(warehouse: Warehouse, employees: DataFrame) -> None:
    """Initialize the quarterly counts from the employee table. No-op if already seeded."""
    counts = (
        reports.hires(employees).groupBy(*_COUNT_KEY).agg(count("*").alias("hires"))
    )
    quarterly_counts_table(warehouse).replace(counts, batch="seed")


def refresh_quarterly_counts(warehouse: Warehouse, requests: DataFrame) -> None:
    """Merge valid hires from unprocessed requests into the counts, one batch per request month.

    Requests are first logged in `counted_requests` with their month's batch ID. They are considered
    applied only once the counts are committed, by rename, under that ID. Late-arriving requests are
    therefore merged and replayed requests are skipped, regardless of where a previous run stopped.
    """
    table = quarterly_counts_table(warehouse)
    ledger = warehouse.table(
        "counted_requests", "request_id bigint, month string, batch string"
    )
    month = substring(col("received_at").cast("string"), 1, 7).alias("month")
    batch_id = concat_ws("-", lit("month"), month, lit(uuid.uuid4().hex)).alias("batch")
    with temporary_tables(warehouse.spark):
        applied_requests = ledger.read().filter(
            col("batch").isin(table.batch_history())
        )
        applied_ids = shared_keys(applied_requests, requests, "request_id")
        new_requests = lookup(requests, applied_ids, "request_id", "left_anti")
        incremental_counts = materialize(
            reports.hires(valid_employees(new_requests, "received_at"))
            .groupBy(*_COUNT_KEY, month.alias("last_batch"))
            .agg(count("*").alias("hires"))
            .sortWithinPartitions("last_batch")
        )
        ledger_entries = materialize(
            new_requests.select("request_id", month, batch_id).distinct()
        )
        ledger.append(ledger_entries)
        for entry in sorted(
            ledger_entries.select("month", "batch").distinct().collect()
        ):
            merged_counts = (
                table.read()
                .unionByName(
                    incremental_counts.filter(col("last_batch") == entry.month)
                )
                .groupBy(*_COUNT_KEY)
                .agg(
                    F.sum("hires").alias("hires"),
                    F.max("last_batch").alias("last_batch"),
                )
            )
            table.replace(merged_counts, entry.batch)
    ledger.compact()


def employees_hired_per_quarter(
    spark: SparkSession, input_dir: str, year: int = REPORT_YEAR, strict: bool = False
) -> DataFrame:
    """Count a year's hires for each department and job, by quarter."""
    inputs = Inputs(spark, input_dir)
    return reports.hired_per_quarter(
        inputs.employees(), inputs.departments(), inputs.jobs(), year, strict
    )


def departments_above_average_hires(
    spark: SparkSession, input_dir: str, year: int = REPORT_YEAR, strict: bool = False
) -> DataFrame:
    """List the departments with an above-average hire count for the year."""
    inputs = Inputs(spark, input_dir)
    return reports.above_average_departments(
        inputs.employees(), inputs.departments(), year, strict
    )


def department_hires_vs_average(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare hires per department ID with each year's average, including null and unknown IDs."""
    counts = reports.count_by_department(_read_hires(spark, input_dir), by=["year"])
    counts_with_average = reports.with_average(counts, by=["year"])
    return counts_with_average.withColumn("is_above", col("hired") > col("average"))


def report_coverage(
    spark: SparkSession, input_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Reconcile the quarterly report's total, accounting for dropped and duplicated rows."""
    inputs = Inputs(spark, input_dir)
    return reports.explain_coverage(
        inputs.employees(), inputs.departments(), inputs.jobs(), year
    )


def report_incremental_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh quarterly hire counts in monthly increments, without a full recompute."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    seed_quarterly_counts(warehouse, inputs.employees())
    refresh_quarterly_counts(warehouse, inputs.requests())
    return quarterly_counts_table(warehouse).read()


@stores_its_result
def publish_hire_details(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish typed hires with department and job names, partitioned by year, for drill-down."""
    warehouse = Warehouse(spark, output_dir)
    publish_hires(warehouse, Inputs(spark, input_dir).live_tables())
    return hire_details_table(warehouse).read()


def hires_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count hires and distinct employees with all subtotals by quarter, department and job."""
    return trends.rollup(_read_hires(spark, input_dir))


def top_jobs_per_department(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the top three jobs by hire count for each department and year."""
    return trends.top_jobs(_read_hires(spark, input_dir))


def monthly_hiring_trend(
    spark: SparkSession, input_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly hires per department with a running total and year-over-year change."""
    return trends.monthly_trend(_read_hires(spark, input_dir), year)


def hiring_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag daily hiring spikes, which suggest cohort hires, bulk entries or placeholder dates."""
    return trends.detect_spikes(_read_hires(spark, input_dir))


def allocate_unassigned_hires(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate total hires per department and job by allocating hires missing either value."""
    return trends.allocate_unassigned(_read_hires(spark, input_dir))


def _read_hires(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hires(Inputs(spark, input_dir).employees())
