"""Multi-table rewrite jobs: end-to-end data repair and the retention purge of expired hires."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from rosterlake.functions.datetimes import (
    is_utc_form,
    timestamp_literal,
    to_utc_form,
    parse_utc_timestamp,
)
from rosterlake.model import DEPARTMENTS, EMPLOYEES, JOBS, Entity, union_all
from rosterlake.operators import identity, quality, reports
from rosterlake.operators.joins import lookup
from rosterlake.operators.snapshots import BackupListing
from rosterlake.runtime import run_in_parallel, materialize, temporary_tables
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.warehouse import Warehouse

RETENTION_CUTOFF = datetime(2019, 1, 1)


def repair_tables(
    warehouse: Warehouse, tables: Mapping[Entity, DataFrame]
) -> Warehouse:
    """Normalize hire times, conform job ids, resolve employee identities and deduplicate.

    Returns the `repaired` release, which publishes the three tables together with `job_id_mapping`,
    `employee_crosswalk`, `invalid_times` and `removed_employees` (the last two with reasons).
    """
    with temporary_tables(warehouse.spark), warehouse.new_release(
        "repaired"
    ) as release:
        employees = tables[EMPLOYEES]
        non_utc_df = quality.with_normalized_time(
            employees.filter(~is_utc_form(col("datetime")))
        )
        invalid_df = non_utc_df.filter("status = 'invalid'").select(*EMPLOYEES.columns)
        job_mapping_df, _ = release.save_all(
            {
                "job_id_mapping": quality.build_job_id_mapping(tables[JOBS]),
                "invalid_times": invalid_df.withColumn("reason", lit("datetime_iso")),
            }
        )
        normalized_df = employees.withColumn("datetime", to_utc_form(col("datetime")))
        conformed_df = materialize(
            quality.remap_job_ids(normalized_df, job_mapping_df).drop("old_job_id")
        )
        crosswalk_df = release.save(
            "employee_crosswalk", identity.cluster_identities(conformed_df)
        )
        resolved_df = (
            lookup(conformed_df, crosswalk_df.filter("id != cluster_id"), "id")
            .withColumn("id", coalesce("cluster_id", "id"))
            .select(*EMPLOYEES.columns)
        )
        departments_by_id = tables[DEPARTMENTS].dropna(subset="id").groupBy("id")
        release.seed(
            {
                EMPLOYEES: quality.select_most_complete_rows(resolved_df),
                DEPARTMENTS: departments_by_id.agg(
                    F.min("department").alias("department")
                ),
                JOBS: quality.select_canonical_jobs(job_mapping_df),
            }
        )
        removed_df = quality.find_dropped_duplicates(
            resolved_df, release.live(EMPLOYEES).read("row_count bigint")
        )
        reason = when(isnull("id"), "exact_copy").otherwise("same_person")
        release.save("removed_employees", removed_df.withColumn("reason", reason))
    return warehouse.release("repaired")


def purge(
    warehouse: Warehouse, employees: DataFrame, backups: BackupListing, cutoff: datetime
) -> Warehouse:
    """Copy the employees and their backups without expired hires; return the `purged` release.

    An id expires if its latest hire time across the live table and backups is before the cutoff.
    Rows with a null id expire based on their own hire time. The release can be used as input to
    the restore jobs and keeps the backup listing unchanged. Its `deleted_rows` table counts
    deletions per `object_id` (null for the live table). Expired rows are never written. The source
    data is not modified; its owner must replace it with the purged copies.
    """
    backup_df = lookup(
        backups.records[EMPLOYEES], backups.objects, "object_id", "left_semi"
    )
    combined_df = backup_df.unionByName(employees, allowMissingColumns=True)
    is_before_cutoff = parse_utc_timestamp(
        to_utc_form(col("datetime"))
    ) < timestamp_literal(cutoff)
    with temporary_tables(warehouse.spark), warehouse.new_release("purged") as release:
        expiry_df = (
            combined_df.dropna(subset="id")
            .groupBy("id")
            .agg(bool_and(is_before_cutoff).alias("expires"))
        )
        flagged_df = lookup(
            combined_df, materialize(expiry_df.filter("expires")), "id"
        ).withColumn(
            "expires",
            coalesce("expires", when(isnull("id"), is_before_cutoff), lit(False)),
        )
        retained_df = flagged_df.filter(~col("expires")).select(
            "object_id", *EMPLOYEES.columns
        )
        outputs = {
            EMPLOYEES.name: retained_df.filter(isnull("object_id")).drop("object_id"),
            "backup_employees": retained_df.filter(isnotnull("object_id")),
            "backup_objects": backups.objects,
        }
        deleted_counts_df = flagged_df.groupBy("object_id").agg(
            count_if("expires").alias("deleted")
        )
        write_tasks = [
            partial(df.write.parquet, (release.folder / f"{name}.parquet").path)
            for name, df in outputs.items()
        ]
        run_in_parallel(
            warehouse.spark,
            [*write_tasks, partial(release.save, "deleted_rows", deleted_counts_df)],
        )
    return warehouse.release("purged")


def repair_and_restate_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and publish the tables together, then compare quarterly hires before and after."""
    tables = Inputs(spark, input_dir).live_tables()
    repaired = repair_tables(Warehouse(spark, output_dir), tables)
    return reports.compare_quarterly_reports(tables, repaired.live_tables())


def purge_expired_hires(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Purge hires before `cutoff` from copies of the live table and backups; return the rest."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    release = purge(warehouse, inputs.employees(), inputs.backups([EMPLOYEES]), cutoff)
    purged_inputs = Inputs(spark, release.folder.path)
    return union_all(
        [purged_inputs.read("backup_employees"), purged_inputs.employees()]
    )
