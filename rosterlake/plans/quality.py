"""Data quality checks and repairs for the live tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from rosterlake.functions.datetimes import is_iso_datetime, is_utc_form
from rosterlake.functions.rules import STANDARD_RULES, Rules
from rosterlake.model import EMPLOYEES, Entity, stack_tables, union_all
from rosterlake.operators import identity, quality
from rosterlake.runtime import stores_its_result
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.warehouse import Warehouse


def quarantine_invalid_rows(
    warehouse: Warehouse,
    tables: Mapping[Entity, DataFrame],
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Write each table's valid rows to `clean_<table>`; quarantine and return the invalid rows."""
    validated = {
        entity: quality.with_validation_errors(df, entity, rules)
        for entity, df in tables.items()
    }
    is_valid = col("errors") == ""
    outputs = {"invalid_rows": stack_tables(validated).filter(~is_valid)}
    for entity, df in validated.items():
        outputs[f"clean_{entity.name}"] = df.filter(is_valid).drop("errors")
    return warehouse.save_all(outputs)[0]


def deduplicate(warehouse: Warehouse) -> None:
    """Keep the most complete row per employee id, logging dropped duplicates before publishing."""
    table = warehouse.live(EMPLOYEES)
    original_df = table.read()
    # Derive the id from the input batches, so that a retry does not log the same rows again.
    batch_id = uuid.uuid5(uuid.NAMESPACE_URL, "/".join(table.batches())).hex
    audit_table = warehouse.table("removed_employees")
    table.replace(
        quality.select_most_complete_rows(original_df),
        before_publish=lambda deduped_df: audit_table.append(
            quality.find_dropped_duplicates(original_df, deduped_df), batch_id
        ),
    )


def repair_times(warehouse: Warehouse, employees: DataFrame) -> list[DataFrame]:
    """Normalize hire times to UTC, writing `repaired_employees` and `invalid_times`.

    Rewritten and invalid values are preserved in `original_datetime`.
    """

    def normalize_times(df: DataFrame) -> DataFrame:
        original = when(col("status") != "unchanged", col("datetime"))
        column_updates = {"original_datetime": original, "datetime": col("normalized")}
        return (
            quality.with_normalized_time(df)
            .withColumns(column_updates)
            .drop("normalized")
        )

    non_utc_df = employees.filter(~is_utc_form(col("datetime")))
    is_invalid = col("status") == "invalid"
    return warehouse.save_all(
        {
            "repaired_employees": normalize_times(employees).filter(~is_invalid),
            "invalid_times": normalize_times(non_utc_df).filter(is_invalid),
        }
    )


def conform_jobs(
    warehouse: Warehouse, employees: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Write `job_id_mapping`, `conformed_jobs` and `conformed_employees`; return the employees."""
    mapping_df = warehouse.save("job_id_mapping", quality.build_job_id_mapping(jobs))
    canonical_df = quality.select_canonical_jobs(mapping_df)
    remapped_df = quality.remap_job_ids(employees, mapping_df)
    return warehouse.save_all(
        {"conformed_jobs": canonical_df, "conformed_employees": remapped_df}
    )[-1]


def validate_loaded_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the insert validation rules, which file loads bypass, and quarantine failing rows."""
    tables = Inputs(spark, input_dir).live_tables()
    return quarantine_invalid_rows(Warehouse(spark, output_dir), tables)


def iso_datetime_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each distinct hire time against ISO 8601, and flag whether reports can parse it."""
    datetime_col = col("datetime")
    return (
        Inputs(spark, input_dir)
        .employees()
        .filter(datetime_col.isNotNull())
        .groupBy("datetime")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "is_valid": is_iso_datetime(datetime_col),
                "is_reportable": is_utc_form(datetime_col),
            }
        )
    )


def table_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every column of the live tables, for comparison before and after a migration step."""
    tables = Inputs(spark, input_dir).live_tables()
    return union_all(quality.profile(df, entity) for entity, df in tables.items())


def orphan_references(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check unenforced foreign keys from employees to departments and jobs, in both directions."""
    return quality.check_referential_integrity(Inputs(spark, input_dir).live_tables())


def repeated_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate ids, distinguishing exact duplicates from conflicting versions."""
    tables = Inputs(spark, input_dir).live_tables()
    return union_all(
        quality.find_duplicate_ids(df, entity) for entity, df in tables.items()
    )


@stores_its_result
def dedupe_employees(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the employee table by id after restores and retries."""
    warehouse = Warehouse(spark, output_dir).seed(
        {EMPLOYEES: Inputs(spark, input_dir).employees()}
    )
    deduplicate(warehouse)
    return warehouse.live(EMPLOYEES).read("row_count bigint")


def normalize_datetimes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize valid ISO 8601 hire times to UTC, so that reports do not drop those hires."""
    outputs = repair_times(
        Warehouse(spark, output_dir), Inputs(spark, input_dir).employees()
    )
    combined_df = union_all(outputs).withColumns(
        {
            "normalized": col("datetime"),
            "datetime": coalesce("original_datetime", "datetime"),
        }
    )
    return combined_df.select(*EMPLOYEES.columns, "normalized", "status")


@stores_its_result
def conform_job_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge jobs whose titles differ only in case or whitespace, and remap employee job ids."""
    inputs = Inputs(spark, input_dir)
    return conform_jobs(Warehouse(spark, output_dir), inputs.employees(), inputs.jobs())


def near_duplicate_employees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of ids that are likely the same person entered twice with a typo in the name."""
    return identity.find_near_duplicates(Inputs(spark, input_dir).employees())


@stores_its_result
def employee_identity_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a crosswalk from each employee id to a canonical id, following transitive matches."""
    crosswalk_df = identity.cluster_identities(Inputs(spark, input_dir).employees())
    return Warehouse(spark, output_dir).save("employee_crosswalk", crosswalk_df)
