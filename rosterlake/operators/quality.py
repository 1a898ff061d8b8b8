"""Data quality checks and cleanup for tables without keys, constraints or required columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from rosterlake.functions.columns import (
    all_matches,
    prevent_inlining,
    first_match,
    fold_text,
)
from rosterlake.functions.datetimes import to_utc_form
from rosterlake.functions.rules import STANDARD_RULES, Rules
from rosterlake.model import (
    DIMENSIONS,
    EMPLOYEES,
    INTEGER_COLUMNS,
    Entity,
    stack_tables,
    union_all,
)
from rosterlake.operators.joins import lookup
from rosterlake.operators.multisets import count_copies, difference


def with_validation_errors(
    df: DataFrame, entity: Entity, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Validate stored rows against the insert rules and add `errors`, empty for valid rows."""
    errors = []
    for column in entity.columns:
        column_rules = [
            rule for rule in rules if (rule.entity, rule.column) == (entity, column)
        ]
        violations = {
            f"{column}:{rule.code}": ~rule.holds(col(column)) for rule in column_rules
        }
        errors.append(first_match({f"{column}:null": isnull(column)} | violations))
    return df.withColumn("errors", concat_ws(",", *errors))


def profile(df: DataFrame, entity: Entity) -> DataFrame:
    """Compute exact counts and min/max statistics for each column in a single scan."""
    column_profiles = array(*(_column_profile(column) for column in entity.columns))
    return df.agg(column_profiles.alias("columns")).select(
        lit(entity.name).alias("table_name"), inline("columns")
    )


def count_foreign_keys(employees: DataFrame) -> DataFrame:
    """Count the `employee_rows` referencing each `id` of each `dimension`, including null ids."""
    foreign_keys = [
        struct(lit(entity.name).alias("dimension"), col(entity.foreign_key).alias("id"))
        for entity in DIMENSIONS
    ]
    return (
        employees.select(inline(array(*foreign_keys)))
        .groupBy("dimension", "id")
        .agg(count("*").alias("employee_rows"))
    )


def check_referential_integrity(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find department and job ids that are null, orphaned, unused or duplicated."""
    dimension_ids = stack_tables(
        {entity: tables[entity] for entity in DIMENSIONS}
    ).select(col("table_name").alias("dimension"), "id", lit(1).alias("dimension_rows"))
    problem = first_match(
        {
            "null_id": isnull("id"),
            "orphan": col("dimension_rows") == 0,
            "unused": col("employee_rows") == 0,
            "ambiguous": col("dimension_rows") > 1,
        }
    )
    count_columns = ("dimension_rows", "employee_rows")
    return (
        union_all([dimension_ids, count_foreign_keys(tables[EMPLOYEES])])
        .groupBy("dimension", "id")
        .agg(
            *(coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns)
        )
        .select("dimension", "id", problem.alias("problem"), *count_columns)
        .filter(isnotnull("problem"))
    )


def find_duplicate_ids(df: DataFrame, entity: Entity) -> DataFrame:
    """Return duplicate ids with their row count, distinct version count and differing columns.

    Ids are counted first so that full rows are shuffled only for duplicate ids.
    """
    duplicate_ids = df.groupBy("id").count().filter(col("count") > 1).select("id")
    # Wrap values in a struct so that min and max do not skip nulls.
    mismatch_conditions = {
        column: F.min(struct(column)) != F.max(struct(column))
        for column in entity.columns[1:]
    }
    return (
        lookup(df, duplicate_ids, "id", "left_semi")
        .groupBy(*entity.columns)
        .count()
        .groupBy(lit(entity.name).alias("table_name"), "id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            all_matches(mismatch_conditions).alias("differing_columns"),
        )
    )


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ids whose rows differ between source and target, with the type of mismatch."""
    source_count = col("old_copies")
    target_count = col("new_copies")
    status = first_match(
        {
            "missing": F.sum(target_count) == 0,
            "extra": F.sum(source_count) == 0,
            "changed": bool_or((source_count == 0) | (target_count == 0)),
            "copies": bool_or(source_count != target_count),
        }
    )
    return (
        count_copies(source, target)
        .groupBy("id")
        .agg(
            status.alias("status"),
            F.sum(source_count).alias("source_rows"),
            F.sum(target_count).alias("target_rows"),
        )
        .filter(isnotnull("status"))
    )


def select_most_complete_rows(employees: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the row with the fewest nulls and adding the group's `row_count`.

    Ties are broken by the smallest (datetime, name, department_id, job_id), nulls last. Rows with a
    null id cannot be identified as the same employee, so only their exact duplicates are dropped.
    """
    tie_breakers = ("datetime", "name", "department_id", "job_id")
    sort_keys = [sum(isnull(column).cast("int") for column in tie_breakers)]
    for column in tie_breakers:
        sort_keys += [isnull(column), col(column)]
    return (
        employees.groupBy("id", when(isnull("id"), struct(*tie_breakers)))
        .agg(F.min(struct(*sort_keys)).alias("best"), count("*").alias("row_count"))
        .select(
            "id", *(f"best.{column}" for column in EMPLOYEES.columns[1:]), "row_count"
        )
    )


def find_dropped_duplicates(
    employees: DataFrame, deduplicated_df: DataFrame
) -> DataFrame:
    """Return the rows dropped by deduplication, with the number dropped in `copies`.

    `deduplicated_df` is the materialized output of `select_most_complete_rows`. Only duplicate ids
    are compared, so a table without duplicates is not shuffled again.
    """
    duplicate_groups = deduplicated_df.filter(col("row_count") > 1)
    retained_df = duplicate_groups.filter(isnotnull("id")).select(*EMPLOYEES.columns)
    candidates_df = lookup(employees, retained_df.select("id"), "id", "left_semi")
    null_id_duplicates = duplicate_groups.filter(isnull("id")).withColumn(
        "delta", col("row_count") - 1
    )
    dropped_df = difference(retained_df, candidates_df).unionByName(
        null_id_duplicates.drop("row_count")
    )
    return dropped_df.withColumnRenamed("delta", "copies")


def with_normalized_time(employees: DataFrame) -> DataFrame:
    """Add the hire time in the reports' UTC format as `normalized`, plus a conversion `status`."""
    status = first_match(
        {
            "null": isnull("datetime"),
            "invalid": isnull("normalized"),
            "unchanged": col("normalized") == col("datetime"),
        }
    ).otherwise("rewritten")
    normalized = prevent_inlining(to_utc_form(col("datetime")))
    return employees.withColumn("normalized", normalized).withColumn("status", status)


def build_job_id_mapping(jobs: DataFrame) -> DataFrame:
    """Map each `old_job_id` and its `job` to the smallest `job_id` sharing its normalized title."""
    titles = (
        jobs.filter(isnotnull("id"))
        .groupBy(col("id").alias("old_job_id"))
        .agg(F.min("job").alias("job"))
        .withColumn("title", fold_text(col("job")))
    )
    canonical_ids = (
        titles.filter(col("title") != "")
        .groupBy("title")
        .agg(F.min("old_job_id").alias("job_id"))
    )
    return lookup(titles, canonical_ids, "title").select(
        "old_job_id", coalesce("job_id", "old_job_id").alias("job_id"), "job"
    )


def select_canonical_jobs(job_id_mapping: DataFrame) -> DataFrame:
    """Return the deduplicated jobs table from `build_job_id_mapping` output."""
    return job_id_mapping.filter("old_job_id = job_id").selectExpr(
        "job_id AS id", "job"
    )


def remap_job_ids(employees: DataFrame, job_id_mapping: DataFrame) -> DataFrame:
    """Apply `build_job_id_mapping` output to employees, keeping the original id as `old_job_id`."""
    return (
        lookup(
            employees.withColumnRenamed("job_id", "old_job_id"),
            job_id_mapping,
            "old_job_id",
        )
        .withColumn("job_id", coalesce("job_id", "old_job_id"))
        .select(*EMPLOYEES.columns, "old_job_id")
    )


def _column_profile(column: str) -> Column:
    is_integer = column in INTEGER_COLUMNS
    numeric_col = col(column) if is_integer else lit(None).cast("bigint")
    string_col = lit(None).cast("string") if is_integer else col(column)
    return struct(
        lit(column).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(column)).alias("null_count"),
        count_if(string_col == "").alias("empty_count"),
        count_distinct(column).alias("distinct_count"),
        F.min(numeric_col).alias("min_value"),
        F.max(numeric_col).alias("max_value"),
        F.max(length(string_col)).alias("max_length"),
    )
