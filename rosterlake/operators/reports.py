"""The quarterly hires and above-average departments reports, and their helpers.

Employees are pre-aggregated by foreign key before joining to a dimension, so the employee table is
scanned once and never shuffled, regardless of skew or dimension size. Counts are summed after the
join, so duplicate dimension rows cause the same fan-out as they would in a row-level join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    quarter,
    raise_error,
    when,
)

from rosterlake.functions.columns import first_match, sum_where
from rosterlake.functions.datetimes import (
    is_utc_form,
    parse_date_prefix,
    parse_utc_timestamp,
)
from rosterlake.model import DEPARTMENTS, EMPLOYEES, JOBS, Entity, union_all
from rosterlake.operators.joins import join_null_safe, lookup_all

REPORT_YEAR = 2021
QUARTERS = ("q1", "q2", "q3", "q4")


def hires(
    employees: DataFrame, year: int | None = None, strict: bool = False
) -> DataFrame:
    """Filter to rows with a parseable hire time and add `hire_date`, `year` and `quarter`.

    With `strict`, a malformed non-null time in any year fails the query instead of being skipped.
    """
    raw_datetime = col("datetime")
    predicate = is_utc_form(raw_datetime)
    if year is not None:
        # Filter on the raw string: a predicate on the parsed year cannot be pushed down to Parquet.
        predicate = raw_datetime.startswith(f"{year:04d}-") & predicate
    if strict:
        parse_error = raise_error(concat(lit("unreadable hire time: "), raw_datetime))
        predicate = when(
            ~is_utc_form(raw_datetime) & raw_datetime.isNotNull(), parse_error
        ).otherwise(predicate)
    return (
        employees.filter(predicate)
        .withColumn("hire_date", parse_date_prefix(raw_datetime))
        .withColumns({"year": F.year("hire_date"), "quarter": quarter("hire_date")})
    )


def hired_per_quarter(
    employees: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = REPORT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Count hires in `year` by department name and job name, with one column per quarter."""
    counts = count_by_quarter(hires(employees, year, strict), departments, jobs)
    return counts.orderBy("department", "job")


def count_by_quarter(
    hires_df: DataFrame, departments: DataFrame, jobs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot `hires` output into q1 to q4 counts, grouped by `by`, department name and job name."""
    counts_by_id = hires_df.groupBy(*by, "department_id", "job_id").agg(
        *(
            count_if(col("quarter") == n).alias(name)
            for n, name in enumerate(QUARTERS, 1)
        )
    )
    joined_df = counts_by_id.join(
        alias_id_as_foreign_key(departments, DEPARTMENTS), "department_id"
    ).join(alias_id_as_foreign_key(jobs, JOBS), "job_id")
    return sum_quarters(joined_df, by)


def sum_quarters(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return counts.groupBy(*by, "department", "job").agg(
        *(F.sum(q).alias(q) for q in QUARTERS)
    )


def compare_quarterly_reports(
    before: Mapping[Entity, DataFrame], after: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Compare quarterly hire counts for all years between two snapshots of the tables."""
    snapshots = {"hires_before": before, "hires_after": after}
    counts = union_all(
        count_by_quarter(
            hires(tables[EMPLOYEES]), tables[DEPARTMENTS], tables[JOBS], by=["year"]
        )
        .select(
            "year",
            "department",
            "job",
            posexplode(array(*QUARTERS)).alias("index", name),
        )
        .filter(col(name) > 0)
        for name, tables in snapshots.items()
    )
    return counts.groupBy(
        "year", (col("index") + 1).alias("quarter"), "department", "job"
    ).agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in snapshots))


def above_average_departments(
    employees: DataFrame,
    departments: DataFrame,
    year: int = REPORT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Return departments with above-average hires in `year`, sorted by hire count descending."""
    counts = count_by_department(hires(employees, year, strict))
    return (
        select_above_average(counts, departments)
        .drop("average")
        .orderBy(desc("hired"), "id")
    )


def count_by_department(hires_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count hires per department id. Null employee ids still produce a group but add no hires."""
    return hires_df.groupBy(*by, "department_id").agg(count("id").alias("hired"))


def with_average(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the `average` of `count_by_department`, including null and orphaned department ids."""
    averages = counts.groupBy(*by).agg(avg("hired").alias("average"))
    if by:
        return join_null_safe(counts, averages, by)
    return counts.withColumn("average", averages.scalar())


def select_above_average(
    counts: DataFrame, departments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the departments in the dimension whose `count_by_department` exceeds the average."""
    # A regular join would push "department_id is not null" down into one branch over `counts`.
    # Its plan would then differ from the branch used for the average, forcing a second scan.
    department_dim = alias_id_as_foreign_key(
        departments.filter(isnotnull("id")), DEPARTMENTS
    )
    return (
        join_null_safe(with_average(counts, by), department_dim, [*by, "department_id"])
        .groupBy(*by, col("department_id").alias("id"), "department")
        .agg(F.sum("hired").alias("hired"), F.max("average").alias("average"))
        .filter(col("hired") > col("average"))
    )


def explain_coverage(
    employees: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Count the rows `hired_per_quarter` keeps, drops or fans out, by department id and reason."""
    raw_datetime = col("datetime")
    time_reason = first_match(
        {
            "null_datetime": raw_datetime.isNull(),
            "unreadable_datetime": ~is_utc_form(raw_datetime),
            "other_year": ~raw_datetime.startswith(f"{year:04d}-"),
        }
    )
    counts = employees.groupBy(
        "department_id", "job_id", time_reason.alias("time_reason")
    ).count()
    dimension_counts = {
        entity.foreign_key: count_dimension_ids(dimension, entity)
        for entity, dimension in ((DEPARTMENTS, departments), (JOBS, jobs))
    }
    counts = lookup_all(counts, dimension_counts)
    fan_out = col(DEPARTMENTS.name) * col(JOBS.name)
    join_reason = first_match(
        {
            "no_department": isnull(DEPARTMENTS.name),
            "no_job": isnull(JOBS.name),
            "multiplied": fan_out > 1,
        }
    ).otherwise("counted_once")
    is_counted = isnull("time_reason") & fan_out.isNotNull()
    return counts.groupBy(
        "department_id", coalesce("time_reason", join_reason).alias("reason")
    ).agg(
        F.sum("count").alias("row_count"),
        sum_where(is_counted, col("count") * fan_out).alias("report_count"),
    )


def hire_details(
    employees: DataFrame,
    departments: DataFrame,
    jobs: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """Return exactly one typed row per hire, using the minimum name per department and job id."""
    name_lookups = {
        entity.foreign_key: _aggregate_by_id(
            dimension, entity, F.min(entity.label).alias(entity.label)
        )
        for entity, dimension in ((DEPARTMENTS, departments), (JOBS, jobs))
    }
    return lookup_all(hires(employees, year), name_lookups).select(
        "id",
        "name",
        parse_utc_timestamp(col("datetime")).alias("hired_at"),
        "year",
        "quarter",
        "department_id",
        "department",
        "job_id",
        "job",
    )


def alias_id_as_foreign_key(dimension: DataFrame, entity: Entity) -> DataFrame:
    """Rename a dimension's `id` to match its foreign key column in the employee table."""
    return dimension.withColumnRenamed("id", entity.foreign_key)


def count_dimension_ids(dimension: DataFrame, entity: Entity) -> DataFrame:
    """Count a dimension's rows per id, in a column named after the dimension."""
    return _aggregate_by_id(dimension, entity, count("*").alias(entity.name))


def _aggregate_by_id(
    dimension: DataFrame, entity: Entity, agg_expr: Column
) -> DataFrame:
    return (
        alias_id_as_foreign_key(dimension, entity)
        .groupBy(entity.foreign_key)
        .agg(agg_expr)
    )
