"""Set up the catalog database that SQL users and dashboards query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from rosterlake.functions.datetimes import UTC_PATTERN
from rosterlake.model import ENTITIES, TABLE_NAMES, union_all
from rosterlake.operators.reports import REPORT_YEAR
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.warehouse import Warehouse

LABELS = {"process": "migration"}

# Persistent views must be defined in SQL. These match `operators.reports` in logic and query plan.
_HIRES = """
    SELECT id, department_id, job_id, quarter(try_cast(left(datetime, 10) AS date)) AS quarter
    FROM {database}.hired_employees
    WHERE startswith(datetime, '{year:04d}-')
      AND datetime RLIKE r'{utc_form}'
      AND try_cast(left(datetime, 10) AS date) IS NOT NULL
"""

VIEWS = {
    "employees_hired_per_quarter": """
        WITH counts AS (
            SELECT department_id, job_id,
                   count_if(quarter = 1) AS q1, count_if(quarter = 2) AS q2,
                   count_if(quarter = 3) AS q3, count_if(quarter = 4) AS q4
            FROM ({hires})
            GROUP BY department_id, job_id
        )
        SELECT department, job, sum(q1) AS q1, sum(q2) AS q2, sum(q3) AS q3, sum(q4) AS q4
        FROM counts
        JOIN {database}.departments ON departments.id = department_id
        JOIN {database}.jobs ON jobs.id = job_id
        GROUP BY department, job
        ORDER BY department, job
    """,
    "departments_above_average_hires": """
        WITH counts AS (
            SELECT department_id, count(id) AS with_id FROM ({hires}) GROUP BY department_id
        )
        SELECT id, department, sum(with_id) AS hired
        FROM counts
        JOIN {database}.departments ON id <=> department_id AND id IS NOT NULL
        GROUP BY id, department
        HAVING sum(with_id) > (SELECT avg(with_id) FROM counts)
        ORDER BY hired DESC, id
    """,
}


def set_up(warehouse: Warehouse, year: int = REPORT_YEAR) -> None:
    """Create the tables if they do not exist, and create or replace both report views."""
    create_tables(warehouse)
    database = warehouse.database
    hires_sql = _HIRES.format(database=database, year=year, utc_form=UTC_PATTERN)
    for name, query in VIEWS.items():
        definition = query.format(database=database, hires=hires_sql)
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition}")


def create_tables(warehouse: Warehouse) -> None:
    """Create the database and its three labelled tables if they do not exist."""
    if warehouse.database is None:
        raise ValueError("the warehouse needs a database name")
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {warehouse.database} LOCATION :path",
        {"path": warehouse.folder.uri},
    )
    for entity in ENTITIES:
        warehouse.live(entity).register(LABELS)


def describe(warehouse: Warehouse) -> DataFrame:
    """Return catalog metadata and row counts for each table and view, one row per column."""
    names = [*TABLE_NAMES, *VIEWS]
    return union_all(
        _describe(warehouse.spark, f"{warehouse.database}.{name}") for name in names
    )


def create_tables_and_views(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the tables and report views, seed the tables, rerun setup and return the metadata."""
    warehouse = Warehouse(spark, output_dir).with_own_database()
    set_up(warehouse)
    warehouse.seed(Inputs(spark, input_dir).live_tables())
    set_up(warehouse)
    return describe(warehouse)


def _describe(spark: SparkSession, name: str) -> DataFrame:
    catalog_entry = spark.catalog.getTable(name)
    df = spark.table(name)
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    columns = [
        struct(
            lit(column.lower()).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("column_type"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    return df.agg(count("*").alias("row_count")).select(
        lit(catalog_entry.name).alias("object_name"),
        inline(array(*columns)),
        lit("view" if catalog_entry.tableType == "VIEW" else "table").alias("kind"),
        lit(properties.get("process")).cast("string").alias("process"),
        "row_count",
    )
