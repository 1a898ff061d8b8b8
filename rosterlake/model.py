"""Definitions of the three HR tables and a shared stacked schema for processing them in one job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

INTEGER_COLUMNS = ("id", "department_id", "job_id")

# In the stacked schema, `label` holds the employee, department or job name.
STACKED_COLUMNS = ("id", "label", "datetime", "department_id", "job_id")


@dataclass(frozen=True)
class Entity:
    """An HR table definition. The tables have no primary keys and all columns are nullable."""

    name: str
    columns: tuple[str, ...]
    label: str
    foreign_key: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {'bigint' if column in INTEGER_COLUMNS else 'string'}"
            for column in self.columns
        )

    def stacked_name(self, column: str) -> str:
        """Return the column's name in the stacked schema."""
        return "label" if column == self.label else column


EMPLOYEES = Entity(
    "hired_employees", ("id", "name", "datetime", "department_id", "job_id"), "name"
)
DEPARTMENTS = Entity("departments", ("id", "department"), "department", "department_id")
JOBS = Entity("jobs", ("id", "job"), "job", "job_id")

# Order matters: a file name that matches several tables is assigned to the first match.
ENTITIES = (EMPLOYEES, DEPARTMENTS, JOBS)
DIMENSIONS = (DEPARTMENTS, JOBS)
TABLE_NAMES = tuple(entity.name for entity in ENTITIES)


def get_entity(name: str) -> Entity:
    for entity in ENTITIES:
        if entity.name == name:
            return entity
    raise ValueError(f"unknown table {name!r}; expected one of {TABLE_NAMES}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_tables(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union tables into the stacked schema, tagging each row with `table_name`."""
    return union_all(
        df.withColumnRenamed(entity.label, "label").select(
            lit(entity.name).alias("table_name"), "*"
        )
        for entity, df in tables.items()
    )


def with_all_table_columns(df: DataFrame) -> DataFrame:
    """Split `label` into per-table columns so output files can be read with each table's schema."""
    table_name = col("table_name")
    labels = {
        entity.label: when(table_name == entity.name, col("label"))
        for entity in ENTITIES
    }
    return df.withColumns(labels).drop("label")


def unstack_table(df: DataFrame, entity: Entity, *extra_columns: str) -> DataFrame:
    """Extract one table from stacked rows, with its own columns followed by `extra_columns`."""
    return (
        df.filter(col("table_name") == entity.name)
        .withColumnRenamed("label", entity.label)
        .select(*entity.columns, *extra_columns)
    )
