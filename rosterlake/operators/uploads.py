"""Schema selection, parsing and validation for uploaded CSV files.

Work is parallelized by line, never by file, so a file that holds most of the data is parsed by
the whole cluster. Only per-file counts are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    trim,
    when,
)

from rosterlake.functions import csv_fields
from rosterlake.functions.columns import any_of, prevent_inlining, first_match
from rosterlake.model import ENTITIES, INTEGER_COLUMNS, STACKED_COLUMNS, Entity
from rosterlake.operators.joins import lookup
from rosterlake.operators.multisets import overlap_aggregates
from rosterlake.runtime import materialize

LOAD_ORDER = ("uploaded_at", "file_id")


@dataclass(frozen=True)
class Uploads:
    """Load requests and their raw file contents.

    `files` has file_id, file_name, table_id and uploaded_at; `lines` has file_id, line_no and line.
    """

    files: DataFrame
    lines: DataFrame

    def well_aimed(self) -> Uploads:
        """Filter to files whose name resolves to their requested target table."""
        return Uploads(
            self.files.filter(col("table_id") == table_name_for_file()), self.lines
        )

    def aimed_at(self, entity: Entity) -> Uploads:
        """Filter to files whose name and requested target table both match `entity`."""
        matches_entity = (col("table_id") == entity.name) & (
            table_name_for_file() == entity.name
        )
        return Uploads(self.files.filter(matches_entity), self.lines)


def entity_for_file(file_name: str) -> Entity | None:
    """Return the first entity whose name appears in the file name, or None."""
    return next((entity for entity in ENTITIES if entity.name in file_name), None)


def table_name_for_file() -> Column:
    """Resolve the `file_name` column to a table name, using the same rule as `entity_for_file`."""
    file_name = col("file_name")
    return first_match(
        {entity.name: file_name.contains(entity.name) for entity in ENTITIES}
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` using the schema of its `table_name`, skipping blank lines.

    Adds the stacked columns and `error`: 'shape' for malformed quoting or a wrong number of fields,
    'integer' for an invalid integer, else null. All parsed values are null on a line with an error.
    """
    input_columns = lines.columns
    lines = lines.filter(trim("line") != "")
    for step in _parsing_steps():
        lines = lines.withColumns(step)
    return lines.select(*input_columns, *STACKED_COLUMNS, "error")


def parse_uploads(uploads: Uploads) -> DataFrame:
    """Apply `parse_lines` to every listed file whose name resolves to a table."""
    routed = uploads.files.select(
        "file_id", "uploaded_at", table_name_for_file().alias("table_name")
    )
    routed = routed.filter(isnotnull("table_name"))
    return parse_lines(lookup(uploads.lines, routed, "file_id", "inner"))


def load_outcomes(uploads: Uploads) -> DataFrame:
    """Return each file's outcome: 'unknown_file', 'wrong_table', 'bad_rows' or 'loaded'."""
    return validate_files(uploads.files, parse_uploads(uploads.well_aimed()))


def validate_files(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Compute `load_outcomes` from the parsed lines of files that match their target table."""
    has_error = isnotnull("error")
    file_stats = parsed_lines.groupBy("file_id").agg(
        count("*").alias("parsed"),
        F.sum(when(has_error, 1)).alias("bad_lines"),
        F.min(when(has_error, col("line_no"))).alias("first_bad_line"),
    )
    outcome = first_match(
        {
            "unknown_file": isnull("table_name"),
            "wrong_table": ~equal_null("table_id", "table_name"),
            "bad_rows": isnotnull("bad_lines"),
        }
    ).otherwise("loaded")
    return (
        files.withColumn("table_name", table_name_for_file())
        .join(file_stats, "file_id", "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            "file_id",
            "file_name",
            "uploaded_at",
            "table_name",
            "outcome",
            "if(outcome = 'loaded', coalesce(parsed, 0), 0) AS rows_loaded",
            "bad_lines",
            "first_bad_line",
        )
    )


def successful_loads(outcomes: DataFrame) -> DataFrame:
    """Return the table_name, uploaded_at, file_id and file_name of successfully loaded files."""
    loaded = outcomes.filter(col("outcome") == "loaded")
    return loaded.select("table_name", *LOAD_ORDER, "file_name")


def last_loads(loads: DataFrame) -> DataFrame:
    """Return the latest load for each table (at most three rows)."""
    latest_load = F.max(struct(*LOAD_ORDER, "file_name")).alias("last")
    return loads.groupBy("table_name").agg(latest_load).select("table_name", "last.*")


def loaded_rows(loads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the parsed rows of `loads` in the stacked layout, with each load's columns."""
    parsed_lines = parse_lines(lookup(lines, loads, "file_id", "inner"))
    return parsed_lines.select(*loads.columns, *STACKED_COLUMNS)


def load_impact(uploads: Uploads) -> DataFrame:
    """Count the rows each load keeps, adds and removes relative to the previous load.

    Each row is exploded into two comparisons, its own file's and the next file's, so that a single
    aggregation compares all consecutive pairs of files.
    """
    load_window = Window.partitionBy("table_name").orderBy(*LOAD_ORDER)
    loads = materialize(
        successful_loads(load_outcomes(uploads)).select(
            "file_id",
            "table_name",
            lag("file_id").over(load_window).alias("previous_file_id"),
            lead("file_id").over(load_window).alias("next_file_id"),
        )
    )
    changes = (
        loaded_rows(loads, uploads.lines)
        .select(
            *STACKED_COLUMNS,
            posexplode(array("file_id", "next_file_id")).alias("is_old", "file_id"),
        )
        .filter(isnotnull("file_id"))
        .groupBy("file_id", *STACKED_COLUMNS)
        .agg(
            F.sum("is_old").alias("old_copies"),
            F.sum(1 - col("is_old")).alias("new_copies"),
        )
        .groupBy("file_id")
        .agg(*overlap_aggregates())
    )
    return (
        loads.drop("next_file_id")
        .join(changes, "file_id", "left")
        .fillna(0, ["rows_kept", "rows_added", "rows_removed"])
    )


def format_lines(df: DataFrame, entity: Entity) -> DataFrame:
    """Serialize each row to a CSV `line` that `parse_lines` accepts."""
    fields = [
        (
            coalesce(col(column).cast("string"), lit(""))
            if column in INTEGER_COLUMNS
            else csv_fields.format_field(col(column))
        )
        for column in entity.columns
    ]
    return df.select(concat_ws(";", *fields).alias("line"))


@cache
def _parsing_steps() -> tuple[dict[str, Column], ...]:
    """Build the line-parsing expressions in dependency order. Cached because there are many."""
    expected_field_count = coalesce(
        *(
            when(col("table_name") == entity.name, len(entity.columns))
            for entity in ENTITIES
        )
    )
    # Every table's columns are a prefix of the stacked layout, so positions are the same for all.
    raw_fields = {
        column: csv_fields.field_text(get("fields", position))
        for position, column in enumerate(STACKED_COLUMNS)
    }
    parsed_cols = {column: f"{column}_value" for column in INTEGER_COLUMNS}
    error = first_match(
        {
            "shape": ~equal_null(array_size("fields"), expected_field_count),
            "integer": any_of(
                isnotnull(raw) & isnull(parsed_cols[raw]) for raw in parsed_cols
            ),
        }
    )
    return (
        {"fields": csv_fields.split_fields(col("line"))},
        raw_fields,
        {
            parsed: csv_fields.parse_integer(col(raw))
            for raw, parsed in parsed_cols.items()
        },
        {"error": prevent_inlining(error)},
        {
            name: when(isnull("error"), col(parsed_cols.get(name, name)))
            for name in raw_fields
        },
    )
