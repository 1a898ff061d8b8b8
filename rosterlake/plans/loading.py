"""Load, validate and export headerless, semicolon-delimited CSV files."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, isnotnull, isnull, lit, when

from rosterlake.functions.columns import any_of
from rosterlake.functions.datetimes import timestamp_literal
from rosterlake.model import (
    EMPLOYEES,
    INTEGER_COLUMNS,
    STACKED_COLUMNS,
    Entity,
    get_entity,
    with_all_table_columns,
    union_all,
    unstack_table,
)
from rosterlake.operators import merge, quality
from rosterlake.operators.uploads import (
    LOAD_ORDER,
    Uploads,
    entity_for_file,
    format_lines,
    validate_files,
    last_loads,
    load_impact,
    load_outcomes,
    loaded_rows,
    parse_lines,
    parse_uploads,
    successful_loads,
    table_name_for_file,
)
from rosterlake.runtime import (
    run_in_parallel,
    observe_metrics,
    spooled,
    stores_its_result,
    temporary_tables,
)
from rosterlake.sources import raw_files
from rosterlake.sources.folders import Folder
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.tables import PartitionedTable, Table
from rosterlake.sources.warehouse import ORIGIN_COLUMNS, Warehouse

log = logging.getLogger(__name__)


class LoadError(ValueError):
    """Raised when a file is rejected, leaving its table unchanged. `outcome` is the error type."""

    def __init__(self, outcome: str, message: str):
        super().__init__(message)
        self.outcome = outcome


def load_log(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "load_log",
        "file_id bigint, file_name string, uploaded_at timestamp_ntz, table_name string, "
        "outcome string, rows_loaded bigint, bad_lines bigint, first_bad_line bigint",
    )


def load_csv(
    warehouse: Warehouse, upload_dir: str, file_name: str, table_id: str
) -> int:
    """Overwrite a table from a file or directory, and return the number of rows loaded."""
    _resolve_target_entity(file_name, table_id)
    upload = Folder(warehouse.spark, upload_dir) / file_name
    if not upload.exists():
        raise LoadError("missing_file", f"{upload.path} does not exist")
    lines = raw_files.read_lines(warehouse.spark, [upload.path])
    # Spark ignores file names starting with a dot or underscore, which would truncate the table.
    if not lines.inputFiles():
        raise LoadError("missing_file", f"{upload.path} has no file that Spark reads")
    return load_file(warehouse, file_name, table_id, lines)


def load_file(
    warehouse: Warehouse, file_name: str, table_id: str, lines: DataFrame
) -> int:
    """Overwrite a table with one file's `lines`, selecting the schema by file name.

    Lines are validated and written in a single pass. An unknown file name, a mismatched target
    table or any malformed line raises `LoadError` and leaves the table unchanged.
    """
    entity = _resolve_target_entity(file_name, table_id)
    parsed_df, observation = observe_metrics(
        parse_lines(lines.withColumn("table_name", lit(entity.name))),
        bad_lines=count("error"),
        example=F.min(concat("error", lit(" error in: "), "line")),
    )

    def raise_on_bad_lines(_: DataFrame) -> None:
        metrics = observation.get
        if metrics["bad_lines"]:
            message = f"{file_name} has {metrics['bad_lines']} bad lines, e.g. {metrics['example']}"
            raise LoadError("bad_rows", message)

    rows = unstack_table(parsed_df, entity, "file_id")
    row_count = warehouse.live(entity).replace(rows, before_publish=raise_on_bad_lines)
    log.info("loaded %d rows from %s into %s", row_count, file_name, entity.name)
    return row_count


def load_uploads(
    warehouse: Warehouse, uploads: Uploads, keep_later_inserts: bool = False
) -> None:
    """Load each table from its latest valid file, and log the outcome of each new upload.

    Each file is parsed once into its own staging partition, and the latest valid one is moved
    into its table. The full load log is checked, so a late-arriving file never overwrites a
    newer one and reruns are idempotent. With `keep_later_inserts`, a load preserves rows from
    requests received at or after the file's upload time.
    """
    log_table = load_log(warehouse)

    def load_staged_file(file: Row) -> None:
        table = warehouse.live(get_entity(file.table_name))
        batch = f"file-{file.file_id}"
        if not table.has_batch(batch):
            partition_dir = staging / f"file={file.file_id}"
            is_later = F.col("received_at") >= timestamp_literal(file.uploaded_at)
            retained_df = (
                table.read(ORIGIN_COLUMNS).filter(is_later)
                if keep_later_inserts
                else None
            )
            table.adopt(
                partition_dir if partition_dir.exists() else None, batch, retained_df
            )
            log.info("loaded %s into %s", file.file_name, file.table_name)

    def load_latest_files(outcomes_df: DataFrame) -> None:
        latest_files = last_loads(
            successful_loads(outcomes_df.unionByName(log_table.read()))
        ).collect()
        run_in_parallel(
            warehouse.spark, [partial(load_staged_file, file) for file in latest_files]
        )

    with temporary_tables(warehouse.spark), warehouse.folder.staging() as staging:
        if log_table.batches():
            uploads = _uploads_for_files(
                log_table.lacking(uploads.files, "file_id"), uploads.lines
            )
        parsed_df = with_all_table_columns(parse_uploads(uploads.well_aimed())).drop(
            "uploaded_at", "line"
        )
        parsed_df = parsed_df.withColumn(
            "line_no", when(isnotnull("error"), F.col("line_no"))
        )
        parsed_df.withColumn("file", F.col("file_id")).write.partitionBy(
            "file"
        ).parquet(staging.path)
        parse_results = Table(staging, "file_id bigint, line_no bigint, error string")
        outcomes_df = validate_files(
            uploads.files, parse_results.read_batches([staging])
        )
        # Publish outcomes only after loading, so every logged file is fully processed.
        log_table.append(outcomes_df, before_publish=load_latest_files)
    log_table.compact()


def load_times(warehouse: Warehouse) -> dict[str, datetime]:
    """Return the upload time of the latest successfully loaded file for each table."""
    latest_loads_df = last_loads(successful_loads(load_log(warehouse).read()))
    return dict(latest_loads_df.select("table_name", "uploaded_at").collect())


def sweep_folder(
    warehouse: Warehouse, upload_dir: str, keep_later_inserts: bool = False
) -> None:
    """Run `load_uploads` on all new or modified files in a directory.

    The file name determines the target table, and the modification time is used as the upload time.
    """
    filter_new_files = partial(load_log(warehouse).lacking, key="file_id")
    for files in raw_files.batches_of_new_files(
        Folder(warehouse.spark, upload_dir), filter_new_files
    ):
        with spooled(
            raw_files.read_lines(warehouse.spark, raw_files.collect_paths(files))
        ) as lines:
            # A file modified after listing has no lines under its old id. Defer it to the next
            # run so that it is not mistaken for an empty file.
            was_read = F.col("file_id").isin(lines.select("file_id").distinct())
            requests = (
                files.filter(was_read | (F.col("length") == 0))
                .withColumnRenamed("modified_at", "uploaded_at")
                .withColumn("table_id", table_name_for_file())
            )
            uploads = Uploads(requests, raw_files.number_lines(lines))
            load_uploads(warehouse, uploads, keep_later_inserts)


def merge_uploads(
    warehouse: Warehouse, uploads: Uploads, entity: Entity = EMPLOYEES
) -> None:
    """Upsert valid uploaded lines into a table by id, and quarantine invalid lines."""
    lines = parse_uploads(uploads.aimed_at(entity))
    error = coalesce("error", when(isnull("id"), "no_id"))
    with spooled(_clear_valid_line_text(lines.withColumn("error", error))) as lines:
        invalid_df = lines.filter(isnotnull("error")).select(
            "file_id", "line_no", "line", "error"
        )
        warehouse.save(f"{entity.name}_merge_quarantine", invalid_df)
        valid_df = unstack_table(
            lines.filter(isnull("error")), entity, *LOAD_ORDER, "line_no"
        )
        latest_df = merge.last_per_key(
            valid_df, ["id"], [*LOAD_ORDER, "line_no"], entity.columns
        )
        with spooled(latest_df) as changes_df:
            table = warehouse.live(entity)
            table.replace(merge.upsert(table.read(), changes_df))


def export_csv(rows: DataFrame, entity: Entity, export_dir: str) -> Table:
    """Export a table as reloadable UTF-8 CSV files under `<export_dir>/<table>`."""
    export = Table(
        Folder(rows.sparkSession, export_dir) / entity.name, "line string", "text"
    )
    export.replace(format_lines(rows, entity))
    return export


def transfer(
    rows: DataFrame, entity: Entity, export_dir: str, target: Warehouse
) -> int:
    """Copy a table to another warehouse via CSV, and return the number of rows altered.

    The CSV round trip converts line breaks to spaces and empty strings to nulls. The originals of
    the affected rows are saved to `altered_<table>` in the target warehouse.
    """
    string_cols = [
        F.col(column) for column in entity.columns if column not in INTEGER_COLUMNS
    ]
    affected_df = rows.filter(any_of(col.rlike(r"\A\z|[\r\n]") for col in string_cols))
    altered_count = target.table(f"altered_{entity.name}", entity.schema).replace(
        affected_df
    )
    if altered_count:
        log.warning(
            "%d rows change on the way; see altered_%s", altered_count, entity.name
        )
    export = export_csv(rows, entity, export_dir)
    load_csv(target, export_dir, f"{entity.name}/{export.location().name}", entity.name)
    return altered_count


def csv_truncate_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Truncate and load each table from its latest valid upload, and return all three tables."""
    warehouse = Warehouse(spark, output_dir)
    load_uploads(warehouse, Inputs(spark, input_dir).uploads())
    return warehouse.stacked()


@stores_its_result
def csv_parse_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded lines into per-table staging partitions, quarantining only malformed lines."""
    lines = _clear_valid_line_text(parse_uploads(Inputs(spark, input_dir).uploads()))
    destination = when(isnull("error"), F.col("table_name")).otherwise("quarantine")
    lines = lines.drop("uploaded_at").withColumn("destination", destination)
    folder = Warehouse(spark, output_dir).folder / "staged_lines"
    staging = PartitionedTable(folder, lines.schema.toNullable().toDDL(), "destination")
    staging.replace(lines)
    return staging.read().select(
        "file_id", "line_no", "table_name", *STACKED_COLUMNS, "error"
    )


@stores_its_result
def csv_load_outcomes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each load request's outcome: the selected schema, and the row count or error."""
    outcomes_df = load_outcomes(Inputs(spark, input_dir).uploads())
    # Use a separate table, since writing to `load_log` would mark these files as loaded.
    outcomes_df = Warehouse(spark, output_dir).save("trial_load_log", outcomes_df)
    return outcomes_df.drop("file_name", "uploaded_at")


def csv_load_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows that each load keeps, adds and removes, to detect partial extracts."""
    return load_impact(Inputs(spark, input_dir).uploads())


@stores_its_result
def csv_merge_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid lines from all employee uploads into the live table instead of truncating it."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir).seed({EMPLOYEES: inputs.employees()})
    merge_uploads(warehouse, inputs.uploads())
    return warehouse.live(EMPLOYEES).read("action string")


def csv_export_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three tables as reloadable CSV files, and return the exported lines."""
    export_dir = (Warehouse(spark, output_dir).folder / "exports").path
    tables = Inputs(spark, input_dir).live_tables()
    exports = run_in_parallel(
        spark,
        [
            partial(export_csv, rows, entity, export_dir)
            for entity, rows in tables.items()
        ],
    )
    return union_all(
        export.read().select(lit(entity.name).alias("table_name"), "line")
        for entity, export in zip(tables, exports)
    )


def csv_transfer_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the three tables to a new warehouse via CSV, and return the target tables."""
    target = Warehouse(spark, output_dir)
    copy_table = partial(
        transfer, export_dir=(target.folder / "exports").path, target=target
    )
    tables = Inputs(spark, input_dir).live_tables()
    run_in_parallel(
        spark, [partial(copy_table, rows, entity) for entity, rows in tables.items()]
    )
    return target.stacked()


def reconcile_csv_to_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the employee ids whose live rows differ from the latest successfully loaded extract."""
    inputs = Inputs(spark, input_dir)
    uploads = inputs.uploads().aimed_at(EMPLOYEES)
    latest_load_df = last_loads(successful_loads(load_outcomes(uploads)))
    extract_df = unstack_table(loaded_rows(latest_load_df, uploads.lines), EMPLOYEES)
    return quality.reconcile(extract_df, inputs.employees())


def _uploads_for_files(files: DataFrame, lines: DataFrame) -> Uploads:
    """Build `Uploads`, pushing a file id filter down to the line scan when there are few files."""
    ids = [
        file_id
        for (file_id,) in files.select("file_id").take(raw_files.FILES_PER_BATCH + 1)
    ]
    use_pushdown = len(ids) <= raw_files.FILES_PER_BATCH
    return Uploads(
        files, lines.filter(F.col("file_id").isin(ids)) if use_pushdown else lines
    )


def _resolve_target_entity(file_name: str, table_id: str) -> Entity:
    entity = entity_for_file(file_name)
    if entity is None:
        raise LoadError("unknown_file", f"{file_name} names none of the tables")
    if entity.name != table_id:
        raise LoadError(
            "wrong_table", f"{file_name} holds {entity.name}, not {table_id}"
        )
    return entity


def _clear_valid_line_text(lines: DataFrame) -> DataFrame:
    """Set the raw text of valid lines to null, since their parsed values make it redundant."""
    return lines.withColumn("line", when(isnotnull("error"), F.col("line")))
