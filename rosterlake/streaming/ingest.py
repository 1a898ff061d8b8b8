"""Streaming ingestion into the live tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from rosterlake.functions.rules import STANDARD_RULES, Rules
from rosterlake.model import EMPLOYEES, union_all
from rosterlake.operators import requests as posted
from rosterlake.operators.uploads import Uploads
from rosterlake.plans import inserting, loading
from rosterlake.sources import raw_files
from rosterlake.sources.folders import Folder
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.tables import KeyedTable
from rosterlake.sources.warehouse import ORIGIN_COLUMNS, Warehouse
from rosterlake.streaming import runner


def start_upload_loads(
    warehouse: Warehouse, inputs: Inputs, every: str | None = None
) -> StreamingQuery:
    """Watch for uploads and overwrite each table with its latest loadable file.

    A file is picked up when its load request appears, so its lines must be written first. Rejected
    files are recorded in the load log with a reason and do not stop the stream.
    """

    def load_batch(files: DataFrame, _: int) -> None:
        loading.load_uploads(warehouse, Uploads(files, inputs.read("upload_lines")))

    return runner.start(
        warehouse, "upload_loads", inputs.stream("upload_files"), load_batch, every
    )


def start_csv_folder_loads(
    warehouse: Warehouse, upload_dir: str, every: str | None = None
) -> StreamingQuery:
    """Like `start_upload_loads`, but poll a folder that raw CSV files are moved into.

    An overwritten file is reloaded, and an empty file truncates its table.
    """
    return runner.poll(
        warehouse.spark, partial(loading.sweep_folder, warehouse, upload_dir), every
    )


def start_inserts(
    warehouse: Warehouse,
    requests: DataFrame,
    rules: Rules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Process each request exactly once, writing its valid records, rejects and outcome.

    Requests are deduplicated against the outcome log, so the stream is stateless and stays
    consistent with batch inserts and recoveries on the same warehouse.
    """

    def insert_batch(batch: DataFrame, _: int) -> None:
        inserting.apply_requests(warehouse, batch, rules)

    return runner.start(warehouse, "inserts", requests, insert_batch, every)


def start_loads_and_inserts(
    warehouse: Warehouse,
    inputs: Inputs,
    rules: Rules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each table as its latest loadable file plus the valid records received since.

    Uploads and requests share one stream, so every table has a single writer. Precedence follows
    event time, not arrival order: a late file preserves newer inserts, and an insert that a newer
    load would have overwritten is skipped.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        files, requests = (
            batch.dropna(subset=name).select(f"{name}.*") for name in batch.columns
        )
        inserting.recover_pending_inserts(warehouse)
        uploads = Uploads(files, inputs.read("upload_lines"))
        loading.load_uploads(warehouse, uploads, keep_later_inserts=True)
        inserting.apply_requests(
            warehouse, requests, rules, loading.load_times(warehouse)
        )

    log_names = ("upload_files", "insert_requests")
    events = union_all(
        inputs.stream(name).select(struct("*").alias(name)) for name in log_names
    )
    return runner.start(warehouse, "loads_and_inserts", events, process_batch, every)


def start_folder_service(
    warehouse: Warehouse,
    upload_dir: str,
    request_dir: str,
    rules: Rules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Like `start_loads_and_inserts`, for folders of CSV files and JSON requests (one per file)."""
    spark = warehouse.spark

    def filter_unprocessed(files: DataFrame) -> DataFrame:
        requests = files.withColumn("request_id", col("file_id"))
        return inserting.outcome_log(warehouse).lacking(requests, "request_id")

    def process_new_files() -> None:
        inserting.recover_pending_inserts(warehouse)
        loading.sweep_folder(warehouse, upload_dir, keep_later_inserts=True)
        for files in raw_files.batches_of_new_files(
            Folder(spark, request_dir), filter_unprocessed
        ):
            patterns = [
                Folder(spark, path).pattern for path in raw_files.collect_paths(files)
            ]
            requests = raw_files.read_request_bodies(spark, patterns)
            inserting.apply_requests(
                warehouse, requests, rules, loading.load_times(warehouse)
            )

    return runner.poll(spark, process_new_files, every)


def current_employees(warehouse: Warehouse) -> KeyedTable:
    schema = (
        f"{EMPLOYEES.schema}, request_id bigint, "
        "updated_at timestamp_ntz, first_seen timestamp_ntz, records bigint"
    )
    return KeyedTable(warehouse.folder / "current_employees", schema, ["id"])


def start_employee_upserts(
    warehouse: Warehouse, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each id's latest record into `current_employees`, by event time, not arrival order."""
    record = struct(
        *EMPLOYEES.columns, "request_id", col("received_at").alias("updated_at")
    )
    latest = (
        posted.valid_employees(requests, *posted.ARRIVAL_ORDER)
        .groupBy("id")
        .agg(
            max_by(record, struct(*posted.ARRIVAL_ORDER)).alias("latest"),
            F.min("received_at").alias("first_seen"),
            count("*").alias("records"),
        )
        .select("latest.*", "first_seen", "records")
    )
    upsert = current_employees(warehouse).upsert
    return runner.start(warehouse, "employee_upserts", latest, upsert, every, "update")


def stream_file_arrival_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load files as they arrive, so that each table always reflects its latest loadable file."""
    warehouse = Warehouse(spark, output_dir)
    start_upload_loads(warehouse, Inputs(spark, input_dir)).awaitTermination()
    return warehouse.stacked("file_id bigint")


def stream_insert_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and append each streamed request exactly once, even if it is redelivered."""
    warehouse = Warehouse(spark, output_dir)
    start_inserts(
        warehouse, Inputs(spark, input_dir).stream("insert_requests")
    ).awaitTermination()
    df = warehouse.stacked("request_id bigint")
    return df.select("request_id", *df.drop("request_id").columns)


def stream_loads_and_inserts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply loads and inserts to the same tables in one query and return the rows with lineage."""
    warehouse = Warehouse(spark, output_dir)
    start_loads_and_inserts(warehouse, Inputs(spark, input_dir)).awaitTermination()
    return warehouse.stacked(ORIGIN_COLUMNS).selectExpr(
        "* EXCEPT (file_id, request_id, received_at)",
        "if(request_id IS NULL, 'load', 'insert') AS origin",
        "coalesce(request_id, file_id) AS origin_id",
    )


def stream_employee_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one current row per employee from inserts and corrections in any order."""
    warehouse = Warehouse(spark, output_dir)
    requests = Inputs(spark, input_dir).stream("insert_requests")
    start_employee_upserts(warehouse, requests).awaitTermination()
    return current_employees(warehouse).read()
