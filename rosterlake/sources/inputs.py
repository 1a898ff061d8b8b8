"""Readers for the `<name>.parquet` inputs: live tables, upload and request logs, and backups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterlake.model import DEPARTMENTS, EMPLOYEES, ENTITIES, JOBS, Entity
from rosterlake.operators.snapshots import BackupListing
from rosterlake.operators.uploads import Uploads
from rosterlake.sources.folders import Folder

# By default, a file stream skips files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"

# Approximate micro-batch size when processing a backlog. Each batch has at least one file.
BYTES_PER_BATCH = 8 << 30

_BACKUP_RECORDS = {
    EMPLOYEES: "backup_employees",
    DEPARTMENTS: "backup_departments",
    JOBS: "backup_jobs",
}

SCHEMAS = {
    **{entity.name: entity.schema for entity in ENTITIES},
    **{
        name: f"object_id bigint, {entity.schema}"
        for entity, name in _BACKUP_RECORDS.items()
    },
    "upload_files": "file_id bigint, file_name string, table_id string, uploaded_at timestamp_ntz",
    "upload_lines": "file_id bigint, line_no bigint, line string",
    "insert_requests": "request_id bigint, received_at timestamp_ntz, caller string, body string",
    "backup_objects": "object_id bigint, object_name string, created_at timestamp_ntz",
    "restore_requests": "restore_id bigint, table_id string, requested_at timestamp_ntz",
    "archive_files": "object_name string, created_at timestamp_ntz, content binary",
}


class Inputs:
    """Reads inputs with explicit schemas. Each input may be a single file or a folder of files."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self._folder = Folder(spark, input_dir).pattern

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read an input as a stream that picks up new files as they are added."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=bytes_per_batch
        )
        # Using a glob pattern lets the path refer to either a single file or a folder.
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")

    def employees(self) -> DataFrame:
        return self.read(EMPLOYEES.name)

    def departments(self) -> DataFrame:
        return self.read(DEPARTMENTS.name)

    def jobs(self) -> DataFrame:
        return self.read(JOBS.name)

    def live_tables(self) -> dict[Entity, DataFrame]:
        return {entity: self.read(entity.name) for entity in ENTITIES}

    def requests(self) -> DataFrame:
        return self.read("insert_requests")

    def uploads(self) -> Uploads:
        return Uploads(self.read("upload_files"), self.read("upload_lines"))

    def backups(self, entities: Sequence[Entity] = ENTITIES) -> BackupListing:
        records = {entity: self.read(_BACKUP_RECORDS[entity]) for entity in entities}
        return BackupListing(self.read("backup_objects"), records)
