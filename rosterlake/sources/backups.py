"""Backup storage on a file system."""

from __future__ import annotations

from datetime import date, datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    row_number,
)

from rosterlake.functions.datetimes import as_utc
from rosterlake.model import ENTITIES, Entity
from rosterlake.operators.joins import lookup
from rosterlake.operators.snapshots import (
    BackupListing,
    ConsistentCut,
    Snapshot,
    latest_snapshot,
    parse_shard_names,
)
from rosterlake.runtime import materialize, scratch_folder, create_small_df
from rosterlake.sources import raw_files
from rosterlake.sources.folders import Folder
from rosterlake.sources.tables import Table

# Spark 4.1 has the Avro source built in; only its short name needs the external module.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

COVERED_REQUESTS = "covered_requests"
CUT_MANIFEST_SCHEMA = "stamp string, part string, version string"
INCREMENTAL_MANIFEST_SCHEMA = (
    "table_name string, base_stamp string, base_created_at timestamp_ntz, "
    "version string, fingerprint string"
)


class BackupSource(Protocol):
    """A source of snapshots that a table can be restored from."""

    def latest(self, entity: Entity, as_of: datetime | None = None) -> Snapshot | None:
        """Return the table's most recently created snapshot, optionally as of a timestamp."""


def today() -> date:
    return datetime.now(timezone.utc).date()


def date_stamp(run_date: date | None = None) -> str:
    """Format a date as YYYYMMDD, defaulting to the current UTC date."""
    return (run_date or today()).strftime("%Y%m%d")


class BackupFolder:
    """This library's snapshot store, laid out as `<root>/<table>/<table>_<stamp>`.

    Each snapshot is a `Table`, so it becomes visible only when all of its shards are written, and
    re-exporting a date adds a version. A multi-part backup is committed by writing a manifest of
    each part's version; until then it is not visible. If `root` is omitted, backups are written to
    a new folder in shared scratch space.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = AVRO
    ):
        self.folder = Folder(spark, root) if root else scratch_folder(spark, "backups")
        self.file_format = file_format

    @classmethod
    def within(cls, folder: Folder) -> BackupFolder:
        """Return the backup store under a job's output folder."""
        return cls(folder.spark, (folder / "backups").path)

    def snapshot(self, entity: Entity, stamp: str) -> Table:
        return self.part(entity.name, stamp)

    def part(self, name: str, stamp: str) -> Table:
        """Return one date's snapshot of a table or of the `COVERED_REQUESTS` outcomes."""
        return Table(self.folder / name / f"{name}_{stamp}", None, self.file_format)

    def increment(self, entity: Entity, stamp: str) -> Table:
        """Return one date's incremental backup, relative to the base snapshot in its manifest."""
        return Table(
            self.folder / entity.name / f"changes_{stamp}", None, self.file_format
        )

    def increment_manifest(self, entity: Entity, stamp: str) -> Table:
        return Table(
            self.folder / "increments" / f"{entity.name}_{stamp}",
            INCREMENTAL_MANIFEST_SCHEMA,
        )

    def cut_manifest(self, stamp: str) -> Table:
        return Table(self.folder / "cuts" / stamp, CUT_MANIFEST_SCHEMA)

    def last_cut_manifest(self, run_date: date | None = None) -> DataFrame | None:
        """Return the manifest of the last completed consistent backup, optionally for one date."""
        stamp = date_stamp(run_date) if run_date else "*"
        versions = (self.folder / "cuts").glob(f"{stamp}/version=*")
        if not versions:
            return None
        latest = max(versions, key=_creation_order)
        return self.cut_manifest(latest.parent.name).read_batches([latest])

    def read_cut(self, manifest: list[Row]) -> ConsistentCut:
        """Read the versions pinned by a manifest, ignoring later exports."""
        parts = {
            part: self.part(part, stamp).read_version(name)
            for stamp, part, name in manifest
        }
        return ConsistentCut(
            {entity: parts[entity.name] for entity in ENTITIES}, parts[COVERED_REQUESTS]
        )

    def latest(self, entity: Entity, as_of: datetime | None = None) -> Snapshot | None:
        cutoff = as_utc(as_of) if as_of else datetime.max
        candidates = [
            export for export in self._exports(entity) if export.modified_at() <= cutoff
        ]
        if not candidates:
            return None
        latest = max(candidates, key=_creation_order)
        df = self.snapshot(entity, _parse_stamp(latest)).read_batches([latest])
        return Snapshot(
            _parse_stamp(latest), latest.modified_at(), df.select(*entity.columns)
        )

    def listing(self) -> BackupListing:
        """List the current version of every snapshot for use in searches and audits.

        Each data file is one object, named after its snapshot and shard index. Its creation time
        is the time the snapshot was published.
        """
        spark = self.folder.spark
        latest_exports = {
            entity: list(
                {
                    export.parent.name: export for export in self._exports(entity)
                }.values()
            )
            for entity in ENTITIES
        }
        export_metadata = [
            {
                "export": export.path,
                "prefix": f"backups/{entity.name}/{export.parent.name}",
                "created_at": export.modified_at(),
            }
            for entity, exports in latest_exports.items()
            for export in exports
        ]
        schema = "export string, prefix string, created_at timestamp_ntz"
        shard_index = (
            row_number().over(Window.partitionBy("export").orderBy("path")) - 1
        )
        objects = (
            raw_files.scan_files(
                spark, [export.pattern for export in sum(latest_exports.values(), [])]
            )
            .withColumn("export", regexp_extract("path", "(?s)(.*)/batch=", 1))
            .join(create_small_df(spark, export_metadata, schema), "export")
            .select(
                col("file_id").alias("object_id"),
                format_string("%s_%012d.avro", "prefix", shard_index).alias(
                    "object_name"
                ),
                "created_at",
            )
        )
        records = {
            entity: Table(self.folder, entity.schema, self.file_format)
            .read_batches(exports)
            .withColumn("object_id", raw_files.scanned_file_id())
            for entity, exports in latest_exports.items()
        }
        incremental_manifests = (self.folder / "increments").glob("*/version=*")
        bases = Table(self.folder, INCREMENTAL_MANIFEST_SCHEMA).read_batches(
            incremental_manifests
        )
        bases = bases.selectExpr("table_name", "base_stamp AS stamp")
        return BackupListing(materialize(objects), records, bases)

    def _exports(self, entity: Entity) -> list[Folder]:
        return (self.folder / entity.name).glob(f"{entity.name}_*/version=*")


class FlatBackupFolder:
    """Warehouse exports stored as plain files: `<root>/<table>/<table>_<stamp>_<shard>.avro`."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = Folder(spark, root)

    def latest(self, entity: Entity, as_of: datetime | None = None) -> Snapshot | None:
        folder = self.folder / entity.name
        if not folder.exists():
            return None
        objects = raw_files.list_files(folder).select(
            concat(lit(f"backups/{entity.name}/"), "file_name").alias("object_name"),
            col("modified_at").alias("created_at"),
            "file_id",
        )

        def read_shards(stamp: str, shards: DataFrame) -> DataFrame:
            pattern = f"{folder.pattern}/{entity.name}_{stamp}_[0-9]*.avro"
            df = folder.spark.read.load(pattern, AVRO, entity.schema)
            df = df.withColumn("file_id", raw_files.scanned_file_id())
            return lookup(df, shards.select("file_id"), "file_id", "left_semi").drop(
                "file_id"
            )

        return latest_snapshot(parse_shard_names(objects), as_of, read_shards)


def _creation_order(version: Folder) -> tuple[datetime, str]:
    return version.modified_at(), version.path


def _parse_stamp(export: Folder) -> str:
    return export.parent.name.rpartition("_")[2]
