"""Versioned tables with atomic writes.

Spark's built-in overwrite deletes old rows before writing new ones, and its append exposes files
one at a time. These tables write to a staging folder and publish it with a single rename:

    <table>/version=00000002/batch=<name>/part-*

An append adds a batch to the latest version and an overwrite creates a new version. A batch name
is accepted only once, which makes retries idempotent. Superseded versions are retained, so
concurrent readers are unaffected. Each table assumes a single writer and storage with atomic
folder renames.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.types import StructType

from rosterlake.operators.joins import lookup, shared_keys, filter_to_key_range
from rosterlake.runtime import observe_metrics
from rosterlake.sources.folders import Folder

Hook = Callable[[DataFrame], object]

# Compaction threshold: `SPARE_BATCHES` batches, plus one per `_BYTES_PER_BATCH` of table data.
SPARE_BATCHES, _BYTES_PER_BATCH = 32, 128 << 20


class Table:
    """A table stored as a folder of batches. If omitted, `schema` is inferred from the files."""

    def __init__(
        self, folder: Folder, schema: str | None = None, file_format: str = "parquet"
    ):
        self.folder = folder
        self.schema = schema
        self.file_format = file_format

    def location(self) -> Folder:
        """Return the folder of the current version."""
        return self._version(self._newest_version())

    def batches(self) -> dict[str, Folder]:
        """Return the current version's batch folders, keyed by batch name."""
        return {_value(folder): folder for folder in self.location().glob("batch=*")}

    def has_batch(self, batch: str) -> bool:
        """Return whether the named batch exists in any version, including superseded ones."""
        return bool(self.folder.glob(f"version=*/{_batch_folder(batch)}"))

    def batch_history(self) -> list[str]:
        """Return the batch names from all versions."""
        return [_value(folder) for folder in self.folder.glob("version=*/batch=*")]

    def read(self, audit_columns: str | None = None) -> DataFrame:
        """Read a snapshot of the current rows; later writes do not affect the returned DataFrame.

        Writers may store columns beyond the schema, such as a row's source request. To include
        them, pass their names and types as a DDL string in `audit_columns`.
        """
        location = self.location()
        return self.read_batches([location] if location.exists() else [], audit_columns)

    def read_version(self, name: str) -> DataFrame:
        """Read a specific version by its folder name."""
        return self.read_batches([self.folder / name])

    def read_batches(
        self, batches: Collection[Folder], audit_columns: str | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, {audit_columns}" if audit_columns else self.schema
        return self._load(batches, schema)

    def lacking(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of `df` whose key is not yet in the table (an anti join)."""
        if not self.batches():
            return df
        candidates = filter_to_key_range(self.read(), df, key)
        return lookup(df, shared_keys(candidates, df, key), key, "left_anti")

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        before_publish: Hook | None = None,
    ) -> int:
        """Append `df` and return its row count, or 0 if the batch was already written.

        `before_publish` receives the staged rows and can abort the write by raising an exception.
        """
        if batch and self.has_batch(batch):
            return 0
        with self.folder.staging() as staging_dir:
            batch_dir = staging_dir / _batch_folder(batch)
            row_count = self._write(df, batch_dir, before_publish)
            if row_count or not self.schema:
                self._publish(batch_dir, self.location() / batch_dir.name)
        return row_count

    def replace(
        self,
        df: DataFrame,
        batch: str | None = None,
        before_publish: Hook | None = None,
    ) -> int:
        """Like `append`, but overwrite the table. `df` may be derived from its current rows."""
        if batch and self.has_batch(batch):
            return 0
        with self.folder.staging() as staging_dir:
            row_count = self._write(
                df, staging_dir / _batch_folder(batch), before_publish
            )
            self._publish(staging_dir, self._version(self._newest_version() + 1))
        return row_count

    def take_in(self, source_dir: Folder, batch: str) -> None:
        """Append already staged files by moving them into the current version."""
        self._publish(source_dir, self.location() / _batch_folder(batch))

    def adopt(
        self,
        source_dir: Folder | None,
        batch: str | None = None,
        retained: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with any staged files in `source_dir` plus any `retained` rows."""
        with self.folder.staging() as staging_dir:
            staging_dir.create()
            if retained is not None:
                self._write(retained, staging_dir / _batch_folder(None), None)
            if source_dir:
                source_dir.publish_as(staging_dir / _batch_folder(batch))
            elif batch:
                (staging_dir / _batch_folder(batch)).create()
            self._publish(staging_dir, self._version(self._newest_version() + 1))

    def compact(self, audit_columns: str | None = None) -> None:
        """Rewrite the table as a single batch if it has too many batches for its size."""
        excess_batches = len(self.batches()) - SPARE_BATCHES
        if (
            excess_batches > 0
            and excess_batches * _BYTES_PER_BATCH > self.location().size()
        ):
            self.replace(self.read(audit_columns))

    def truncate(self) -> None:
        self.adopt(None)

    def _load(
        self, folders: Collection[Folder], schema: StructType | str | None
    ) -> DataFrame:
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        return reader.load(
            [folder.pattern for folder in folders], self.file_format, schema
        )

    def _write(self, df: DataFrame, target: Folder, after_write: Hook | None) -> int:
        df, observation = observe_metrics(df, written=count("*"))
        df.write.save(target.path, self.file_format)
        if after_write:
            after_write(self._load([target], df.schema))
        return observation.get["written"]

    def _publish(self, staging_dir: Folder, target: Folder) -> None:
        staging_dir.publish_as(target)

    def _newest_version(self) -> int:
        return max(
            (int(_value(folder)) for folder in self.folder.glob("version=*")), default=0
        )

    def _version(self, version: int) -> Folder:
        return self.folder / f"version={version:08d}"


class PartitionedTable:
    """A table partitioned by a low-cardinality column, with one independent `Table` per value."""

    def __init__(self, folder: Folder, schema: str, partition_column: str):
        self.folder = folder
        self.schema = schema
        self.column = partition_column

    def read(self) -> DataFrame:
        """Read all partitions. Filtering on the partition column enables partition pruning."""
        locations = [
            Table(folder).location().pattern for folder in self._partitions(self.folder)
        ]
        options = {"basePath": self.folder.path} if locations else {}
        df = self.folder.spark.read.load(locations, "parquet", self.schema, **options)
        return df.select(*StructType.fromDDL(self.schema).names)

    def replace(self, df: DataFrame, only: Collection[int | str] | None = None) -> None:
        """Overwrite all partitions, or those whose values are in `only`, in one pass over `df`."""
        if only is None:
            to_overwrite = {folder.name for folder in self._partitions(self.folder)}
        else:
            to_overwrite = {f"{self.column}={value}" for value in only}
            df = df.filter(col(self.column).isin(list(only)))
        with self.folder.staging() as staging_dir:
            df.write.partitionBy(self.column).parquet(staging_dir.path)
            staged_partitions = {
                folder.name: folder for folder in self._partitions(staging_dir)
            }
            for name in sorted(to_overwrite | staged_partitions.keys()):
                Table(self.folder / name).adopt(staged_partitions.get(name))

    def _partitions(self, parent: Folder) -> list[Folder]:
        return parent.glob(f"{self.column}=*")


class KeyedTable:
    """A merge-on-read table with one row per key, for streams that update few keys at a time.

    An upsert appends only the changed rows, and reads deduplicate to the latest row per key.
    Batches are compacted once they exceed `max_batches`, which bounds the rows stored per key.
    """

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], max_batches: int = 32
    ):
        self.keys = keys
        self._changes = Table(folder, f"{schema}, revision bigint")
        self._max_batches = max_batches

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by `predicate`.

        The predicate is applied before the deduplication shuffle, so if it matches a row, it
        must also match all later revisions of that key.
        """
        return self._newest(predicate).drop("revision")

    def upsert(self, df: DataFrame, revision: int) -> None:
        """Upsert rows with unique keys. Revisions must increase; a repeated one is ignored."""
        self._changes.append(
            df.withColumn("revision", lit(revision).cast("bigint")),
            f"revision-{revision}",
        )
        if len(self._changes.batches()) > self._max_batches:
            self._changes.replace(self._newest())

    def _newest(self, predicate: Column | None = None) -> DataFrame:
        batches = self._changes.batches().values()
        df = self._changes.read_batches(batches)
        if predicate is not None:
            df = df.filter(predicate)
        if len(batches) <= 1:
            return df
        latest_row = max_by(struct(*df.columns), "revision")
        return df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")


def _batch_folder(batch: str | None) -> str:
    if batch and not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError(
            f"a batch name may have letters, digits, dots and dashes, not {batch!r}"
        )
    return f"batch={batch or uuid.uuid4()}"


def _value(folder: Folder) -> str:
    return folder.name.partition("=")[2]
