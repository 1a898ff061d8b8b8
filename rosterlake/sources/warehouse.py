"""A folder of tables, optionally registered as a database in the Spark catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.model import ENTITIES, Entity, stack_tables
from rosterlake.runtime import run_in_parallel, scratch_folder
from rosterlake.sources.folders import Folder
from rosterlake.sources.tables import Table

# Lineage columns that loads and inserts store with each live row.
ORIGIN_COLUMNS = "file_id bigint, request_id bigint, received_at timestamp_ntz"


class CatalogTable(Table):
    """A `Table` exposed in the Spark catalog, with its location updated after every write."""

    def __init__(self, folder: Folder, schema: str, name: str):
        super().__init__(folder, schema)
        self.name = name

    def register(self, table_properties: Mapping[str, str]) -> None:
        """Create the catalog entry if it does not exist, and point it at the current version."""
        location = self.location()
        location.create()
        properties_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in table_properties.items()
        )
        self.folder.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION :path TBLPROPERTIES ({properties_sql})",
            {"path": location.uri},
        )
        self._repoint()

    def _publish(self, staging_dir: Folder, target: Folder) -> None:
        super()._publish(staging_dir, target)
        self._repoint()

    def _repoint(self) -> None:
        self.folder.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION :path", {"path": self.location().uri}
        )


class Warehouse:
    """The three live tables and their associated log, quarantine and derived tables.

    If `root` is omitted, a new warehouse is created in shared scratch space.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        if database is not None and not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a plain database name")
        self.spark = spark
        self.folder = (
            Folder(spark, root) if root else scratch_folder(spark, "warehouse")
        )
        self.database = database

    def with_own_database(self) -> Warehouse:
        """Return this warehouse with a database name derived from its folder URI."""
        database = f"rosterlake_{uuid.uuid5(uuid.NAMESPACE_URL, self.folder.uri).hex}"
        return Warehouse(self.spark, self.folder.path, database)

    def live(self, entity: Entity) -> Table:
        folder = self.folder / entity.name
        if self.database:
            return CatalogTable(folder, entity.schema, f"{self.database}.{entity.name}")
        return Table(folder, entity.schema)

    def table(self, name: str, schema: str | None = None) -> Table:
        return Table(self.folder / name, schema)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table and return its stored rows."""
        table = self.table(name, df.schema.toNullable().toDDL())
        table.replace(df)
        return table.read()

    def save_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Save several independent tables in parallel."""
        return run_in_parallel(
            self.spark, [partial(self.save, *item) for item in tables.items()]
        )

    def seed(self, tables: Mapping[Entity, DataFrame]) -> Warehouse:
        """Initialize live tables with the given rows, skipping tables that are already seeded."""
        writes = [
            partial(self.live(entity).replace, df, "seed")
            for entity, df in tables.items()
        ]
        run_in_parallel(self.spark, writes)
        return self

    @contextmanager
    def new_release(self, name: str) -> Iterator[Warehouse]:
        """Yield an empty staging warehouse and publish it atomically as a `release` on success."""
        with self.folder.staging() as staging_dir:
            yield Warehouse(self.spark, staging_dir.path)
            self.table(name).adopt(staging_dir)

    def release(self, name: str) -> Warehouse:
        """Return the warehouse most recently published by `new_release` under this name."""
        for folder in self.table(name).batches().values():
            return Warehouse(self.spark, folder.path)
        raise FileNotFoundError(f"{self.folder.path} has no release of {name}")

    def live_tables(self, audit_columns: str | None = None) -> dict[Entity, DataFrame]:
        return {entity: self.live(entity).read(audit_columns) for entity in ENTITIES}

    def stacked(self, audit_columns: str | None = None) -> DataFrame:
        """Return the union of all three live tables in the stacked layout."""
        return stack_tables(self.live_tables(audit_columns))
