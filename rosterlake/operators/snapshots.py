"""Operators over a backup listing: group objects into snapshots and find the latest snapshot.

A snapshot is all objects named `backups/T/T_D_N.avro` that share the table T and the date stamp D.
Creation time decides which one is latest, not the stamp, because an old date can be exported again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    dense_rank,
    explode,
    lag,
    lit,
    min_by,
    regexp_extract,
    sequence,
    struct,
    trunc,
    try_to_date,
    when,
    year,
)

from rosterlake.functions.columns import all_matches, first_match
from rosterlake.functions.datetimes import epoch_micros, timestamp_literal
from rosterlake.model import TABLE_NAMES, Entity, union_all
from rosterlake.operators.joins import last_event_until, lookup, filter_to_key_range
from rosterlake.operators.multisets import fingerprint
from rosterlake.runtime import materialize

LIVE_STAMP = "live"

_SHARD_NAME_PATTERN = r"\Abackups/([^/]+)/\1_([0-9]{8})_([0-9]+)\.avro\z"


@dataclass(frozen=True)
class Snapshot:
    """A backup of one table for one date."""

    stamp: str
    created_at: datetime
    rows: DataFrame


@dataclass(frozen=True)
class ConsistentCut:
    """A point-in-time view of the live `tables`, with the `outcomes` of prior insert requests."""

    tables: dict[Entity, DataFrame]
    outcomes: DataFrame


@dataclass(frozen=True)
class BackupListing:
    """The contents of a backup location, represented as DataFrames.

    `objects` has object_id, object_name and created_at. `records` has each table's backed-up rows,
    with the object_id of the object that contains them. `bases` has the table_name and stamp of the
    base snapshots of incremental backups, if there are any.
    """

    objects: DataFrame
    records: Mapping[Entity, DataFrame]
    bases: DataFrame | None = None

    def shards(self, entity: Entity | None = None) -> DataFrame:
        shards = parse_shard_names(self.objects)
        return shards.filter(col("table_name") == entity.name) if entity else shards

    def stamped_rows(self, entity: Entity) -> DataFrame:
        """Return the rows of all snapshots of a table, each with its snapshot's `stamp`."""
        stamps = self.shards(entity).select("object_id", "stamp")
        rows = lookup(self.records[entity], stamps, "object_id", "inner")
        return rows.select("stamp", *entity.columns)

    def latest(self, entity: Entity, as_of: datetime | None = None) -> Snapshot | None:
        """Return a table's latest snapshot, using only objects that existed at `as_of` if given."""

        def read_rows(_: str, shards: DataFrame) -> DataFrame:
            rows = filter_to_key_range(self.records[entity], shards, "object_id")
            rows = lookup(rows, shards.select("object_id"), "object_id", "left_semi")
            return rows.drop("object_id")

        return latest_snapshot(self.shards(entity), as_of, read_rows)


def parse_shard_names(objects: DataFrame) -> DataFrame:
    """Filter to snapshot shards and parse table_name, stamp and shard from their object names."""
    name = col("object_name")
    return objects.filter(name.rlike(_SHARD_NAME_PATTERN)).withColumns(
        {
            "table_name": regexp_extract(name, _SHARD_NAME_PATTERN, 1),
            "stamp": regexp_extract(name, _SHARD_NAME_PATTERN, 2),
            "shard": regexp_extract(name, _SHARD_NAME_PATTERN, 3).try_cast("bigint"),
        }
    )


def latest_snapshot(
    shards: DataFrame,
    as_of: datetime | None,
    read_rows: Callable[[str, DataFrame], DataFrame],
) -> Snapshot | None:
    """Return the latest snapshot in one table's shards. `read_rows` takes its stamp and shards."""
    if as_of:
        shards = shards.filter(col("created_at") <= timestamp_literal(as_of))
    for stamp, created_at in (
        shards.orderBy(_newest_first()).select("stamp", "created_at").take(1)
    ):
        return Snapshot(
            stamp, created_at, read_rows(stamp, shards.filter(col("stamp") == stamp))
        )
    return None


def latest_backups(shards: DataFrame) -> DataFrame:
    """Return each table's most recently created object and the snapshot it belongs to."""
    snapshots = shards.groupBy("table_name", "stamp").agg(
        F.min(_newest_first()).alias("newest"),
        F.max("created_at").alias("created_at"),
        F.count("*").alias("objects"),
    )
    snapshot_info = struct(
        col("newest.object_name").alias("latest_object"),
        "created_at",
        "stamp",
        "objects",
    )
    return (
        snapshots.groupBy("table_name")
        .agg(
            min_by(snapshot_info, "newest").alias("latest"),
            F.max("stamp").alias("greatest_stamp"),
        )
        .select("table_name", "latest.*", "greatest_stamp")
    )


def resolve_restores(requests: DataFrame, shards: DataFrame) -> DataFrame:
    """Add to each restore request the `stamp` of the latest snapshot as of the request time."""
    events = shards.select(
        col("table_name").alias("table_id"), "created_at", "object_name", "stamp"
    )
    resolved = last_event_until(
        requests, events, "table_id", "requested_at", "created_at"
    )
    return resolved.select(*requests.columns, "event.stamp")


def restore_outcomes(requests: DataFrame, backups: BackupListing) -> DataFrame:
    """Compute what each request would have restored from the objects existing at request time."""
    row_counts = (
        union_all(rows.select("object_id") for rows in backups.records.values())
        .groupBy("object_id")
        .agg(F.count("*").alias("size"))
    )
    snapshot_window = Window.partitionBy("table_name", "stamp")
    cumulative_window = snapshot_window.orderBy("created_at")
    progress = (
        backups.shards()
        .join(row_counts, "object_id", "left")
        .select(
            col("table_name").alias("table_id"),
            "created_at",
            "object_name",
            "stamp",
            F.count("*").over(cumulative_window).alias("objects"),
            F.sum("size").over(cumulative_window).alias("rows_restored"),
            (col("created_at") < F.max("created_at").over(snapshot_window)).alias(
                "is_partial"
            ),
        )
    )
    resolved = last_event_until(
        requests, progress, "table_id", "requested_at", "created_at"
    )
    return resolved.selectExpr(
        "restore_id",
        "if(event IS NULL, 404, 200) AS status",
        "event.stamp",
        "coalesce(event.objects, 0) AS objects",
        "coalesce(event.rows_restored, 0) AS rows_restored",
        "coalesce(event.is_partial, false) AS is_partial",
    )


def snapshot_health(
    backups: BackupListing, counted: DataFrame | None = None
) -> DataFrame:
    """Return one row per HR table snapshot. `backup_date` is null if the stamp is not a valid date.

    `status` is 'incomplete' unless its shards are numbered 0, 1, 2... without gaps or duplicates,
    'empty' if it has no rows, and otherwise 'ok'.

    Pass precomputed counts (table_name, stamp, row_count) as `counted` to avoid rescanning the
    backed-up rows. The result then covers only those snapshots and keeps any extra columns.
    """
    shards = backups.shards().filter(col("table_name").isin(*TABLE_NAMES))
    if counted is None:
        row_counts = union_all(
            rows.groupBy(lit(entity.name).alias("table_name"), "object_id").count()
            for entity, rows in backups.records.items()
        )
        shards = shards.join(row_counts, ["table_name", "object_id"], "left")
        snapshots = _aggregate_by_snapshot(
            shards, coalesce(F.sum("count"), lit(0)).alias("row_count")
        )
    else:
        snapshots = _aggregate_by_snapshot(shards).join(
            counted, ["table_name", "stamp"]
        )
    object_count = col("objects")
    status = first_match(
        {
            "incomplete": (col("shards") != object_count)
            | (col("last_shard") != object_count - 1),
            "empty": col("row_count") == 0,
        }
    ).otherwise("ok")
    return snapshots.withColumn("status", status).drop("shards", "last_shard")


def audit_schedule(backups: BackupListing) -> DataFrame:
    """Return `snapshot_health` per table and day of the backup period, including missing days."""
    date_window = Window.partitionBy("table_name").orderBy("backup_date")
    snapshots = materialize(
        snapshot_health(backups)
        .drop("stamp", "newest")
        .dropna(subset="backup_date")
        .withColumn("row_change", col("row_count") - lag("row_count").over(date_window))
    )
    calendar = (
        snapshots.agg(
            sequence(F.min("backup_date"), F.max("backup_date")).alias("days")
        )
        .select(explode("days").alias("backup_date"))
        .withColumn("table_name", explode(lit(list(TABLE_NAMES))))
    )
    return calendar.join(snapshots, ["table_name", "backup_date"], "left").fillna(
        {"objects": 0, "row_count": 0, "status": "missing"}
    )


def plan_retention(backups: BackupListing, retention: Mapping[str, int]) -> DataFrame:
    """Return `snapshot_health` with retention reasons in `kept_as`; empty means safe to delete.

    `retention` sets how many of the most recent days, weeks or months keep their last healthy
    snapshot. The most recently created snapshot is kept regardless of status, since a restore would
    use it. The base snapshot of any incremental backup is also kept.
    """
    partition_cols = ["table_name", "status"]
    day = col("backup_date")
    health = snapshot_health(backups)
    reasons = {"latest": _is_latest()}
    if backups.bases is not None:
        bases = backups.bases.distinct().withColumn("is_base", lit(True))
        health = health.join(bases, ["table_name", "stamp"], "left")
        reasons["base"] = col("is_base")
    for unit, count in retention.items():
        period = day if unit == "day" else trunc(day, unit)
        is_recent = (
            dense_rank().over(
                Window.partitionBy(*partition_cols).orderBy(period.desc())
            )
            <= count
        )
        is_last = day == F.max(day).over(Window.partitionBy(*partition_cols, period))
        reasons[unit] = (col("status") == "ok") & is_recent & is_last
    retention_plan = health.withColumn("kept_as", all_matches(reasons))
    return retention_plan.drop("backup_date", "newest", "is_base")


def describe_snapshots(backups: BackupListing) -> DataFrame:
    """Report each snapshot's health, growth, first identical snapshot and whether it is latest."""
    previous_count = lag("row_count").over(
        Window.partitionBy("table_name").orderBy("stamp")
    )
    return (
        snapshot_health(backups, counted=fingerprint_snapshots(backups, {}))
        .withColumns(
            {"row_change": col("row_count") - previous_count, "is_latest": _is_latest()}
        )
        .select(
            *"table_name stamp row_count status row_change same_as is_latest objects".split()
        )
    )


def fingerprint_snapshots(
    backups: BackupListing, live_tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return the row count, fingerprint and first identical copy per snapshot and live table."""
    fingerprints = union_all(
        _fingerprints(backups, entity, live_tables.get(entity))
        for entity in backups.records
    )
    fingerprint_window = Window.partitionBy("table_name", "fingerprint")
    return fingerprints.withColumn("same_as", F.min("stamp").over(fingerprint_window))


def _fingerprints(
    backups: BackupListing, entity: Entity, live_rows: DataFrame | None
) -> DataFrame:
    rows = backups.stamped_rows(entity)
    stamps = backups.shards(entity).select("stamp")
    if live_rows is not None:
        live_stamp = lit(LIVE_STAMP).alias("stamp")
        rows = rows.unionByName(live_rows.select(live_stamp, "*"))
        stamps = stamps.union(
            live_rows.sparkSession.range(0, 1, 1, 1).select(live_stamp)
        )
    # Add zero-weight rows for every stamp so that empty snapshots and tables still form a group.
    return (
        union_all(
            [rows.withColumn("copies", lit(1)), stamps.withColumn("copies", lit(0))]
        )
        .groupBy(lit(entity.name).alias("table_name"), "stamp")
        .agg(
            F.sum("copies").alias("row_count"),
            fingerprint(entity.columns, col("copies")).alias("fingerprint"),
        )
    )


def _aggregate_by_snapshot(shards: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate shard metadata per snapshot, along with any `extra_aggs`."""
    day = try_to_date("stamp", "yyyyMMdd")
    return (
        shards.withColumn("backup_date", when(year(day) > 0, day))
        .groupBy("table_name", "stamp", "backup_date")
        .agg(
            F.count("*").alias("objects"),
            *extra_aggs,
            F.min(_newest_first()).alias("newest"),
            count_distinct("shard").alias("shards"),
            F.max("shard").alias("last_shard"),
        )
    )


def _is_latest() -> Column:
    return col("newest") == F.min("newest").over(Window.partitionBy("table_name"))


def _newest_first() -> Column:
    """Return a sort key that orders objects by creation time descending, then name ascending."""
    return struct((-epoch_micros(col("created_at"))).alias("age"), "object_name")
