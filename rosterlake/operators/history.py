"""Change history derived from consecutive table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    col,
    collect_set,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    posexplode,
    sort_array,
    struct,
    when,
)

from rosterlake.functions.columns import first_match
from rosterlake.model import DIMENSIONS, EMPLOYEES, stack_tables
from rosterlake.operators.joins import lookup
from rosterlake.operators.quality import count_foreign_keys
from rosterlake.operators.snapshots import BackupListing


def validity_periods(backups: BackupListing) -> DataFrame:
    """Build SCD Type 2 history with one row per employee version and run of consecutive snapshots.

    `valid_from` is the run's first timestamp, and `valid_to` is the next timestamp after the run,
    or null. A single shuffle collects each version's timestamps into a set bounded by the snapshot
    count, regardless of duplicate rows. A run starts at a timestamp whose predecessor is not in the
    set, and ends at the first successor that is not in the set.
    """
    shards = backups.shards(EMPLOYEES)
    shard_timestamps = shards.join(_adjacent_snapshots(shards), ["table_name", "stamp"])
    versions = backups.records[EMPLOYEES].filter(isnotnull("id"))
    periods = arrays_zip(
        sort_array(array_except("seen", "successors")).alias("valid_from"),
        sort_array(array_except("successors", "seen")).alias("valid_to"),
    )
    return (
        lookup(
            versions,
            shard_timestamps.select("object_id", "stamp", "next_stamp"),
            "object_id",
            "inner",
        )
        .groupBy(*EMPLOYEES.columns)
        .agg(
            collect_set("stamp").alias("seen"),
            collect_set("next_stamp").alias("successors"),
        )
        .select(*EMPLOYEES.columns, inline(periods))
    )


def label_changes(backups: BackupListing, employees: DataFrame) -> DataFrame:
    """Return departments and jobs added, removed or renamed per snapshot, with employee counts."""
    labels_df = (
        stack_tables({entity: backups.stamped_rows(entity) for entity in DIMENSIONS})
        .filter(isnotnull("id"))
        .groupBy("table_name", "stamp", "id")
        .agg(F.min("label").alias("label"))
        .join(_adjacent_snapshots(backups.shards()), ["table_name", "stamp"])
    )
    # Each label is the new value in its own snapshot's diff and the old value in the next one's.
    diff_timestamps = array(
        when(isnotnull("previous_stamp"), col("stamp")), "next_stamp"
    )
    is_old = col("side") == 1
    diff_df = (
        labels_df.select(
            col("table_name").alias("dimension"),
            "id",
            struct("label").alias("entry"),
            posexplode(diff_timestamps).alias("side", "stamp"),
        )
        .filter(isnotnull("stamp"))
        .groupBy("dimension", "stamp", "id")
        .agg(
            F.max(when(is_old, col("entry"))).alias("old"),
            F.max(when(~is_old, col("entry"))).alias("new"),
        )
    )
    change_type = first_match(
        {
            "added": isnull("old"),
            "removed": isnull("new"),
            "renamed": ~equal_null("old.label", "new.label"),
        }
    )
    return (
        diff_df.withColumn("change_type", change_type)
        .filter(isnotnull("change_type"))
        .join(count_foreign_keys(employees), ["dimension", "id"], "left")
        .selectExpr(
            "dimension",
            "stamp",
            "id",
            "change_type",
            "old.label AS old_label",
            "new.label AS new_label",
            "coalesce(employee_rows, 0) AS employees",
        )
    )


def _adjacent_snapshots(shards: DataFrame) -> DataFrame:
    """Return one row per snapshot with the previous and next snapshot timestamps for its table."""
    snapshot_window = Window.partitionBy("table_name").orderBy("stamp")
    return (
        shards.select("table_name", "stamp")
        .distinct()
        .withColumn("previous_stamp", lag("stamp").over(snapshot_window))
        .withColumn("next_stamp", lead("stamp").over(snapshot_window))
    )
