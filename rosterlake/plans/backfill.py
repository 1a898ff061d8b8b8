"""Backfill historical daily backups from the upload and insert request logs."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, struct

from rosterlake.functions.datetimes import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_divide,
    timestamp_literal,
)
from rosterlake.model import ENTITIES, STACKED_COLUMNS, Entity, unstack_table
from rosterlake.operators import snapshots
from rosterlake.operators.joins import lookup
from rosterlake.operators.requests import valid_records
from rosterlake.operators.uploads import (
    LOAD_ORDER,
    Uploads,
    load_outcomes,
    loaded_rows,
    successful_loads,
)
from rosterlake.plans.backup import CUTOVER_DATE, FIRST_BACKUP_TIMESTAMP
from rosterlake.runtime import (
    run_in_parallel,
    materialize,
    create_small_df,
    temporary_tables,
)
from rosterlake.sources.backups import BackupFolder, date_stamp
from rosterlake.sources.inputs import Inputs

BACKUP_TIME = FIRST_BACKUP_TIMESTAMP.time()

_DAY_MICROS = 86_400 * MICROS_PER_SECOND


def backfill(
    uploads: Uploads,
    requests: DataFrame,
    backups: BackupFolder,
    start_date: date,
    end_date: date,
    backup_time: time = BACKUP_TIME,
) -> None:
    """Write each day's missing snapshots, using the table state as of `backup_time`.

    The logs are parsed once, and each row is tagged with the range of days it was valid for. One
    write per table then covers all days. The last day is published last so that restores select it.
    """
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    stamps = list(map(date_stamp, days))
    missing = {
        entity: {
            stamp for stamp in stamps if not backups.snapshot(entity, stamp).batches()
        }
        for entity in ENTITIES
    }
    if not any(missing.values()):
        return

    def export(entity: Entity) -> None:
        target_stamps = sorted(missing[entity] | {stamps[-1]})
        active_stamps = F.slice(
            lit(stamps), col("day") + 1, col("end_day") - col("day")
        )
        rows = unstack_table(history, entity, "day", "end_day")
        rows = rows.select(*entity.columns, explode(active_stamps).alias("stamp"))
        with backups.folder.staging() as staging_dir:
            writer = rows.filter(col("stamp").isin(target_stamps)).write.partitionBy(
                "stamp"
            )
            writer.save(staging_dir.path, backups.file_format)
            for stamp in target_stamps:
                snapshot, partition_dir = (
                    backups.snapshot(entity, stamp),
                    staging_dir / f"stamp={stamp}",
                )
                if partition_dir.exists():
                    snapshot.adopt(partition_dir)
                else:
                    snapshot.replace(rows.drop("stamp").limit(0))

    with temporary_tables(requests.sparkSession):
        first_backup_at = datetime.combine(start_date, backup_time)
        history = materialize(
            _rows_with_day_ranges(uploads, requests, first_backup_at, len(days))
        )
        run_in_parallel(
            requests.sparkSession, [partial(export, e) for e in ENTITIES if missing[e]]
        )


def backfill_daily_backups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start_date: date = FIRST_BACKUP_TIMESTAMP.date(),
    end_date: date = CUTOVER_DATE,
) -> DataFrame:
    """Backfill a month of daily backups from uploads and requests, then audit the snapshots."""
    inputs = Inputs(spark, input_dir)
    backups = BackupFolder(spark, output_dir)
    backfill(inputs.uploads(), inputs.requests(), backups, start_date, end_date)
    return snapshots.describe_snapshots(backups.listing())


def _rows_with_day_ranges(
    uploads: Uploads, requests: DataFrame, first_backup_at: datetime, num_days: int
) -> DataFrame:
    """Return stacked rows with the index range [`day`, `end_day`) of backups that contain them."""

    def next_backup_index(timestamp_col: str) -> Column:
        delta_micros = epoch_micros(timestamp_literal(first_backup_at)) - epoch_micros(
            col(timestamp_col)
        )
        return (
            greatest(-floor_divide(delta_micros, _DAY_MICROS), lit(0))
            .cast("int")
            .alias("day")
        )

    # The latest load between two backups overwrites the others, so keep one per table and day.
    latest_loads = (
        successful_loads(load_outcomes(uploads))
        .groupBy("table_name", next_backup_index("uploaded_at"))
        .agg(F.max(struct(*LOAD_ORDER)))
        .filter(col("day") < num_days)
    )
    loads = {(name, day): load.asDict() for name, day, load in latest_loads.collect()}
    calendar = []
    for entity in ENTITIES:
        end_day = num_days
        for day in reversed(range(num_days)):
            load = loads.get((entity.name, day), {})
            calendar.append(
                {"table_name": entity.name, "day": day, "end_day": end_day} | load
            )
            end_day = day if load else end_day
    schema = "table_name string, day int, end_day int, uploaded_at timestamp_ntz, file_id bigint"
    calendar = create_small_df(requests.sparkSession, calendar, schema)

    records = valid_records(requests).select("*", next_backup_index("received_at"))
    inserted = lookup(records, calendar, ["table_name", "day"], "inner").filter(
        "uploaded_at IS NULL OR received_at >= uploaded_at"
    )
    columns = ["table_name", *STACKED_COLUMNS, "day", "end_day"]
    loaded = loaded_rows(calendar.dropna(), uploads.lines)
    return loaded.select(columns).union(inserted.select(columns))
