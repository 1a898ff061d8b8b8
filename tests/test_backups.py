from __future__ import annotations

import os
from datetime import date, datetime, timezone
from pathlib import Path

import pytest

from rosterlake.model import DEPARTMENTS, EMPLOYEES, ENTITIES, JOBS
from rosterlake.operators import multisets, snapshots
from rosterlake.plans import backup, restore
from rosterlake.plans.restore import RestoreResult
from rosterlake.sources.backups import BackupFolder, FlatBackupFolder, date_stamp
from tests.avro_writer import build_container
from tests.odd_inputs import EDGE_CASE_INPUTS
from tests.support import (
    Interrupted,
    at,
    to_multiset,
    write_input_files,
    employee,
    create_df,
    interrupted_after,
    get_physical_plan,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def backups(spark, tmp_path) -> BackupFolder:
    return BackupFolder(spark, str(tmp_path / "backups"))


def back_up_jobs(
    backups: BackupFolder, run_date: date | None, *rows: tuple
) -> backup.Export:
    return backup.export_table(
        {JOBS: create_df("jobs", rows)}, "jobs", backups, run_date
    )


def test_snapshot_round_trips_as_sharded_avro(backups):
    rows = EDGE_CASE_INPUTS["hired_employees"]
    tables = {EMPLOYEES: create_df("hired_employees", rows).repartition(3)}

    export = backup.export_table(tables, "hired_employees", backups, MONDAY)

    shards = list(Path(export.location.removeprefix("file:")).rglob("part-*.avro"))
    assert [shard.read_bytes()[:4] for shard in shards] == [b"Obj\x01"] * 3
    assert "hired_employees/hired_employees_20240101" in export.location
    assert export.row_count == len(rows)
    assert to_multiset(backups.snapshot(EMPLOYEES, "20240101").read()) == to_multiset(
        rows
    )


def test_run_date_defaults_to_today(backups):
    stamp_before = date_stamp()

    assert back_up_jobs(backups, None).stamp in (stamp_before, date_stamp())


def test_rerun_overwrites_only_its_run_date_and_becomes_latest(backups):
    back_up_jobs(backups, MONDAY, (1, "first"))
    back_up_jobs(backups, TUESDAY, (2, "second"))
    back_up_jobs(backups, MONDAY, (3, "third"))

    latest = backups.latest(JOBS)

    assert (latest.stamp, latest.rows.collect()) == ("20240101", [(3, "third")])
    assert backups.snapshot(JOBS, "20240102").read().collect() == [(2, "second")]


def test_latest_snapshot_ignores_uncommitted_export_files(backups):
    back_up_jobs(backups, MONDAY, (1, "finished"))

    with backups.snapshot(JOBS, "20240102").folder.staging() as staging_dir:
        create_df("jobs", [(2, "half")]).write.save(
            (staging_dir / "batch=x").path, backups.file_format
        )
        assert backups.latest(JOBS).stamp == "20240101"


def test_daily_backup_stops_on_failure_and_completes_on_rerun(backups):
    tables = {
        entity: create_df(entity.name, EDGE_CASE_INPUTS[entity.name][:2])
        for entity in ENTITIES
    }
    tables[JOBS] = create_df("jobs", [])

    with pytest.raises(Interrupted), interrupted_after(1):
        backup.export_all(tables, backups, MONDAY)
    assert [entity for entity in ENTITIES if backups.latest(entity)] == [DEPARTMENTS]

    manifest = backup.export_all(tables, backups, MONDAY).collect()
    assert [row[:4] for row in manifest] == [
        ("departments", 1, "20240101", 2),
        ("hired_employees", 2, "20240101", 2),
        ("jobs", 3, "20240101", 0),
    ]
    assert all(f"{row.table_name}_{row.stamp}" in row.location for row in manifest)
    assert all(
        to_multiset(backups.latest(entity).rows) == to_multiset(df)
        for entity, df in tables.items()
    )


@pytest.mark.parametrize(
    ("mode", "restored", "expected"),
    [
        ("append", 3, [(1, "edited"), (1, "saved"), (2, "lost"), (2, "lost")]),
        ("replace", 3, [(1, "saved"), (2, "lost"), (2, "lost")]),
        ("missing", 1, [(1, "edited"), (2, "lost")]),
    ],
)
def test_restore_modes(warehouse, backups, mode, restored, expected):
    back_up_jobs(backups, MONDAY, (1, "saved"), (2, "lost"), (2, "lost"))
    warehouse.seed({JOBS: create_df("jobs", [(1, "edited")])})

    first = restore.restore_table(warehouse, backups, "jobs", mode, once=True)
    retry = restore.restore_table(warehouse, backups, "jobs", mode, once=True)

    assert (first, retry.rows_restored) == (
        RestoreResult("jobs", "20240101", restored),
        0,
    )
    assert to_multiset(warehouse.live(JOBS).read()) == to_multiset(expected)


def test_restore_without_backup_writes_nothing(warehouse, backups):
    assert restore.restore_table(warehouse, backups, "jobs") == RestoreResult(
        "jobs", None, 0
    )
    assert not warehouse.folder.exists()


def test_point_in_time_rollback_ignores_later_backups(warehouse, backups):
    back_up_jobs(backups, MONDAY, (1, "before"))
    as_of = datetime.now(timezone.utc)
    back_up_jobs(backups, MONDAY, (2, "after"))

    results = restore.roll_back(warehouse, backups, ["jobs", "departments"], as_of)
    assert results == [
        RestoreResult("jobs", "20240101", 1),
        RestoreResult("departments", None, 0),
    ]
    assert warehouse.live(JOBS).read().collect() == [(1, "before")]

    restore.roll_back(warehouse, backups)
    assert warehouse.live(JOBS).read().collect() == [(2, "after")]


def test_flat_avro_exports_are_restored_with_all_shards(spark, tmp_path):
    table_dir = tmp_path / "old backups" / "hired_employees"
    table_dir.mkdir(parents=True)
    for index, suffix in enumerate(
        ["20240102_0", "20240101_000", "20240101_001", "notes"], 1
    ):
        path = table_dir / f"hired_employees_{suffix}.avro"
        path.write_bytes(build_container([employee(index)], codec="deflate"))
        os.utime(path, (index, index))
    exports = FlatBackupFolder(spark, str(table_dir.parent))

    assert to_multiset(exports.latest(EMPLOYEES).rows) == to_multiset(
        [employee(2), employee(3)]
    )
    assert exports.latest(EMPLOYEES, datetime(1970, 1, 1, 0, 0, 2)).rows.collect() == [
        employee(2)
    ]
    assert exports.latest(EMPLOYEES, datetime(1970, 1, 1)) is None
    assert exports.latest(JOBS) is None


@pytest.mark.parametrize("base_stamp", ["20240101", None])
def test_snapshot_and_incremental_backup_rebuild_table(warehouse, backups, base_stamp):
    live_rows = [(1, "same"), (2, "new"), (2, "new"), (None, ""), (None, None)]
    if base_stamp:
        back_up_jobs(
            backups, MONDAY, (1, "same"), (1, "same"), (2, "old"), (None, None)
        )

    backup.export_incremental(
        create_df("jobs", live_rows), JOBS, backups, backups, TUESDAY
    )
    restore.restore_changes(warehouse, "jobs", backups, backups, TUESDAY)

    assert (
        backups.increment_manifest(JOBS, "20240102").read().first().base_stamp
        == base_stamp
    )
    assert to_multiset(warehouse.live(JOBS).read()) == to_multiset(live_rows)


def test_incremental_restore_requires_original_base_snapshot(spark, warehouse, backups):
    live_rows = [(1, "old"), (2, "new")]
    back_up_jobs(backups, MONDAY, live_rows[0])
    backup.export_incremental(
        create_df("jobs", live_rows), JOBS, backups, backups, TUESDAY
    )
    back_up_jobs(backups, MONDAY, *live_rows)

    restore.restore_changes(warehouse, "jobs", backups, backups, TUESDAY)
    with pytest.raises(RuntimeError, match="has been altered"):
        restore.restore_changes(
            warehouse, "jobs", BackupFolder(spark), backups, TUESDAY
        )

    assert to_multiset(warehouse.live(JOBS).read()) == to_multiset(live_rows)


def test_incremental_backup_is_not_published_if_verification_fails(
    backups, monkeypatch
):
    original_difference = multisets.difference
    monkeypatch.setattr(
        multisets,
        "difference",
        lambda old, new: original_difference(old, new.distinct()),
    )

    with pytest.raises(RuntimeError, match="would not rebuild"):
        backup.export_incremental(
            create_df("jobs", [(1, "twice")] * 2), JOBS, backups, backups, TUESDAY
        )

    assert not backups.increment(JOBS, "20240102").batches()


def test_apply_difference_expands_large_delta_to_exact_row_count():
    changes_df = create_df("id bigint, delta bigint", [(1, 250_000), (2, -1)])

    rebuilt_df = multisets.apply_difference(
        create_df("id bigint", [(1,), (2,)]), changes_df
    )

    assert rebuilt_df.groupBy("id").count().collect() == [(1, 250_001)]


def test_fingerprints_match_iff_multisets_are_equal(spark, tmp_path):
    ada, bo = employee(1), employee(2, "Bo")
    near_duplicates = [employee(1, name) for name in ("ada", "Ada ", "", None)]
    near_duplicates += [employee(1, department_id=None), employee(1, job_id=None)]
    datasets = [
        [],
        [],
        [ada, bo],
        [bo, ada],
        [ada],
        [ada] * 2,
        [ada] * 3,
        [(None,) * 5],
    ]
    datasets += [[employee(1, "Bo"), employee(2)], *([row] for row in near_duplicates)]
    rows_by_stamp = {f"202201{day:02d}": rows for day, rows in enumerate(datasets, 1)}
    prefix = "backups/hired_employees/hired_employees"
    input_dir = write_input_files(
        tmp_path,
        hired_employees=[bo, ada],
        backup_objects=[
            (int(stamp) * 2 + shard, f"{prefix}_{stamp}_{shard}.avro", at(0))
            for stamp in rows_by_stamp
            for shard in (0, 1)
        ],
        backup_employees=[
            (int(stamp) * 2 + index % 2, *row)
            for stamp, rows in rows_by_stamp.items()
            for index, row in enumerate(rows)
        ],
    )

    fingerprints_df = backup.backup_fingerprints(spark, input_dir).filter(
        "table_name = 'hired_employees'"
    )

    rows_by_stamp["live"] = [bo, ada]
    assert to_multiset(
        fingerprints_df.select("stamp", "row_count", "same_as")
    ) == to_multiset(
        (
            stamp,
            len(rows),
            min(
                other
                for other in rows_by_stamp
                if to_multiset(rows_by_stamp[other]) == to_multiset(rows)
            ),
        )
        for stamp, rows in rows_by_stamp.items()
    )


def test_retention_keeps_healthy_snapshots_and_latest_snapshot(spark, tmp_path):
    stamps = ["20211130", "20211230", "20211231", "20220103", "20220104", "20220105"]
    objects = [
        (n, f"backups/jobs/jobs_{stamp}_0.avro", at(n))
        for n, stamp in enumerate(stamps)
    ]
    rows = [(object_id, 1, "Dev") for object_id in (0, 1, 3, 4)]
    input_dir = write_input_files(tmp_path, backup_objects=objects, backup_jobs=rows)

    retention_df = backup.backup_retention_plan(
        spark, input_dir, {"day": 1, "month": 2}
    )

    reasons = [row.kept_as for row in retention_df.orderBy("stamp").collect()]
    assert reasons == ["", "month", "", "", "day,month", "latest"]


def test_retention_keeps_latest_snapshot_with_invalid_date_stamp(spark, tmp_path):
    stamps = ["20220101", "20220230"]
    objects = [
        (n, f"backups/jobs/jobs_{stamp}_0.avro", at(n))
        for n, stamp in enumerate(stamps)
    ]

    retention_df = backup.backup_retention_plan(
        spark, write_input_files(tmp_path, backup_objects=objects)
    )

    assert dict(retention_df.select("stamp", "kept_as").collect()) == {
        "20220101": "",
        "20220230": "latest",
    }


def test_audits_support_backup_folder_listings(spark, tmp_path):
    backups = BackupFolder(spark, str(tmp_path / "a+b [100%]"))
    rows = [(1, "Dev"), (2, "Lead")]
    tables = {entity: create_df(entity.name, []) for entity in ENTITIES}
    tables[JOBS] = create_df("jobs", rows).repartitionByRange(2, "id")
    backup.export_all(tables, backups, date(2024, 1, 3))
    backup.export_incremental(tables[JOBS], JOBS, backups, backups, date(2024, 1, 4))
    back_up_jobs(backups, MONDAY, (9, "replaced"))
    back_up_jobs(backups, MONDAY, *rows)

    listing = backups.listing()

    def collect_jobs_rows(audit_df, *columns: str) -> list:
        return sorted(audit_df.filter("table_name = 'jobs'").select(*columns).collect())

    assert collect_jobs_rows(snapshots.latest_backups(listing.shards()), "stamp") == [
        ("20240101",)
    ]
    assert collect_jobs_rows(
        snapshots.audit_schedule(listing), "backup_date", "row_count", "status"
    ) == [
        (MONDAY, 2, "ok"),
        (TUESDAY, 0, "missing"),
        (date(2024, 1, 3), 2, "ok"),
    ]
    assert (
        collect_jobs_rows(snapshots.fingerprint_snapshots(listing, tables), "same_as")
        == [("20240101",)] * 3
    )
    assert collect_jobs_rows(snapshots.plan_retention(listing, {}), "kept_as") == [
        ("base",),
        ("latest",),
    ]
    assert snapshots.describe_snapshots(listing).filter("status = 'empty'").count() == 2
    assert snapshots.describe_snapshots(BackupFolder(spark).listing()).collect() == []


def test_describe_snapshots_scans_each_table_once(backups):
    rows = {EMPLOYEES: [employee(1)], DEPARTMENTS: [(1, "Sales")], JOBS: [(1, "Dev")]}
    backup.export_all(
        {entity: create_df(entity.name, rows[entity]) for entity in ENTITIES},
        backups,
        MONDAY,
    )

    plan = get_physical_plan(snapshots.describe_snapshots(backups.listing()))

    assert plan.count("FileScan avro") == len(ENTITIES)


def test_describe_snapshots_counts_null_and_duplicate_rows_and_reports_health():
    shards = [
        (1, "20220101_0"),
        (2, "20220102_0"),
        (3, "20220102_1"),
        (4, "20220103_1"),
        (5, "20220104_0"),
        (5, "20220104_0"),
        (None, "20220105_0"),
        (6, "20220230_0"),
    ]
    objects = [
        (object_id, f"backups/jobs/jobs_{suffix}.avro", at(object_id or 0))
        for object_id, suffix in shards
    ]
    objects += [(7, "backups/other/other_20220101_0.avro", at(7)), (8, None, None)]
    object_ids_by_row = {
        (None, None): [1, 1, 2, 3],
        (1, "Dev"): [1, 3, 4, 5, 7, 9, None],
    }
    records = [
        (object_id, *row)
        for row, object_ids in object_ids_by_row.items()
        for object_id in object_ids
    ]
    listing = snapshots.BackupListing(
        create_df("backup_objects", objects), {JOBS: create_df("backup_jobs", records)}
    )

    summary_df = snapshots.describe_snapshots(listing)

    assert sorted(summary_df.collect()) == [
        ("jobs", "20220101", 3, "ok", None, "20220101", False, 1),
        ("jobs", "20220102", 3, "ok", 0, "20220101", False, 2),
        ("jobs", "20220103", 1, "incomplete", -2, "20220103", False, 1),
        ("jobs", "20220104", 2, "incomplete", 1, "20220104", False, 2),
        ("jobs", "20220105", 0, "empty", -2, "20220105", False, 1),
        ("jobs", "20220230", 0, "empty", 0, "20220105", True, 1),
    ]
    common_columns = ["stamp", "row_count", "status", "objects"]
    assert to_multiset(summary_df.select(common_columns)) == to_multiset(
        snapshots.snapshot_health(listing).select(common_columns)
    )


def test_restore_preview_separates_duplicates_from_missing_rows_and_lists_all_tables(
    spark, tmp_path
):
    input_dir = write_input_files(
        tmp_path,
        jobs=[(1, "both"), (3, "live only")],
        departments=[(1, "never backed up")],
        backup_objects=[(0, "backups/jobs/jobs_20220101_0.avro", at(0))],
        backup_jobs=[(0, 1, "both"), (0, 2, "lost")] * 2,
    )

    assert sorted(restore.restore_preview(spark, input_dir).collect()) == [
        ("departments", None, 0, 0, 0, 0),
        ("hired_employees", None, 0, 0, 0, 0),
        ("jobs", "20220101", 1, 1, 2, 1),
    ]
