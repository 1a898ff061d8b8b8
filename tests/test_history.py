"""Test lineage and audit jobs against Python reference implementations and hand-computed rows."""

from __future__ import annotations

import random
from datetime import date

import pytest

from rosterlake.plans import backup, history, inserting, loading, restore
from tests.support import (
    HIRED_AT,
    at,
    to_multiset,
    write_input_files,
    employee,
    record,
    request,
)


def make_employee_line(employee_id: int, name: str = "Ada") -> str:
    return f"{employee_id};{name};{HIRED_AT};1;1"


def shard(
    object_id: int, table: str, day: int, shard_index: int, seconds: int
) -> tuple:
    return (
        object_id,
        f"backups/{table}/{table}_202201{day:02d}_{shard_index}.avro",
        at(seconds),
    )


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    """Write three loads (one invalid), three interleaved requests and three days of backups."""
    files = {
        1: [make_employee_line(1), make_employee_line(2), make_employee_line(2)],
        2: [make_employee_line(2), make_employee_line(3), make_employee_line(6)],
    }
    files[3] = ["broken"]
    orphan_record = record(5, department_id=7, Name="x")
    late_dimension_payload = {
        "departments": [{"id": 7, "department": "Lab"}],
        "note": 1,
    }
    return write_input_files(
        tmp_path_factory.mktemp("story"),
        hired_employees=[employee(2), employee(2), employee(3, "Edited"), employee(4)],
        departments=[(1, "Sales")],
        jobs=[(1, "Dev")],
        upload_files=[
            (n, "hired_employees.csv", "hired_employees", at(100 * n)) for n in files
        ],
        upload_lines=[
            (n, *line) for n, lines in files.items() for line in enumerate(lines, 1)
        ],
        insert_requests=[
            request(
                10,
                150,
                employees=[record(2), record(4), orphan_record, record(4, name=7), "x"],
            ),
            request(
                11,
                160,
                employees=[record(9, job_id=None), orphan_record],
                **late_dimension_payload,
            ),
            *[request(12, 200, "ops", hired_employees=[record(4)])] * 2,
        ],
        backup_objects=[
            shard(1, "hired_employees", 1, 0, 10),
            shard(2, "hired_employees", 1, 1, 20),
            shard(3, "hired_employees", 2, 1, 30),
            shard(4, "hired_employees", 4, 0, 40),
            shard(5, "departments", 1, 0, 10),
            shard(6, "departments", 2, 0, 30),
        ],
        backup_employees=[
            *[(1, *employee(1)), (1, *employee(2)), (2, *employee(3, department_id=2))],
            *[(3, *employee(2)), (4, *employee(1)), (4, *employee(2))],
        ],
        backup_departments=[
            (5, 1, "Sales"),
            (5, 2, "Eng"),
            (6, 1, "sales"),
            (6, 3, "Ops"),
        ],
        restore_requests=[
            (1, "hired_employees", at(15)),
            (2, "jobs", at(99)),
            (3, None, at(0)),
        ],
    )


@pytest.mark.parametrize("seed", range(3))
def test_replay_matches_sequential_execution(spark, tmp_path, seed):
    rng = random.Random(seed)
    loads = [(n, rng.randrange(4), rng.random() < 0.7) for n in range(4)]
    inserts, restores = ([(n, rng.randrange(8)) for n in range(6)] for _ in range(2))
    objects = [
        shard(n, "hired_employees", 1 + n % 3, n // 3, rng.randrange(8))
        for n in range(6)
    ]
    input_dir = write_input_files(
        tmp_path,
        upload_files=[
            (n, "hired_employees", "hired_employees", at(ts)) for n, ts, _ in loads
        ],
        upload_lines=[
            (n, 1, make_employee_line(n) if is_valid else "bad")
            for n, _, is_valid in loads
        ],
        insert_requests=[
            request(n, ts, employees=[record(10 + n), 0]) for n, ts in inserts * 2
        ],
        restore_requests=[(n, "hired_employees", at(ts)) for n, ts in restores],
        backup_objects=objects,
        backup_employees=[(obj[0], *employee(20 + obj[0])) for obj in objects],
    )

    operations = [(ts, 0, n) for n, ts, is_valid in loads if is_valid]
    operations += [(ts, 1, n) for n, ts in inserts] + [(ts, 2, n) for n, ts in restores]
    expected = []
    for ts, op_type, op_id in sorted(operations):
        visible_objects = sorted(
            (obj for obj in objects if obj[2] <= at(ts)), key=lambda obj: obj[1]
        )
        if op_type == 0:
            expected = [(op_id, "load", op_id)]
        elif op_type == 1:
            expected.append((10 + op_id, "insert", op_id))
        elif visible_objects:
            latest_snapshot = max(visible_objects, key=lambda obj: obj[2])[0] % 3
            expected += [
                (20 + n, "restore", op_id)
                for n, _, _ in visible_objects
                if n % 3 == latest_snapshot
            ]

    replayed_df = history.replay_operations(spark, input_dir)
    assert to_multiset(replayed_df.select("id", "origin", "origin_id")) == to_multiset(
        expected
    )


EXPECTED = {
    history.inserts_lost_to_truncate: [
        (10, 4, 2, True),
        (10, 5, 2, False),
        (11, 5, 2, False),
    ],
    history.row_lineage: [
        (*employee(2), 2, 10, "both"),
        (*employee(3, "Edited"), None, None, "unknown"),
        (*employee(4), None, 12, "request"),
    ],
    history.employee_history: [
        (*employee(1), "20220101", "20220102"),
        (*employee(1), "20220104", None),
        (*employee(2), "20220101", None),
        (*employee(3, department_id=2), "20220101", "20220102"),
    ],
    history.dimension_changes: [
        ("departments", "20220102", 1, "renamed", "Sales", "sales", 4),
        ("departments", "20220102", 2, "removed", "Eng", None, 0),
        ("departments", "20220102", 3, "added", None, "Ops", 0),
    ],
    history.report_as_of_backups: [("20220101", 1, "Sales", 2, 1.5)],
    loading.csv_load_impact: [
        (1, "hired_employees", None, 0, 3, 0),
        (2, "hired_employees", 1, 1, 2, 2),
    ],
    loading.reconcile_csv_to_table: [
        (2, "copies", 1, 2),
        (3, "changed", 1, 1),
        (4, "extra", 0, 1),
        (6, "missing", 1, 0),
    ],
    inserting.insert_resubmissions: [
        (10, "employees", 4, 4, "fixed", 12, at(200)),
        (10, "employees", 5, None, "untraceable", None, None),
        (11, "employees", 1, 9, "open", None, None),
    ],
    inserting.insert_ignored_fields: [
        ("hired_employees", "Name", 2, 2, at(150), at(160)),
        ("request", "note", 1, 1, at(160), at(160)),
    ],
    inserting.insert_reject_causes: [
        ("hr", "hired_employees", "name:string_type", 1, at(150), at(150)),
        ("hr", "hired_employees", "record_type", 1, at(150), at(150)),
        ("hr", "hired_employees", "job_id:null", 1, at(160), at(160)),
    ],
    inserting.late_arriving_dimensions: [("departments", 7, at(160), at(150), 2, 1)],
    restore.restore_request_outcomes: [
        (1, 200, "20220101", 1, 2, True),
        (2, 404, None, 0, 0, False),
        (3, 404, None, 0, 0, False),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, story, job):
    assert to_multiset(job(spark, story)) == to_multiset(EXPECTED[job])


def test_schedule_audit_detects_missing_backup_and_missing_shard(spark, story):
    audit_df = backup.backup_schedule_audit(spark, story)

    employees_audit_df = audit_df.filter("table_name = 'hired_employees'").drop(
        "table_name"
    )
    assert audit_df.count() == 12
    assert sorted(employees_audit_df.collect()) == [
        (date(2022, 1, 1), 2, 3, "ok", None),
        (date(2022, 1, 2), 1, 1, "incomplete", -2),
        (date(2022, 1, 3), 0, 0, "missing", None),
        (date(2022, 1, 4), 1, 2, "ok", 1),
    ]
