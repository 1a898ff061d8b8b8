from __future__ import annotations

import json
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from rosterlake.model import EMPLOYEES, JOBS
from rosterlake.operators.replies import build_replies
from rosterlake.plans import backup, inserting, restore
from rosterlake.sources.backups import BackupFolder
from rosterlake.sources.warehouse import Warehouse
from tests.support import (
    Interrupted,
    at,
    to_multiset,
    write_input_files,
    run_with_simulated_crashes,
    employee,
    create_df,
    interrupted_after,
    record,
    request,
    get_shuffle_metrics,
)


def touching_every_table(number: int) -> tuple:
    """Build a request with one valid record per table and one invalid record."""
    return request(
        number,
        departments=[{"id": number, "department": "Sales"}],
        jobs=[{"id": number, "job": "Dev"}],
        hired_employees=[record(number), record(None)],
    )


def create_requests_df(*request_ids: int):
    return create_df("insert_requests", map(touching_every_table, request_ids))


def assert_applied_once(warehouse, *request_ids: int) -> None:
    expected_ids = to_multiset((request_id,) for request_id in request_ids)
    for df in warehouse.live_tables().values():
        assert to_multiset(df.select("id")) == expected_ids
    for table in (inserting.reject_log(warehouse), inserting.outcome_log(warehouse)):
        assert to_multiset(table.read().select("request_id")) == expected_ids


def test_duplicate_request_gets_response_but_is_not_reapplied(warehouse):
    inserting.insert_requests(warehouse, create_requests_df(1, 1, 2))

    responses_df = inserting.insert_requests(warehouse, create_requests_df(2, 3))

    assert to_multiset(
        responses_df.select("request_id", "status", "inserted")
    ) == to_multiset([(2, 207, 3), (3, 207, 3)])
    assert_applied_once(warehouse, 1, 2, 3)


def test_interrupted_inserts_complete_on_retry(warehouse):
    run_with_simulated_crashes(
        lambda: inserting.insert_requests(warehouse, create_requests_df(1, 2))
    )

    assert_applied_once(warehouse, 1, 2)


def test_consistent_cut_excludes_partially_applied_request(warehouse):
    inserting.insert_requests(warehouse, create_requests_df(1))
    with pytest.raises(Interrupted), interrupted_after(3):
        inserting.insert_requests(warehouse, create_requests_df(2))
    assert 0 < warehouse.stacked().filter("id = 2").count() < 3

    snapshot = inserting.consistent_cut(warehouse)
    inserting.insert_requests(warehouse, create_requests_df(3))

    assert [df.select("id").collect() for df in snapshot.tables.values()] == [
        [(1,)]
    ] * 3
    assert snapshot.outcomes.select("request_id").collect() == [(1,)]
    assert_applied_once(warehouse, 1, 2, 3)


def test_recovers_warehouse_from_consistent_backup_and_request_log(spark, warehouse):
    backups = BackupFolder(spark)
    run_date = date(2024, 1, 1)
    recovered = Warehouse(spark)
    inserting.insert_requests(warehouse, create_requests_df(1, 3))
    backup.export_cut(inserting.consistent_cut(warehouse), backups, run_date)
    inserting.insert_requests(warehouse, create_requests_df(2, 4))

    restore.recover(recovered, backups, create_requests_df(1, 1, 2, 2, 4))
    inserting.insert_requests(recovered, create_requests_df(3, 4))

    assert to_multiset(recovered.stacked()) == to_multiset(warehouse.stacked())
    assert inserting.outcome_log(recovered).read().count() == 4
    with pytest.raises(FileExistsError, match="already holds"):
        restore.recover(warehouse, backups, create_requests_df())


def test_recovery_ignores_incomplete_backups(spark, warehouse):
    backups = BackupFolder(spark)
    run_date = date(2024, 1, 1)
    recovered = Warehouse(spark)

    def write_incomplete_backups() -> None:
        for write_count in range(1, 5):
            with pytest.raises(Interrupted), interrupted_after(write_count):
                backup.export_cut(
                    inserting.consistent_cut(warehouse), backups, run_date
                )

    inserting.insert_requests(warehouse, create_requests_df(1))
    write_incomplete_backups()
    with pytest.raises(FileNotFoundError, match="no consistent backup"):
        restore.recover(recovered, backups, create_requests_df(1))
    assert not recovered.folder.exists()

    backup.export_cut(inserting.consistent_cut(warehouse), backups, run_date)
    inserting.insert_requests(warehouse, create_requests_df(2))
    write_incomplete_backups()
    with pytest.raises(Interrupted), interrupted_after(2):
        restore.recover(recovered, backups, create_requests_df(1, 2))
    backup.export_cut(inserting.consistent_cut(warehouse), backups, run_date)
    run_with_simulated_crashes(
        lambda: restore.recover(recovered, backups, create_requests_df(1, 2))
    )

    assert to_multiset(recovered.stacked()) == to_multiset(warehouse.stacked())


def test_response_includes_original_records_and_all_errors(warehouse):
    job = {"id": "7", "job": "Dev", "extra": [1.5]}
    invalid_record = record(None, name=5)
    request_rows = [
        request(
            1,
            hired_employees=[invalid_record],
            jobs=[job, job],
            employees=[record(1), "x"],
        ),
        request(2, jobs=[job]),
        request(3, jobs=[job, None]),
        (4, at(0), None, ""),
    ]
    requests_df = create_df("insert_requests", request_rows * 2)

    first, retry = (
        inserting.insert_requests(warehouse, requests_df).collect() for _ in range(2)
    )

    def make_error(*values) -> dict:
        return dict(zip(["list_name", "record_no", "record", "errors"], values))

    responses = {
        row.request_id: (row.status, row.error_list, json.loads(row.reply))
        for row in first
    }
    assert sorted(first) == sorted(retry)
    assert responses[1] == (
        207,
        "employees/2/record_type;hired_employees/1/id:null,name:string_type",
        {
            "message": "Partial success",
            "successful_records": [job, job],
            "errors": [
                make_error("employees", 2, "x", "record_type"),
                make_error(
                    "hired_employees", 1, invalid_record, "id:null,name:string_type"
                ),
            ],
        },
    )
    success_body = {"message": "Data inserted successfully", "records_processed": 1}
    assert responses[2] == (200, None, success_body)
    assert (
        responses[3][:2] == (400, "jobs/2/record_type")
        and responses[3][2]["successful_records"] == []
    )
    assert responses[4] == (400, None, {"error": "Invalid or missing JSON"})


def test_records_excluded_from_responses_are_not_reshuffled():
    hires = [record(n) for n in range(100)]
    request_rows = [
        request(n, employees=hires, hired_employees=[None], jobs=[]) for n in range(10)
    ]

    response_bytes, request_bytes = get_shuffle_metrics(
        build_replies(create_df("insert_requests", request_rows)), "dataSize"
    )

    assert response_bytes < request_bytes / 10


def test_edge_case_and_redelivered_requests_get_complete_responses():
    job = {"id": 1, "job": "Dev"}
    # Synthetic input: a duplicate key forces a second parse, and request 7's body is truncated.
    duplicate_key_body = (
        '{"jobs": [{"id": 9, "id": 1, "job": "Dev"}], "departments": [null]}'
    )
    request_rows = [
        (1, at(0), None, duplicate_key_body),
        request(2, employees=[record(1)], hired_employees=[None]),
        request(3, employees=[record(1)], hired_employees=[None], jobs=[job, job]),
        request(4, employees=[record(1)], jobs=[job]),
        request(5, departments=[], jobs="none"),
        (6, None, None, None),
        (7, at(0), None, duplicate_key_body[:-1]),
        request(8),
    ]

    responses = (
        build_replies(create_df("insert_requests", request_rows * 2))
        .orderBy("request_id")
        .collect()
    )

    def make_error_response(message: str, accepted: list, list_name: str) -> dict:
        error = {
            "list_name": list_name,
            "record_no": 1,
            "record": None,
            "errors": "record_type",
        }
        return {"message": message, "successful_records": accepted, "errors": [error]}

    assert [(row.status, row.inserted, json.loads(row.reply)) for row in responses] == [
        (207, 1, make_error_response("Partial success", [job], "departments")),
        (
            400,
            1,
            make_error_response("Failed to insert any records", [], "hired_employees"),
        ),
        (207, 3, make_error_response("Partial success", [job, job], "hired_employees")),
        (200, 2, {"message": "Data inserted successfully", "records_processed": 2}),
        (200, 0, {"message": "Data inserted successfully", "records_processed": 0}),
        *[(400, 0, {"error": "Invalid or missing JSON"})] * 3,
    ]


def test_rate_limiting_matches_fifo_queue_simulation(spark, tmp_path):
    rng = random.Random(3)
    quotas = {"load_csv": 1, "insert_data": 3}
    calls = [("load_csv", n, None, at(rng.randrange(-600, 900))) for n in range(20)]
    calls += [
        ("insert_data", n, rng.choice(["a", None]), at(n * n // 300))
        for n in range(900)
    ]
    input_dir = write_input_files(
        tmp_path,
        upload_files=[(n, "x", None, ts) for _, n, _, ts in calls[:20]],
        insert_requests=[(n, ts, caller, None) for _, n, caller, ts in calls[20:] * 2],
    )

    request_counts = Counter()
    sent_counts = Counter()
    expected = []
    for endpoint, call_id, caller, ts in sorted(
        calls, key=lambda call: (call[3], call[1])
    ):
        minute = ts.replace(second=0)
        request_counts[endpoint, caller, minute] += 1
        exceeds_quota = request_counts[endpoint, caller, minute] > quotas[endpoint]
        while sent_counts[endpoint, caller, minute] == quotas[endpoint]:
            minute += timedelta(minutes=1)
        sent_counts[endpoint, caller, minute] += 1
        expected.append((endpoint, call_id, caller, ts, exceeds_quota, minute))

    assert to_multiset(
        inserting.pace_endpoint_calls(spark, input_dir, 1, 3)
    ) == to_multiset(expected)


def test_interrupted_upsert_is_atomic_per_table(warehouse):
    old_rows = {EMPLOYEES: [employee(1, "Old")] * 2, JOBS: [(1, "Old"), (None, "Kept")]}
    new_rows = {EMPLOYEES: [employee(1)], JOBS: [(1, "Dev"), (None, "Kept")]}
    warehouse.seed(
        {entity: create_df(entity.name, rows) for entity, rows in old_rows.items()}
    )

    with pytest.raises(Interrupted), interrupted_after(2):
        inserting.upsert_requests(warehouse, create_requests_df(1))
    for entity in old_rows:
        assert to_multiset(warehouse.live(entity).read()) in (
            to_multiset(old_rows[entity]),
            to_multiset(new_rows[entity]),
        )

    inserting.upsert_requests(warehouse, create_requests_df(1))
    for entity in old_rows:
        assert to_multiset(warehouse.live(entity).read()) == to_multiset(
            new_rows[entity]
        )
    assert inserting.reject_log(warehouse).read().select("errors").collect() == [
        ("id:null",)
    ]
