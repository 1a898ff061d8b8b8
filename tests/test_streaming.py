"""Streaming results must be the same regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random

import pytest

from rosterlake.jobs import discover_jobs
from rosterlake.model import EMPLOYEES, JOBS
from rosterlake.plans import inserting
from rosterlake.sources.inputs import Inputs
from rosterlake.streaming import ingest, monitors, reports
from tests.support import (
    at,
    write_input_files,
    employee,
    create_df,
    request,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STREAMED_INPUTS = {
    "stream_file_arrival_load": {"upload_files"},
    "stream_departments_above_average": {"hired_employees"},
    "stream_loads_and_inserts": {"upload_files", "insert_requests"},
}
STATIC_INPUTS = {"hired_employees", "departments", "jobs", "upload_lines"}


def test_backlog_is_processed_in_micro_batches_and_compacted(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("rosterlake.sources.tables.SPARE_BATCHES", 2)
    for request_id in range(8):
        requests = [request(n, jobs=[{"id": n, "job": "Dev"}]) for n in (request_id, 0)]
        input_dir = write_input_files(tmp_path, insert_requests=requests)

    query = ingest.start_inserts(
        warehouse, Inputs(spark, input_dir).stream("insert_requests", 1)
    )
    query.awaitTermination()

    jobs = warehouse.live(JOBS)
    outcomes = inserting.outcome_log(warehouse)
    assert query.lastProgress.batchId == 7
    assert max(len(jobs.batches()), len(outcomes.batches())) <= 2
    assert not warehouse.live(EMPLOYEES).batches()
    assert sorted(jobs.read("request_id bigint").collect()) == [
        (n, "Dev", n) for n in range(8)
    ]
    snapshot = inserting.consistent_cut(warehouse)
    assert snapshot.tables[JOBS].count() == snapshot.outcomes.count() == 8


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Yield a factory that starts a polling query and returns a function to send it rows."""

    def start_query(start_stream, input_name: str, *static_dfs):
        stream_df = Inputs(spark, write_input_files(tmp_path)).stream(input_name)
        query = start_stream(warehouse, stream_df, *static_dfs, every="0 seconds")

        def send_rows(*rows: tuple) -> None:
            write_input_files(tmp_path, **{input_name: rows})
            query.processAllAvailable()

        return send_rows

    yield start_query
    for query in spark.streams.active:
        query.stop()


def test_late_request_merges_retry_bursts_or_updates_burst_start(warehouse, feed):
    send_rows = feed(monitors.start_retry_bursts, "insert_requests")

    send_rows(
        request(1, 0),
        request(2, 600),
        request(3, 1800),
        request(4, 1801),
        request(5, 1, "other"),
    )
    assert sorted(monitors.retry_bursts(warehouse).collect()) == [
        (1, "hr", at(0), at(600), 2),
        (3, "hr", at(1800), at(1801), 2),
    ]

    send_rows(request(6, 1200), request(2, 600))
    assert monitors.retry_bursts(warehouse).collect() == [(1, "hr", at(0), at(1801), 5)]

    send_rows(request(7, -600), request(8, 2401.000001))
    assert monitors.retry_bursts(warehouse).collect() == [
        (7, "hr", at(-600), at(1801), 6)
    ]


def test_late_request_updates_first_request_over_quota(warehouse, feed):
    send_rows = feed(monitors.start_quota_breaches, "insert_requests")

    send_rows(*(request(n, n, None) for n in (10, 20, 30, 40, 60)))
    assert monitors.quota_breaches(warehouse).read().collect() == [(None, at(0), 4, 30)]

    send_rows(request(99, 0, None), request(10, 10, None))
    assert monitors.quota_breaches(warehouse).read().collect() == [(None, at(0), 5, 20)]


def test_report_drops_department_that_falls_below_average(warehouse, feed):
    departments_df = create_df("departments", [(1, "Sales"), (2, "Eng")])
    send_rows = feed(
        reports.start_above_average_report, "hired_employees", departments_df
    )

    send_rows(employee(1), employee(2), employee(3, department_id=2))
    assert reports.above_average_report(warehouse).read().collect() == [(1, "Sales", 2)]

    send_rows(*[employee(4, department_id=None)] * 3)
    assert reports.above_average_report(warehouse).read().collect() == []
