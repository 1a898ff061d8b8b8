from __future__ import annotations

import random
from datetime import date

import pytest

from rosterlake.model import JOBS
from rosterlake.plans import backfill
from rosterlake.sources.backups import BackupFolder
from tests.support import Interrupted, at, write_input_files, interrupted_after, request

SECONDS_PER_HOUR = 3600


def test_daily_snapshots_match_table_state_as_of_8am(spark, tmp_path):
    rng = random.Random(1)
    loads = [
        (1, 32, "1;A"),
        (2, 40, "2;B"),
        (3, 48, "3;C"),
        (4, 50, "bad"),
        (5, 104, None),
    ]
    inserts = [(10 + i, 8 * rng.randrange(-2, 11)) for i in range(20)] + [
        (8, 48),
        (9, 200),
    ]
    requests = [
        request(job_id, hour * SECONDS_PER_HOUR, jobs=[{"id": job_id, "job": "J"}])
        for job_id, hour in inserts
    ]
    input_dir = write_input_files(
        tmp_path,
        upload_files=[
            (file_id, "jobs.csv", "jobs", at(hour * SECONDS_PER_HOUR))
            for file_id, hour, _ in loads
        ],
        upload_lines=[(file_id, 1, line) for file_id, _, line in loads if line],
        insert_requests=requests * 2,
    )

    def run_backfill(first_day: int):
        date_range = date(2022, 1, first_day), date(2022, 1, 6)
        return backfill.backfill_daily_backups(
            spark, input_dir, str(tmp_path / "out"), *date_range
        )

    def get_expected_ids(day: int) -> list[int]:
        cutoff_hour = 24 * day - 16
        valid_loads = [
            (hour, [job_id] if line else [])
            for job_id, hour, line in loads
            if hour <= cutoff_hour and job_id != 4
        ]
        last_load_hour, loaded_ids = max(valid_loads, default=(-99, []))
        return sorted(
            loaded_ids
            + [
                job_id
                for job_id, hour in inserts
                if last_load_hour <= hour <= cutoff_hour
            ]
        )

    with pytest.raises(Interrupted), interrupted_after(5):
        run_backfill(first_day=3)
    run_backfill(first_day=3)
    audit_rows = run_backfill(first_day=1).orderBy("stamp").collect()

    backups = BackupFolder(spark, str(tmp_path / "out"))
    daily_ids = list(map(get_expected_ids, range(1, 7)))
    jobs_audit_rows = [row for row in audit_rows if row.table_name == "jobs"]
    assert len(audit_rows) == 18 and all(row.objects > 0 for row in audit_rows)
    assert {row.stamp for row in audit_rows if row.is_latest} == {"20220106"}
    for i, (row, ids) in enumerate(zip(jobs_audit_rows, daily_ids, strict=True)):
        assert (
            sorted(job.id for job in backups.snapshot(JOBS, row.stamp).read().collect())
            == ids
        )
        assert (row.row_count, row.status) == (len(ids), "ok" if ids else "empty")
        assert row.row_change == (len(ids) - len(daily_ids[i - 1]) if i else None)
        assert row.same_as == jobs_audit_rows[daily_ids.index(ids)].stamp
