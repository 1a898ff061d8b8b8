from __future__ import annotations

from datetime import datetime

import pytest

from rosterlake.model import DEPARTMENTS, EMPLOYEES, JOBS
from rosterlake.operators import reports
from rosterlake.plans import repair
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.warehouse import Warehouse
from tests.support import (
    Interrupted,
    at,
    to_multiset,
    write_input_files,
    employee,
    create_df,
    interrupted_after,
)

OLD_HIRED_AT = "2018-12-31T23:59:59Z"


def make_dirty_tables() -> dict:
    employees = [
        employee(5),
        employee(3, " ADA", datetime="2021-03-01T10:00+01", job_id=2),
    ]
    employees += [employee(7, "Bo", datetime="never"), *[employee(None, "Cy")] * 2]
    return {
        EMPLOYEES: create_df("hired_employees", employees),
        DEPARTMENTS: create_df(
            "departments", [(1, "Sales"), (1, "sales"), (None, "Lost")]
        ),
        JOBS: create_df("jobs", [(1, "Dev"), (2, " dev"), (3, None)]),
    }


def test_each_repair_step_uses_previous_step_output(warehouse):
    release = repair.repair_tables(warehouse, make_dirty_tables())

    tables = release.live_tables()
    assert to_multiset(tables[EMPLOYEES]) == to_multiset(
        [employee(3, " ADA"), employee(7, "Bo", datetime=None), employee(None, "Cy")]
    )
    assert tables[DEPARTMENTS].collect() == [(1, "Sales")]
    assert to_multiset(tables[JOBS]) == to_multiset([(1, "Dev"), (3, None)])
    assert (5, 3, 2) in release.table("employee_crosswalk").read().collect()
    audit_dfs = [
        release.table(name).read() for name in ("removed_employees", "invalid_times")
    ]
    assert [to_multiset(df.select("name", "reason")) for df in audit_dfs] == [
        to_multiset([("Ada", "same_person"), ("Cy", "exact_copy")]),
        to_multiset([("Bo", "datetime_iso")]),
    ]
    strict_report_df = reports.hired_per_quarter(*tables.values(), strict=True)
    assert strict_report_df.collect() == [("Sales", "Dev", 2, 0, 0, 0)]
    assert to_multiset(
        reports.compare_quarterly_reports(make_dirty_tables(), tables)
    ) == to_multiset([(2021, 1, "Sales", "Dev", 3, 2), (2021, 1, "sales", "Dev", 3, 0)])


def test_interrupted_repair_does_not_publish_release(warehouse):
    with pytest.raises(Interrupted), interrupted_after(5):
        repair.repair_tables(warehouse, make_dirty_tables())

    with pytest.raises(FileNotFoundError):
        warehouse.release("repaired")


def test_ids_are_purged_consistently_across_live_table_and_backups(
    spark, warehouse, tmp_path
):
    expired_rows = [
        employee(1, datetime=None),
        employee(None, datetime="2019-01-01T00:30+01:00"),
    ]
    retained_rows = [
        employee(2, datetime=OLD_HIRED_AT),
        employee(3, datetime="?"),
        employee(None, datetime=None),
    ]
    prefix = "backups/hired_employees/hired_employees"
    objects = [
        (1, f"{prefix}_20220102_0.avro", at(0)),
        (2, f"{prefix}_20220101_0.avro", at(1)),
    ]
    input_dir = write_input_files(
        tmp_path,
        hired_employees=expired_rows + retained_rows,
        backup_objects=[*objects, (3, "stray", at(2))],
        backup_employees=[
            (2, *employee(1, datetime=OLD_HIRED_AT)),
            (3, *employee(2)),
            (99, *employee(1)),
        ],
    )

    remaining_rows = to_multiset(
        repair.purge_expired_hires(spark, input_dir, warehouse.folder.path)
    )

    assert remaining_rows == to_multiset(
        [(3, *employee(2)), *((None, *row) for row in retained_rows)]
    )
    release = warehouse.release("purged")
    assert dict(release.table("deleted_rows").read().collect()) == {None: 2, 2: 1, 3: 0}
    purged_inputs = Inputs(spark, release.folder.path)
    latest_snapshot = purged_inputs.backups([EMPLOYEES]).latest(EMPLOYEES)
    assert (latest_snapshot.stamp, latest_snapshot.rows.collect()) == ("20220101", [])
    rerun_release = repair.purge(
        Warehouse(spark),
        purged_inputs.employees(),
        purged_inputs.backups([EMPLOYEES]),
        datetime(2019, 1, 1),
    )
    assert rerun_release.table("deleted_rows").read().filter("deleted > 0").isEmpty()
