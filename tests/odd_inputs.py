"""Edge-case rows for a complete input directory. All names and data corruption are synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.avro_writer import build_container
from tests.support import HIRED_AT, at, employee, record, request

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
SECONDS_PER_DAY = 86_400

_EMPLOYEES = [
    *[employee(1)] * 3,
    employee(1, "Ada", job_id=None),
    employee(2, " ADA  "),
    employee(3, "Adam"),
    employee(4, "Ad😀"),
    employee(2, "Bo", datetime="2020-02-29T23:59:59Z", department_id=2, job_id=2),
    employee(5, "bo", datetime="2020-02-29T23:59:59Z", department_id=None),
    employee(6, 'semi;colon "quoted"\r\nback\\slash', department_id=5, job_id=3),
    employee(7, "", datetime="2021-12-31T23:59:59Z", department_id=5, job_id=2),
    employee(8, None, datetime="2021-01-01T00:00:00Z", department_id=99, job_id=-1),
    employee(
        9, "Skipped Hour", datetime="2021-03-14T02:30:00Z", department_id=6, job_id=4
    ),
    employee(10, "Week", datetime="2020-W53-7T23:30-01:00", department_id=3),
    employee(11, "No Such Day", datetime="2021-02-29T00:00:00Z"),
    employee(12, "Line End", datetime=HIRED_AT + "\n"),
    employee(13, "Year Zero", datetime="0000-01-01T00:00:00Z"),
    employee(14, "Calendar Gap", datetime="1582-10-10T12:00:00Z"),
    employee(15, "Unassigned", department_id=None, job_id=None),
    employee(16, "Nowhere To Go", datetime="1999-01-01T00:00:00Z", job_id=None),
    *[
        employee(
            SMALLEST, "First", datetime="0001-01-01T00:00:00Z", department_id=SMALLEST
        )
    ]
    * 5,
    employee(LARGEST, "Last", datetime="9999-12-31T23:59:59Z", job_id=LARGEST),
    *[employee(None, "No Id", department_id=4)] * 2,
    *[(None,) * 5] * 2,
]

_UPLOAD_FILES = {
    (9, "hired_employees.csv", "hired_employees", at(10)): [
        "1;Ada;;1;1",
        "1;Ada;;1;1",
        "50;;;;",
    ],
    (3, "jobs_of_hired_employees.csv", "hired_employees", at(SECONDS_PER_DAY)): [
        f'"1";"Ada";"{HIRED_AT}";"+1";"01"',
        "   ",
        f'{SMALLEST};"a;""b""";never;{LARGEST};',
        ";;;;",
    ],
    (4, "hired_employees.csv", "hired_employees", at(2 * SECONDS_PER_DAY)): [
        "id;name;datetime;department_id;job_id",
        '2;say "hi";\\;1;1',
        '3;"open;;;',
        f"{LARGEST + 1};;;;",
        "\t",
    ],
    (5, "departments.csv", "departments", at(0)): ["1;Sales"],
    (6, "departments.csv", "departments", at(0)): [],
    (7, "jobs.csv", "jobs", at(0)): ["1; Dev ", "", '2;""'],
    (8, "jobs.csv", None, at(5)): ["1;Lost"],
    (-1, "Jobs.csv", "jobs", at(6)): ["1;Lost"],
}

_REQUESTS = [
    *[
        request(
            1, hired_employees=[record(1), record(1)], employees=[record(1, name="B")]
        )
    ]
    * 2,
    request(
        2,
        1,
        employees=[
            record(20, job_id=1.5),
            record("x"),
            7,
            None,
            [],
            record(21, name=2),
        ],
    ),
    request(3, 1, employees=[record(20, department_id=70, Extra=None)], note="hello"),
    request(
        4, 59.999999, employees=[record(" 2_0.0 ", datetime="2021-W01", job_id=True)]
    ),
    request(
        5,
        SECONDS_PER_DAY,
        None,
        departments=[{"id": 70, "department": ""}],
        jobs=[{"id": 2**63}],
    ),
    request(
        6,
        SECONDS_PER_DAY,
        None,
        employees=[record(22, department_id=70), record(20)],
        jobs="none",
    ),
    request(
        7,
        9 * SECONDS_PER_DAY,
        employees=[record(LARGEST, datetime="0001-01-01T00:00:00Z")],
    ),
    *(
        request(request_id, seconds, None, jobs=[])
        for request_id, seconds in ((10, 0), (9, 600), (11, 1200.000001))
    ),
    (12, datetime(2021, 3, 14, 2, 30), "", None),
    (13, datetime(1969, 12, 31, 23, 59, 59, 1), "", "{}"),
    *(
        (14 + i, at(0), "HR", body)
        for i, body in enumerate(["", "[]", '{"jobs": [', "null"])
    ),
]

_BACKUP_OBJECTS = {
    (1, "hired_employees/hired_employees_20220101_0", 0): _EMPLOYEES[:8],
    (2, "hired_employees/hired_employees_20220102_0", SECONDS_PER_DAY): [],
    (3, "hired_employees/hired_employees_20220105_1", 4 * SECONDS_PER_DAY): _EMPLOYEES,
    (4, "hired_employees/hired_employees_20220104_0", 5 * SECONDS_PER_DAY): _EMPLOYEES[
        2:12
    ],
    (5, "hired_employees/hired_employees_20220104_001", 5 * SECONDS_PER_DAY + 9): [
        employee(60)
    ]
    * 2,
    (6, "hired_employees_old/hired_employees_old_20220199_0", 6 * SECONDS_PER_DAY): [
        employee(61)
    ],
    (7, "hired_employees/jobs_20220107_0", 7 * SECONDS_PER_DAY): [employee(62)],
    (8, "departments/departments_20220101_0", 0): [
        (1, "Sales"),
        (2, None),
        (None, "None"),
    ],
    (9, "departments/departments_20220105_0", 0): [
        (1, "sales"),
        (1, "sales"),
        (5, None),
    ],
    (10, "jobs/jobs_20220230_0", 40 * SECONDS_PER_DAY): [(1, "Dev")],
}


def _get_backup_rows(prefix: str) -> list[tuple]:
    return [
        (object_id, *row)
        for (object_id, name, _), rows in _BACKUP_OBJECTS.items()
        if name.startswith(prefix)
        for row in rows
    ]


EDGE_CASE_INPUTS = {
    "hired_employees": _EMPLOYEES,
    "departments": [
        (1, "Sales"),
        (2, "Eng"),
        (3, "Eng"),
        (5, "Ops"),
        (5, "Ops"),
        (5, "ops"),
    ]
    + [(4, ""), (6, None), (7, "Unused"), (None, "No Id"), (None, None)],
    "jobs": [(1, "Dev"), (2, " DEV "), (3, "Lead"), (3, "Chief"), (4, None), (5, " ")]
    + [(None, "Dev")],
    "upload_files": list(_UPLOAD_FILES),
    "upload_lines": [
        (file[0], line_number, line)
        for file, lines in (_UPLOAD_FILES | {(404,): ["1;Unlisted"]}).items()
        for line_number, line in enumerate(lines, 1)
    ],
    "insert_requests": _REQUESTS,
    "backup_objects": [
        (object_id, f"backups/{name}.avro", at(seconds))
        for object_id, name, seconds in _BACKUP_OBJECTS
    ],
    "backup_employees": _get_backup_rows("hired_employees") + [(404, *employee(63))],
    "backup_departments": _get_backup_rows("departments"),
    "backup_jobs": _get_backup_rows("jobs"),
    "restore_requests": [
        (request_id, table, at(seconds))
        for request_id, (table, seconds) in enumerate(
            [
                ("hired_employees", seconds)
                for seconds in (
                    -1,
                    0,
                    SECONDS_PER_DAY,
                    5 * SECONDS_PER_DAY,
                    8 * SECONDS_PER_DAY,
                    8 * SECONDS_PER_DAY,
                )
            ]
            + [
                (table, 9 * SECONDS_PER_DAY)
                for table in (None, "", "jobs", "hired_employees_old")
            ]
            + [("departments", 0)]
        )
    ],
    "archive_files": [
        ("sound", at(0), build_container(_EMPLOYEES, codec="deflate")),
        ("cut short", at(0), build_container(_EMPLOYEES)[:-1]),
        ("nothing", at(0), b""),
    ],
}
