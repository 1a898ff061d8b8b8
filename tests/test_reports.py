from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from rosterlake.model import DEPARTMENTS, EMPLOYEES, JOBS
from rosterlake.operators import reports, trends
from rosterlake.plans import dataset, reporting
from rosterlake.runtime import materialize
from rosterlake.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    to_multiset,
    write_input_files,
    run_with_simulated_crashes,
    employee,
    create_df,
    get_physical_plan,
    record,
    request,
    settings,
    get_shuffle_metrics,
)

HIRES = [
    (1, "a", "2021-01-01T00:00:00Z", 1, 1),
    (2, "b", "2021-03-31T23:59:59Z", 1, 1),
    (3, "c", "2021-04-01T00:00:00Z", 1, 1),
    (4, "d", "2021-12-31T23:59:59Z", 1, 2),
    (5, "e", "2020-12-31T23:59:59Z", 1, 1),
    (6, "f", "2022-01-01T00:00:00Z", 1, 1),
    (7, "g", "2021-07-01T00:00:00Z", 2, 1),
    (8, "h", "2021-07-02T00:00:00Z", 3, 1),
    (9, "i", "2021-07-02T00:00:00Z", None, 1),
    (10, "j", "2021-07-02T00:00:00Z", 99, 1),
    (11, "k", "2021-07-02T00:00:00Z", 2, None),
    (12, "l", "2021-07-02T00:00:00Z", 2, 77),
    (13, "m", None, 1, 1),
    (None, "n", "2021-10-01T00:00:00Z", 4, 1),
    (14, "o", "2021-10-01T00:00:00Z", 5, 2),
    (15, "p", "2021-10-01T00:00:00Z", 5, 2),
    (16, "q", "2021-10-02T00:00:00Z", 5, 1),
]
EXPECTED_PER_QUARTER = [
    ("Eng", "Dev", 0, 0, 2, 0),
    ("Legal", "Dev", 0, 0, 0, 1),
    ("Ops", "Dev", 0, 0, 0, 2),
    ("Ops", "Lead", 0, 0, 0, 4),
    ("Sales", "Dev", 2, 1, 0, 0),
    ("Sales", "Lead", 0, 0, 0, 1),
]
EXPECTED_ABOVE_AVERAGE = [(5, "Ops", 6), (1, "Sales", 4), (2, "Eng", 3)]


def tables(*extra_hires: tuple) -> dict:
    departments = [
        (1, "Sales"),
        (2, "Eng"),
        (3, "Eng"),
        (4, "Legal"),
        (5, "Ops"),
        (5, "Ops"),
    ]
    return {
        EMPLOYEES: create_df("hired_employees", [*HIRES, *extra_hires]),
        DEPARTMENTS: create_df("departments", [*departments, (6, "Empty")]),
        JOBS: create_df("jobs", [(1, "Dev"), (2, "Lead")]),
    }


def collect_reports(input_tables: dict, **options) -> tuple[list, list]:
    employees_df, departments_df, jobs_df = input_tables.values()
    return (
        reports.hired_per_quarter(
            employees_df, departments_df, jobs_df, **options
        ).collect(),
        reports.above_average_departments(
            employees_df, departments_df, **options
        ).collect(),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_reports_are_sorted_and_independent_of_session_time_zone(zone):
    with settings({"spark.sql.session.timeZone": zone}):
        assert collect_reports(tables()) == (
            EXPECTED_PER_QUARTER,
            EXPECTED_ABOVE_AVERAGE,
        )


def test_reports_filter_by_year_and_average_threshold_is_exclusive():
    assert collect_reports(tables(), year=2020) == ([("Sales", "Dev", 0, 0, 0, 1)], [])
    assert collect_reports(tables(), year=1900) == ([], [])


def test_strict_mode_accepts_null_timestamps():
    assert collect_reports(tables(), strict=True) == (
        EXPECTED_PER_QUARTER,
        EXPECTED_ABOVE_AVERAGE,
    )


@pytest.mark.parametrize(
    "job",
    [reporting.employees_hired_per_quarter, reporting.departments_above_average_hires],
)
def test_strict_mode_fails_on_unparseable_timestamp_in_any_row(spark, tmp_path, job):
    invalid_row = employee(20, datetime="2019-11-07", department_id=None, job_id=None)
    input_dir = write_input_files(
        tmp_path,
        hired_employees=[*HIRES, invalid_row],
        departments=[(1, "Ops")],
        jobs=[(1, "Dev")],
    )

    assert job(spark, input_dir).collect()
    with pytest.raises(SparkRuntimeException, match="unreadable hire time: 2019-11-07"):
        job(spark, input_dir, strict=True).collect()


@pytest.mark.parametrize(
    "job",
    [reporting.employees_hired_per_quarter, reporting.departments_above_average_hires],
)
def test_report_scans_once_with_year_pushdown_and_column_pruning(spark, small_dir, job):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(job(spark, small_dir))

    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "datetime" in line
    ]
    assert "StringStartsWith(datetime,2021-)" in scan
    assert "name:string" not in scan


def test_views_reflect_later_writes_and_setup_is_idempotent(spark, warehouse):
    warehouse = warehouse.with_own_database()

    def read_views() -> tuple[list, ...]:
        return tuple(
            spark.table(f"{warehouse.database}.{name}").collect()
            for name in dataset.VIEWS
        )

    dataset.set_up(warehouse)
    assert read_views() == ([], [])

    for entity, df in tables().items():
        warehouse.live(entity).append(df)
    assert read_views() == (EXPECTED_PER_QUARTER, EXPECTED_ABOVE_AVERAGE)

    dataset.set_up(warehouse)
    assert read_views() == (EXPECTED_PER_QUARTER, EXPECTED_ABOVE_AVERAGE)

    warehouse.live(JOBS).truncate()
    assert read_views() == ([], EXPECTED_ABOVE_AVERAGE)


def test_publish_hires_overwrites_only_requested_year(warehouse):
    reporting.publish_hires(warehouse, tables())
    late_rows = [
        employee(30, datetime="2020-05-05T00:00:00Z"),
        employee(31),
        employee(32, datetime="?"),
    ]

    reporting.publish_hires(warehouse, tables(*late_rows), year=2020)

    year_counts_df = (
        reporting.hire_details_table(warehouse).read().groupBy("year").count()
    )
    assert dict(year_counts_df.collect()) == {2020: 2, 2021: 14, 2022: 1}
    assert to_multiset(
        warehouse.table("undated_hires").read().select("id")
    ) == to_multiset([(13,), (32,)])


def test_late_duplicate_and_interrupted_requests_are_counted_exactly_once(
    spark, tmp_path
):
    hires = [record(1), record(2, datetime="2020-12-01T00:00:00Z")]
    requests = [request(n, n % 2 * 32 * 86_400, employees=hires) for n in range(5)]
    input_dir = write_input_files(tmp_path, hired_employees=HIRES)

    for batch in (requests[:2], requests[1:3] * 2, requests):
        write_input_files(tmp_path, insert_requests=batch)
        counts_df = run_with_simulated_crashes(
            lambda: reporting.report_incremental_refresh(
                spark, input_dir, str(tmp_path / "out")
            )
        )
        assert_matches_sql(counts_df, "report_incremental_refresh", input_dir)


def make_random_hires() -> list[tuple]:
    rng = random.Random(6)
    timestamps = [
        "2020-02-01T00:00:00Z",
        "2021-02-01T00:00:00Z",
        "2021-11-01T00:00:00Z",
    ]
    choices = (
        [None, *range(40)],
        ["Ada"],
        timestamps,
        [None, 1, 2, 3],
        [None, 1, 2, 3, 4],
    )
    unallocatable_row = employee(1, department_id=None, job_id=9)
    return [tuple(map(rng.choice, choices)) for _ in range(90)] + [unallocatable_row]


def test_allocate_unassigned_matches_ten_reference_iterations():
    keys = [(int(row[2][:4]), *row[3:]) for row in make_random_hires()]
    known_counts = estimates = Counter(key for key in keys if None not in key)
    for _ in range(10):
        previous, estimates = estimates, Counter(known_counts)
        for key in (key for key in keys if None in key):
            cells = [
                cell
                for cell in known_counts
                if all(a in (None, b) for a, b in zip(key, cell))
            ]
            for cell in cells:
                estimates[cell] += previous[cell] / sum(
                    previous[other] for other in cells
                )

    result_df = trends.allocate_unassigned(
        reports.hires(create_df("hired_employees", make_random_hires()))
    )

    assert {row[:3]: row.estimate for row in result_df.collect()} == pytest.approx(
        dict(estimates)
    )


def test_allocate_unassigned_never_partitions_by_year_alone(monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(trends, "materialize", materialize_spy)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trends.allocate_unassigned(
            reports.hires(create_df("hired_employees", make_random_hires())), 1
        )

    assert plans and not re.search(
        r"Window|hashpartitioning\(year#\d+, \d+\)", "".join(plans)
    )


def test_rollup_subtotals_match_plain_group_by():
    groups = defaultdict(list)
    for employee_id, _, hired_at, *dimension_ids in make_random_hires():
        values = [(int(hired_at[5:7]) + 2) // 3, *dimension_ids]
        for level in range(8):
            group_key = [
                None if level & bit else value for bit, value in zip((4, 2, 1), values)
            ]
            groups[int(hired_at[:4]), level, *group_key].append(employee_id)

    result_df = trends.rollup(
        reports.hires(create_df("hired_employees", make_random_hires()))
    )

    expected = [(*key, len(ids), len(set(ids) - {None})) for key, ids in groups.items()]
    assert to_multiset(result_df) == to_multiset(expected)


def test_rollup_shuffles_rows_once_and_preaggregates_hot_ids():
    ids = [*range(2000), *[7, None] * 2000]

    result_df = trends.rollup(
        reports.hires(create_df("hired_employees", map(employee, ids)))
    )

    assert sum(get_shuffle_metrics(result_df, "shuffleRecordsWritten")) < 2200
    assert to_multiset(result_df.select("hires", "employees")) == {(6000, 2000): 8}


@pytest.mark.parametrize("copies", [0, 1, 2, 500])
def test_rollup_is_exact_for_null_duplicate_and_hot_ids(spark, tmp_path, copies):
    repeated_rows = [
        employee(1),
        employee(2),
        employee(2, job_id=None),
        employee(2, datetime="2020-12-31T23:59:59Z"),
        employee(3, department_id=None, job_id=None),
        employee(4, department_id=None),
        employee(4, department_id=None, datetime="2021-04-01T00:00:00Z"),
        employee(5, datetime=None),
        employee(None),
        employee(None, department_id=2),
    ]
    other_rows = [
        employee(n // 3 + 10, department_id=n % 30 // 20) for n in range(copies * 3)
    ]
    input_dir = write_input_files(
        tmp_path, hired_employees=repeated_rows * copies + other_rows
    )

    assert_matches_sql(
        reporting.hires_rollup(spark, input_dir), "hires_rollup", input_dir
    )


def test_coverage_reconciles_with_input_count_and_report_total(spark, sample_dir):
    coverage = reporting.report_coverage(spark, sample_dir).collect()

    report = reporting.employees_hired_per_quarter(spark, sample_dir).collect()
    assert sum(row.report_count for row in coverage) == sum(
        sum(row[2:]) for row in report
    )
    assert (
        sum(row.row_count for row in coverage)
        == Inputs(spark, sample_dir).employees().count()
    )


def test_daily_count_equal_to_threshold_is_not_a_spike():
    # Alternating 1 and 3 gives a mean of 2 and a standard deviation of 1, so the threshold is 5.
    daily_counts = {
        department: [1, 3] * 14 + [last_count]
        for department, last_count in ((1, 5), (2, 6))
    }
    rows = [
        employee(
            1,
            datetime=f"{date(2021, 1, 1) + timedelta(day)}T12:00:00Z",
            department_id=department,
        )
        for department, counts in daily_counts.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]

    spikes_df = trends.detect_spikes(reports.hires(create_df("hired_employees", rows)))

    assert spikes_df.collect() == [(2, date(2021, 1, 29), 6, 2.0, 1.0)]
