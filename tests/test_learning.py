"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import random
import string
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from rosterlake.operators import forecasting
from rosterlake.operators.reports import hires
from rosterlake.plans import learning
from rosterlake.sources.inputs import Inputs
from tests.support import (
    query_duckdb,
    to_multiset,
    write_input_files,
    employee,
    create_df,
)


def make_employees(count: int, seed: int, first_id: int = 0) -> list[tuple]:
    """Generate typical employee rows with synthetic names."""
    rng = random.Random(seed)

    def random_name() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 8))).title()

    def random_hire_time() -> str:
        timestamp = datetime(2020, 1, 1) + timedelta(seconds=rng.randrange(6 * 10**7))
        return f"{timestamp.isoformat()}Z"

    return [
        (
            first_id + n,
            f"{random_name()} {random_name()}",
            random_hire_time(),
            n % 5,
            n % 5 * 2 + n % 2,
        )
        for n in range(count)
    ]


def test_department_imputation_accuracy_is_comparable_to_baseline(
    spark, sample_dir, warehouse
):
    ((test_row_count, baseline_accuracy),) = query_duckdb(
        sample_dir,
        """
        WITH labelled AS (
            SELECT DISTINCT * FROM hires WHERE department_id IN (SELECT id FROM departments)
        ), counts AS (
            SELECT grouping(job_id) AS overall, job_id, department_id, count(*) AS n
            FROM labelled WHERE year < 2021 GROUP BY department_id, ROLLUP (job_id)
        ), best AS (
            SELECT overall, job_id, first(department_id ORDER BY n DESC, department_id) AS guess
            FROM counts GROUP BY ALL
        )
        SELECT count(*),
               avg((department_id = coalesce(guess, (SELECT guess FROM best WHERE overall)))::INT)
        FROM labelled
        LEFT JOIN best ON NOT overall AND best.job_id IS NOT DISTINCT FROM labelled.job_id
        WHERE year >= 2021
        """,
    )

    rows = learning.impute_department(
        spark, sample_dir, warehouse.folder.path
    ).collect()

    is_correct = [
        row.predicted_id == row.department_id for row in rows if row.usage == "test"
    ]
    assert np.mean(is_correct) >= baseline_accuracy - 0.02
    assert all(0 <= row.confidence <= 1 for row in rows)
    metrics = warehouse.table("department_model_accuracy").read().first()
    assert metrics == pytest.approx(
        (test_row_count, np.mean(is_correct), baseline_accuracy)
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    train_hired_at = "2020-03-01T00:00:00Z"
    train_rows = [
        employee(n, datetime=train_hired_at, department_id=1, job_id=1)
        for n in range(3)
    ]
    train_rows += [employee(3, datetime=train_hired_at, department_id=2, job_id=None)]
    test_rows = [
        employee(n, department_id=3, job_id=job)
        for n in range(9)
        for job in (1, None, 7)
    ]
    departments = [(department_id, "listed") for department_id in (1, 2, 3)]
    input_dir = write_input_files(
        tmp_path, hired_employees=train_rows + test_rows, departments=departments
    )

    predictions_df = learning.impute_department(spark, input_dir).select(
        "job_id", "predicted_id"
    )

    assert to_multiset(predictions_df) == to_multiset([(1, 1), (None, 2), (7, 1)] * 9)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir, warehouse):
    counts = query_duckdb(
        sample_dir,
        "SELECT department_id, q, count(*) FILTER (year = 2021 AND quarter = q), "
        "count(*) FILTER (year = 2020 AND quarter = q) "
        "FROM (SELECT *, unnest([1, 2, 3, 4]) AS q FROM hires) WHERE department_id IS NOT NULL "
        "GROUP BY ALL HAVING bool_or(year BETWEEN 2018 AND 2020)",
    )

    rows = learning.forecast_department_hires(
        spark, sample_dir, warehouse.folder.path
    ).collect()

    assert to_multiset(row[:4] for row in rows) == to_multiset(counts)
    errors = [
        sum(abs(row[column] - row.actual) for row in rows)
        for column in ("forecast", "baseline")
    ]
    assert errors[0] <= 0.9 * errors[1]
    assert list(warehouse.table("forecast_errors").read().first()) == pytest.approx(
        errors
    )


def test_target_year_does_not_leak_into_forecast(spark, small_dir):
    hires_df = hires(Inputs(spark, small_dir).employees())

    with_future_df, without_future_df = (
        forecasting.forecast_quarters(df, 2021).drop("actual")
        for df in (hires_df, hires_df.filter(col("year") < 2021))
    )

    assert to_multiset(with_future_df) == to_multiset(without_future_df)


def test_departments_are_assigned_to_nearest_centroid(spark, sample_dir):
    counts = query_duckdb(
        sample_dir,
        "SELECT department_id, dense_rank() OVER (ORDER BY job_id) - 1, count(*) "
        "FROM hired_employees "
        "WHERE department_id IN (SELECT id FROM departments) AND job_id IN (SELECT id FROM jobs) "
        "GROUP BY department_id, job_id",
    )
    hire_counts = defaultdict(lambda: np.zeros(len(counts)))
    for department_id, job_index, count in counts:
        hire_counts[department_id][job_index] = count
    profiles = {
        department_id: vector / vector.sum()
        for department_id, vector in hire_counts.items()
    }

    rows = learning.cluster_departments(spark, sample_dir).collect()

    clusters = defaultdict(list)
    for row in rows:
        clusters[row.cluster_id].append(row.department_id)
    centroids = {
        cluster_id: np.mean([profiles[n] for n in members], axis=0)
        for cluster_id, members in clusters.items()
    }
    assert {row.department_id: row.hires for row in rows} == {
        n: vector.sum() for n, vector in hire_counts.items()
    }
    assert len(clusters) == 6 and all(
        cluster_id == min(members) for cluster_id, members in clusters.items()
    )
    for row in rows:
        distances = {
            n: np.linalg.norm(profiles[row.department_id] - centroid)
            for n, centroid in centroids.items()
        }
        assert row.distance == pytest.approx(distances[row.cluster_id], abs=1e-7)
        assert row.distance <= min(distances.values()) + 1e-6


def test_departments_with_equal_profiles_share_a_cluster(spark, tmp_path):
    jobs_by_department = {
        1: [1, 2, 2],
        2: [1, 2, 2] * 3,
        3: [1],
        4: [1, 1, 99],
        99: [2],
    }
    rows = [
        employee(1, department_id=n, job_id=job)
        for n, jobs in jobs_by_department.items()
        for job in jobs
    ]
    dimension_rows = [(n, "listed") for n in (1, 1, 2, 3, 4)]
    input_dir = write_input_files(
        tmp_path, hired_employees=rows, departments=dimension_rows, jobs=dimension_rows
    )

    clusters_df = learning.cluster_departments(spark, input_dir)

    assert sorted(clusters_df.collect()) == [
        (1, 3, 1, 0),
        (2, 9, 1, 0),
        (3, 1, 3, 0),
        (4, 2, 3, 0),
    ]


def test_linkage_matches_reposted_employees_without_false_positives(warehouse):
    live_rows = make_employees(1000, seed=5)

    def add_noise(row: tuple) -> tuple:
        """Add a name typo for every fifth employee and change the job for every seventh."""
        emp_id, name, hired_at, department, job = row
        return (
            emp_id,
            name + "x" * (emp_id % 5 == 0),
            hired_at,
            department,
            job + (emp_id % 7 == 0),
        )

    known_rows = [add_noise(row) for row in live_rows[:400]]
    reposted_rows = [(row[0] + 5000, *add_noise(row)[1:]) for row in live_rows[400:600]]
    unrelated_rows = make_employees(200, seed=6, first_id=9000)
    same_name_rows = [
        (row[0] + 7000, row[1], "2019-01-01", 77, 77) for row in live_rows[600:650]
    ]
    posted_df = create_df(
        "hired_employees", known_rows + reposted_rows + unrelated_rows + same_name_rows
    )

    links_df = learning.link_posted_employees(
        warehouse, posted_df, create_df("hired_employees", live_rows * 2)
    )

    assert to_multiset(links_df.select("posted_id", "live_id")) == to_multiset(
        (row[0], row[0] - 5000) for row in reposted_rows
    )
    weights = {
        row[:2]: row.weight
        for row in warehouse.table("linkage_weights").read().collect()
    }
    assert weights["name", "equal"] > weights["department", "equal"] > 0
    assert weights["job", "different"] < 0


def test_linkage_matches_changed_names_but_ignores_common_hire_times(warehouse):
    live_rows = make_employees(3000, seed=5)
    cohorts = {
        "1970-01-01T00:00:00Z": live_rows[2000:2100],
        "2021-09-01T08:00:00Z": live_rows[2100:2130],
    }
    cohort_rows = [
        (*row[:2], hired_at, 1, 2) for hired_at, rows in cohorts.items() for row in rows
    ]
    live_rows[2000:2130] = cohort_rows

    def append_surname(row: tuple, id_offset: int) -> tuple:
        return row[0] + id_offset, f"{row[1]}-Zheruskask", *row[2:]

    known_rows = live_rows[:300] + [
        append_surname(row, 0) for row in live_rows[300:310]
    ]
    reposted_rows = [append_surname(row, 5000) for row in live_rows[400:420]]
    unrelated_rows = [
        (row[0] + 7000, f"{row[1].split()[0]} Stranger", *row[2:])
        for row in cohort_rows
    ]
    posted_df = create_df(
        "hired_employees", known_rows + reposted_rows + unrelated_rows
    )

    links_df = learning.link_posted_employees(
        warehouse, posted_df, create_df("hired_employees", live_rows)
    )

    assert to_multiset(
        links_df.select("posted_id", "live_id", "name_agreement")
    ) == to_multiset((row[0], row[0] - 5000, "shared_word") for row in reposted_rows)


def test_injected_anomalies_score_above_all_normal_rows(spark, tmp_path):
    normal_rows = make_employees(2000, seed=7)
    normal_rows[0] = (0, "Anna Maria O'Neil-Berg", *normal_rows[0][2:])
    base_rows = make_employees(100, seed=8, first_id=5000)
    anomalies_by_reason = {
        "odd_name_shape": [(5000, "asdf_123456", *base_rows[0][2:])],
        "rare_year": [(*base_rows[1][:2], "2099-01-01T00:00:00Z", *base_rows[1][3:])],
        "rare_job_for_department": [(*base_rows[2][:4], 9)],
        "unlisted_department": [(*base_rows[3][:3], 99, 1)],
        "repeated_time": [
            (*row[:2], "2021-01-01T00:00:00Z", *row[3:]) for row in base_rows[10:50]
        ],
        "repeated_name": [(row[0], "Test Person", *row[2:]) for row in base_rows[50:]],
    }
    dimension_rows = [(n, "listed") for n in range(10)]
    rows = [
        *normal_rows,
        *sum(anomalies_by_reason.values(), []),
        employee(None),
        employee(-1, datetime="never"),
    ]
    input_dir = write_input_files(
        tmp_path, hired_employees=rows, departments=dimension_rows, jobs=dimension_rows
    )

    scored_rows = learning.unusual_record_scores(spark, input_dir).collect()

    assert len(scored_rows) == len(rows) - 2
    assert {row.id: row.reasons for row in scored_rows if row.score > 0} == {
        row[0]: reason
        for reason, anomalies in anomalies_by_reason.items()
        for row in anomalies
    }
