"""End-to-end tests for every job: reference SQL parity, empty inputs and idempotent reruns."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rosterlake import duckdb_sql
from rosterlake.jobs import discover_jobs, parameters
from tests.odd_inputs import EDGE_CASE_INPUTS
from tests.support import assert_matches_sql, to_multiset, write_input_files

JOBS = discover_jobs()
SQL_STATEMENTS = duckdb_sql.load_statements()

# Excluded from rerun comparisons because they describe the run rather than the resulting tables.
RUN_DEPENDENT_COLUMNS = {
    "backup_all_tables": "location",
    "csv_merge_load": "action",
    "dedupe_employees": "row_count",
    "insert_upsert_tables": "action",
}


def check(spark, name: str, input_dir: str, output_dir: str | None) -> None:
    """Compare a job with its reference SQL. If it uses `output_dir`, rerun to check idempotency."""
    job = JOBS[name]
    options = (
        {"output_dir": output_dir}
        if output_dir and "output_dir" in parameters(job)
        else {}
    )
    result_df = job(spark, input_dir, **options)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, name, input_dir)
    else:
        result_df.collect()
    if options:
        stable_columns = [
            column
            for column in result_df.columns
            if column != RUN_DEPENDENT_COLUMNS.get(name)
        ]
        assert to_multiset(
            job(spark, input_dir, **options).select(stable_columns)
        ) == to_multiset(result_df.select(stable_columns))


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, tmp_path_factory):
    """Run all selected checks concurrently, since a single check leaves most cores idle."""
    input_dirs = {
        "sample": sample_dir,
        "odd": write_input_files(tmp_path_factory.mktemp("odd"), **EDGE_CASE_INPUTS),
        "empty": write_input_files(tmp_path_factory.mktemp("empty")),
    }
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if getattr(item, "function", None) is test_job:
            name = item.callspec.params["name"]
            inputs = item.callspec.params["inputs"]
            output_dir = str(tmp_path_factory.mktemp(name)) if inputs == "odd" else None
            futures[name, inputs] = pool.submit(
                check, spark, name, input_dirs[inputs], output_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("inputs", ["sample", "odd", "empty"])
def test_job(checks, name, inputs):
    checks[name, inputs].result()


def test_every_sql_statement_has_matching_job():
    assert SQL_STATEMENTS.keys() <= JOBS.keys()


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()

    assert set(re.findall(r"^- `(\w+)`", jobs_doc, re.MULTILINE)) == JOBS.keys()
