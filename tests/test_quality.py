"""Tests for the tables that repair jobs write in addition to their returned results."""

from __future__ import annotations

from collections import Counter

import pytest

from rosterlake.model import EMPLOYEES, ENTITIES, unstack_table
from rosterlake.operators import reports
from rosterlake.plans import quality
from tests.odd_inputs import EDGE_CASE_INPUTS
from tests.support import to_multiset, write_input_files, run_with_simulated_crashes


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    return write_input_files(tmp_path_factory.mktemp("odd"), **EDGE_CASE_INPUTS)


def test_clean_and_quarantined_rows_reconcile_with_input(spark, inputs, warehouse):
    invalid_df = quality.validate_loaded_tables(spark, inputs, warehouse.folder.path)

    for entity in ENTITIES:
        clean_df = warehouse.table(f"clean_{entity.name}").read()
        assert to_multiset(clean_df) + to_multiset(
            unstack_table(invalid_df, entity)
        ) == to_multiset(EDGE_CASE_INPUTS[entity.name])


def test_deduplicated_and_removed_rows_reconcile_with_input_despite_crashes(
    spark, inputs, warehouse
):
    deduplicated_df = run_with_simulated_crashes(
        lambda: quality.dedupe_employees(spark, inputs, warehouse.folder.path)
    )

    removed_counts = Counter()
    for *row, count in warehouse.table("removed_employees").read().collect():
        removed_counts[tuple(row)] += count
    assert to_multiset(
        deduplicated_df.select(*EMPLOYEES.columns)
    ) + removed_counts == to_multiset(EDGE_CASE_INPUTS["hired_employees"])


def test_strict_reports_succeed_on_normalized_datetimes(spark, inputs, warehouse):
    quality.normalize_datetimes(spark, inputs, warehouse.folder.path)

    repaired_df = reports.hires(
        warehouse.table("repaired_employees").read(), strict=True
    )
    assert (10, "2021-01-04T00:30:00Z") in to_multiset(
        repaired_df.select("id", "datetime")
    )
    assert to_multiset(
        warehouse.table("invalid_times").read().select("id")
    ) == to_multiset([(11,), (12,), (13,)])


def test_conform_job_ids_keeps_one_row_per_canonical_id(spark, inputs, warehouse):
    quality.conform_job_ids(spark, inputs, warehouse.folder.path)

    mapping_df = warehouse.table("job_id_mapping").read().select("old_job_id", "job_id")
    assert dict(mapping_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}
    jobs_df = warehouse.table("conformed_jobs").read()
    assert to_multiset(jobs_df) == to_multiset(
        [(1, "Dev"), (3, "Chief"), (4, None), (5, " ")]
    )
