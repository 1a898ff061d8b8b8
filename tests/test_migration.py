from __future__ import annotations

from rosterlake.model import EMPLOYEES
from rosterlake.plans import inserting, migration
from rosterlake.sources.backups import BackupFolder
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    to_multiset,
    run_with_simulated_crashes,
)


def test_migration_applies_changes_exactly_once_despite_repeated_crashes(
    spark, small_dir, warehouse
):
    reports_df = run_with_simulated_crashes(
        lambda: migration.migration_end_to_end(spark, small_dir, warehouse.folder.path)
    )

    assert_matches_sql(reports_df, "migration_end_to_end", small_dir)
    employees_table = warehouse.live(EMPLOYEES)
    snapshot = BackupFolder.within(warehouse.folder).latest(EMPLOYEES)
    assert list(employees_table.batches()) == ["restore-20220201"]
    assert to_multiset(employees_table.read()) == to_multiset(snapshot.rows)
    [(reject_count,)] = query_duckdb(
        small_dir, "SELECT count(errors) FROM judged_records"
    )
    assert inserting.reject_log(warehouse).read().count() == reject_count
