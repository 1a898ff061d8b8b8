from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from rosterlake.sources.folders import ConcurrentWriteError, Folder
from rosterlake.sources.tables import KeyedTable, PartitionedTable, Table
from tests.support import to_multiset, create_df


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "a table [with] {odd} 100% name"))


def ids(*values: int):
    return create_df("id bigint", [(value,) for value in values])


def read_sorted_ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_append_replace_and_truncate(folder):
    table = Table(folder, "id bigint")
    assert read_sorted_ids(table) == []

    assert [table.append(ids(1, 2)), table.append(ids(2))] == [2, 1]
    assert read_sorted_ids(table) == [1, 2, 2]

    table.replace(table.read().distinct())
    assert read_sorted_ids(table) == [1, 2]

    table.truncate()
    assert read_sorted_ids(table) == []


def test_named_batch_writes_are_idempotent_even_after_replace(folder):
    table = Table(folder, "id bigint")
    table.append(ids(1), "first")
    table.replace(ids(2), "second")

    assert [table.append(ids(3), "first"), table.replace(ids(4), "second")] == [0, 0]
    assert read_sorted_ids(table) == [2]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, folder, write):
    table = Table(folder, "id bigint")
    table.append(ids(1))
    failing_df = spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 99).isNull())

    with pytest.raises((PySparkException, Py4JJavaError)):
        write(table, failing_df)

    assert read_sorted_ids(table) == [1]


def test_read_snapshot_is_isolated_from_later_writes(folder):
    table = Table(folder, "id bigint")
    table.append(ids(1))
    snapshot_df = table.read()

    table.append(ids(2))
    table.replace(ids(3))

    assert snapshot_df.collect() == [(1,)]


def test_publish_to_existing_folder_raises_concurrent_write_error(folder):
    for name in ("first", "second"):
        (folder / name).create()
    (folder / "first").publish_as(folder / "target")

    with pytest.raises(ConcurrentWriteError):
        (folder / "second").publish_as(folder / "target")


def test_rejects_path_traversal_in_batch_name(folder):
    with pytest.raises(ValueError, match="batch name"):
        Table(folder).append(ids(1), "../elsewhere")


def test_replace_overwrites_selected_partitions_or_whole_table(folder):
    schema = "id bigint, year int"
    table = PartitionedTable(folder, schema, "year")
    table.replace(create_df(schema, [(1, 2019), (2, 2020), (3, 2021)]))

    table.replace(create_df(schema, [(4, 2021), (5, 2019)]), only=[2020, 2021])
    assert to_multiset(table.read()) == to_multiset([(1, 2019), (4, 2021)])

    table.replace(create_df(schema, [(6, 2018)]))
    assert table.read().collect() == [(6, 2018)]


def test_upsert_keeps_latest_row_per_key_after_replay_and_compaction(folder):
    schema = "key string, value int"
    table = KeyedTable(folder, schema, ["key"], max_batches=2)

    for revision, rows in enumerate(
        [[("a", 1), (None, 1)], [("a", 2)], [(None, 3)], [("b", 4)]]
    ):
        table.upsert(create_df(schema, rows), revision)
    table.upsert(create_df(schema, [("a", 99)]), 1)

    assert to_multiset(table.read()) == to_multiset([("a", 2), (None, 3), ("b", 4)])
