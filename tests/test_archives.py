"""Tests for decoding archived Avro files. All files and their corruption are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from rosterlake.model import EMPLOYEES
from rosterlake.plans import restore
from rosterlake.sources.archives import decode_archives
from rosterlake.sources.backups import AVRO
from tests.avro_writer import (
    EMPLOYEE_FIELDS,
    SYNC,
    build_container,
    long,
    length_prefixed,
)
from tests.support import (
    query_duckdb,
    at,
    to_multiset,
    write_input_files,
    employee,
    create_df,
)

CORRUPT_ROW = (0, None, None, None, None, None, True)


def restored(spark, input_dir, files: dict[str, bytes]):
    archives = [(name, at(0), content) for name, content in files.items()]
    return to_multiset(
        restore.restore_avro_files(
            spark, write_input_files(input_dir, archive_files=archives)
        )
    )


def test_records_are_numbered_across_blocks_for_each_codec(spark, tmp_path):
    rows = [
        employee(-(2**63), "Zoë\n😀"),
        (None,) * 5,
        employee(2**63 - 1, ""),
        employee(0),
    ]
    files = {
        codec: build_container(rows[:1], [], rows[1:], codec=codec)
        for codec in ("null", "deflate")
    }

    assert restored(
        spark, tmp_path, files | {"no records": build_container()}
    ) == to_multiset(
        (name, record_number, *row, False)
        for name in files
        for record_number, row in enumerate(rows, 1)
    )


def test_matches_fields_by_name_and_skips_unknown_fields(spark, tmp_path):
    badge_schema = {"type": "fixed", "name": "hr.Badge", "size": 2}
    extra_fields = {
        "ID": ("int", long(9)),
        "rate": ("double", bytes(8)),
        "active": ({"type": "boolean"}, b"\x01"),
        "badge": (badge_schema, b"ab"),
        "spares": (
            {"type": "array", "items": "hr.Badge"},
            long(-2) + length_prefixed(b"cdef") + long(0),
        ),
        "notes": (
            {"type": "map", "values": "bytes"},
            long(1) + length_prefixed(b"k") * 2 + long(0),
        ),
    }
    fields = {"job_id": "long"} | {
        name: avro_type for name, (avro_type, _) in extra_fields.items()
    }
    fields["name"] = ["string", "null"]
    row = (
        long(4),
        *(value for _, value in extra_fields.values()),
        long(0) + length_prefixed(b"Ada"),
    )

    actual = restored(
        spark, tmp_path, {"evolved": build_container([row], fields=fields)}
    )

    assert actual == to_multiset([("evolved", 1, None, "Ada", None, None, 4, False)])


def test_corrupt_file_yields_only_a_marker_row(spark, tmp_path):
    header = build_container()
    one_block = build_container([employee(1)])
    two_blocks = build_container([employee(1)], [employee(2)])
    truncated_sizes = set(range(len(two_blocks))) - {len(header), len(one_block)}
    files = {
        **{f"cut at {size}": two_blocks[:size] for size in truncated_sizes},
        "magic": b"Obj\x02" + two_blocks[4:],
        "last sync": two_blocks[:-1] + b"?",
        "codec": build_container(codec="snappy"),
        "id as text": build_container(
            fields=EMPLOYEE_FIELDS | {"id": ["null", "string"]}
        ),
        "id as int": build_container(fields=EMPLOYEE_FIELDS | {"id": "int"}),
        "unknown branch": build_container([employee(1)], [employee(long(2))]),
        "not utf-8": build_container([employee(1, long(1) + length_prefixed(b"\xff"))]),
        "bytes left over": build_container([(*employee(1), b"\x00")]),
        "too few records": one_block + long(2) + length_prefixed(bytes(5)) + SYNC,
        "not deflated": build_container(codec="deflate")
        + long(1)
        + length_prefixed(b"\xff\xff")
        + SYNC,
    }

    assert restored(spark, tmp_path, files) == to_multiset(
        (name, *CORRUPT_ROW) for name in files
    )


def test_decoding_valid_files_matches_spark_avro_reader(
    spark, sample_dir, warehouse, tmp_path
):
    restored_df = restore.restore_avro_files(spark, sample_dir, warehouse.folder.path)
    corrupt_names = {
        row.object_name for row in warehouse.table("damaged_archives").read().collect()
    }
    files = query_duckdb(sample_dir, "SELECT object_name, content FROM archive_files")
    for i, (name, content) in enumerate(files):
        if name not in corrupt_names:
            (tmp_path / f"{i}.avro").write_bytes(content)

    expected_df = spark.read.load(f"{tmp_path}/*.avro", AVRO, EMPLOYEES.schema)

    assert 0 < len(corrupt_names) < len(files) / 4
    assert to_multiset(
        restored_df.filter("NOT is_damaged").select(*EMPLOYEES.columns)
    ) == to_multiset(expected_df)
    assert {
        row.object_name for row in restored_df.filter("is_damaged").collect()
    } == corrupt_names


def test_small_batches_preserve_records_and_oversized_blocks_raise():
    rows = [employee(i, "x" * i) for i in range(300)]
    blocks = [rows[start : start + 30] for start in range(0, 300, 30)]
    archives_df = create_df(
        "archive_files", [("large", at(0), build_container(*blocks, codec="deflate"))]
    )

    actual_df = decode_archives(archives_df, EMPLOYEES, batch_bytes=100).drop(
        "object_name", "damage"
    )

    assert to_multiset(actual_df) == to_multiset(
        (record_number, *row) for record_number, row in enumerate(rows, 1)
    )
    with pytest.raises(PySparkException, match="max_block_bytes"):
        decode_archives(archives_df, EMPLOYEES, max_block_bytes=5000).collect()
