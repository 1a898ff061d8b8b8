"""Tests for loading and exporting CSV files. The malformed lines are synthetic."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql.functions import transform

from rosterlake.functions import csv_fields
from rosterlake.model import DEPARTMENTS, EMPLOYEES, JOBS
from rosterlake.operators.uploads import Uploads
from rosterlake.plans import loading
from rosterlake.runtime import materialize
from rosterlake.sources import raw_files
from rosterlake.streaming import ingest
from tests.support import (
    Interrupted,
    at,
    to_multiset,
    write_input_files,
    employee,
    evaluate_expression,
    create_df,
    interrupted_after,
    get_physical_plan,
    settings,
)


def reference_parse_line(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == ";" and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif character != '"' and state == "closed":
            return None
        else:
            fields[-1] += character
            state = {"start": "plain", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else [field or None for field in fields]


def test_split_fields_matches_reference_parser_on_all_short_lines():
    lines = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product(';"\\', repeat=size)
    ]

    parsed_fields = evaluate_expression(
        lambda line: transform(csv_fields.split_fields(line), csv_fields.field_text),
        lines,
    )

    assert parsed_fields == {line: reference_parse_line(line) for line in lines}


def test_parse_integer_accepts_only_ascii_integers_within_64_bits():
    valid_cases = {"+7": 7, "-0": 0, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    invalid_cases = [
        "",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e2",
        "1_0",
        "٣",
        "-",
        "+-1",
        "7L",
        str(2**63),
    ]

    values = evaluate_expression(
        csv_fields.parse_integer, [*valid_cases, *invalid_cases]
    )

    assert values == valid_cases | dict.fromkeys(invalid_cases)


def test_load_csv_overwrites_table_and_returns_row_count(warehouse, tmp_path):
    warehouse.seed({JOBS: create_df("jobs", [(9, "Old")])})
    (tmp_path / "jobs.csv").write_bytes('1;Dev\r\n\r\n2;"Zoë;""x"""\r\n;\r\n'.encode())

    assert loading.load_csv(warehouse, str(tmp_path), "jobs.csv", "jobs") == 3
    assert to_multiset(warehouse.live(JOBS).read()) == to_multiset(
        [(1, "Dev"), (2, 'Zoë;"x"'), (None, None)]
    )


def test_empty_file_truncates_table(warehouse, tmp_path):
    warehouse.seed({JOBS: create_df("jobs", [(9, "Old")])})
    (tmp_path / "jobs.csv").touch()

    assert loading.load_csv(warehouse, str(tmp_path), "jobs.csv", "jobs") == 0
    assert warehouse.live(JOBS).read().isEmpty()


@pytest.mark.parametrize(
    ("file_name", "text", "outcome"),
    [
        ("Jobs.csv", "1;Dev", "unknown_file"),
        ("jobs_of_departments.csv", "1;Dev", "wrong_table"),
        ("_jobs.csv", "1;Dev", "missing_file"),
        ("jobs.csv", "id;job\n1;Dev", "bad_rows"),
        ("jobs.csv", "1;Dev\n2;Lead;", "bad_rows"),
    ],
)
def test_rejected_file_leaves_table_unchanged(
    warehouse, tmp_path, file_name, text, outcome
):
    warehouse.seed({JOBS: create_df("jobs", [(9, "Old")])})
    (tmp_path / file_name).write_text(text)

    with pytest.raises(loading.LoadError, match=file_name) as exc_info:
        loading.load_csv(warehouse, str(tmp_path), file_name, "jobs")

    assert exc_info.value.outcome == outcome
    assert warehouse.live(JOBS).read().collect() == [(9, "Old")]


def test_csv_export_and_load_round_trip(warehouse, tmp_path):
    names = {"": None, "a\r\nb": "a  b"} | {
        name: name for name in ('"', ";", " x\\", '";' * 9999)
    }
    df = create_df(
        "hired_employees", [employee(-1, name) for name in names] + [(None,) * 5]
    )

    export = loading.export_csv(df, EMPLOYEES, str(tmp_path))
    export_path = os.path.relpath(export.location().path, tmp_path)
    loading.load_csv(warehouse, str(tmp_path), export_path, "hired_employees")

    expected = [employee(-1, name) for name in names.values()] + [(None,) * 5]
    assert to_multiset(warehouse.live(EMPLOYEES).read()) == to_multiset(expected)


def test_merge_quarantines_malformed_lines_and_lines_without_id(
    spark, warehouse, tmp_path
):
    input_dir = write_input_files(
        tmp_path,
        hired_employees=[employee(1), employee(1), employee(2)],
        upload_files=[(7, "hired_employees.csv", "hired_employees", at(0))],
        upload_lines=[
            (7, 1, "1;Old;;;"),
            (7, 2, "1;Last;;;"),
            (7, 3, ";Nobody;;;"),
            (7, 4, "2;"),
        ],
    )

    merged_df = loading.csv_merge_load(spark, input_dir, warehouse.folder.path)

    assert to_multiset(merged_df.select("id", "name", "action")) == to_multiset(
        [(1, "Last", "updated"), (2, "Ada", "kept")]
    )
    quarantine_df = warehouse.table("hired_employees_merge_quarantine").read()
    assert to_multiset(quarantine_df) == to_multiset(
        [(7, 3, ";Nobody;;;", "no_id"), (7, 4, "2;", "shape")]
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )

    with settings({"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = materialize(
            raw_files.read_lines(spark, [str(tmp_path / "long.csv")])
        )

    assert lines_df.select("split").distinct().count() > 3
    numbered_df = raw_files.number_lines(lines_df).select("line_no", "line")
    assert to_multiset(numbered_df) == to_multiset(
        (line_no, str(line_no)) for line_no in range(1, 3001)
    )


def test_folder_stream_keeps_latest_valid_file_per_table(warehouse, tmp_path):
    upload_dir = tmp_path / "jobs uploads"
    upload_dir.mkdir()

    def upload_and_ingest(*files: tuple[str, str, int]) -> None:
        for name, text, mtime in files:
            (upload_dir / name).write_text(text)
            os.utime(upload_dir / name, (mtime, mtime))
        ingest.start_csv_folder_loads(warehouse, str(upload_dir)).awaitTermination()

    upload_and_ingest(
        ("jobs [2].csv", "2;New", 2_000_000),
        ("departments.csv", "1;Sales", 1),
        ("x.csv", "1;X", 1),
    )
    upload_and_ingest(
        ("jobs-1.csv", "1;Late", 1), ("jobs-3.csv", "3;Good\nthree;Bad", 3_000_000)
    )

    assert warehouse.live(JOBS).read().collect() == [(2, "New")]
    assert warehouse.live(DEPARTMENTS).read().collect() == [(1, "Sales")]
    log_df = (
        loading.load_log(warehouse)
        .read()
        .select("file_name", "outcome", "first_bad_line")
    )
    assert sorted(log_df.collect()) == [
        ("departments.csv", "loaded", None),
        ("jobs [2].csv", "loaded", None),
        ("jobs-1.csv", "loaded", None),
        ("jobs-3.csv", "bad_rows", 2),
        ("x.csv", "unknown_file", None),
    ]


def test_running_folder_stream_reloads_overwritten_file(warehouse, tmp_path):
    upload_dir = tmp_path / "uploads é+%"
    upload_dir.mkdir()
    query = ingest.start_csv_folder_loads(warehouse, str(upload_dir), every="0 seconds")

    def upload_and_read(text: str) -> list:
        log = loading.load_log(warehouse)
        batch_count = len(log.batches())
        (tmp_path / "arriving").write_text(text)
        (tmp_path / "arriving").replace(upload_dir / "jobs.csv")
        assert any(
            query.awaitTermination(1) or len(log.batches()) > batch_count
            for _ in range(120)
        )
        return warehouse.live(JOBS).read().collect()

    try:
        assert [upload_and_read(text) for text in ("1;Old", "2;New", "")] == [
            [(1, "Old")],
            [(2, "New")],
            [],
        ]
    finally:
        query.stop()


def test_batch_filters_upload_lines_by_file_id():
    files_df = create_df(
        "upload_files", [(n, "jobs.csv", "jobs", at(n)) for n in (1, 9)]
    )
    lines_df = materialize(
        create_df("upload_lines", [(n, 1, f"{n};Dev") for n in (1, 5, 9)])
    )

    batch_uploads = loading._uploads_for_files(files_df, lines_df)

    assert "In(file_id, [1,9])" in get_physical_plan(batch_uploads.lines)


def test_transfer_records_altered_rows(warehouse, tmp_path):
    altered_rows = [(1, ""), (2, "two\nlines")]

    count = loading.transfer(
        create_df("jobs", [*altered_rows, (3, None)]), JOBS, str(tmp_path), warehouse
    )

    assert (count, to_multiset(warehouse.table("altered_jobs").read())) == (
        2,
        to_multiset(altered_rows),
    )


def test_sweep_folder_loads_multiple_batches_and_reloads_overwritten_files(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_files, "FILES_PER_BATCH", 2)
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for name, text in {
        "jobs.csv": "1;Old",
        "departments.csv": "1;Sales",
        "x.csv": "1;X",
    }.items():
        (upload_dir / name).write_text(text)
    loading.sweep_folder(warehouse, str(upload_dir))
    assert to_multiset(warehouse.stacked().select("label")) == to_multiset(
        [("Old",), ("Sales",)]
    )

    (upload_dir / "jobs.csv").write_text("2;New")
    (upload_dir / "departments.csv").write_text("")
    loading.sweep_folder(warehouse, str(upload_dir))
    assert warehouse.stacked().select("label").collect() == [("New",)]
    assert loading.load_log(warehouse).read().count() == 5


def test_retrying_interrupted_load_after_other_uploads_does_not_truncate_table(
    warehouse,
):
    def make_upload(file_id: int, table: str) -> Uploads:
        files_df = create_df(
            "upload_files", [(file_id, f"{table}.csv", table, at(file_id))]
        )
        return Uploads(files_df, create_df("upload_lines", [(file_id, 1, "1;Kept")]))

    with pytest.raises(Interrupted), interrupted_after(1):
        loading.load_uploads(warehouse, make_upload(1, "jobs"))
    loading.load_uploads(warehouse, make_upload(2, "departments"))
    loading.load_uploads(warehouse, make_upload(1, "jobs"))

    assert warehouse.live(JOBS).read().collect() == [(1, "Kept")]
