from __future__ import annotations

import json
import os

import pytest

from rosterlake.cli import main
from rosterlake.model import JOBS
from rosterlake.sources.warehouse import Warehouse
from tests.support import record


@pytest.fixture
def run(tmp_path, capsys):
    """Run a CLI command with `@` expanded to a temp directory; return its exit code and output."""

    def run_command(command: str) -> tuple[int, str]:
        exit_code = main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_load_insert_backup_and_restore_end_to_end(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "departments.csv").write_text("1;Sales\n")
    (tmp_path / "jobs.csv").write_text("1;Dev\n2;Lead\n")
    (tmp_path / "body.json").write_text(
        json.dumps({"employees": [record(1), record("x")]}, indent=1)
    )

    assert run("setup @hr --database cli_hr") == (0, "cli_hr is set up\n")
    assert run("load @hr @ jobs.csv jobs --database cli_hr") == (
        0,
        "loaded 2 rows into jobs\n",
    )
    assert "loaded" in run("watch @hr @in --database cli_hr")[1]
    assert run("watch @hr @in --database cli_hr")[1].count("departments.csv") == 1
    assert "failed" in run("insert @hr @body.json --database cli_hr")[1]
    assert "20240101" in run("backup @hr @backups --run-date 2024-01-01")[1]
    assert (
        "jobs_20240102"
        in run("backup @hr @backups --table jobs --run-date 2024-01-02")[1]
    )
    assert (
        "restored 1 rows"
        in run("restore @hr @backups hired_employees --database cli_hr")[1]
    )
    assert "csv/jobs" in run("export @hr jobs @csv")[1]
    assert run("report @hr per-quarter --strict --result @report") == (0, "")

    expected = [("Sales", "Dev", 2, 0, 0, 0)]
    assert spark.read.parquet(str(tmp_path / "report")).collect() == expected
    assert spark.table("cli_hr.employees_hired_per_quarter").collect() == expected


def test_serve_backup_audit_and_recover_end_to_end(spark, run, tmp_path):
    def write_file(path: str, text: str, mtime: int) -> None:
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(text)
        os.utime(tmp_path / path, (mtime, mtime))

    def read_job_ids(warehouse_dir: str) -> list[int]:
        jobs_df = Warehouse(spark, str(tmp_path / warehouse_dir)).live(JOBS).read()
        return sorted(row.id for row in jobs_df.collect())

    def write_request(job_id: int) -> None:
        write_file(
            f"bodies/{job_id}.json",
            json.dumps({"jobs": [{"id": job_id, "job": "J"}]}),
            job_id,
        )

    write_file("files/jobs.csv", "1;Dev", 10)
    write_file("bodies/empty.json", "", 10)
    write_request(15)
    write_request(25)
    assert "|   400|invalid|" in run("serve @hr @files @bodies")[1]
    assert read_job_ids("hr") == [1, 15, 25]

    write_file("files/jobs.csv", "", 20)
    write_request(19)
    run("serve @hr @files @bodies")
    assert read_job_ids("hr") == [25]

    run("backup @hr @backups")
    write_request(30)
    assert run("audit @backups")[1].count("true") == 3
    assert run("recover @new @backups @bodies")[0] == 0
    assert read_job_ids("new") == [25, 30]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("load @hr @ staff.csv jobs", "staff.csv names none of the tables"),
        ("load @hr @ jobs.csv jobs", "jobs.csv does not exist"),
        ("backup @hr @backups", "there is no warehouse"),
        ("restore @hr @backups jobs", "jobs has no backup"),
        ("recover @hr @backups @", "no consistent backup"),
        ("run table_profile @ --year 2020", "table_profile takes no year"),
        ("setup @hr", "setup needs --database"),
    ],
)
def test_invalid_command_fails_with_error_message(run, line, message):
    exit_code, output = run(line)

    assert exit_code == 1 and message in output


def test_jobs_are_listed_and_run_by_name(run, small_dir):
    assert "find_latest_backup: Find each table's" in run("jobs")[1]
    assert (
        "|hired|"
        in run(f"run departments_above_average_hires {small_dir} --year 2020")[1]
    )
