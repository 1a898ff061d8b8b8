"""Load, validate, back up, restore and report on HR tables."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame

from rosterlake import jobs
from rosterlake.model import DEPARTMENTS, EMPLOYEES, JOBS, TABLE_NAMES, get_entity
from rosterlake.operators import reports, snapshots
from rosterlake.plans import backup, dataset, inserting, loading, restore
from rosterlake.runtime import get_session
from rosterlake.sources.backups import BackupFolder, FlatBackupFolder
from rosterlake.sources.raw_files import read_request_bodies
from rosterlake.sources.warehouse import Warehouse
from rosterlake.streaming import ingest

_ARGUMENTS = {
    "warehouse": {"help": "the folder that holds the tables"},
    "table": {"choices": TABLE_NAMES},
    "upload_dir": {"help": "the folder that receives the files"},
    "file_name": {"help": "a file or folder whose name mentions its table"},
    "bodies": {"help": "a JSON file, or a folder or pattern of them"},
    "request_dir": {
        "help": "the folder that receives JSON request bodies, one to a file"
    },
    "export_dir": {"help": "the folder to write below"},
    "backup_dir": {"help": "the folder that holds the snapshots"},
    "input_dir": {"help": "the folder that holds the input tables as Parquet"},
    "report": {"choices": ["per-quarter", "above-average"]},
    "job": {
        "choices": jobs.discover_jobs(),
        "metavar": "job",
        "help": "see the command `jobs`",
    },
    "--database": {"help": "the catalog database that mirrors the warehouse"},
    "--result": {
        "help": "write all rows to this new folder instead of showing the first"
    },
    "--output-dir": {
        "help": "where the job stores its tables; scratch space by default"
    },
    "--every": {"help": "keep polling at an interval such as '1 minute'"},
    "--caller": {"help": "the system that sent the bodies"},
    "--table": {"choices": TABLE_NAMES},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the date to stamp the snapshots with",
    },
    "--moment": {"type": datetime.fromisoformat, "help": "act as of this time, in UTC"},
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "earlier hires have expired, in UTC",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "the first day to write backups for",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "help": "the last day to write backups for",
    },
    "--mode": {"choices": get_args(restore.Mode), "default": "append"},
    "--flat": {
        "action": "store_true",
        "help": "read files named <table>_<stamp>_<n>.avro",
    },
    "--year": {"type": int, "help": "the year to report on"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a hire time that cannot be read",
    },
}

_JOB_OPTIONS = (
    "--output-dir --year --strict --run-date --moment --cutoff --first-day --last-day"
)


class CommandError(Exception):
    """Raised when a command cannot run with the given arguments."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    try:
        result = args.command(args)
    except (
        CommandError,
        loading.LoadError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        print(f"rosterlake: {error}", file=sys.stderr)
        return 1
    if isinstance(result, str):
        print(result)
    elif args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)
    return 0


def _load(args: Namespace) -> str:
    """Overwrite a table from a headerless, semicolon-delimited CSV file."""
    row_count = loading.load_csv(
        _open_warehouse(args), args.upload_dir, args.file_name, args.table
    )
    return f"loaded {row_count} rows into {args.table}"


def _watch(args: Namespace) -> DataFrame:
    """Load new or overwritten semicolon-delimited CSV files from a folder."""
    warehouse = _open_warehouse(args)
    ingest.start_csv_folder_loads(
        warehouse, args.upload_dir, args.every
    ).awaitTermination()
    return loading.load_log(warehouse).read()


def _serve(args: Namespace) -> DataFrame:
    """Process uploads from one folder and insert requests from another, in timestamp order."""
    warehouse = _open_warehouse(args)
    folders = args.upload_dir, args.request_dir
    ingest.start_folder_service(
        warehouse, *folders, every=args.every
    ).awaitTermination()
    return inserting.outcome_log(warehouse).read()


def _insert(args: Namespace) -> DataFrame:
    """Append valid records from JSON request bodies (one per file) and show the responses."""
    warehouse = _open_warehouse(args)
    requests = read_request_bodies(warehouse.spark, args.bodies, args.caller)
    return inserting.insert_requests(warehouse, requests)


def _export(args: Namespace) -> str:
    """Export a table as semicolon-delimited CSV files that can be reloaded."""
    entity = get_entity(args.table)
    df = _open_existing_warehouse(args).live(entity).read()
    return loading.export_csv(df, entity, args.export_dir).location().uri


def _backup(args: Namespace) -> DataFrame | str:
    """Write a dated Avro snapshot of one table, or consistent snapshots of all three."""
    warehouse = _open_existing_warehouse(args)
    backups = BackupFolder(warehouse.spark, args.backup_dir)
    if args.table:
        tables = warehouse.live_tables()
        return backup.export_table(tables, args.table, backups, args.run_date).location
    return backup.export_cut(
        inserting.consistent_cut(warehouse), backups, args.run_date
    )


def _restore(args: Namespace) -> str:
    """Restore a table from its most recently created snapshot."""
    warehouse = _open_warehouse(args)
    backups = (FlatBackupFolder if args.flat else BackupFolder)(
        warehouse.spark, args.backup_dir
    )
    result = restore.restore_table(
        warehouse, backups, args.table, args.mode, args.moment
    )
    if result.stamp is None:
        raise CommandError(f"{args.table} has no backup in {args.backup_dir}")
    return f"restored {result.rows_restored} rows of {args.table} from snapshot {result.stamp}"


def _recover(args: Namespace) -> DataFrame:
    """Restore the latest consistent backup into an empty warehouse and replay missing requests."""
    warehouse = _open_warehouse(args)
    backups = BackupFolder(warehouse.spark, args.backup_dir)
    requests = read_request_bodies(warehouse.spark, args.bodies)
    restore.recover(warehouse, backups, requests, args.run_date)
    return warehouse.stacked().groupBy("table_name").count()


def _audit(args: Namespace) -> DataFrame:
    """Describe every snapshot in a backup folder, including its retention reason."""
    listing = BackupFolder(get_session(), args.backup_dir).listing()
    join_keys = ["table_name", "stamp"]
    reasons = snapshots.plan_retention(listing, backup.RETENTION).select(
        *join_keys, "kept_as"
    )
    return (
        snapshots.describe_snapshots(listing)
        .join(reasons, join_keys)
        .orderBy(*join_keys)
    )


def _report(args: Namespace) -> DataFrame:
    """Show hires per quarter, or the departments with above-average hiring."""
    tables = _open_existing_warehouse(args).live_tables()
    employees = tables[EMPLOYEES]
    departments = tables[DEPARTMENTS]
    if args.report == "above-average":
        return reports.above_average_departments(
            employees, departments, args.year, args.strict
        )
    return reports.hired_per_quarter(
        employees, departments, tables[JOBS], args.year, args.strict
    )


def _setup(args: Namespace) -> str:
    """Register the tables and both report views in a catalog database."""
    if not args.database:
        raise CommandError("setup needs --database")
    dataset.set_up(_open_warehouse(args), args.year)
    return f"{args.database} is set up"


def _jobs(_: Namespace) -> str:
    """List the jobs that `run` accepts."""
    return "\n".join(
        f"{name}: {jobs.get_job_summary(job)}"
        for name, job in jobs.discover_jobs().items()
    )


def _run(args: Namespace) -> DataFrame:
    """Run a job over an input folder."""
    job = jobs.discover_jobs()[args.job]
    names = [
        option.removeprefix("--").replace("-", "_") for option in _JOB_OPTIONS.split()
    ]
    options = {name: value for name in names if (value := getattr(args, name))}
    if unsupported := options.keys() - jobs.parameters(job):
        raise CommandError(f"{args.job} takes no {', '.join(sorted(unsupported))}")
    return job(get_session(), args.input_dir, **options)


def _open_warehouse(args: Namespace) -> Warehouse:
    warehouse = Warehouse(get_session(), args.warehouse, args.database)
    if args.database:
        dataset.create_tables(warehouse)
    return warehouse


def _open_existing_warehouse(args: Namespace) -> Warehouse:
    """Open the warehouse, failing if it does not exist.

    Otherwise a mistyped path would be read, and backed up, as three empty tables.
    """
    warehouse = Warehouse(get_session(), args.warehouse)
    if not warehouse.folder.exists():
        raise CommandError(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rosterlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, usage: str, **defaults: object
    ) -> None:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in usage.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(command=command, **defaults)

    year = reports.REPORT_YEAR
    add_command("setup", _setup, "warehouse --database --year", year=year)
    add_command("load", _load, "warehouse upload_dir file_name table --database")
    add_command("watch", _watch, "warehouse upload_dir --every --database --result")
    add_command(
        "serve", _serve, "warehouse upload_dir request_dir --every --database --result"
    )
    add_command("insert", _insert, "warehouse bodies --caller --database --result")
    add_command("export", _export, "warehouse table export_dir")
    add_command("backup", _backup, "warehouse backup_dir --table --run-date --result")
    add_command(
        "restore",
        _restore,
        "warehouse backup_dir table --mode --moment --flat --database",
    )
    add_command(
        "recover",
        _recover,
        "warehouse backup_dir bodies --run-date --database --result",
    )
    add_command("audit", _audit, "backup_dir --result")
    add_command(
        "report", _report, "warehouse report --year --strict --result", year=year
    )
    add_command("jobs", _jobs, "")
    add_command("run", _run, f"job input_dir {_JOB_OPTIONS} --result")
    return parser
