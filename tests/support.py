"""Building small inputs, comparing results, and interrupting jobs."""

from __future__ import annotations

import itertools
import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import TypeVar
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake import duckdb_sql
from rosterlake.sources.folders import Folder
from rosterlake.sources.inputs import SCHEMAS

T = TypeVar("T")

HIRED_AT = "2021-03-01T09:00:00Z"


def at(seconds: float) -> datetime:
    """A moment some seconds into 2022."""
    return datetime(2022, 1, 1) + timedelta(seconds=seconds)


def create_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Rows under a schema, or under that of the input of this name."""
    schema = SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows), schema)


def employee(employee_id: int | None, name: str | None = "Ada", **changes) -> tuple:
    """A row of the employee table."""
    return tuple(record(employee_id, name=name, **changes).values())


def record(employee_id: object, **changes) -> dict:
    """A posted employee record."""
    usual = {"name": "Ada", "datetime": HIRED_AT, "department_id": 1, "job_id": 1}
    return {"id": employee_id} | usual | changes


def request(
    request_id: int, seconds: float = 0, caller: str | None = "hr", **lists
) -> tuple:
    """A row of the request log."""
    return request_id, at(seconds), caller, json.dumps(lists)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def evaluate_expression(
    expression: Callable[[Column], Column], texts: Iterable[str]
) -> dict:
    """The value of an expression for each text."""
    rows = create_df("text string", [(text,) for text in texts]).repartition(2)
    return dict(rows.select("text", expression(col("text"))).collect())


def write_input_files(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Add one file of rows to some inputs of an input folder. The others exist but are empty."""
    for name, schema in SCHEMAS.items():
        target = folder / f"{name}.parquet"
        if name in tables or not target.exists():
            target.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _to_arrow_table(schema, tables.get(name, [])), folder / "_arriving"
            )
            (folder / "_arriving").rename(target / f"{uuid.uuid4()}.parquet")
    return str(folder)


def query_duckdb(input_dir: str, statement: str) -> list[tuple]:
    """The rows of a statement over an input folder and the shared SQL building blocks."""
    with _connect_duckdb(input_dir) as database:
        return database.execute(duckdb_sql.with_shared_ctes(statement)).fetchall()


def assert_matches_sql(result: DataFrame, job: str, input_dir: str) -> None:
    with _connect_duckdb(input_dir) as database:
        stated = database.sql(duckdb_sql.load_statements()[job])
        assert sorted(stated.columns) == sorted(result.columns)
        expected = stated.select(*result.columns).fetchall()
    actual = [tuple(row) for row in result.collect()]
    if "double" not in dict(result.dtypes).values():
        assert to_multiset(actual) == to_multiset(expected)
        return
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_exact_part), sorted(expected, key=_exact_part)
    ):
        assert got == tuple(
            pytest.approx(v) if isinstance(v, float) else v for v in wanted
        )


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan that produced some rows, after adaptive execution."""
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


def get_shuffle_metrics(rows: DataFrame, metric: str) -> list[int]:
    """A metric, such as `dataSize`, of each shuffle that produced some rows, the last one first."""

    def sizes_below(node) -> list[int]:
        if node.nodeName().endswith("QueryStage"):
            return sizes_below(node.plan())
        sizes = (
            [node.longMetric(metric).value()] if node.nodeName() == "Exchange" else []
        )
        for number in range(node.children().size()):
            sizes += sizes_below(node.children().apply(number))
        return sizes

    rows.collect()
    return sizes_below(rows._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def settings(values: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for the length of a block."""
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in values}
    for key, value in values.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


class Interrupted(Exception):
    """Stands for the loss of the process that runs a job."""


@contextmanager
def interrupted_after(writes: int) -> Iterator[None]:
    """Let some writes be published, then fail at once and at every later one."""
    publish = Folder.publish_as
    counter = itertools.count(1)

    def publish_or_fail(staged: Folder, target: Folder) -> None:
        number = next(counter)
        if number <= writes:
            publish(staged, target)
        if number >= writes:
            raise Interrupted

    with mock.patch.object(Folder, "publish_as", publish_or_fail):
        yield


def run_with_simulated_crashes(run: Callable[[], T]) -> T:
    """Restart a job until it ends, interrupting it one write later each time."""
    for writes in itertools.count(1):
        try:
            with interrupted_after(writes):
                result = run()
        except Interrupted:
            continue
        except StreamingQueryException as error:
            if Interrupted.__name__ not in str(error):
                raise
        else:
            assert writes > 1, "the job was never interrupted"
            return result


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def _connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    database = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        database.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return database


def _exact_part(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
