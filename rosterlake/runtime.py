"""Spark session, scratch storage and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.sources.folders import Folder

T = TypeVar("T")

SCRATCH_SETTING = "spark.checkpoint.dir"

_TEMPORARY_FOLDER: ContextVar[Folder | None] = ContextVar(
    "temporary_folder", default=None
)


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master and resources are set by `spark-submit`."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Capturing the call site of every column expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("rosterlake").config(
        map=defaults | (settings or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def scratch_root(spark: SparkSession) -> Folder:
    """This application's part of the shared folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlake-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root) / "rosterlake" / sc.applicationId


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named folder in shared scratch storage."""
    return scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This avoids recomputation and truncates lineage. The result survives executor loss and has
    size statistics that Spark can use to decide whether to broadcast it.
    """
    return _write_and_reread(rows, _new_table_folder(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


@contextmanager
def spooled(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize a DataFrame until the context exits, optionally reading it in another session."""
    with scratch_root(spark or rows.sparkSession).staging() as folder:
        yield _write_and_reread(rows, folder / "rows")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by `materialize` within this context."""
    with scratch_root(spark).staging() as folder:
        token = _TEMPORARY_FOLDER.set(folder)
        try:
            yield
        finally:
            _TEMPORARY_FOLDER.reset(token)


def stores_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in `temporary_tables`. Its result must depend only on persistent tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with temporary_tables(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        result_folder = _new_table_folder(rows.sparkSession)
        with temporary_tables(rows.sparkSession):
            return _write_and_reread(operator(rows, *args, **kwargs), result_folder)

    return wrapper


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size for some rows is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed by the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def run_in_parallel(spark: SparkSession, tasks: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, raising any failure after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: list[dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a manifest, via Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def _new_table_folder(spark: SparkSession) -> Folder:
    parent = _TEMPORARY_FOLDER.get() or scratch_root(spark)
    return Folder(spark, parent.path) / f"rows-{uuid.uuid4().hex}"


def _write_and_reread(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.pattern)
