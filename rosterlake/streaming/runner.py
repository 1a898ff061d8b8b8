"""Helpers for starting streaming queries with exactly-once semantics.

After a restart, Spark replays an unfinished micro-batch with the same batch ID. Handlers derive
their write IDs from it, and a table commits each ID only once, which makes the writes idempotent.

Streams have no watermark because late rows must not be dropped. State therefore grows with the
number of distinct keys, and is stored in RocksDB rather than on the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlake.runtime import scratch_folder, spooled, temporary_tables
from rosterlake.sources.warehouse import Warehouse

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to `batch_handler`, resuming from the warehouse checkpoint.

    The query runs every `trigger_interval`, such as "1 minute". If no interval is given, it
    processes all available data and stops.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run once, however often the handler reads
        # it. This also lets the handler use AQE, which is disabled in a streaming query's session.
        with temporary_tables(warehouse.spark), spooled(
            batch_df, warehouse.spark
        ) as spooled_df:
            batch_handler(spooled_df, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", (warehouse.folder / "_checkpoints" / name).path)
        .trigger(**_trigger(trigger_interval))
    )
    with _session_defaults(stream.sparkSession, _state_defaults(stream.sparkSession)):
        return writer.start()


def poll(
    spark: SparkSession, action: Callable[[], object], trigger_interval: str | None
) -> StreamingQuery:
    """Run `action` on each trigger, or once if there is no interval. It must track its own progress.

    Used to watch directories, because Spark's file source processes each path only once and skips
    zero-byte files.
    """

    def on_tick(_: DataFrame, __: int) -> None:
        with temporary_tables(spark):
            action()

    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    writer = ticks.writeStream.foreachBatch(on_tick).trigger(
        **_trigger(trigger_interval)
    )
    return writer.option(
        "checkpointLocation", scratch_folder(spark, "ticks").path
    ).start()


def _trigger(interval: str | None) -> dict[str, str | bool]:
    return {"processingTime": interval} if interval else {"availableNow": True}


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens a state store; the default 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
