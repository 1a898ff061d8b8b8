"""Reader for archived backups stored as Avro container files in a binary column."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, is_valid_utf8, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.functions.columns import any_of
from rosterlake.model import INTEGER_COLUMNS, Entity
from rosterlake.sources import avro_blocks
from rosterlake.sources.avro_blocks import DECODE_ERRORS, Block

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_blocks)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_SCHEMA = "schema string, codec string, first bigint, count bigint, data binary"

Batches = Iterator[pa.RecordBatch]


def decode_archives(
    files: DataFrame,
    entity: Entity,
    batch_bytes: int = 16 << 20,
    max_block_bytes: int = 1 << 30,
) -> DataFrame:
    """Decode the records in each file's `content` using its embedded writer schema.

    Files are split into blocks and repartitioned before decoding, so a large file is distributed
    across many tasks. Each task processes about `batch_bytes` of blocks at a time. Unreadable data
    produces a row with the error message in `damage`.
    """
    field_types = {
        name: "long" if name in INTEGER_COLUMNS else "string" for name in entity.columns
    }
    text_cols = [
        name for name, avro_type in field_types.items() if avro_type == "string"
    ]
    block_type, record_type = (
        StructType.fromDDL(f"object_name string, damage string, {columns}")
        for columns in (
            _BLOCK_SCHEMA,
            f"record_no bigint, {entity.schema.replace('string', 'binary')}",
        )
    )
    block_schema = to_arrow_schema(block_type)
    record_schema = to_arrow_schema(record_type)

    def split_files(batches: Batches) -> Batches:
        blocks = (
            block
            for file in _iter_rows(batches)
            for block in _split_file_into_blocks(file, field_types)
        )
        for chunk in _batch_by_bytes(blocks, batch_bytes):
            yield pa.RecordBatch.from_pylist(chunk, block_schema)

    def decode_partition(batches: Batches) -> Batches:
        decompressed = map(
            partial(_decompress_block, max_bytes=max_block_bytes), _iter_rows(batches)
        )
        for _, schema_group in itertools.groupby(decompressed, itemgetter("schema")):
            for chunk in _batch_by_bytes(schema_group, batch_bytes):
                yield from _decode_records(chunk, field_types, record_schema)

    blocks = files.select("object_name", "content").mapInArrow(split_files, block_type)
    blocks = blocks.repartition("object_name", "first").sortWithinPartitions(
        xxhash64("schema")
    )
    records = blocks.mapInArrow(decode_partition, record_type)
    records = records.withColumns(
        {name: col(name).cast("string") for name in text_cols}
    )
    utf8_error = when(
        any_of(~is_valid_utf8(name) for name in text_cols), "text is not UTF-8"
    )
    return records.withColumn("damage", coalesce("damage", utf8_error))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return itertools.chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_by_bytes(blocks: Iterable[dict], target_bytes: int) -> Iterator[list[dict]]:
    batch, size = [], 0
    for block in blocks:
        batch.append(block)
        size += sum(
            len(block.get(field) or "") for field in ("data", "schema", "damage")
        )
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _split_file_into_blocks(file: dict, field_types: dict[str, str]) -> Iterator[dict]:
    try:
        for block in avro_blocks.split_container(file["content"], field_types):
            yield block._asdict() | {"object_name": file["object_name"]}
    except DECODE_ERRORS as error:
        yield _corrupt_file_row(file, repr(error))


def _decompress_block(row: dict, max_bytes: int) -> dict:
    try:
        return (
            row
            if row["damage"]
            else row | _row_to_block(row).inflated(max_bytes)._asdict()
        )
    except DECODE_ERRORS as error:
        return row | _corrupt_file_row(row, repr(error))


def _decode_records(
    rows: list[dict], field_types: dict[str, str], schema: pa.Schema
) -> Batches:
    errors = [_corrupt_file_row(row, row["damage"]) for row in rows if row["damage"]]
    if rows := [row for row in rows if not row["damage"]]:
        try:
            is_valid, columns = avro_blocks.decode_blocks(
                list(map(_row_to_block, rows)), field_types
            )
        except DECODE_ERRORS as error:
            errors += [_corrupt_file_row(row, repr(error)) for row in rows]
        else:
            invalid = itertools.compress(rows, ~is_valid)
            errors += [
                _corrupt_file_row(row, "records do not fill their block")
                for row in invalid
            ]
            object_names = pa.array([row["object_name"] for row in rows]).take(
                columns.pop("block")
            )
            arrays = [object_names, pa.nulls(len(object_names)), *columns.values()]
            yield pa.record_batch(arrays, names=schema.names).cast(schema)
    yield pa.RecordBatch.from_pylist(errors, schema)


def _row_to_block(row: dict) -> Block:
    return Block(*(row[field] for field in Block._fields))


def _corrupt_file_row(row: dict, reason: str) -> dict:
    return {"object_name": row["object_name"], "damage": reason}
