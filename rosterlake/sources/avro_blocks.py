"""Framing validation and vectorized block decoding for Avro object container files.

Spark reads Avro containers only from files and cannot identify which file is corrupt. Archived
backups are stored in a binary column and must be validated individually.
"""

from __future__ import annotations

import io
import json
import zlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

_MAGIC = b"Obj\x01"
_SYNC_BYTES = 16
_FIXED_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}

# Exceptions that malformed data or schemas can raise during decoding.
DECODE_ERRORS = (
    ValueError,
    LookupError,
    TypeError,
    AttributeError,
    OverflowError,
    RecursionError,
    zlib.error,
)


class Block(NamedTuple):
    """An independently decodable Avro block of `count` records, numbered from `first`."""

    schema: str
    codec: str
    first: int
    count: int
    data: bytes

    def inflated(self, max_bytes: int) -> Block:
        """Decompress the block. An oversized block fails the job rather than counting as corrupt."""
        if self.codec == "null":
            return self
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        data = decompressor.decompress(self.data, max_bytes + 1)
        if len(data) > max_bytes:
            raise MemoryError(
                f"an Avro block holds more than max_block_bytes={max_bytes}"
            )
        if not decompressor.eof:
            raise ValueError("cut short")
        return self._replace(codec="null", data=data)


def split_container(content: bytes, field_types: dict[str, str]) -> Iterator[Block]:
    stream = io.BytesIO(content)

    def read_long() -> int:
        value = 0
        for shift in range(0, 63, 7):
            (byte,) = stream.read(1)
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return (value >> 1) ^ -(value & 1)
        raise ValueError("number too large")

    def read_bytes() -> bytes:
        if len(data := stream.read(size := read_long())) != size:
            raise ValueError("cut short")
        return data

    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("not an Avro container")
    header = {}
    while entry_count := read_long():
        if entry_count < 0:
            read_long()
        header |= {read_bytes(): read_bytes() for _ in range(abs(entry_count))}
    schema = header[b"avro.schema"].decode()
    codec = header.get(b"avro.codec", b"null").decode()
    if codec not in ("null", "deflate"):
        raise ValueError(f"unsupported codec {codec}")
    _check_types(json.loads(schema), field_types)
    if len(sync_marker := stream.read(_SYNC_BYTES)) < _SYNC_BYTES:
        raise ValueError("cut short")

    first_record_no = 1
    while stream.tell() < len(content):
        count, data = read_long(), read_bytes()
        if not 0 <= count < 2**31 or stream.read(_SYNC_BYTES) != sync_marker:
            raise ValueError("wrong count or sync marker")
        yield Block(schema, codec, first_record_no, count, data)
        first_record_no += count


def decode_blocks(
    blocks: list[Block], field_types: dict[str, str]
) -> tuple[np.ndarray, dict[str, Any]]:
    """Decode blocks and return a per-block validity mask and the columns of the valid blocks.

    Blocks must be decompressed and share a schema. Decoding is vectorized: each iteration reads
    one field of one record from every active block. The columns are `block`, `record_no` and the
    fields in `field_types`, with strings returned as bytes.
    """
    cursors = _Cursors(blocks)
    fields = json.loads(blocks[0].schema)["fields"]
    counts = np.array([block.count for block in blocks])
    column_chunks = {name: [np.zeros((4, 0), np.int64)] for name in field_types}
    for record_index in range(counts.max()):
        if not len(
            block_ids := np.flatnonzero((counts > record_index) & ~cursors.failed)
        ):
            break
        for field in fields:
            for ids, values in cursors.read(field["type"], block_ids):
                if field["name"] in field_types:
                    cells = [
                        ids,
                        np.full(len(ids), record_index),
                        values,
                        cursors.at[ids],
                    ]
                    column_chunks[field["name"]].append(np.stack(cells))

    is_valid = ~cursors.failed & (cursors.at == cursors.ends)
    counts *= is_valid
    first_rows = np.cumsum(counts) - counts
    row_blocks = np.repeat(np.arange(len(blocks)), counts)
    offsets = np.array([block.first for block in blocks]) - first_rows
    columns = {
        "block": row_blocks,
        "record_no": np.arange(len(row_blocks)) + offsets[row_blocks],
    }
    for name, avro_type in field_types.items():
        cells = np.hstack(column_chunks[name])
        block_ids, record_indices, values, ends = cells[:, is_valid[cells[0]]]
        cells_by_row = np.full((2, len(row_blocks)), -1)
        cells_by_row[:, first_rows[block_ids] + record_indices] = values, ends
        if avro_type == "string":
            columns[name] = cursors.texts(*cells_by_row)
        else:
            columns[name] = pa.array(cells_by_row[0], mask=cells_by_row[1] < 0)
    return is_valid, columns


class _Cursors:
    """Vectorized reader with one offset per block. `block_ids` selects the blocks to advance."""

    def __init__(self, blocks: list[Block]):
        sizes = np.array([len(block.data) for block in blocks])
        self.data = np.frombuffer(
            b"".join([*(block.data for block in blocks), b"\0"]), np.uint8
        )
        self.ends = np.cumsum(sizes)
        self.at = self.ends - sizes
        self.failed = np.zeros(len(blocks), bool)
        self.named = {}
        json.loads(blocks[0].schema, object_hook=self._note_name)

    def read(
        self, schema: Any, block_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Consume one value per block and return `(block_ids, values)` pairs.

        Values are decoded integers, or byte lengths for strings and bytes. Other types are skipped.
        """
        if not len(block_ids := block_ids[~self.failed[block_ids]]):
            return []
        if isinstance(schema, list):
            tags = self._numbers(block_ids)
            self.failed[block_ids[(tags < 0) | (tags >= len(schema))]] = True
            return sum(
                (
                    self.read(branch, block_ids[tags == i])
                    for i, branch in enumerate(schema)
                ),
                [],
            )
        avro_type = schema if isinstance(schema, str) else schema["type"]
        if avro_type in ("long", "int", "enum", "string", "bytes"):
            values = self._numbers(block_ids)
            if avro_type in ("string", "bytes"):
                self._skip(block_ids, values)
            return [(block_ids, values)]
        if avro_type == "fixed" or avro_type in _FIXED_WIDTHS:
            self._skip(
                block_ids,
                schema["size"] if avro_type == "fixed" else _FIXED_WIDTHS[avro_type],
            )
        elif avro_type == "record":
            for field in schema["fields"]:
                self.read(field["type"], block_ids)
        elif avro_type == "array":
            self._skip_items([schema["items"]], block_ids)
        elif avro_type == "map":
            self._skip_items(["string", schema["values"]], block_ids)
        else:
            self.read(self.named[avro_type.rpartition(".")[2]], block_ids)
        return []

    def texts(self, sizes: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Build a binary array from sizes and ascending end offsets. Negative offsets give null."""
        is_null = ends < 0
        offsets = np.column_stack([ends - sizes, ends])[~is_null].ravel()
        buffers = [
            None,
            pa.py_buffer(np.append(offsets, len(self.data))),
            pa.py_buffer(self.data),
        ]
        values_with_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets), buffers
        )
        return values_with_gaps.take(
            pa.array(2 * np.cumsum(~is_null) - 2, mask=is_null)
        )

    def _numbers(self, block_ids: np.ndarray) -> np.ndarray:
        """Read one zigzag-encoded varint from each selected block."""
        values = np.zeros(len(block_ids), np.uint64)
        pending = np.arange(len(block_ids))
        for shift in range(0, 64, 7):
            active_ids = block_ids[pending]
            byte = self.data[self.at[active_ids]]
            self._skip(active_ids, 1)
            values[pending] |= (byte & 0x7F).astype(np.uint64) << shift
            if shift == 63:
                self.failed[active_ids[byte > 1]] = True
            if not len(pending := pending[byte >= 0x80]):
                break
        return ((values >> 1) ^ -(values & 1)).view(np.int64)

    def _skip(self, block_ids: np.ndarray, sizes: np.ndarray | int) -> None:
        in_bounds = (sizes >= 0) & (sizes <= self.ends[block_ids] - self.at[block_ids])
        self.at[block_ids] += sizes * in_bounds
        self.failed[block_ids[~in_bounds]] = True

    def _skip_items(self, item_schemas: list, block_ids: np.ndarray) -> None:
        remaining = np.zeros(len(block_ids), np.int64)
        while len(block_ids):
            counts = self._numbers(block_ids[remaining == 0])
            self._numbers(block_ids[remaining == 0][counts < 0])
            remaining[remaining == 0] = np.abs(counts)
            has_more = (remaining > 0) & ~self.failed[block_ids]
            block_ids = block_ids[has_more]
            remaining = remaining[has_more] - 1
            for item_schema in item_schemas:
                self.read(item_schema, block_ids)

    def _note_name(self, schema: dict) -> dict:
        if schema.get("type") in ("record", "enum", "fixed") and "name" in schema:
            self.named[schema["name"].rpartition(".")[2]] = schema
        return schema


def _check_types(schema: dict[str, Any], field_types: dict[str, str]) -> None:
    for field in schema["fields"]:
        if field["name"] in field_types:
            branches = (
                field["type"] if isinstance(field["type"], list) else [field["type"]]
            )
            types = {
                b if isinstance(b, str) else b.get("logicalType", b["type"])
                for b in branches
            }
            if types - {"null"} != {field_types[field["name"]]}:
                raise ValueError(f"field {field['name']} has the wrong type")
