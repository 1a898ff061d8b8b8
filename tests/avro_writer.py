"""Minimal Avro container writer for building test files with custom layouts or corrupt data."""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

SYNC = bytes(range(16))
EMPLOYEE_FIELDS = {
    "id": ["null", "long"],
    "name": ["null", "string"],
    "datetime": ["null", "string"],
    "department_id": ["null", "long"],
    "job_id": ["null", "long"],
}


def long(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def length_prefixed(data: bytes) -> bytes:
    return long(len(data)) + data


def build_container(
    *blocks: Sequence[tuple], fields=EMPLOYEE_FIELDS, codec: str = "null"
) -> bytes:
    """Build an Avro container, encoding values as nullable unions and writing bytes verbatim."""
    schema_fields = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    schema = json.dumps({"type": "record", "name": "Row", "fields": schema_fields})
    header = b"".join(
        length_prefixed(text.encode())
        for text in ("avro.schema", schema, "avro.codec", codec)
    )
    content = b"Obj\x01" + long(2) + header + long(0) + SYNC
    for rows in blocks:
        data = b"".join(_value(value) for row in rows for value in row)
        if codec == "deflate":
            data = zlib.compress(data, wbits=-zlib.MAX_WBITS)
        content += long(len(rows)) + length_prefixed(data) + SYNC
    return content


def _value(value: bytes | int | str | None) -> bytes:
    if isinstance(value, bytes):
        return value
    if value is None:
        return long(0)
    return long(1) + (
        long(value) if isinstance(value, int) else length_prefixed(value.encode())
    )
