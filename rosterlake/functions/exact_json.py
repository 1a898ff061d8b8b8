"""Fallback JSON parser for the few request bodies that Spark's parser rejects.

Spark fails on valid JSON with duplicate keys, very long strings or keys, or deep nesting. This
parser has no such limits, so only malformed JSON is left unparsed.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rosterlake.functions.json_values import NUMBER_MARKER, PLAIN_TEXT

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ELEMENT_SCHEMA = (
    "struct<json: string, fields: map<string, struct<kind: string, text: string>>>"
)

_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<literal>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | (?P<sign>[][{}:,]))""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = frozenset({"string", "literal", "{", "["})
_KIND_BY_FIRST_CHAR = {
    "n": "VOID",
    "t": "BOOLEAN",
    "f": "BOOLEAN",
    "[": "ARRAY",
    "{": "OBJECT",
}


def parse_body(body: Column) -> Column:
    """Parse a JSON object into a map of keys to array elements. Return null for other input.

    Each element has its `json` text and, for objects, `fields` in the format returned by
    `json_values.unpack_variant`. Keys with non-array values map to an empty array.
    """
    result_type = DataType.fromDDL(f"map<string, array<{_ELEMENT_SCHEMA}>>")
    arrow_type = to_arrow_type(result_type)

    def parse_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_arrays(text) if text else None for text in bodies.to_pylist()],
            arrow_type,
        )

    return arrow_udf(parse_batch, result_type).asNondeterministic()(
        make_valid_utf8(body)
    )


def _parse_arrays(body: str) -> list[tuple] | None:
    body = body.strip(" \t\n\r")
    members = _split_children(body) if body.startswith("{") else None
    if members is None:
        return None
    return [
        (
            key,
            (
                [_parse_element(text) for _, text in _split_children(value)]
                if value[0] == "["
                else []
            ),
        )
        for key, value in dict(members).items()
    ]


def _parse_element(text: str) -> dict:
    if text[0] != "{":
        return {"json": text}
    fields = {key: _field(value) for key, value in _split_children(text)}
    return {"json": text, "fields": list(fields.items())}


def _field(text: str) -> dict:
    if text[0] == '"':
        return {"kind": PLAIN_TEXT, "text": _decode_string(text)}
    if text[0] in _KIND_BY_FIRST_CHAR:
        return {
            "kind": _KIND_BY_FIRST_CHAR[text[0]],
            "text": text if text.isalpha() else "",
        }
    return {"kind": "STRING", "text": NUMBER_MARKER + text}


def _decode_string(text: str) -> str:
    """Decode a JSON string, replacing unpaired surrogates with `?` as Spark does."""
    return json.loads(text).encode(errors="replace").decode()


def _split_children(text: str) -> list[tuple[str | None, str]] | None:
    """Return (key, raw JSON) for each direct child of an object or array, or None if malformed."""
    children = []
    bracket_stack = []
    expected = _VALUE_START_TOKENS
    position, start, key = 0, 0, None
    while token := _TOKEN_PATTERN.match(text, position):
        kind = token["sign"] or token.lastgroup
        position = token.end()
        if kind not in expected:
            return None
        if len(bracket_stack) == 1:
            start = token.start(token.lastgroup)
        if kind == "string" and "literal" not in expected:
            key = _decode_string(token["string"]) if len(bracket_stack) == 1 else key
            expected = {":"}
        elif kind in (":", ","):
            expected = (
                {"string"}
                if (kind, bracket_stack[-1]) == (",", "}")
                else _VALUE_START_TOKENS
            )
        elif kind in ("{", "["):
            bracket_stack.append("}" if kind == "{" else "]")
            expected = {"string", "}"} if kind == "{" else _VALUE_START_TOKENS | {"]"}
        else:
            if kind in ("}", "]"):
                bracket_stack.pop()
            if not bracket_stack:
                return children if position == len(text) else None
            if len(bracket_stack) == 1:
                children.append((key, text[start:position]))
            expected = {",", bracket_stack[-1]}
    return None
