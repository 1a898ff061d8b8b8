"""Parse JSON values into VARIANT columns, which distinguish 12 from "12".

Spark's parser has two behaviors that break validation. It ignores trailing text after the first
value, and it parses numbers with exponents or many digits as doubles, losing precision. To work
around this, each document is parsed with an end marker, and every number other than a short
integer is encoded as a marker-prefixed string containing the original literal. Input that already
contains a marker is rejected here and falls back to `exact_json`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    schema_of_variant,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from rosterlake.functions.columns import let

# The markers use Unicode noncharacters, which are reserved for internal use.
NUMBER_MARKER = "\ufdd0number\ufdd1"
_END_MARKER = "\ufdd0end\ufdd1"
_ESCAPED_MARKER = r"\\u[fF][dD][dD]0"

# The `kind` of a string that is known not to be an encoded number, regardless of its prefix.
PLAIN_TEXT = "TEXT"

_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_SHORT_INTEGER = r"[0-9]{1,18}+(?![0-9.eE])"
_SKIPPED_PREFIX = rf'(?:[^"0-9]*(?:{_STRING}|{_SHORT_INTEGER}))*+[^"0-9-]*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER_TO_MARK = rf"\G({_SKIPPED_PREFIX})({_NUMBER})(?=\s*[,\]}}])"

_WHITESPACE = r"\p{IsWhite_Space}*+"
_INTEGER_STRING = (
    rf"\A{_WHITESPACE}([+-]?[0-9]++(?:_[0-9]++)*+)(?:\.0++)?{_WHITESPACE}\z"
)


def parse_document(text: Column) -> Column:
    """Parse JSON text losslessly. Pass the result to `document_content`."""
    marked = regexp_replace(text, _NEXT_NUMBER_TO_MARK, f'$1"{NUMBER_MARKER}$2"')
    document = concat(lit("["), marked, lit(f',"{_END_MARKER}"]'))
    has_marker = text.contains(NUMBER_MARKER[0]) | (
        text.contains("\\u") & text.rlike(_ESCAPED_MARKER)
    )
    return when(~has_marker, try_parse_json(document))


def document_content(document: Column, target_type: str) -> Column:
    """Cast a parsed document to a map or struct, or null unless it is exactly one JSON object."""
    is_single_value = try_variant_get(document, "$[1]", "string") == _END_MARKER
    return when(is_single_value, try_variant_get(document, "$[0]", target_type))


def is_empty_object(text: Column) -> Column:
    """Check whether well-formed JSON text is an empty object."""
    return text.rlike(r"\A\s*+\{\s*+\}")


def to_json_text(value: Column) -> Column:
    """Serialize a value to JSON, preserving the original number literals."""
    return regexp_replace(to_json(value), f'"{NUMBER_MARKER}([^"]*)"', "$1")


def json_type(text: Column) -> Column:
    """Return the JSON type of a value serialized by `to_json_text`."""
    first_char = substring(text, 1, 1)
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def unpack_variant(value: Column) -> Column:
    """Unpack a VARIANT into the (kind, text) struct used by the validation functions below.

    `kind` is null for a missing value. Reading a VARIANT is expensive, so this is done only once.
    """
    kind = schema_of_variant(value)
    # `to_json` and a cast give the same result for integers, but the cast is several times slower.
    text = when(kind == "BIGINT", to_json(value)).otherwise(value.cast("string"))
    return struct(kind.alias("kind"), text.alias("text"))


def string_value(field: Column) -> Column:
    """Return the text of an unpacked JSON string, or null for any other type."""
    return when(
        field.kind.isin("STRING", PLAIN_TEXT) & ~_is_marked_number(field), field.text
    )


def string_error(field: Column) -> Column:
    """Return the error code for a field whose `string_value` is null."""
    return _missing_or_null_error(field).otherwise("string_type")


def integer_digits(field: Column) -> Column:
    """Return the sign and digits of an unpacked value coercible to an integer, otherwise null.

    Accepts whole numbers, booleans and strings such as " 7 ", "1_000" or "12.0". The result may
    overflow 64 bits.
    """
    return when(field.kind == "BIGINT", field.text).otherwise(
        let(field, _coerced_digits)
    )


def integer_error(field: Column, digits: Column) -> Column:
    """Return the error code for a field whose `integer_digits` are not a valid 64-bit integer."""
    return (
        _missing_or_null_error(field)
        .when(digits.isNotNull(), "int_overflow")
        .when(string_value(field).isNotNull(), "int_parsing")
        .otherwise("int_type")
    )


def _is_marked_number(field: Column) -> Column:
    return (field.kind == "STRING") & field.text.startswith(NUMBER_MARKER)


def _missing_or_null_error(field: Column) -> Column:
    return when(field.kind.isNull(), "missing").when(field.kind == "VOID", "null")


def _coerced_digits(field: Column) -> Column:
    text = field.text
    literal = substring_index(text, NUMBER_MARKER, -1)
    string_digits = translate(regexp_extract(text, _INTEGER_STRING, 1), "_", "")
    return (
        when(field.kind == "BOOLEAN", when(text == "true", "1").otherwise("0"))
        .when(_is_marked_number(field), _whole_number_digits(literal))
        .when(string_digits != "", string_digits)
    )


def _whole_number_digits(literal: Column) -> Column:
    """Shift the decimal point by the exponent, using string operations to avoid precision loss."""
    mantissa = regexp_extract(literal, "[^eE]+", 0)
    digits = rtrim(translate(mantissa, ".", ""), lit("0"))
    exponent = regexp_extract(concat(literal, lit("e0")), "[eE]([+-]?[0-9]+)", 1)
    num_zeros = (
        exponent.try_cast("double")
        + length(substring_index(mantissa, ".", 1))
        - length(digits)
    )
    # Cap the padding at 19 zeros, which is already enough to overflow 64 bits.
    padding = repeat(lit("0"), least(num_zeros, lit(19)).cast("int"))
    return when(digits.isin("", "-"), "0").when(num_zeros >= 0, concat(digits, padding))
