"""Parse and format the fields of semicolon-delimited CSV lines.

Spark's CSV reader silently repairs malformed quoting and checks only the columns a query uses.
A load must validate every field of every line, so lines are read as text and split here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on any input.
_FIELD_PATTERN = r'(?>"[^"]*(?:""[^"]*)*+"|(?!")[^;]*)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Return null if the quoting is malformed."""
    quoted = regexp_extract_all(concat(line, lit(";")), lit(f"({_FIELD_PATTERN});"))
    unquoted = when(~line.contains('"'), split(line, ";"))
    return unquoted.when(line.rlike(_VALID_LINE_PATTERN), quoted)


def field_text(field: Column) -> Column:
    """Unquote a raw field without trimming it. Return null if it is empty."""
    unquoted = field.substr(lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def format_field(text: Column) -> Column:
    """Format text as a CSV field that `split_fields` accepts. Line breaks become spaces."""
    single_line = coalesce(text, lit(""))
    for line_break in "\r\n":
        single_line = replace(single_line, lit(line_break), lit(" "))
    quoted = concat(lit('"'), replace(single_line, lit('"'), lit('""')), lit('"'))
    return when(text.contains(";") | text.contains('"'), quoted).otherwise(single_line)
