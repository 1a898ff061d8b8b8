"""Parse hire timestamps, which are stored as strings.

Two formats are supported. Reports parse only the UTC format `YYYY-MM-DDThh:mm:ssZ`. Inserts accept
most of ISO 8601. All expressions use dates, `timestamp_ntz` values and integers, so the session
time zone cannot shift a hire into another day or quarter.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    expr,
    greatest,
    length,
    lit,
    make_date,
    make_dt_interval,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    split,
    substring,
    translate,
    trunc,
    weekofyear,
    when,
    year,
)

from rosterlake.functions.columns import let

MICROS_PER_SECOND = 1_000_000

_YEAR = "(?!0000)[0-9]{4}"
_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
UTC_PATTERN = rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9]T{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}Z\z"

_SECOND = f"{_MINUTE_OR_SECOND}(?:[.,][0-9]+)?"
_TIME = (
    f"{_HOUR}(?::{_MINUTE_OR_SECOND}(?::{_SECOND})?|{_MINUTE_OR_SECOND}(?:{_SECOND})?)?"
)
_CALENDAR_DATE = "-[0-9]{2}-[0-9]{2}|[0-9]{4}"
# The weekday is matched lazily, so 2021-W45-1010 parses as 10:10 on the Monday of that week.
_WEEK_DATE = "-W[0-9]{2}(?:-[1-7])??|W[0-9]{2}[1-7]??"
_ISO_PATTERN = rf"(?s)\A({_YEAR}(?:{_CALENDAR_DATE}|{_WEEK_DATE}))(?:.({_TIME})(?:([+-])({_TIME}))?)?\z"


def parse_date_prefix(text: Column) -> Column:
    """Parse the date prefix of a UTC-format string. Return null if the date is invalid."""
    return substring(text, 1, 10).try_cast("date")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a string that satisfies `is_utc_form` as a `timestamp_ntz`."""
    return substring(text, 1, 19).try_cast("timestamp_ntz")


def is_utc_form(text: Column) -> Column:
    """Check whether the text is a valid timestamp in the exact format `YYYY-MM-DDThh:mm:ssZ`."""
    return text.rlike(UTC_PATTERN) & parse_date_prefix(text).isNotNull()


def is_iso_datetime(text: Column) -> Column:
    """Check whether the text is a valid ISO 8601 date, with an optional time and offset."""
    return is_utc_form(text) | let(
        _parse_iso_parts(text), lambda parts: _parse_date(parts[0]).isNotNull()
    )


def to_utc_form(text: Column) -> Column:
    """Normalize an ISO 8601 string to the UTC format, dropping fractional seconds.

    The offset defaults to UTC and missing time components default to zero. Return null for
    invalid input and for timestamps outside the years 0001 to 9999.
    """
    return when(is_utc_form(text), text).otherwise(
        let(_parse_iso_parts(text), _format_utc_parts)
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    elapsed = timestamp - timestamp_literal(datetime(1970, 1, 1))
    return call_function("div", elapsed, expr("INTERVAL 1 MICROSECOND"))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing a `timestamp_ntz`."""
    return floor_divide(epoch_micros(timestamp), bucket_seconds * MICROS_PER_SECOND)


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def timestamp_literal(dt: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Unlike `lit`, this ignores the local time zone."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def _parse_iso_parts(text: Column) -> Column:
    """Return [date, time, offset sign, offset], or null if malformed. Missing parts are empty."""
    text = replace(text, lit("Z"), lit("+00:00"))
    parts = split(regexp_replace(text, _ISO_PATTERN, "$1 $2 $3 $4"), " ")
    return when(text.rlike(_ISO_PATTERN), parts)


def _format_utc_parts(parts: Column) -> Column:
    date, time, sign, offset = (parts[position] for position in range(4))
    carry, borrow = _fraction_carry_and_borrow(
        _extract_fraction(time), _extract_fraction(offset)
    )
    utc_shift = when(sign == "-", _time_to_seconds(offset) + carry).otherwise(
        -_time_to_seconds(offset) - borrow
    )
    timestamp = _parse_date(date).cast("timestamp_ntz") + make_dt_interval(
        secs=_time_to_seconds(time) + utc_shift
    )
    # Out-of-range years are formatted with a sign or as 0000, so they do not match the pattern.
    formatted = concat(translate(timestamp.cast("string"), " ", "T"), lit("Z"))
    return let(formatted, lambda text: when(text.rlike(UTC_PATTERN), text))


def _parse_date(date: Column) -> Column:
    digits = translate(date, "-", "")
    calendar_date = regexp_replace(digits, r"\A(....)(..)(..)", "$1-$2-$3").try_cast(
        "date"
    )
    return when(date.contains("W"), _parse_week_date(digits)).otherwise(calendar_date)


def _parse_week_date(digits: Column) -> Column:
    """Parse an ISO week date, `YYYYWww[D]`. Return null if the year has no such week."""
    week = substring(digits, 6, 2).try_cast("int")
    weekday = substring(rpad(digits, 8, "1"), 8, 1).try_cast("int")
    # 4 January is always in ISO week 1.
    anchor = make_date(substring(digits, 1, 4).try_cast("int"), lit(1), lit(4))
    date = date_add(trunc(anchor, "week"), week * 7 + weekday - 8)
    return when((weekofyear(date) == week) & (year(date) <= 9999), date)


def _time_to_seconds(time: Column) -> Column:
    digits = rpad(translate(time, ":", ""), 6, "0")
    hours, minutes, seconds = (
        substring(digits, start, 2).cast("int") for start in (1, 3, 5)
    )
    return hours * 3600 + minutes * 60 + seconds


def _extract_fraction(time: Column) -> Column:
    return regexp_extract(time, "[.,]([0-9]+)", 1)


def _fraction_carry_and_borrow(left: Column, right: Column) -> tuple[Column, Column]:
    """Return 0/1 flags for carry (`0.left + 0.right >= 1`) and borrow (`0.left - 0.right < 0`).

    The digits are compared as equal-length strings, which is exact at any precision.
    """
    width = greatest(length(left), length(right))
    left = rpad(left, width, "0")
    right = rpad(right, width, "0")
    carry = left > translate(right, "0123456789", "9876543210")
    return carry.cast("int"), (left < right).cast("int")
