from __future__ import annotations

import itertools
from datetime import datetime, timezone

from rosterlake.functions.datetimes import is_iso_datetime, is_utc_form, to_utc_form
from tests.support import evaluate_expression

DATES = """
    2021-11-07 20211107 2021-1107 2020-02-29 2021-02-29 1900-02-29 2021-13-01 20210431
    2021-W45-7 2021W457 2021-W45 2021W45 2020-W53-7 2021-W53-1 2021-W00-1 2021-W10-8
    0001-01-01 0000-12-31 9999-12-31 9999-W52-5 9999-W52-6
""".split()
TIMES = "00 02:30 0230 23:59:59 235959 02:30:00.5 023000,25 02:60 23:59:60".split()
OFFSETS = ["", *"Z z +05 -0530 +05:30 -23:59:59 +01:00:00.5 -01:00:00.75 +24".split()]


def parse_with_stdlib(text: str) -> tuple[bool, str | None]:
    """Return whether the stdlib can parse `text`, and its UTC timestamp if in years 1 to 9999."""
    try:
        parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
        instant = parsed.astimezone(timezone.utc) if parsed.tzinfo else parsed
    except ValueError:
        return False, None
    except OverflowError:
        return True, None
    return True, instant.replace(tzinfo=None, microsecond=0).isoformat() + "Z"


def test_iso_parsing_matches_stdlib():
    values = DATES + [
        "".join(parts) for parts in itertools.product(DATES, "T ", TIMES, OFFSETS)
    ]

    assert evaluate_expression(is_iso_datetime, values) == {
        value: parse_with_stdlib(value)[0] for value in values
    }
    assert evaluate_expression(to_utc_form, values) == {
        value: parse_with_stdlib(value)[1] for value in values
    }


def test_accepts_any_single_character_as_date_time_separator():
    values = [f"2021-11-07{separator}02:48" for separator in "x\n😀-7$"]

    assert set(evaluate_expression(to_utc_form, values).values()) == {
        "2021-11-07T02:48:00Z"
    }


def test_rejects_malformed_datetimes():
    values = [
        "",
        " 2021-11-07",
        "2021-11-07\n",
        "2021-11-07T",
        "2021-11-7",
        "２０２１-11-07",
    ]
    times = ["24:00:00Z", "02:4800", "02:48.5", "02:48:42.", "02ZZ"]
    values += [f"2021-11-07T{time}" for time in times]

    assert set(evaluate_expression(is_iso_datetime, values).values()) == {False}
    assert set(evaluate_expression(to_utc_form, values).values()) == {None}


def test_fractional_seconds_are_truncated_after_utc_conversion():
    nines = "9" * 30
    expected = {
        f"2021-12-31T22:59:59.{nines}-01:00": "2021-12-31T23:59:59Z",
        f"2021-12-31T22:59:59.{nines}-01:00:00.{'0' * 29}1": "2022-01-01T00:00:00Z",
        f"2021-01-01T01:00:00+01:00:00.{'0' * 29}1": "2020-12-31T23:59:59Z",
    }

    assert evaluate_expression(to_utc_form, expected) == expected


def test_is_utc_form_accepts_only_valid_canonical_timestamps():
    valid = ["2020-02-29T23:59:59Z", "0001-01-01T00:00:00Z", "2021-03-14T02:30:00Z"]
    invalid = [
        "2021-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2021-01-01T00:00:00Z\n",
        "2021-01-01",
    ]

    results = evaluate_expression(is_utc_form, valid + invalid)

    assert results == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
