"""Compare JSON validation with a pure Python reference. Malformed bodies are synthetic."""

from __future__ import annotations

import json
import random
import re
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal

import pytest

from rosterlake.functions.rules import STANDARD_RULES, Rule
from rosterlake.model import EMPLOYEES, INTEGER_COLUMNS, JOBS
from rosterlake.operators import quality
from rosterlake.operators import requests as posted
from rosterlake.plans import inserting
from tests.support import (
    HIRED_AT,
    query_duckdb,
    at,
    to_multiset,
    write_input_files,
    create_df,
    record,
    request,
)

JSON_VALUES = r"""
    12 -0 12.0 12.5 1e2 1E+2 1.25e1 120e-1 0e999 1e999 1e-999 -0.0 9007199254740993.0
    9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809
    9.223372036854775807e18 1.00000000000000000000000000000000000000000001 true false null
    "7" " +7\t" "1_000" "1__0" "_1" "12.00" "12." "1e2" "0x1" "٣" "" "true" "007"
    "99999999999999999999" "a\"1.5,\\" "😀" [] [1.5] {} {"id":1} "2021-W45" "2021-02-30"
    "\ufdd0number\ufdd15" "\uFDD0number\uFDD1"
""".split()

MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "{}",
        " { } ",
        "[]",
        "7",
        '"text"',
        "null",
        '{"jobs": [{"id": 1, "job": "a"}',
    ),
    *(
        '{"jobs": [1]} trailing',
        '{"jobs": [1]}]',
        '{"jobs": [1]},{}',
        '{"jobs": [1]}{}',
    ),
    *(
        '{"jobs": [NaN]}',
        '{"jobs": [01]}',
        '{"jobs": [1.]}',
        '{"jobs": [1,]}',
        "{'jobs': [1]}",
    ),
    *(
        '{"jobs": [1], 1.5: 2}',
        '{"jobs": ["line\nbreak"]}',
        '{"jobs": "[1]"}',
        '{"Jobs": [1]}',
    ),
    *(
        '{"jobs": [1], "jobs": [2, 3]}',
        '{"j\\u006fbs": [[]], "departments": {"id": 1}}',
    ),
    *(
        '{"jobs": [{"id": "\ufdd0number\ufdd15", "job": "\ufdd0number\ufdd15"}]}',
        '{"a": 1,}',
    ),
    *(
        '{"jobs": [1]},"\ufdd0end\ufdd1"]',
        '{"jobs": [1}]',
        '{"jobs" [1]}',
        '{"jobs": [1 2]}',
    ),
]


def parse_json_exact(text: str) -> object:
    return json.loads(text, parse_float=Decimal, parse_constant=int)


def extract_records(requests: list[tuple]) -> Iterator[tuple[tuple, object]]:
    for request_id, body in set(requests):
        try:
            document = parse_json_exact(body or "")
        except ValueError:
            continue
        for list_name in posted.LIST_TABLES:
            if isinstance(document, dict) and isinstance(document.get(list_name), list):
                for record_no, element in enumerate(document[list_name], 1):
                    yield (request_id, list_name, record_no), element


def coerce_field(raw_record: dict, column: str) -> tuple[object, str | None]:
    """Coerce a field to its column type and return (value, error code)."""
    value = raw_record.get(column)
    if value is None:
        return None, "null" if column in raw_record else "missing"
    if column not in INTEGER_COLUMNS:
        return _coerce_text(value, column)
    if isinstance(value, str):
        if not re.fullmatch(r"[+-]?[0-9]+(_[0-9]+)*(\.0+)?", value.strip()):
            return None, "int_parsing"
        value = Decimal(value)
    if isinstance(value, list | dict) or value != int(value):
        return None, "int_type"
    return (int(value), None) if -(2**63) <= value < 2**63 else (None, "int_overflow")


def _coerce_text(value: object, column: str) -> tuple[object, str | None]:
    if not isinstance(value, str):
        return None, "string_type"
    try:
        if column == "datetime":
            datetime.fromisoformat(value.replace("Z", "+00:00"))
    except ValueError:
        return None, "datetime_iso"
    return value, None


def get_validation_errors(raw_record: object, list_name: str) -> str:
    if not isinstance(raw_record, dict):
        return "record_type"
    codes = {
        column: coerce_field(raw_record, column)[1]
        for column in posted.LIST_TABLES[list_name].columns
    }
    return ",".join(f"{column}:{code}" for column, code in codes.items() if code)


def make_random_body(rng: random.Random) -> str:
    default_fields = {
        key: json.dumps(value)
        for key, value in record(1, department="d", job="j").items()
    }
    # Duplicate keys trigger the fallback parser, so allow them half the time to cover both paths.
    allow_duplicate_keys = rng.random() < 0.5

    def make_element() -> str:
        members = [item for item in default_fields.items() if rng.random() < 0.95]
        members += [
            (key, rng.choice(JSON_VALUES))
            for key in rng.sample([*default_fields, "ID", "a.b"], 2)
        ]
        members = members if allow_duplicate_keys else dict(members).items()
        padding = rng.choice(["", " ", "\n\t"])
        text = ",".join(
            f'"{key}"{padding}:{padding}{value}{padding}' for key, value in members
        )
        return "{" + text + "}" if rng.random() < 0.9 else rng.choice(JSON_VALUES)

    list_names = rng.sample(list(posted.LIST_TABLES), 2)
    return (
        "{"
        + ",".join(
            f'"{name}":[{make_element()},{make_element()}]' for name in list_names
        )
        + "}"
    )


@pytest.fixture(scope="module", params=["generated", "sample"])
def sent(request, sample_dir, tmp_path_factory) -> tuple[str, dict]:
    """Return an input directory and its records keyed by (request_id, list_name, record_no)."""
    input_dir = sample_dir
    if request.param == "generated":
        bodies = MALFORMED_BODIES + [
            make_random_body(random.Random(seed)) for seed in range(800)
        ]
        rows = [
            (request_id, at(0), None, body) for request_id, body in enumerate(bodies)
        ]
        input_dir = write_input_files(
            tmp_path_factory.mktemp("requests"), insert_requests=rows + rows[::7]
        )
    return input_dir, dict(
        extract_records(
            query_duckdb(input_dir, "SELECT request_id, body FROM insert_requests")
        )
    )


def test_splitting_bodies_into_records_preserves_exact_values(spark, sent):
    input_dir, records = sent
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    rows = inserting.insert_split_records(spark, input_dir).collect()

    assert len(rows) == len(records)
    for row in rows:
        assert parse_json_exact(row.record_json) == records[row[:3]]
        assert row.json_type == json_types.get(type(records[row[:3]]), "number")
        assert row.table_name == {"employees": "hired_employees"}.get(
            row.list_name, row.list_name
        )


def test_integers_are_coerced_without_rounding(spark, sent):
    input_dir, records = sent
    expected = [
        (*key, column, *coerce_field(value, column))
        for key, value in records.items()
        for column in posted.LIST_TABLES[key[1]].columns
        if isinstance(value, dict) and column in INTEGER_COLUMNS
    ]

    assert to_multiset(
        inserting.insert_integer_coercion(spark, input_dir)
    ) == to_multiset(expected)


def test_rejected_records_list_all_validation_errors(spark, sent):
    input_dir, records = sent
    expected = {
        key: (get_validation_errors(value, key[1]), value)
        for key, value in records.items()
    }

    rows = inserting.insert_rejects(spark, input_dir).collect()

    actual = {row[:3]: (row.errors, parse_json_exact(row.record_json)) for row in rows}
    assert actual == {key: result for key, result in expected.items() if result[0]}
    assert len(rows) == len(actual)


def test_valid_records_preserve_text_and_drop_extra_keys():
    raw_record = record("1_0", name=" Zoë\n", job_id=True, salary=1)

    valid_df = posted.valid_employees(
        create_df("insert_requests", [request(1, employees=[raw_record])])
    )

    assert valid_df.collect() == [(10, " Zoë\n", HIRED_AT, 1, 1)]


def test_custom_rules_apply_equally_to_posted_and_stored_rows():
    rules = (
        *STANDARD_RULES,
        Rule(EMPLOYEES, "id", "not_positive", lambda value: value > 0),
        Rule(EMPLOYEES, "name", "empty", lambda value: value != ""),
        Rule(EMPLOYEES, "datetime", "too_early", lambda value: value > "2000"),
        Rule(JOBS, "id", "reserved", lambda value: value > 100),
    )
    records = [record(1), record(0, name=""), record(None, datetime="1970-01-01")]
    records.append(record(2, datetime="1970"))
    requests_df = create_df("insert_requests", [request(1, employees=records)])
    stored_df = create_df("hired_employees", [tuple(rec.values()) for rec in records])

    validated_dfs = posted.validate_records(
        requests_df, rules=rules
    ), quality.with_validation_errors(stored_df, EMPLOYEES, rules)

    for df in validated_dfs:
        assert dict(df.select("id", "errors").collect()) == {
            1: "",
            0: "id:not_positive,name:empty",
            None: "id:null,datetime:too_early",
            2: "datetime:datetime_iso",
        }


def test_only_tables_without_rejects_count_as_successful():
    job = {"id": 1, "job": "Dev"}
    requests = [
        request(1, jobs=[job, job]),
        request(2, jobs=[job], employees=[record(1), record(None)]),
        request(3, employees=[record(1)], hired_employees=[record(None)]),
        request(4, unknown=[job]),
        request(5),
    ]

    validated_df = posted.validate_records(
        create_df("insert_requests", requests), keep_empty=True
    )

    assert sorted(
        posted.build_responses(validated_df).drop("received_at").collect()
    ) == [
        (1, 200, "success", 2, 2, 0),
        (2, 207, "partial", 1, 2, 1),
        (3, 400, "failed", 0, 1, 1),
        (4, 200, "success", 0, 0, 0),
        (5, 400, "invalid", 0, 0, 0),
    ]


def test_large_body_is_parsed_without_truncation():
    records = [record(float(n), name='"\\' * 20) for n in range(20_000)]
    records.append(record(-1, name='"' * 200_000))

    valid_df = posted.valid_employees(
        create_df("insert_requests", [request(1, employees=records)])
    )

    assert to_multiset(valid_df.select("id", "name")) == to_multiset(
        (rec["id"], rec["name"]) for rec in records
    )


def test_well_formed_body_is_parsed_regardless_of_size_or_nesting_depth():
    job = '{"id": 1, "job": "Dev"}'
    nested_array = "[" * 100_000 + "]" * 100_000
    bodies = [
        json.dumps({"jobs": [{"id": 1, "job": "x" * 20_100_000}]}),
        f'{{"jobs": [{job}], "{"k" * 50_001}": 1}}',
        f'{{"jobs": [{job}], "ignored": {nested_array}}}',
        f'{{"jobs": [{nested_array}, {{"id": {nested_array}, "job": {"9" * 5000}}}]}}',
        f'{{"jobs": [{job}], "ignored": {nested_array[:-1]}}}',
    ]
    requests_df = create_df(
        "insert_requests", [(n, at(0), None, body) for n, body in enumerate(bodies)]
    )

    validated_df = posted.validate_records(requests_df, keep_empty=True).filter(
        "record_no > 0 OR NOT is_readable"
    )

    assert to_multiset(
        validated_df.selectExpr("request_id", "is_readable", "length(label)", "errors")
    ) == to_multiset(
        [
            (0, True, 20_100_000, ""),
            (1, True, 3, ""),
            (2, True, 3, ""),
            (4, False, None, None),
        ]
        + [
            (3, True, None, "record_type"),
            (3, True, None, "id:int_type,job:string_type"),
        ]
    )
    assert to_multiset(
        posted.count_ignored_keys(requests_df).selectExpr("length(key_name)")
    ) == to_multiset([(7,), (50_001,)])
