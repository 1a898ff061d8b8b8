"""Parse JSON insert requests into typed records, validation errors and responses.

Records are validated independently, so an invalid record never blocks the others. Parsing and
validation shuffle only to deduplicate redelivered requests, and also support streaming DataFrames.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from rosterlake.functions import exact_json, json_values
from rosterlake.functions.columns import prevent_inlining, first_match
from rosterlake.functions.rules import STANDARD_RULES, Rule, Rules
from rosterlake.model import (
    DEPARTMENTS,
    EMPLOYEES,
    ENTITIES,
    INTEGER_COLUMNS,
    JOBS,
    STACKED_COLUMNS,
    Entity,
    unstack_table,
)

# Maps each top-level record list in a request body to its target table.
LIST_TABLES = {
    "hired_employees": EMPLOYEES,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "jobs": JOBS,
}

RECORD_KEY = ("request_id", "list_name", "record_no")
ARRIVAL_ORDER = ("received_at", *RECORD_KEY)

_ALL_COLUMNS = dict.fromkeys(column for entity in ENTITIES for column in entity.columns)
_BODY_SCHEMA = f"struct<{', '.join(f'{name}: array<variant>' for name in LIST_TABLES)}>"
_RECORD_SCHEMA = f"struct<{', '.join(f'{column}: variant' for column in _ALL_COLUMNS)}>"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`, since the log has at-least-once delivery.

    Spark drops duplicates before the shuffle in batch mode but not in streaming, where a heavily
    redelivered request could overload one task. Streams are therefore deduplicated within each
    Arrow batch first. Only the ids leave the JVM for this step.
    """

    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids, return_index=True)[1]] = True
        return pa.array(is_first)

    if requests.isStreaming:
        is_first_udf = arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
        requests = requests.filter(is_first_udf("request_id"))
    return requests.dropDuplicates(["request_id"])


def split_records(requests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode record lists into one row per element, with its target table and VARIANT `record`.

    For bodies handled by the fallback parser, the element is in `exact_record` instead.
    `is_readable` flags bodies that are non-empty JSON objects, and `spans_tables` flags those with
    records for multiple tables. With `keep_empty`, every request has exactly one row flagged
    `opens_request`, using a placeholder with a null `record_no` if necessary.
    """
    record_lists = [
        struct(
            lit(name).alias("list_name"),
            lit(entity.name).alias("table_name"),
            _zip_records(col("content")[name], col("exact_content")[name]).alias(
                "elements"
            ),
        )
        for name, entity in LIST_TABLES.items()
    ]
    explode_func = posexplode_outer if keep_empty else posexplode
    is_object = isnotnull("content") | isnotnull("exact_content")
    is_readable = is_object & ~json_values.is_empty_object(col("body"))
    is_first_list = col("list_name") == next(iter(LIST_TABLES))
    body_flags = {"is_readable": is_readable, "spans_tables": _spans_tables()}
    return (
        _parse_bodies(requests, _BODY_SCHEMA)
        .withColumns(body_flags)
        .select(
            "request_id",
            "received_at",
            "caller",
            *body_flags,
            inline(array(*record_lists)),
        )
        .select("*", explode_func("elements").alias("index", "element"))
        .select("*", "element.*")
        .withColumns(
            {
                "record_no": col("index") + 1,
                "opens_request": is_first_list & (coalesce("index", lit(0)) == 0),
            }
        )
        .filter(isnotnull("record_no") | col("opens_request"))
        .drop("elements", "element", "index")
    )


def describe_records(requests: DataFrame) -> DataFrame:
    """Return each record as JSON text, with its JSON type and target table."""
    records = split_records(requests).withColumn("record_json", _record_json())
    json_type = json_values.json_type(col("record_json")).alias("json_type")
    return records.select(*RECORD_KEY, "table_name", json_type, "record_json")


def validate_records(
    requests: DataFrame,
    keep_empty: bool = False,
    rules: Rules = STANDARD_RULES,
    spell_out_all: bool = False,
) -> DataFrame:
    """Validate `split_records` output, adding typed values in the stacked schema and `errors`.

    `errors` lists rule violations as `column:code` and is empty for valid records. Rejected records
    retain any parseable values and their JSON text in `record_json`. With `spell_out_all`, valid
    records also get `record_json`, and `spans_tables` is retained so callers can filter them.
    """
    records = split_records(requests, keep_empty)
    if not spell_out_all:
        records = records.drop("spans_tables")
    metadata_columns = [
        column for column in records.columns if column not in ("record", "exact_record")
    ]
    for step in _validation_steps(rules):
        records = records.withColumns(step)
    record_json = (
        _record_json() if spell_out_all else when(is_rejected(), _record_json())
    )
    return records.select(
        *metadata_columns, *STACKED_COLUMNS, "errors", record_json.alias("record_json")
    )


def is_valid() -> Column:
    return col("errors") == ""


def is_rejected() -> Column:
    return col("errors") != ""


def valid_records(requests: DataFrame) -> DataFrame:
    return validate_records(requests).filter(is_valid())


def valid_employees(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid employee records in the employee table schema, followed by `extra_columns`."""
    return unstack_table(valid_records(requests), EMPLOYEES, *extra_columns)


def rejected_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(is_rejected()).select(
        *RECORD_KEY, "errors", "record_json"
    )


def coerce_integer_fields(requests: DataFrame) -> DataFrame:
    """Return one row per integer field of each object record, with its value or coercion error."""
    members = col("members")
    integer_fields = [
        struct(
            lit(name).alias("field_name"),
            _extract_field(members[name], name).alias("field"),
        )
        for name in INTEGER_COLUMNS
    ]
    entity_fields = (
        when(~_is_object(), None)
        .when(col("table_name") == EMPLOYEES.name, array(*integer_fields))
        .otherwise(array(integer_fields[0]))
    )
    field, digits = col("field"), col("digits")
    error = when(isnull("int_value"), json_values.integer_error(field, digits))
    return (
        split_records(requests)
        .withColumn("members", col("record").try_cast(_RECORD_SCHEMA))
        .select(*RECORD_KEY, inline(entity_fields))
        .withColumn("digits", json_values.integer_digits(field))
        .withColumn("int_value", digits.try_cast("bigint"))
        .select(*RECORD_KEY, "field_name", "int_value", error.alias("error"))
    )


def build_responses(validated_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute each request's status and `extra_aggs` from `validate_records` with `keep_empty`.

    A table's valid records are always inserted, but count as successful only if the request has no
    rejects for that table. A failed request may therefore still add rows, as shown by `inserted`.
    """
    successful_count = sum(
        when(bool_or(_belongs_to_entity(entity) & is_rejected()), 0).otherwise(
            count_if(_belongs_to_entity(entity) & is_valid())
        )
        for entity in ENTITIES
    )
    totals = validated_df.groupBy("request_id", "received_at", "is_readable").agg(
        successful_count.alias("successful_records"),
        count_if(is_valid()).alias("inserted"),
        count_if(is_rejected()).alias("rejected"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    outcome = first_match(
        {
            "invalid": ~col("is_readable"),
            "success": col("rejected") == 0,
            "partial": col("successful_records") > 0,
        }
    ).otherwise("failed")
    return totals.withColumn("outcome", outcome).selectExpr(
        "request_id",
        "received_at",
        "CASE outcome WHEN 'success' THEN 200 WHEN 'partial' THEN 207 ELSE 400 END AS status",
        "outcome",
        "successful_records",
        "inserted",
        "rejected",
        *extra_aggs,
    )


def count_ignored_keys(requests: DataFrame) -> DataFrame:
    """Count occurrences of body and record keys that match no known list or column."""
    scopes = [
        when(col("name") == name, entity.name) for name, entity in LIST_TABLES.items()
    ]
    body_keys = coalesce(map_keys("content"), map_keys("exact_content"))
    is_list = col("scope") != "request"
    name = col("name")
    values = col("content")[name]
    exact_values = col("exact_content")[name]
    elements = _zip_records(values.try_cast("array<variant>"), exact_values)
    records = (
        _parse_bodies(requests, "map<string,variant>")
        .withColumn("name", explode(body_keys))
        .withColumn("scope", coalesce(*scopes, lit("request")))
        .withColumn("elements", when(is_list, elements))
        .select("request_id", "received_at", "name", "scope", inline_outer("elements"))
    )
    expected_keys = coalesce(
        *(
            when(col("scope") == entity.name, lit(list(entity.columns)))
            for entity in ENTITIES
        )
    )
    record_keys = map_keys(col("record").try_cast("map<string,variant>"))
    unknown_keys = array_except(
        coalesce(record_keys, map_keys("exact_record.fields")), expected_keys
    )
    ignored_keys = when(is_list, unknown_keys).otherwise(array("name"))
    return (
        records.withColumn("key_name", explode(ignored_keys))
        .groupBy("scope", "key_name")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("request_id").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _parse_bodies(requests: DataFrame, schema: str) -> DataFrame:
    """Deduplicate requests and parse JSON object bodies into either `content` or `exact_content`.

    Only bodies that Spark cannot parse are sent to the Python fallback parser.
    """
    content = json_values.document_content(col("document"), schema)
    unparsed_body = when(isnull("content"), col("body"))
    return (
        deduplicate_requests(requests)
        .withColumn("document", json_values.parse_document(col("body")))
        .withColumn("content", prevent_inlining(content))
        .withColumn("exact_content", exact_json.parse_body(unparsed_body))
    )


def _spans_tables() -> Column:
    tables = [
        when(array_size(col(content_column)[name]) > 0, entity.name)
        for content_column in ("content", "exact_content")
        for name, entity in LIST_TABLES.items()
    ]
    return ~equal_null(least(*tables), greatest(*tables))


def _zip_records(records: Column, exact_records: Column) -> Column:
    return arrays_zip(
        coalesce(records, array()).alias("record"),
        coalesce(exact_records, array()).alias("exact_record"),
    )


def _record_json() -> Column:
    return coalesce("exact_record.json", json_values.to_json_text(col("record")))


def _is_object() -> Column:
    return isnotnull("members") | isnotnull("exact_record.fields")


def _extract_field(member: Column, key: Column | str) -> Column:
    """Return an unpacked record field from the output of either parser."""
    return coalesce(col("exact_record.fields")[key], json_values.unpack_variant(member))


@lru_cache
def _validation_steps(rules: Rules) -> tuple[dict[str, Column], ...]:
    """Build the validation projections, each of which depends on the previous ones.

    Cached because there are many column expressions to construct.
    """
    members = col("members")
    raw_fields = {
        column: _extract_field(members[column], column)
        for column in STACKED_COLUMNS
        if column != "label"
    }
    raw_fields["label"] = _extract_field(
        coalesce(
            *(
                when(_belongs_to_entity(entity), members[entity.label])
                for entity in ENTITIES
            )
        ),
        coalesce(
            *(when(_belongs_to_entity(entity), entity.label) for entity in ENTITIES)
        ),
    )
    # Digit parsing and rule checks both use interpreted evaluation for unusual values. Grouping
    # them in one projection lets whole-stage codegen cover all the other steps.
    checks = {
        **{
            f"{column}_digits": json_values.integer_digits(_field(column))
            for column in INTEGER_COLUMNS
        },
        **{
            f"breaks_rule_{index}": _violates_rule(rule)
            for index, rule in enumerate(rules)
        },
    }
    errors = concat_ws(
        ",", *(_column_error(column, rules) for column in STACKED_COLUMNS)
    )
    errors = when(_is_object(), errors).when(isnotnull("record_no"), "record_type")
    return (
        {"members": col("record").try_cast(_RECORD_SCHEMA)},
        {f"{column}_field": field for column, field in raw_fields.items()},
        checks,
        {column: _value(column, _digits(column)) for column in STACKED_COLUMNS},
        {"errors": prevent_inlining(errors)},
    )


def _value(column: str, digits: Column) -> Column:
    """Return a stacked column's typed value, or null if conversion fails."""
    if column in INTEGER_COLUMNS:
        return digits.try_cast("bigint")
    return json_values.string_value(_field(column))


def _violates_rule(rule: Rule) -> Column:
    column = rule.entity.stacked_name(rule.column)
    value = _value(column, json_values.integer_digits(_field(column)))
    return when(_belongs_to_entity(rule.entity), ~rule.holds(value))


def _column_error(column: str, rules: Rules) -> Column:
    """Return `column:code` for an invalid stacked column, using the target table's column name."""
    if column in INTEGER_COLUMNS:
        code = when(
            isnull(column), json_values.integer_error(_field(column), _digits(column))
        )
    else:
        code = when(isnull(column), json_values.string_error(_field(column)))
    for index, rule in enumerate(rules):
        if rule.entity.stacked_name(rule.column) == column:
            code = code.when(col(f"breaks_rule_{index}"), rule.code)
    # If the record's table lacks the column, the prefix is null and concat returns null.
    prefixes = [
        when(_belongs_to_entity(entity), f"{entity_column}:")
        for entity in ENTITIES
        for entity_column in entity.columns
        if entity.stacked_name(entity_column) == column
    ]
    return concat(coalesce(*prefixes), code)


def _belongs_to_entity(entity: Entity) -> Column:
    return col("table_name") == entity.name


def _field(column: str) -> Column:
    return col(f"{column}_field")


def _digits(column: str) -> Column:
    return col(f"{column}_digits")
