"""Full reply payloads for insert requests: message, accepted records and errors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from rosterlake.functions.rules import STANDARD_RULES, Rules
from rosterlake.operators import requests as posted

# The message for each outcome, and the order of the record lists in a reply.
MESSAGES = {
    "invalid": "Invalid or missing JSON",
    "success": "Data inserted successfully",
    "partial": "Partial success",
    "failed": "Failed to insert any records",
}
LIST_ORDER = ["departments", "jobs", "employees", "hired_employees"]


def build_replies(requests: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Extend `requests.build_responses` output with `message`, `error_list` and a JSON `reply`.

    A reply depends only on the body and the rules, so a redelivered request gets the same reply.
    The data collected for each reply is bounded by the contents of its request body.
    """
    validated_df = posted.validate_records(
        requests, keep_empty=True, rules=rules, spell_out_all=True
    )
    # Valid records are echoed only when another table has a reject. Otherwise a count is enough.
    should_collect = posted.is_rejected() | (posted.is_valid() & col("spans_tables"))
    validated_df = validated_df.withColumns(
        {
            "place": array_position(lit(LIST_ORDER), col("list_name")).cast("int"),
            "record_json": when(should_collect, col("record_json")),
        }
    )
    record = struct("place", "record_no", "errors", "record_json")
    records = sort_array(collect_list(when(should_collect, record)))

    message = coalesce(
        *(when(col("outcome") == outcome, text) for outcome, text in MESSAGES.items())
    )
    accepted = F.filter(
        "records", lambda r: ~arrays_overlap("rejects.place", _table_list_positions(r))
    )
    message_json = _as_json(col("message"))
    detailed_reply = _json_object(
        message=message_json,
        successful_records=_json_array(accepted, lambda r: r.record_json),
        errors=_json_array(col("rejects"), _error_entry),
    )
    success_reply = _json_object(
        message=message_json, records_processed=_as_json(col("inserted"))
    )
    reply = (
        when(col("outcome") == "invalid", _json_object(error=message_json))
        .when(col("outcome") == "success", success_reply)
        .otherwise(detailed_reply)
    )
    errors = transform(
        "rejects", lambda r: concat_ws("/", _record_list_name(r), r.record_no, r.errors)
    )
    return (
        posted.build_responses(validated_df, records=records)
        .withColumns(
            {
                "message": message,
                "rejects": F.filter("records", lambda r: r.errors != ""),
            }
        )
        .withColumn("error_list", when(col("rejected") > 0, array_join(errors, ";")))
        .withColumn("reply", reply)
        .drop("records", "rejects")
    )


def _record_list_name(record: Column) -> Column:
    return element_at(lit(LIST_ORDER), record.place)


def _table_list_positions(record: Column) -> Column:
    """Return the 1-based `LIST_ORDER` positions of all lists that target the record's table."""
    tables = [posted.LIST_TABLES[name] for name in LIST_ORDER]
    positions = [
        [pos for pos, target in enumerate(tables, 1) if target == table]
        for table in tables
    ]
    return element_at(lit(positions), record.place)


def _error_entry(reject: Column) -> Column:
    return _json_object(
        list_name=_as_json(_record_list_name(reject)),
        record_no=_as_json(reject.record_no),
        record=reject.record_json,
        errors=_as_json(reject.errors),
    )


def _as_json(value: Column) -> Column:
    return to_json(value.cast("variant"))


def _json_object(**fields: Column) -> Column:
    """Build a JSON object from serialized values, inserted verbatim to keep number formatting."""
    entries = (
        concat(lit(f'"{name}":'), value_json) for name, value_json in fields.items()
    )
    return concat(lit("{"), concat_ws(",", *entries), lit("}"))


def _json_array(items: Column, serialize: Callable[[Column], Column]) -> Column:
    return concat(lit("["), array_join(transform(items, serialize), ","), lit("]"))
