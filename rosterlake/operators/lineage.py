"""Trace record lineage across loads, inserts and restores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rosterlake.functions.columns import first_match, sum_where
from rosterlake.functions.datetimes import timestamp_literal
from rosterlake.model import (
    DIMENSIONS,
    EMPLOYEES,
    stack_tables,
    union_all,
    unstack_table,
)
from rosterlake.operators import requests as posted
from rosterlake.operators.joins import first_event_after, lookup
from rosterlake.operators.snapshots import BackupListing, resolve_restores
from rosterlake.operators.uploads import (
    LOAD_ORDER,
    Uploads,
    last_loads,
    load_outcomes,
    loaded_rows,
    successful_loads,
)
from rosterlake.runtime import materialize


def find_reject_corrections(requests: DataFrame) -> DataFrame:
    """For each rejected employee, find the first later request with a valid record for its id."""
    records = materialize(
        posted.validate_records(requests)
        .filter(col("table_name") == EMPLOYEES.name)
        .select(*posted.ARRIVAL_ORDER, "id", posted.is_valid().alias("is_valid"))
    )
    rejected = records.filter(~col("is_valid"))
    accepted = records.filter("is_valid").select("id", "received_at", "request_id")
    corrections = lookup(accepted, rejected.select("id").distinct(), "id", "left_semi")
    status = first_match({"untraceable": isnull("id"), "open": isnull("event")})
    return first_event_after(
        rejected, corrections, "id", "received_at", "received_at"
    ).select(
        *posted.RECORD_KEY,
        "id",
        status.otherwise("fixed").alias("status"),
        col("event.request_id").alias("fixed_request_id"),
        col("event.received_at").alias("fixed_at"),
    )


def find_missing_dimension_references(
    requests: DataFrame, departments: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Find department and job ids that posted employees reference but the dimension tables lack.

    `announced_at` is when the dimension record itself was first posted, or null if it never was.
    """
    is_employee = col("table_name") == EMPLOYEES.name
    foreign_keys = [
        _dimension_reference(lit(entity.name), entity.foreign_key)
        for entity in DIMENSIONS
    ]
    primary_key = _dimension_reference(col("table_name"), "id")
    dimensions = stack_tables(dict(zip(DIMENSIONS, (departments, jobs))))
    known_keys = dimensions.select(inline(array(primary_key))).distinct()
    references = posted.valid_records(requests).select(
        inline(when(is_employee, array(*foreign_keys)).otherwise(array(primary_key))),
        "received_at",
        is_employee.alias("is_use"),
    )
    unmatched = lookup(references, known_keys, ["dimension", "id"], "left_anti")
    references = materialize(
        unmatched.groupBy("dimension", "id", "is_use", "received_at").count()
    )
    first_posted = (
        references.filter(~col("is_use"))
        .groupBy("dimension", "id")
        .agg(F.min("received_at").alias("announced_at"))
    )
    is_early = isnull("announced_at") | (col("received_at") < col("announced_at"))
    return (
        lookup(references.filter("is_use"), first_posted, ["dimension", "id"])
        .groupBy("dimension", "id", "announced_at")
        .agg(
            F.min("received_at").alias("first_used_at"),
            F.sum("count").alias("records"),
            sum_where(is_early, "count").alias("early_records"),
        )
    )


def find_overwritten_inserts(requests: DataFrame, uploads: Uploads) -> DataFrame:
    """Find accepted employee ids missing from the next full load and flag those later recovered."""
    loads = _employee_loads(uploads)
    last_load = last_loads(loads).first()
    last_file_id = lit(last_load.file_id if last_load else None)
    last_uploaded_at = (
        timestamp_literal(last_load.uploaded_at) if last_load else lit(None)
    )

    inserts = materialize(
        posted.valid_employees(requests, "table_name", "request_id", "received_at")
        .select("table_name", "request_id", "received_at", "id")
        .distinct()
    )
    overwritten = first_event_after(
        inserts, loads, "table_name", "received_at", "uploaded_at"
    )
    overwritten = overwritten.select("request_id", "id", "event.file_id").dropna()
    loaded_ids = materialize(
        loaded_rows(loads, uploads.lines).select("file_id", "id").dropna().distinct()
    )
    current_ids = (
        loaded_ids.filter(col("file_id") == last_file_id)
        .select("id")
        .union(inserts.filter(col("received_at") >= last_uploaded_at).select("id"))
        .distinct()
        .withColumn("is_recovered", lit(True))
    )
    lost_inserts = lookup(overwritten, loaded_ids, ["file_id", "id"], "left_anti")
    return (
        lookup(lost_inserts, current_ids, "id")
        .select("request_id", "id", "file_id", "is_recovered")
        .fillna({"is_recovered": False})
    )


def trace_row_lineage(
    employees: DataFrame, uploads: Uploads, requests: DataFrame
) -> DataFrame:
    """Return each distinct live row with the latest file and request that contained it.

    All three inputs are aggregated together, so duplicates are combined before the shuffle.
    """
    request_order = ("received_at", "request_id")
    file_rows = unstack_table(
        loaded_rows(_employee_loads(uploads), uploads.lines), EMPLOYEES, *LOAD_ORDER
    )
    request_rows = posted.valid_employees(requests, *request_order)
    in_file = isnotnull("file_id")
    in_request = isnotnull("request_id")
    origin = first_match(
        {"both": in_file & in_request, "file": in_file, "request": in_request}
    )
    return (
        union_all([employees.withColumn("is_live", lit(True)), file_rows, request_rows])
        .groupBy(*EMPLOYEES.columns)
        .agg(
            F.max("is_live").alias("is_live"),
            F.max(struct(*LOAD_ORDER)).file_id.alias("file_id"),
            F.max(struct(*request_order)).request_id.alias("request_id"),
        )
        .filter("is_live")
        .drop("is_live")
        .withColumn("origin", origin.otherwise("unknown"))
    )


def replay(
    uploads: Uploads, requests: DataFrame, restores: DataFrame, backups: BackupListing
) -> DataFrame:
    """Rebuild the employee table from all loads, inserts and restores, with each row's origin.

    A load overwrites the table and appends are commutative, so the result is the latest load plus
    all appends at or after its upload time. Operations need not be applied sequentially.
    """
    loads = _employee_loads(uploads)
    restores = restores.filter(col("table_id") == EMPLOYEES.name)
    if last_load := last_loads(loads).first():
        loads = loads.filter(col("file_id") == last_load.file_id)
        requests = requests.filter(
            col("received_at") >= timestamp_literal(last_load.uploaded_at)
        )
        restores = restores.filter(
            col("requested_at") >= timestamp_literal(last_load.uploaded_at)
        )

    shards = backups.shards(EMPLOYEES)
    restored_objects = (
        resolve_restores(restores, shards)
        .join(shards, "stamp")
        .filter(col("created_at") <= col("requested_at"))
        .select("object_id", "restore_id")
    )
    loaded = unstack_table(loaded_rows(loads, uploads.lines), EMPLOYEES, "file_id")
    inserted = posted.valid_employees(requests, "request_id")
    restored = lookup(
        backups.records[EMPLOYEES], restored_objects, "object_id", "inner"
    )
    return union_all(
        df.select(
            *EMPLOYEES.columns, lit(origin).alias("origin"), df[key].alias("origin_id")
        )
        for df, origin, key in (
            (loaded, "load", "file_id"),
            (inserted, "insert", "request_id"),
            (restored, "restore", "restore_id"),
        )
    )


def _employee_loads(uploads: Uploads) -> DataFrame:
    return materialize(successful_loads(load_outcomes(uploads.aimed_at(EMPLOYEES))))


def _dimension_reference(dimension: Column, id_column: str) -> Column:
    return struct(dimension.alias("dimension"), col(id_column).alias("id"))
