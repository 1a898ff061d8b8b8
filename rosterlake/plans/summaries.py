"""Approximate aggregates and samples for queries that do not need a full table scan or shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rosterlake.operators import sketches
from rosterlake.operators.requests import valid_employees
from rosterlake.sources.inputs import Inputs
from rosterlake.sources.warehouse import Warehouse


def approx_distinct_employees(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate all-time distinct employees per department from stored per-object sketches."""
    id_sketches = sketches.sketch_ids(Inputs(spark, input_dir).read("backup_employees"))
    return sketches.estimate_distinct_ids(
        Warehouse(spark, output_dir).save("id_sketches", id_sketches)
    )


def approx_reporting_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate per-caller quantiles of the lag between hire time and request arrival."""
    records = valid_employees(
        Inputs(spark, input_dir).requests(), "caller", "received_at"
    )
    return sketches.lag_quantiles(records)


def approx_frequent_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find high-frequency names in the backups, which are likely placeholders."""
    return sketches.frequent_names(Inputs(spark, input_dir).read("backup_employees"))


def approx_known_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check incoming employee IDs against a stored Bloom filter of the live IDs."""
    inputs = Inputs(spark, input_dir)
    bloom_filter = sketches.build_bloom_filter(inputs.employees())
    bloom_filter = Warehouse(spark, output_dir).save("live_id_filter", bloom_filter)
    id_counts = (
        valid_employees(inputs.requests())
        .groupBy("id")
        .agg(count("*").alias("records"))
    )
    return sketches.probe_bloom_filter(id_counts, bloom_filter)


def audit_sample(spark: SparkSession, input_dir: str, size: int = 20) -> DataFrame:
    """Return a reproducible random sample, stratified by department, for manual review."""
    return sketches.stratified_sample(
        Inputs(spark, input_dir).employees(), "department_id", size
    )
