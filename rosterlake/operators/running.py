"""Running aggregates over groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, spark_partition_id

from rosterlake.runtime import materialize


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str], Column],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the running sum, minimum or maximum of `value_column` over each group's preceding rows.

    `output_column` is null for the first row of a group. Groups are range-partitioned by `order`,
    and each range gets an extra row aggregating all earlier ranges, so no task sorts a whole group.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    # Materialize because range boundaries are resampled on every evaluation.
    partitioned_df = materialize(partitioned_df)
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(agg_func(value_column).alias(value_column))
        .withColumn(
            value_column,
            agg_func(value_column).over(
                preceding_window.partitionBy(*keys).orderBy("_range")
            ),
        )
    )
    partition_window = preceding_window.partitionBy(*keys, "_range").orderBy(
        "_is_row", *order
    )
    return (
        partitioned_df.withColumn("_is_row", lit(True))
        .unionByName(
            prefix_aggs.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumn(output_column, agg_func(value_column).over(partition_window))
        .filter("_is_row")
        .drop("_range", "_is_row")
    )
