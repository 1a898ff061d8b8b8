"""Dashboard metrics across all years. Each function takes the output of `reports.hires`.

Windows here run over counts per department and job or day, or over the rows of a non-skewed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc,
    equal_null,
    explode,
    first,
    grouping_id,
    isnotnull,
    last,
    lit,
    rank,
    row_number,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from rosterlake.functions.columns import any_of, sum_where
from rosterlake.operators.joins import lookup_all, mark_hot_keys
from rosterlake.runtime import keeps_only_result, materialize

_ROLLUP_GRAIN = ("year", "department_id", "job_id")


def rollup(hires: DataFrame) -> DataFrame:
    """Count hires and distinct employees per year, with subtotals by quarter, department and job.

    An exact distinct count expands each row into all eight grouping sets. An id that appears in
    only one cube cell of its year adds exactly 1 to every set, so such ids are pre-aggregated to a
    count per cell, and only the few that span cells are expanded.

    Rows are shuffled once, by id, to separate the two cases. To avoid skew, hot ids skip that
    shuffle and are expanded like ids that span cells, which gives an exact count for any id.
    """
    dimensions = ("quarter", "department_id", "job_id")
    id_window = Window.partitionBy("id", "year").orderBy(*dimensions)
    full_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans_cells = any_of(
        ~equal_null(first(dim).over(full_window), last(dim).over(full_window))
        for dim in dimensions
    )
    is_first = row_number().over(id_window) == 1

    (marked,) = mark_hot_keys("id", hires)
    skewed = marked.filter("is_hot").withColumn("shared_id", col("id"))
    non_skewed = marked.filter("NOT is_hot").withColumns(
        {
            "shared_id": when(spans_cells, col("id")),
            "own_id": when(~spans_cells & is_first, col("id")),
        }
    )
    cells = (
        non_skewed.unionByName(skewed, allowMissingColumns=True)
        .groupBy("year", *dimensions, "shared_id")
        .agg(F.count("*").alias("count"), F.count("own_id").alias("own_ids"))
    )
    grouping_sets = [
        ["year", *(dim for bit, dim in enumerate(dimensions) if mask >> bit & 1)]
        for mask in range(2 ** len(dimensions))
    ]
    return (
        cells.groupingSets(grouping_sets, "year", *dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("count").alias("hires"),
            (F.sum("own_ids") + count_distinct("shared_id")).alias("employees"),
        )
        .select("year", "total_level", *dimensions, "hires", "employees")
    )


def top_jobs(hires: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top jobs by hires per department and year. Ties share a rank and are all kept."""
    counts = (
        hires.dropna(subset=list(_ROLLUP_GRAIN))
        .groupBy(*_ROLLUP_GRAIN)
        .agg(F.count("*").alias("hires"))
    )
    totals = counts.groupBy("year", "department_id").agg(F.sum("hires").alias("total"))
    rank_window = Window.partitionBy("year", "department_id").orderBy(desc("hires"))
    return (
        counts.withColumn("job_rank", rank().over(rank_window))
        .filter(col("job_rank") <= top_n)
        .join(totals, ["year", "department_id"])
        .select(
            *_ROLLUP_GRAIN,
            "hires",
            "job_rank",
            (col("hires") / col("total")).alias("share"),
        )
    )


def monthly_trend(hires: DataFrame, year: int) -> DataFrame:
    """Return hires per department for all 12 months, with a running total and YoY growth."""
    hire_year = col("year")
    hire_month = col("hire_month")
    month = col("month")
    hired_by_month_end = (hire_year < year) | (
        (hire_year == year) & (hire_month <= month)
    )
    yoy_change = col("hires") - col("prior_year_hires")
    return (
        hires.filter(isnotnull("department_id"))
        .groupBy("department_id", "year", F.month("hire_date").alias("hire_month"))
        .count()
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .groupBy("department_id", "month")
        .agg(
            sum_where((hire_year == year) & (hire_month == month), "count").alias(
                "hires"
            ),
            sum_where(hired_by_month_end, "count").alias("cumulative_hires"),
            sum_where((hire_year == year - 1) & (hire_month == month), "count").alias(
                "prior_year_hires"
            ),
        )
        .withColumn("growth", try_divide(yoy_change, "prior_year_hires"))
    )


def detect_spikes(
    hires: DataFrame, baseline_days: int = 28, num_stddevs: int = 3, min_hires: int = 5
) -> DataFrame:
    """Find days when a department's hires exceed its trailing mean plus `num_stddevs` * stddev.

    Days without hires count as zero. The comparison is rearranged into integer arithmetic, so
    floating-point error never flags a day that lies exactly on the threshold.
    """
    baseline_window = (
        Window.partitionBy("department_id")
        .orderBy(unix_date("hire_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("hires").cast("decimal(14,0)")
    total = col("total").cast("decimal(16,0)")
    sum_of_squares = col("squares")
    excess = count * baseline_days - total
    scaled_variance = sum_of_squares * baseline_days - total * total
    is_spike = (excess > 0) & (excess * excess > scaled_variance * num_stddevs**2)
    return (
        hires.filter(isnotnull("department_id"))
        .groupBy("department_id", "hire_date")
        .agg(F.count("*").alias("hires"))
        .withColumn("total", coalesce(F.sum("hires").over(baseline_window), lit(0)))
        .withColumn(
            "squares", coalesce(F.sum(count * count).over(baseline_window), lit(0))
        )
        .filter((col("hires") >= min_hires) & is_spike)
        .select(
            "department_id",
            "hire_date",
            "hires",
            (col("total") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
        )
    )


@keeps_only_result
def allocate_unassigned(hires: DataFrame, iterations: int = 10) -> DataFrame:
    """Allocate hires with a null department or job across the cells they could belong to.

    Uses expectation-maximization: each iteration allocates them in proportion to the previous
    estimates. It runs on one row per (year, department, job) and never rescans `hires`. The cells
    are not shuffled: marginal totals are computed by partial aggregation and joined back.
    """
    counts = materialize(hires.groupBy(*_ROLLUP_GRAIN).count())
    unassigned = counts.filter("department_id IS NULL OR job_id IS NULL")
    unassigned = unassigned.select(array(*_ROLLUP_GRAIN).alias("margin"), "count")
    margin_keys = {
        "of_department": array("year", "department_id", lit(None)),
        "of_job": array("year", lit(None), "job_id"),
        "of_year": array("year", lit(None), lit(None).cast("bigint")),
    }
    cells = counts.dropna().selectExpr(
        *_ROLLUP_GRAIN, "count AS known", "double(count) AS estimate"
    )
    for _ in range(iterations):
        rates = materialize(
            cells.select(
                explode(array(*margin_keys.values())).alias("margin"), "estimate"
            )
            .groupBy("margin")
            .agg(F.sum("estimate").alias("total"))
            .join(unassigned, "margin")
            .select("margin", (col("count") / col("total")).alias("rate"))
        )
        rate_lookups = {name: rates.toDF(name, f"rate_{name}") for name in margin_keys}
        rate = sum(coalesce(f"rate_{name}", lit(0)) for name in margin_keys)
        estimate = (col("known") + col("estimate") * rate).alias("estimate")
        cells = lookup_all(cells.withColumns(margin_keys), rate_lookups).select(
            *_ROLLUP_GRAIN, "known", estimate
        )
        cells = materialize(cells)
    return cells
