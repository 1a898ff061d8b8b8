"""Compare approximate summaries with exact results."""

from __future__ import annotations

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size

from rosterlake.operators import sketches
from rosterlake.plans import summaries
from rosterlake.sources.inputs import Inputs
from tests.odd_inputs import EDGE_CASE_INPUTS
from tests.support import query_duckdb, to_multiset, write_input_files


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def inputs(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    return write_input_files(
        tmp_path_factory.mktemp("inputs"),
        **(EDGE_CASE_INPUTS if request.param == "odd" else {}),
    )


def test_approx_distinct_employee_count_is_within_five_percent(spark, inputs):
    exact_counts = query_duckdb(
        inputs,
        "SELECT grouping(department_id) = 1, department_id, count(*), count(DISTINCT id) "
        "FROM backup_employees WHERE id IS NOT NULL GROUP BY ROLLUP (department_id)",
    )

    estimates = summaries.approx_distinct_employees(spark, inputs).collect()

    assert len(estimates) == len(exact_counts)
    assert {row[:3]: row[3] for row in estimates} == {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact_counts
    }


def test_lag_quantiles_are_observed_values_within_one_percent_rank_error(spark, inputs):
    lag_expr = "date_diff('second', hired_at, date_trunc('second', received_at))"
    lags = dict(
        query_duckdb(
            inputs,
            f"SELECT caller, list_sort(list({lag_expr})) FROM posted_hires GROUP BY 1",
        )
    )

    rows = summaries.approx_reporting_lag(spark, inputs).collect()

    assert {row.caller: row.records for row in rows} == {
        caller: len(caller_lags) for caller, caller_lags in lags.items()
    }
    for row in rows:
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = lags[row.caller].index(value) + 1
            max_rank = bisect.bisect(lags[row.caller], value)
            tolerance = 0.01 * row.records + 1
            assert (
                min_rank - tolerance <= quantile * row.records <= max_rank + tolerance
            )


def test_approx_frequent_names_includes_all_frequent_and_no_rare_names(spark, inputs):
    exact_counts = dict(
        query_duckdb(
            inputs, "SELECT name, count(name) FROM backup_employees GROUP BY name"
        )
    )
    error_bound = sum(exact_counts.values()) / 1000

    estimates = dict(summaries.approx_frequent_names(spark, inputs).collect())

    assert estimates.keys() >= {
        name for name, count in exact_counts.items() if count > 2 * error_bound
    }
    for name, estimate in estimates.items():
        assert exact_counts[name] >= error_bound >= abs(estimate - exact_counts[name])


def test_frequent_name_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 490 = 0 THEN 'TBD' WHEN id % 1010 = 1 THEN 'rare' ELSE string(id) END"

    (row,) = sketches.frequent_names(
        spark.range(490_000).selectExpr(f"{name_expr} AS name")
    ).collect()

    assert row == ("TBD", pytest.approx(1000, abs=490))


def test_approx_known_ids_has_no_false_negatives(spark, inputs):
    posted_counts = dict(
        query_duckdb(inputs, "SELECT id, count(*) FROM posted_employees GROUP BY id")
    )
    known_ids = {
        row[0] for row in query_duckdb(inputs, "SELECT id FROM hired_employees")
    }

    rows = summaries.approx_known_ids(spark, inputs).collect()

    assert {row.id: row.records for row in rows} == posted_counts
    assert all(row.maybe_known for row in rows if row.id in known_ids)
    false_positive_flags = [row.maybe_known for row in rows if row.id not in known_ids]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    bloom_filter = sketches.build_bloom_filter(spark.range(100_000))

    probed_df = sketches.probe_bloom_filter(spark.range(200_000), bloom_filter)

    positive_counts = dict(
        probed_df.groupBy(col("id") < 100_000).agg(count_if("maybe_known")).collect()
    )
    assert positive_counts[True] == 100_000 and positive_counts[False] < 1500
    assert bloom_filter.agg(F.sum(size("words"))).first()[0] < 100_000 / 3


def test_audit_sample_is_complete_unbiased_and_deterministic(spark, inputs):
    ranked_rows = query_duckdb(
        inputs,
        "SELECT *, count(*) OVER (PARTITION BY department_id), "
        "row_number() OVER (PARTITION BY department_id ORDER BY id NULLS FIRST) "
        "FROM (SELECT DISTINCT * FROM hired_employees)",
    )
    percentile_ranks = {row[:6]: (row[6] - 0.5) / row[5] for row in ranked_rows}

    sample = summaries.audit_sample(spark, inputs).collect()

    assert len(set(sample)) == len(sample)
    assert Counter(row.department_id for row in sample) == {
        row[3]: min(20, row[5]) for row in ranked_rows
    }
    assert abs(sum(percentile_ranks[row] - 0.5 for row in sample)) <= 2 * math.sqrt(
        len(sample)
    )
    employees_df = Inputs(spark, inputs).employees()
    repartitioned_df = employees_df.union(employees_df).repartition(5)
    assert to_multiset(
        sketches.stratified_sample(repartitioned_df, "department_id", 20)
    ) == to_multiset(sample)
