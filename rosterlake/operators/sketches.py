"""Sketches for approximate distinct counts, quantiles, frequent items and set membership."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from rosterlake.functions.columns import row_hash
from rosterlake.functions.datetimes import is_utc_form, time_bucket, parse_utc_timestamp
from rosterlake.operators.joins import join_null_safe

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14

# The frequent-items sketch overestimates by at most 0.022% of the rows at this size.
_ITEMS_TRACKED = 10_000
_SKETCH_MERGE_GROUPS = 256

# Blocked Bloom filter: each id sets six bits in one 64-bit word, for about 0.6% false positives.
_BITS_PER_ID = 14
_NUM_HASHES = 6
_WORDS_PER_PAGE = 32


def sketch_ids(backup_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of employee ids for each backup object and department."""
    return (
        backup_df.filter(isnotnull("id"))
        .groupBy("object_id", "department_id")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", _HLL_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Merge `sketch_ids` output to estimate distinct ids per department and overall."""
    merge_aggs = [
        F.sum("row_count").alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    department_sketches = sketches.groupBy("department_id").agg(*merge_aggs)
    total_sketch = department_sketches.agg(*merge_aggs).withColumn(
        "is_total", lit(True)
    )
    return (
        department_sketches.withColumn("is_total", lit(False))
        .unionByName(total_sketch, allowMissingColumns=True)
        .selectExpr(
            "is_total",
            "department_id",
            "coalesce(row_count, 0) AS row_count",
            "hll_sketch_estimate(sketch) AS employees",
        )
    )


def lag_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 lag in seconds from hire time to `received_at`, per caller."""
    raw_datetime = col("datetime")
    lag_seconds = time_bucket(col("received_at"), 1) - time_bucket(
        parse_utc_timestamp(raw_datetime), 1
    )
    return (
        records.filter(is_utc_form(raw_datetime))
        .groupBy("caller")
        .agg(
            count("*").alias("records"),
            percentile_approx(lag_seconds, [0.5, 0.9, 0.99], accuracy=1000).alias(
                "lags"
            ),
        )
        .selectExpr(
            "caller", "records", "lags[0] AS p50", "lags[1] AS p90", "lags[2] AS p99"
        )
    )


def frequent_names(df: DataFrame, min_support: float = 0.0015) -> DataFrame:
    """Return names whose estimated relative frequency is at least `min_support`.

    Only sketches are shuffled. They are merged in two stages so that the final task receives a
    bounded number of them, regardless of the partition count.
    """
    num_candidates = math.ceil(2 / min_support)
    max_tracked = max(_ITEMS_TRACKED, 5 * num_candidates)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {num_candidates})"
    return (
        df.filter(isnotnull("name"))
        .groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(name, {max_tracked})").alias("sketch"),
        )
        .groupBy(lit(True))
        .agg(F.sum("total").alias("total"), expr(top_k_expr).alias("top"))
        .select("total", inline("top").alias("name", "row_estimate"))
        .filter(col("row_estimate") >= col("total") * min_support)
        .drop("total")
    )


def build_bloom_filter(df: DataFrame) -> DataFrame:
    """Build a Bloom filter of the ids as a DataFrame of numbered bitmap pages.

    The filter is built and probed through shuffles, so it never has to fit on a single machine.
    """
    ids = df.select("id").dropna()
    estimated_count = ids.agg(approx_count_distinct("id")).first()[0]
    num_pages = max(
        1, math.ceil(estimated_count * _BITS_PER_ID / (64 * _WORDS_PER_PAGE))
    )
    sparse_words = map_from_entries(collect_list(struct("word", "bits")))
    dense_words = transform(
        sequence(lit(0), lit(_WORDS_PER_PAGE - 1)),
        lambda word_index: coalesce(try_element_at("set_words", word_index), lit(0)),
    )
    return (
        ids.withColumns(_bloom_filter_address(num_pages))
        .groupBy("page", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("page")
        .agg(sparse_words.alias("set_words"))
        .select(
            "page",
            lit(num_pages).cast("bigint").alias("pages"),
            dense_words.alias("words"),
        )
    )


def probe_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Test each id against the filter and add `maybe_known`. False means definitely absent."""
    metadata = bloom_filter.select("pages").first()
    matched_bits = get("words", col("word")).bitwiseAND(col("bits"))
    return (
        df.withColumns(_bloom_filter_address(metadata.pages if metadata else 1))
        .join(bloom_filter.select("page", "words"), "page", "left")
        .select(*df.columns, matched_bits.eqNullSafe(col("bits")).alias("maybe_known"))
    )


def stratified_sample(
    df: DataFrame, stratum: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` distinct rows per stratum, adding its distinct count as `population`.

    Selects the rows with the smallest hashes, so the sample is deterministic for a given input and
    seed. Spark limits each partition to the top `size` rows per stratum before the window shuffle.
    """
    distinct_df = df.distinct()
    populations = distinct_df.groupBy(stratum).agg(count("*").alias("population"))
    sample_window = Window.partitionBy(stratum).orderBy(
        row_hash(df.columns, seed), *df.columns
    )
    sample_df = distinct_df.withColumn(
        "place", row_number().over(sample_window)
    ).filter(col("place") <= size)
    return join_null_safe(sample_df, populations, [stratum]).select(
        *df.columns, "population"
    )


def _bloom_filter_address(num_pages: int) -> dict[str, Column]:
    """Return the Bloom filter page, word index and bitmask for an id."""
    id_hash = xxhash64("id", lit("bits"))
    one = lit(1).cast("bigint")
    bitmasks = [
        call_function(
            "shiftleft", one, shiftright(id_hash, 6 * n).bitwiseAND(63).cast("int")
        )
        for n in range(_NUM_HASHES)
    ]
    return {
        "page": pmod(xxhash64("id", lit("page")), lit(num_pages)),
        "word": pmod(F.hash("id"), lit(_WORDS_PER_PAGE)),
        "bits": reduce(lambda acc, mask: acc.bitwiseOR(mask), bitmasks),
    }
