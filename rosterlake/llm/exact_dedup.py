"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by a hash of their prefix. Only candidates that match another
document on both are read again, fully hashed and grouped by digest. The text of all other documents
is neither fully hashed nor shuffled. Every grouping uses partial aggregation and every join back is
a salted lookup, which handles skew no matter how often a text is duplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    substring,
    xxhash64,
)

from rosterlake.llm.batches import WHITESPACE
from rosterlake.llm.rows import build_bloom_filter, split_by_bloom_filter, unpack_row
from rosterlake.operators.joins import lookup
from rosterlake.runtime import keeps_only_result, materialize

Normalizer = Callable[[Column], Column]

PREFIX_BYTES = 1024


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, form feeds and line breaks. `replace` is faster than a regex here."""
    for character in WHITESPACE:
        text = replace(text, lit(character), lit(""))
    return text


def content_digest(normalize: Normalizer = without_whitespace) -> Column:
    """Return the SHA-256 hex digest of the normalized `text`."""
    return sha2(_normalized_bytes(normalize), 256)


def mark_exact_duplicates(
    documents: DataFrame, normalize: Normalizer = without_whitespace
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row, matching duplicates on normalized text.

    Each group keeps the row with the most characters before normalization, breaking ties by
    smallest id (nulls last). Null text is treated as empty. Identical rows are ordinary duplicates,
    so exactly one is kept. Empty input produces an empty result.
    """
    dedup_columns = {name: col(name) for name in ("keep_id", "group_size", "kept")}
    return unpack_row(_resolve_duplicates(documents, normalize), **dedup_columns)


def find_duplicate_groups(
    documents: DataFrame, normalize: Normalizer = without_whitespace
) -> DataFrame:
    """Return each row's `doc_id`, `digest` and the columns added by `mark_exact_duplicates`.

    No text is materialized or shuffled, regardless of the number of candidates. Documents ruled out
    by length or prefix are fully hashed only if the caller uses the `digest` column.
    """
    resolved = _resolve_duplicates(documents, normalize, carried="doc_id")
    return resolved.select("row.doc_id", "keep_id", "group_size", "kept", "digest")


def drop_exact_duplicates(
    documents: DataFrame, normalize: Normalizer = without_whitespace
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, with their original columns."""
    return unpack_row(_resolve_duplicates(documents, normalize).filter("kept"))


def _normalized_bytes(normalize: Normalizer) -> Column:
    return normalize(coalesce("text", lit(""))).cast("binary")


@keeps_only_result
def _build_candidate_filter(documents: DataFrame, normalize: Normalizer) -> DataFrame:
    """Build a Bloom filter of the ids of rows that share both length and prefix with another row."""
    keys = documents.select(
        "doc_id", _normalized_bytes(normalize).alias("content")
    ).select(
        "doc_id",
        length("content").alias("length"),
        xxhash64(substring("content", 1, PREFIX_BYTES)).alias("prefix"),
    )
    for key_columns in (["length"], ["length", "prefix"]):
        keys = materialize(keys)
        duplicate_keys = (
            keys.groupBy(*key_columns).count().filter("count > 1").drop("count")
        )
        keys = lookup(keys, duplicate_keys, key_columns, "left_semi")
    return build_bloom_filter(keys)


def _resolve_duplicates(
    documents: DataFrame, normalize: Normalizer, carried: str = "*"
) -> DataFrame:
    """Return each row's dedup result and `digest`, with its `carried` columns in a `row` struct."""
    candidates, unique_documents = split_by_bloom_filter(
        documents, _build_candidate_filter(documents, normalize)
    )
    base_columns = [
        struct(carried).alias("row"),
        content_digest(normalize).alias("digest"),
    ]
    precedence = struct(
        (-coalesce(length("text"), lit(0))).alias("shortness"),
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        # Tiebreaker for identical rows. Stable because the rows are materialized before it is used.
        monotonically_increasing_id().alias("serial"),
    )
    hashed = materialize(
        candidates.select(*base_columns, precedence.alias("precedence"))
    )
    groups = hashed.groupBy("digest").agg(
        F.min("precedence").alias("first"), count("*").alias("group_size")
    )
    resolved = lookup(hashed, groups, "digest").select(
        "row",
        "digest",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("precedence.serial") == col("first.serial")).alias("kept"),
    )
    singleton_columns = map(
        expr, ["doc_id AS keep_id", "1L AS group_size", "true AS kept"]
    )
    return resolved.unionByName(
        unique_documents.select(*base_columns, *singleton_columns)
    )
