from __future__ import annotations

from unittest import mock

import duckdb
import pytest
from pyspark.sql.functions import col, concat, lit, lower, raise_error, when

from rosterlake.llm import exact_dedup, queries
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    with_clashing_columns,
)
from tests.support import to_multiset, settings

LONG_TEXT = "word " * 200_000
ROWS = [
    *[(1, "ab c"), (2, "a\tb\r\nc"), (3, "a\x0bb \x0cc"), (4, "AB c"), (5, "ab\xa0c")],
    *[(6, None), (7, ""), (8, " ")],
    *[(9, LONG_TEXT + "x"), (10, LONG_TEXT + "y"), (11, LONG_TEXT + "x")],
    *[(12, "twice"), (12, "twice"), (None, "twice"), (None, "alone"), (12, "other")],
]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(broadcast_limit):
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        marked = exact_dedup.mark_exact_duplicates(documents(ROWS))
        actual = to_multiset(marked.select("doc_id", "keep_id", "group_size", "kept"))

    assert actual == to_multiset(
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ]
        + [(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)]
        + [(9, 9, 2, True), (10, 10, 1, True), (11, 9, 2, False)]
        + [(12, 12, 3, True), (12, 12, 3, False), (None, 12, 3, False)]
        + [(None, None, 1, True), (12, 12, 1, True)]
    )


def test_deduplication_preserves_extra_columns():
    docs = with_clashing_columns(documents(ROWS))

    deduped = exact_dedup.drop_exact_duplicates(docs)

    assert deduped.columns == docs.columns
    assert to_multiset(deduped.select("doc_id")) == to_multiset(
        (n,) for n in (2, 4, 5, 8, 9, 10, 12, 12, None)
    )
    assert_extra_columns_unchanged(deduped)
    assert_extra_columns_unchanged(
        exact_dedup.mark_exact_duplicates(docs), "kept", "keep_id", "group_size"
    )


def test_only_texts_that_share_length_and_prefix_are_hashed_in_full(monkeypatch):
    original_digest = exact_dedup.content_digest

    def digest_or_raise(normalize):
        error = raise_error(concat(lit("hashed "), "text"))
        return when(col("text") == "copy", original_digest(normalize)).otherwise(error)

    monkeypatch.setattr(exact_dedup, "content_digest", digest_or_raise)
    docs = documents([(1, "copy"), (2, "copy"), (3, "four"), (4, "another length")])

    assert exact_dedup.drop_exact_duplicates(docs).count() == 3


def test_finds_duplicate_groups_without_materializing_text():
    docs = with_clashing_columns(documents(ROWS))
    marked = exact_dedup.mark_exact_duplicates(docs).withColumn(
        "digest", exact_dedup.content_digest()
    )

    with mock.patch.object(
        exact_dedup, "materialize", wraps=exact_dedup.materialize
    ) as materialize_spy:
        groups = exact_dedup.find_duplicate_groups(docs)

    assert to_multiset(groups) == to_multiset(marked.select(groups.columns))
    assert not any(
        "text" in call.args[0].schema.simpleString()
        for call in materialize_spy.call_args_list
    )


def test_deduplicates_with_custom_normalizer():
    deduped = exact_dedup.drop_exact_duplicates(documents(ROWS[:5]), lower)

    assert sorted(row.doc_id for row in deduped.collect()) == [1, 2, 3, 5]


def test_empty_input_returns_empty_result():
    assert exact_dedup.mark_exact_duplicates(documents([])).collect() == []


def test_corpus_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()

    assert to_multiset(
        queries.exact_duplicate_groups(spark, sample_dir)
    ) == to_multiset(expected)
