from __future__ import annotations

import random

import pytest

import corpus_pipeline
from rosterlake.llm import queries
from rosterlake.runtime import materialize
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import Interrupted, to_multiset, create_df, interrupted_after

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    languages = enumerate(["en", "en", "en", "en", "de", "fr"] * 10)
    clean = [
        (n, generate_text(random.Random(n), 200, language), language)
        for n, language in languages
    ]
    clean += [
        (60, generate_text(random.Random(60), 20_000), None),
        (None, "thing er", "en"),
    ]
    unknown_language = [
        (100, None, "en"),
        (101, "", None),
        (102, "1 2 3", "en"),
        (103, "слово", None),
    ]
    exact_duplicates = [clean[0], (200, clean[1][1].replace(" ", "", 3), "en")]
    near_duplicates = [
        (300, clean[2][1] + " thing", "en"),
        (301, clean[2][1].upper(), "en"),
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(60)] + [(None, 1, 0), (60, None, None)]
    create_df(LABEL_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))
    docs = with_clashing_columns(
        documents(clean + unknown_language + exact_duplicates + near_duplicates)
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))

    language_filtered, exact_deduped, near_deduped, resampled = (
        to_multiset(row[:3] for row in df.collect()) for df in results[1:5]
    )
    assert language_filtered == to_multiset(clean + exact_duplicates + near_duplicates)
    assert exact_deduped == to_multiset(clean + near_duplicates)
    assert near_deduped == to_multiset(clean)
    assert resampled.keys() < near_deduped.keys() and resampled[clean[4]] > 1
    assert to_multiset(results[5].select("doc_id", "round_trip")) == to_multiset(
        (row[0], True) for row in resampled.elements()
    )
    assert all(result.columns == docs.columns for result in results[:5])
    assert_extra_columns_unchanged(results[4])


def test_interrupted_run_resumes_after_last_completed_stage(spark, small_dir, tmp_path):
    with pytest.raises(Interrupted), interrupted_after(2):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    files_before_resume = set(tmp_path.glob("*/*.parquet"))

    encoded = corpus_pipeline.run(spark, small_dir, str(tmp_path))

    resampled = spark.read.parquet(str(tmp_path / "mixing"))
    assert files_before_resume and files_before_resume < set(
        tmp_path.glob("*/*.parquet")
    )
    assert resampled.schema == queries.read_table(spark, small_dir, "documents").schema
    assert to_multiset(encoded.filter("round_trip").select("doc_id")) == to_multiset(
        resampled.select("doc_id")
    )


def test_empty_input_returns_empty_result(spark, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(LABEL_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
