from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rosterlake.llm import batches, rows
from rosterlake.llm.word_memo import WordCache
from tests.support import create_df

TEXTS = st.lists(st.text("ab \n\0é", max_size=40), min_size=1, max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    data, offsets = batches.flatten_to_bytes(pa.array(["sliced off", *texts])[1:])
    starts, ends, span_offsets = batches.find_spans(
        ~batches.is_whitespace(data), offsets
    )

    hashes = batches.hash_spans(data, starts, ends).tolist()

    words = [word for text in texts for word in text.split()]
    assert np.diff(span_offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_chunking_preserves_all_texts_without_splitting():
    texts = ["", "x" * 1000, *["short"] * 50, ""]

    chunks = [chunk.to_pylist() for chunk in batches.chunk_texts(pa.array(texts), 100)]

    assert sum(chunks, []) == texts
    assert max(map(len, chunks)) <= 6


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=5))
def test_word_cache_returns_correct_ids_despite_slot_collisions(text_batches):
    def encode_utf8(words: list[str]) -> pa.ListArray:
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    cache = WordCache(encode_utf8, slot_bits=4)
    for texts in text_batches * 2:
        data, offsets = batches.flatten_to_bytes(pa.array(texts))
        assert cache.encode(data, offsets, data == ord(" ")) == encode_utf8(texts)


def test_word_cache_encodes_each_word_once():
    encoded_words = []

    def spy_encoder(words: list[str]) -> pa.ListArray:
        encoded_words.extend(words)
        return pa.array([[1]] * len(words), pa.list_(pa.int32()))

    cache = WordCache(spy_encoder)
    for text in (" to be or not to be", " not so"):
        data, offsets = batches.flatten_to_bytes(pa.array([text]))
        cache.encode(data, offsets, data == ord(" "))

    assert encoded_words == re.findall(r" \w+", " to be or not so")


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(rows, "FILTER_WORDS", 4)
    all_ids = create_df(
        "doc_id bigint", [(None,), *((doc_id,) for doc_id in range(1000))]
    )
    member_ids = all_ids.filter("doc_id IS NULL OR doc_id < 60")

    candidates, non_members = rows.split_by_bloom_filter(
        all_ids, rows.build_bloom_filter(member_ids)
    )

    assert member_ids.exceptAll(candidates).isEmpty()
    assert 61 < candidates.count() == 1001 - non_members.count() < 500


def test_stratified_sample_is_bounded_and_independent_of_partitioning(spark):
    labels = spark.range(5000).select(
        col("id").alias("doc_id"), (col("id") < 7).alias("label")
    )

    sample_a, sample_b = (
        rows.stratified_sample(labels.repartition(count), 20) for count in (1, 5)
    )

    assert sorted(sample_a.collect()) == sorted(sample_b.collect())
    assert dict(sample_a.groupBy("label").count().collect()) == {True: 7, False: 20}
