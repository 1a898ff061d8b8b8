"""Word shingle sets and their compact signatures, for near-duplicate detection."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rosterlake.llm.batches import (
    Batches,
    chunk_texts,
    flatten_to_bytes,
    is_whitespace,
    lower_ascii,
    mix64,
    iter_rows,
    hash_spans,
    find_spans,
    is_run_start,
    make_text_udf,
)
from rosterlake.llm.rows import sanitized_text

# The frequency sketch is 16 MB regardless of corpus size. It is aggregated in stripes.
_STRIPES, _STRIPE_COUNTERS = 512, 8192
_NUM_COUNTERS = _STRIPES * _STRIPE_COUNTERS

_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length (`words`) and minimum Jaccard similarity (`percent`) for texts to match.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `words` words
    has one shingle, and a text with no words has none. Shingles are represented by 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def links(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def largest_partner(self, size: int | np.ndarray) -> int | np.ndarray:
        return size * 100 // self.percent

    def band(self, size: int) -> int:
        """Return a set's size band. Any larger matching set is in the same band or the next."""
        return int(math.log(size) / (2 * math.log(100 / min(self.percent, 99))))

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        data, offsets = flatten_to_bytes(texts)
        starts, ends, word_offsets = find_spans(~is_whitespace(data), offsets)
        word_hashes = hash_spans(lower_ascii(data), starts, ends)
        # Zero-pad each text so that a short text still produces one full shingle.
        pad_width = self.words - 1
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], pad_width), 0)
        shingles = np.zeros(len(padded) - pad_width, np.uint64)
        for position in range(self.words):
            shingles = mix64(shingles + padded[position : position + len(shingles)])
        for text_index, (start, end) in enumerate(
            itertools.pairwise(word_offsets.tolist())
        ):
            n_shingles = max(end - start - pad_width, 1) if end > start else 0
            text_shingles = np.sort(
                shingles[start + text_index * pad_width :][:n_shingles]
            )
            yield text_shingles[is_run_start(text_shingles)]


def shingle_signature(documents: DataFrame, similarity: SimilarityConfig) -> Column:
    """Return a struct of the `size`, `digest`, `bitmap` and join `keys` of each shingle set."""
    frequencies = documents.sparkSession.sparkContext.broadcast(
        _estimate_frequencies(documents, similarity)
    )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = list(similarity.sets(texts))
        keys = [
            _prefix_filter_keys(shingles, frequencies.value, similarity)
            for shingles in shingle_sets
        ]
        columns = {
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(_digest, shingle_sets), pa.binary()),
            "bitmap": pa.array(map(_bitmap, shingle_sets), pa.binary()),
            "keys": pa.array(keys, pa.list_(pa.int64())),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "size bigint, digest binary, bitmap binary, keys array<bigint>"
    return make_text_udf(compute_signatures, schema)(sanitized_text())


def serialized_shingles(similarity: SimilarityConfig) -> Column:
    """Return each text's sorted shingle set as a binary column."""

    def serialize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in similarity.sets(texts)], pa.binary()
        )

    return make_text_udf(serialize, "binary")(sanitized_text())


def _estimate_frequencies(
    documents: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Estimate shingle counts across the corpus. They are only used to rank shingles by rarity."""

    def build_partial_sketch(batches: Batches) -> Batches:
        counts = np.zeros(_NUM_COUNTERS, np.uint32)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                shingles = np.concatenate(list(similarity.sets(chunk)))
                np.add.at(counts, _counter_index(shingles), np.uint32(1))
        stripes = np.minimum(counts, 255).astype(np.uint8).reshape(_STRIPES, -1)
        yield _stripes_to_batch(dict(enumerate(stripes)))

    def merge_stripes(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(_STRIPE_COUNTERS, np.uint32))
        for stripe, counts in iter_rows(batches):
            totals[stripe] += np.frombuffer(counts, np.uint8)
        yield _stripes_to_batch(totals)

    schema = "stripe int, counts binary"
    partial_counts = documents.select(sanitized_text().alias("text")).mapInArrow(
        build_partial_sketch, schema
    )
    sketch = np.zeros((_STRIPES, _STRIPE_COUNTERS), np.uint32)
    for stripe, counts in (
        partial_counts.repartition("stripe").mapInArrow(merge_stripes, schema).collect()
    ):
        sketch[stripe] = np.frombuffer(counts, np.uint32)
    return sketch.ravel()


def _stripes_to_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([stripe.tobytes() for stripe in stripes.values()], pa.binary())
    return pa.record_batch(
        {"stripe": pa.array(list(stripes), pa.int32()), "counts": counts}
    )


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (_NUM_COUNTERS - 1)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles).digest()[:16]


def _bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap by toggling one bit per shingle. A power-of-two width allows XOR folding."""
    width = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    bucket_counts = np.bincount(
        (shingles >> 32).view(np.int64) & (width - 1), minlength=width
    )
    return np.packbits(bucket_counts.astype(np.uint8) & 1).tobytes()


def _prefix_filter_keys(
    shingles: np.ndarray, frequencies: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Hash (size band, rare shingle) pairs into join keys. Matching sets share at least one key.

    Under any global ordering, a set that shares `overlap` shingles with another shares one of its
    first `size - overlap + 1` (Chaudhuri et al., 2006). Candidates in the next band are larger and
    need more overlap, so a shorter prefix is emitted for that band.
    """
    size, percent = len(shingles), similarity.percent
    if not size:
        return np.zeros(0, np.int64)
    ranked = np.sort(
        frequencies[_counter_index(shingles)].astype(np.int64) * size + np.arange(size)
    )
    prefix = shingles[ranked[: size * (100 - percent) // 100 + 1] % size].view(np.int64)
    band = similarity.band(size)
    upper_band = similarity.band(similarity.largest_partner(size))
    if band == upper_band:
        return prefix ^ band
    upper_prefix = prefix[: size * (100 - percent) // (100 + percent) + 1]
    return np.concatenate([prefix ^ band, upper_prefix ^ upper_band])
