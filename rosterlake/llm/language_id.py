"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a language or document. Each document is
assigned the language whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    row_number,
    sort_array,
    struct,
)

from rosterlake.llm.batches import (
    Batches,
    chunk_texts,
    offsets_of,
    cache_per_worker,
    parent_indices,
    value_counts,
    make_text_udf,
)
from rosterlake.llm.rows import pack_row, unpack_row, sanitized_text

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 512

# N-grams are hashed to 48 bits, leaving 16 bits for the text's index within its chunk.
_NGRAM_BITS = 48
_NGRAM_MASK = (1 << _NGRAM_BITS) - 1
_CHUNK_BYTES = 1 << 16
_SLICE_LENGTH = 1 << 18
_MAX_PENDING_ROWS = 1 << 20

_MARK, _LETTER = 1, 2


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` hashed n-grams per language, in descending order of frequency."""

    ngrams: dict[str, list[int]]
    size: int


def fit_language_profiles(documents: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Count n-grams over the full `text` of every row and keep the top `size` for each `lang`.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are counted each time.
    Ties are broken by hash. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    get_character_kinds = cache_per_worker(
        documents.sparkSession, _build_character_kinds
    )

    def count_partition_ngrams(batches: Batches) -> Batches:
        pending, pending_rows = [], 0
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch.filter(pc.equal(batch["lang"], language))["text"]
                for chunk in chunk_texts(texts, _CHUNK_BYTES):
                    concatenated = pa.array([" ".join(chunk.to_pylist())])
                    ngrams, counts = _count_ngrams(concatenated, get_character_kinds())
                    languages = pa.repeat(language, len(counts))
                    pending.append(
                        pa.table({"lang": languages, "ngram": ngrams, "n": counts})
                    )
                    pending_rows += len(counts)
                    if pending_rows > _MAX_PENDING_ROWS:
                        yield from _merge_counts(pending)
                        pending, pending_rows = [], 0
        yield from _merge_counts(pending)

    by_frequency = Window.partitionBy("lang").orderBy(desc("n"), "ngram")
    top_ngrams = (
        documents.filter(isnotnull("lang"))
        .select("lang", sanitized_text().alias("text"))
        .mapInArrow(count_partition_ngrams, "lang string, ngram bigint, n bigint")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    # Take the top n-grams per hash bucket first, so no single task ranks an entire language.
    for window in (by_frequency.partitionBy("lang", col("ngram") % 1024), by_frequency):
        top_ngrams = top_ngrams.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= size
        )
    ranked_ngrams = sort_array(collect_list(struct("rank", "ngram")))["ngram"]
    profiles = (
        top_ngrams.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(dict(profiles), size)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, document_ngrams: int = 300
) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 (no known n-grams) to 1 (all n-gram ranks match).

    N-grams are counted over the full text, and the top `document_ngrams` are compared. Texts that
    are null or have no letters get `und` with score 0, as do all texts if `profiles` is empty. Ties
    are broken by language name. Rows are classified independently of ids and duplicates.
    """
    predictions = pack_row(
        documents, verdict=_predict_language(documents, profiles, document_ngrams)
    )
    return unpack_row(
        predictions, lang_pred=col("verdict.lang"), score=col("verdict.score")
    )


def filter_known_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    document_ngrams: int = 300,
) -> DataFrame:
    """Keep the rows for which `identify_languages` finds a language scoring at least `min_score`.

    Rows are returned unchanged. If `profiles` is empty, nothing can be classified and all are kept.
    """
    if not profiles.ngrams:
        return documents
    prediction = _predict_language(documents, profiles, document_ngrams)
    return documents.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(
    documents: DataFrame, profiles: LanguageProfiles, document_ngrams: int
) -> Column:
    get_classifier = cache_per_worker(
        documents.sparkSession, partial(_LanguageClassifier, profiles, document_ngrams)
    )
    schema = "lang string, score double"
    return make_text_udf(
        lambda texts: get_classifier().nearest(texts), schema, _CHUNK_BYTES
    )(sanitized_text())


class _LanguageClassifier:
    """Nearest-profile classifier backed by a rank matrix, with -1 for n-grams a language lacks."""

    def __init__(self, profiles: LanguageProfiles, document_ngrams: int):
        self.names = np.array([*profiles.ngrams, UNDETERMINED], object)
        self.penalty = profiles.size
        self.document_ngrams = document_ngrams
        self.kinds = _build_character_kinds()
        self.known = np.array(sorted({-1}.union(*profiles.ngrams.values())))
        self.ranks = np.full((len(profiles.ngrams), len(self.known)), -1, np.int32)
        for ranks, ngrams in zip(self.ranks, profiles.ngrams.values()):
            ranks[np.searchsorted(self.known, ngrams)] = np.arange(len(ngrams))

    def nearest(self, texts: pa.Array) -> pa.Array:
        text_indices, ngrams, document_ranks = self._document_profiles(texts)
        vocab_indices = np.searchsorted(self.known, ngrams, "right") - 1
        vocab_indices[self.known[vocab_indices] != ngrams] = 0
        max_distances = np.bincount(text_indices, minlength=len(texts)) * float(
            self.penalty
        )
        distances = []
        for ranks in self.ranks:
            language_ranks = ranks[vocab_indices]
            rank_diffs = np.where(
                language_ranks < 0,
                self.penalty,
                np.abs(language_ranks - document_ranks),
            )
            distances.append(
                np.bincount(
                    text_indices, np.minimum(rank_diffs, self.penalty), len(texts)
                )
            )
        distances = np.array([*distances, max_distances])
        languages = self.names[
            np.where(max_distances > 0, distances.argmin(axis=0), -1)
        ]
        scores = (max_distances - distances.min(axis=0)) / np.maximum(max_distances, 1)
        return pa.record_batch({"lang": languages, "score": scores}).to_struct_array()

    def _document_profiles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and rank of each text's most frequent n-grams."""
        keys, counts = _count_ngrams(texts, self.kinds)
        text_indices = keys >> _NGRAM_BITS
        positions = np.arange(len(keys))
        # Pack the fields into integers to sort by text, descending count and hash in a single sort.
        max_count = counts.max(initial=0)
        position_bits = len(keys).bit_length()
        packed = np.sort(
            (text_indices * max_count + max_count - counts) << position_bits | positions
        )
        ranks = (
            positions
            - np.searchsorted(text_indices, np.arange(len(texts)))[text_indices]
        )
        top = np.flatnonzero(ranks < self.document_ngrams)
        return (
            text_indices[top],
            keys[packed[top] & (1 << position_bits) - 1] & _NGRAM_MASK,
            ranks[top],
        )


def _build_character_kinds() -> np.ndarray:
    """Build a lookup table classifying code points as letters, combining marks or neither (0)."""
    kinds = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.array([kinds.get(category[0], 0) for category in categories], np.uint8)


def _count_ngrams(
    texts: pa.Array, character_kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram keys (packed text index and hash) and their counts.

    Words are lowercased and padded with spaces. Long texts are processed in slices.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = offsets_of(list(map(len, padded)))
    code_points = np.frombuffer(
        ("".join(padded) + " " * MAX_NGRAM_LENGTH).encode("utf-32-le"), np.uint32
    )
    kinds = character_kinds[code_points]

    partial_counts = []
    for start in range(0, offsets[-1], _SLICE_LENGTH):
        stop = min(start + _SLICE_LENGTH, offsets[-1])
        text_indices = parent_indices(offsets.clip(start, stop))
        window = slice(start, stop + MAX_NGRAM_LENGTH)
        partial_counts.append(
            value_counts(
                _ngram_keys(code_points[window], kinds[window] > 0, text_indices)
            )
        )
    keys, counts = map(np.concatenate, zip(*partial_counts))
    if len(partial_counts) > 1:
        keys, inverse_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse_indices, counts).astype(np.int64)
    has_letter = np.maximum.reduceat(kinds, offsets[:-1]) == _LETTER
    is_valid = has_letter[keys >> _NGRAM_BITS]
    return keys[is_valid], counts[is_valid]


def _ngram_keys(
    code_points: np.ndarray, in_word: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the keys of the n-grams starting at the positions covered by `text_indices`."""
    code_points = np.where(in_word, code_points, np.uint64(ord(" ")))
    n_positions = len(text_indices)
    keys = []
    hashes = np.zeros(n_positions, np.uint64)
    is_valid = in_word[:n_positions]
    text_indices = text_indices << _NGRAM_BITS
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + code_points[offset:][:n_positions]) * np.uint64(
            0x9E3779B97F4A7C15
        )
        if offset == 1:
            is_valid = is_valid | in_word[1:][:n_positions]
        elif offset > 1:
            is_valid = is_valid & in_word[offset - 1 :][:n_positions]
        keys.append(
            ((hashes >> 64 - _NGRAM_BITS).view(np.int64) | text_indices).compress(
                is_valid
            )
        )
    return np.concatenate(keys)


def _merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    groups = pa.concat_tables(counts).group_by(["lang", "ngram"], use_threads=False)
    return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).to_batches()
