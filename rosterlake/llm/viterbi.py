"""Vectorized SentencePiece segmentation using the Viterbi algorithm.

Words of equal length are batched into a matrix and processed one character at a time. Substring
hashes are looked up in a sorted index of the vocabulary. For each word, every step records the best
score for the prefix and a backpointer to its last piece.

A unigram model scores a path as the sum of its piece scores. A BPE model has no such score, but its
output is the unique path on which no two adjacent pieces would have merged differently. For BPE, a
piece therefore scores zero after a compatible piece and negative infinity otherwise, so the search
returns exactly the same ids as applying the merges.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from rosterlake.llm.batches import batched, to_list_array, offsets_of, value_counts
from rosterlake.llm.piece_model import BYTE, NORMAL, PieceModel

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BATCH_CHARACTERS = 1 << 16
# Above this limit, too few words share a length for batching to pay off.
_MAX_VECTORIZED_LENGTH = 128
_SLICE_LENGTH = 1 << 12
_CACHE_BITS = 18
_UNKNOWN_PENALTY = 10.0


class _SortedHashIndex:
    """Maps 64-bit hashes to ids. A prefilter on the top bits skips the search for most misses."""

    def __init__(self, ids: dict[int, int]):
        keys = sorted(ids)
        self.keys = np.array([*keys, 2**64 - 1], np.uint64)
        self.ids = np.array([*(ids[key] for key in keys), -1], np.int32)
        self.occupied = np.zeros(1 << 20, bool)
        self.occupied[self.keys >> 44] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id for each key, or -1 if it is not found."""
        found = np.full(keys.shape, -1, np.int32)
        candidates = np.flatnonzero(self.occupied.take((keys >> 44).view(np.int64)))
        keys = keys.take(candidates)
        slots = np.searchsorted(self.keys, keys)
        found.put(candidates, np.where(self.keys[slots] == keys, self.ids[slots], -1))
        return found


class _MergeTable:
    """Stores the left part, right part and merge rank of each BPE piece."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of_kind(NORMAL)
        # Merge rank per piece, plus one entry for an unknown character and a last for "no piece".
        self.born = np.append(np.full(len(model.pieces) + 1, -np.inf), np.inf)
        self.left, self.right = np.zeros((2, len(self.born)), np.int32)
        ranks = {piece: -model.scores[piece_id] for piece, piece_id in ids.items()}
        merged_ids = {}
        for piece, piece_id in ids.items():
            parts = _last_merge(piece, ranks)
            if len(parts) == 2:
                if any(len(part) > 1 and ranks[part] > ranks[piece] for part in parts):
                    raise ValueError(f"the model merges {piece!r} before its halves")
                self.born[piece_id] = ranks[piece]
                self.left[piece_id], self.right[piece_id] = ids[parts[0]], ids[parts[1]]
                merged_ids[
                    (ids[parts[0]] << 32 | ids[parts[1]]) * _HASH_MULTIPLIER % 2**64
                ] = piece_id
            elif len(parts) > 2:
                self.born[piece_id] = np.inf
        self.joined = _SortedHashIndex(merged_ids)
        # Cache of recent pairs, with the compatibility result in the lowest bit.
        self.answers = np.full(1 << _CACHE_BITS, -1)

    def compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether BPE merging would leave each pair of pieces unchanged."""
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        slots = (
            pairs.view(np.uint64) * np.uint64(_HASH_MULTIPLIER) >> 64 - _CACHE_BITS
        ).view(np.int64)
        entries = self.answers.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = pairs[misses] << 1 | self._stay_apart(
                left_ids[misses], right_ids[misses]
            )
            self.answers[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check compatibility by undoing the merges of both pieces in reverse order.

        A pair is incompatible if, at any step, the two parts at the boundary would have merged with
        each other before either merged within its own piece. Ties go to the leftmost merge.
        """
        result = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        left_parent_rank = right_parent_rank = np.full(len(left_ids), np.inf)
        while len(pending):
            keys = (left_ids.astype(np.int64) << 32 | right_ids).view(
                np.uint64
            ) * np.uint64(_HASH_MULTIPLIER)
            boundary_rank = self.born[self.joined.find(keys)]
            incompatible = (boundary_rank < left_parent_rank) & (
                boundary_rank <= right_parent_rank
            )
            result[pending[incompatible]] = False
            left_rank = self.born[left_ids]
            right_rank = self.born[right_ids]
            undo_left = left_rank > right_rank
            remaining = np.flatnonzero(
                ~incompatible & (np.maximum(left_rank, right_rank) > -np.inf)
            )
            pending = pending[remaining]
            left_parent_rank = np.where(undo_left, left_rank, left_parent_rank)[
                remaining
            ]
            right_parent_rank = np.where(undo_left, right_parent_rank, right_rank)[
                remaining
            ]
            left_ids = np.where(undo_left, self.right[left_ids], left_ids)[remaining]
            right_ids = np.where(undo_left, right_ids, self.left[right_ids])[remaining]
        return result


class Segmenter:
    """Encodes normalised words, using byte fallback for out-of-vocabulary characters."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of_kind(NORMAL)
        self.merges = _MergeTable(model) if model.is_bpe else None
        self.keys = _SortedHashIndex(
            {_hash_piece(piece): piece_id for piece, piece_id in ids.items()}
        )
        self.longest = max(map(len, ids))
        self.unknown = len(model.pieces)
        self.lengths = np.array([*map(len, model.pieces), 1])
        min_score = min(model.scores[piece_id] for piece_id in ids.values())
        self.scores = np.array([*model.scores, min_score - _UNKNOWN_PENALTY, -np.inf])
        if self.merges:
            self.scores = np.where(self.merges.born < np.inf, 0, -np.inf)
        byte_ids = model.ids_of_kind(BYTE)
        self.byte_ids = np.array(
            [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )

        self.separable = np.ones((256, 256), bool)
        self.separable[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in ids for pair in itertools.pairwise(piece.encode())
        }:
            self.separable[pair] = False

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts, splitting characters that are adjacent in no piece."""
        pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        return self.separable.ravel()[pairs]

    def encode(self, words: list[str]) -> pa.ListArray:
        order = np.argsort([len(word) for word in words])
        encoded_batches = [
            self._encode_batch(batch, length)
            for length, group in itertools.groupby((words[i] for i in order), len)
            for batch in batched(group, max(1, _BATCH_CHARACTERS // length))
        ]
        return pa.concat_arrays(encoded_batches).take(np.argsort(order))

    def _encode_batch(self, words: list[str], length: int) -> pa.ListArray:
        codepoints = np.frombuffer(
            "".join(words).encode("utf-32-le"), np.uint32
        ).reshape(-1, length)
        if length <= _MAX_VECTORIZED_LENGTH:
            backpointers = self._search(codepoints.T)
        else:
            backpointers = np.column_stack(
                [self._search_alone(word) for word in codepoints]
            )
        on_path = np.zeros(codepoints.shape, bool)
        rows = np.arange(len(words))
        ends = np.full(len(words), length)
        while len(rows):
            on_path[rows, ends - 1] = True
            ends = ends - self.lengths[backpointers[ends, rows]]
            rows, ends = rows[ends > 0], ends[ends > 0]

        ids = backpointers[1:].T[on_path]
        unknown_bytes = [
            chr(code).encode() for code in codepoints[on_path][ids == self.unknown]
        ]
        token_counts = np.ones(len(ids), np.int64)
        token_counts[ids == self.unknown] = list(map(len, unknown_bytes))
        ids = np.repeat(ids, token_counts)
        ids[ids == self.unknown] = self.byte_ids[
            np.frombuffer(b"".join(unknown_bytes), np.uint8)
        ]
        return to_list_array(
            ids, offsets_of(token_counts)[offsets_of(on_path.sum(axis=1))]
        )

    def _search(self, codepoints: np.ndarray) -> np.ndarray:
        """Return the last piece on the best path to each prefix, given one word per column."""
        length, num_words = codepoints.shape
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), self.unknown, np.int32)
        hashes = np.zeros((self.longest + 1, num_words), np.uint64)
        columns = np.arange(num_words)
        for end in range(1, length + 1):
            # Candidate row k is the substring of length k + 1 ending at this position.
            max_len = min(end, self.longest)
            hashes[1 : max_len + 1] = (
                hashes[:max_len] + (codepoints[end - 1] + 1)
            ) * np.uint64(_HASH_MULTIPLIER)
            pieces = self.keys.find(hashes[1 : max_len + 1])
            pieces[0, pieces[0] < 0] = self.unknown
            scores = best_scores[end - max_len : end][::-1] + self.scores.take(pieces)
            if self.merges:
                lookback, word_idx = np.nonzero(pieces >= 0)
                previous_ids = backpointers[end - 1 - lookback, word_idx]
                is_compatible = self.merges.compatible(
                    previous_ids, pieces[lookback, word_idx]
                )
                scores[lookback[~is_compatible], word_idx[~is_compatible]] = -np.inf
            # Break ties in favour of the longest piece.
            best_rows = max_len - 1 - scores[::-1].argmax(axis=0)
            best_scores[end], backpointers[end] = (
                scores[best_rows, columns],
                pieces[best_rows, columns],
            )
        return backpointers

    def _search_alone(self, codepoints: np.ndarray) -> np.ndarray:
        """Like `_search`, but for a single long word, with lookups vectorized across positions."""
        best_scores = [0.0] + [-np.inf] * len(codepoints)
        backpointers = [self.unknown] * (len(codepoints) + 1)
        for offset in range(0, len(codepoints), _SLICE_LENGTH):
            window_start = max(offset - 2 * self.longest, 0)
            pieces = self._pieces_by_end(
                codepoints[window_start : offset + _SLICE_LENGTH]
            )
            ends, lookbacks = np.nonzero(pieces[offset - window_start + 1 :] >= 0)
            ends += offset - window_start + 1
            starts = ends - lookbacks - 1
            ids = pieces[ends, lookbacks]
            incompatible_pairs = set()
            if self.merges:
                pairs, _ = value_counts(
                    (pieces[starts] << 32 | ids[:, None])[pieces[starts] >= 0]
                )
                is_compatible = self.merges.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
                incompatible_pairs = set(pairs[~is_compatible].tolist())
            edges = (starts + window_start, ends + window_start, ids, self.scores[ids])
            for start, end, piece, score in zip(*(column.tolist() for column in edges)):
                score += best_scores[start]
                if (
                    score >= best_scores[end]
                    and backpointers[start] << 32 | piece not in incompatible_pairs
                ):
                    best_scores[end], backpointers[end] = score, piece
        return np.array(backpointers, np.int32)

    def _pieces_by_end(self, codepoints: np.ndarray) -> np.ndarray:
        """Return a matrix where [n, k] is the piece of length k + 1 ending at offset n, or -1."""
        pieces = np.full((len(codepoints) + 1, self.longest), -1)
        hashes = np.zeros(len(codepoints), np.uint64)
        for lookback in range(min(self.longest, len(codepoints))):
            hashes = (
                hashes[: len(codepoints) - lookback] + (codepoints[lookback:] + 1)
            ) * np.uint64(_HASH_MULTIPLIER)
            pieces[lookback + 1 :, lookback] = self.keys.find(hashes)
        pieces[pieces[:, 0] < 0, 0] = self.unknown
        return pieces


def _hash_piece(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value + ord(character) + 1) * _HASH_MULTIPLIER % 2**64
    return value


def _last_merge(piece: str, ranks: dict[str, float]) -> list[str]:
    """Merge a piece's characters until two parts are left, or until no merge applies."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = enumerate(itertools.pairwise(parts))
        rank, index = min(
            (ranks.get(left + right, np.inf), i) for i, (left, right) in pairs
        )
        if rank == np.inf:
            break
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts
