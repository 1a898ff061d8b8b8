"""Word-level token cache that keeps Python tokenization fast by not re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from rosterlake.llm.batches import to_list_array, mix64, offsets_of

# A key is a word's zero-padded bytes followed by its length. Words that do not fit are not cached.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view("<u8")
_KEY_MASKS[_KEY_BYTES] = 0


class WordCache:
    """A direct-mapped cache of token ids per word, using 110 MB by default for any input volume.

    Each slot stores a key and the location of that word's ids in a shared pool. A collision evicts
    the existing entry, and the cache is cleared when the pool is full.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], pa.ListArray], slot_bits: int = 21
    ):
        self._encode_words = encode_words
        self._slot_bits = slot_bits
        self._slots = np.zeros((1 << slot_bits, 4), np.uint64)
        self._pool = np.empty(6 << slot_bits, np.int32)
        self._used = 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids, given `flatten_to_bytes` output and a word-start mask."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if self._used > 5 << self._slot_bits:
            self._slots[:], self._used = 0, 0

        keys = _build_cache_keys(data, boundaries)
        hashes = mix64(mix64(mix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2])
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        spans = entries[:, 3].astype(np.int64)
        misses = np.flatnonzero(
            np.any([entries[:, i] != keys[:, i] for i in range(3)], axis=0)
        )
        if len(misses):
            buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
            words = pa.LargeStringArray.from_buffers(len(keys), *buffers)
            spans[misses] = self._add_to_pool(words.take(misses))
            cacheable = misses[boundaries[misses + 1] - boundaries[misses] < _KEY_BYTES]
            self._slots[slots[cacheable]] = np.column_stack(
                [keys[cacheable], spans[cacheable].view(np.uint64)]
            )

        starts, sizes = spans >> 32, spans & 0xFFFFFFFF
        token_offsets = offsets_of(sizes)
        ids = self._pool.take(
            np.repeat(starts - token_offsets[:-1], sizes) + np.arange(token_offsets[-1])
        )
        return to_list_array(ids, token_offsets[np.searchsorted(boundaries, offsets)])

    def _add_to_pool(self, words: pa.Array) -> np.ndarray:
        """Encode words into the pool and return each one's bit-packed offset and token count."""
        dict_array = words.dictionary_encode()
        id_lists = self._encode_words(dict_array.dictionary.to_pylist())
        ids = id_lists.flatten()
        starts = self._used + offsets_of(id_lists.value_lengths())
        if starts[-1] > len(self._pool):
            self._pool = np.resize(self._pool, starts[-1])
        self._pool[self._used : starts[-1]], self._used = ids.to_numpy(), starts[-1]
        return (starts[:-1] << 32 | np.diff(starts))[dict_array.indices.to_numpy()]


def _build_cache_keys(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    lengths = np.minimum(np.diff(boundaries), _KEY_BYTES)
    keys = windows[boundaries[:-1]].view("<u8").reshape(-1, 3) & _KEY_MASKS.take(
        lengths, axis=0
    )
    keys[:, 2] |= lengths.view(np.uint64) << 56
    return keys
