"""Simple-8b encoding of token ids (Anh and Moffat, "Index Compression Using 64-Bit Words", 2010).

The top four bits of a word select how many ids its other 60 bits hold. Ids of `ESCAPE` or more are
replaced by that sentinel and stored separately, so a rare large id cannot increase its neighbors'
bit width. Words never cross block boundaries, so packing can be vectorized across blocks and each
block can be decoded independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rosterlake.llm.batches import offsets_of

# Ids per word and bits per id, indexed by selector.
SELECTOR_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

BLOCK_IDS = 1024
ESCAPE = (1 << 15) - 1


class PackedIds(NamedTuple):
    """Encoded ids. The offsets give the start of each block in `words` and `escapes`."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode ids from 0 to 2**32 - 1, greedily packing as many as fit into each word."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << 32:
        raise ValueError("ids must be unsigned 32-bit integers")
    values = np.minimum(ids, ESCAPE).astype(np.uint16)
    selectors = _densest_selectors(values)
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))

    is_word_start = np.zeros(len(ids), bool)
    counts = np.array(SELECTOR_COUNTS)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + counts[selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    word_starts = np.flatnonzero(is_word_start)

    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << 60
    for selector, (count, width) in enumerate(zip(SELECTOR_COUNTS, SELECTOR_WIDTHS)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count if width and len(word_indices) else 0):
            payload |= values[slot:].take(starts).astype(np.uint64) << slot * width
        words[word_indices] |= payload

    escaped = np.flatnonzero(values == ESCAPE)
    escapes = ids[escaped].astype(
        np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32
    )
    return PackedIds(
        np.searchsorted(word_starts, block_offsets),
        np.searchsorted(escaped, block_offsets),
        words,
        escapes,
    )


def concatenate(parts: Sequence[PackedIds]) -> PackedIds:
    """Concatenate packed sequences. All but the last must end on a block boundary."""
    word_offsets, escape_offsets, words, escapes = zip(*parts)
    sizes = (
        np.concatenate(list(map(np.diff, offsets)))
        for offsets in (word_offsets, escape_offsets)
    )
    return PackedIds(
        *map(offsets_of, sizes), np.concatenate(words), np.concatenate(escapes)
    )


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids at positions [`start`, `stop`), reading only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> 60).astype(np.uint8)
    positions = offsets_of(np.take(SELECTOR_COUNTS, selectors))
    ids = np.zeros(positions[-1], np.uint32)
    for selector, (count, width) in enumerate(zip(SELECTOR_COUNTS, SELECTOR_WIDTHS)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = positions[word_indices]
        payload = words[word_indices]
        for slot in range(count if width and len(word_indices) else 0):
            ids[slot:][starts] = payload >> slot * width & (1 << width) - 1
    ids[ids == ESCAPE] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position."""
    remaining = np.resize(np.arange(BLOCK_IDS, 0, -1, dtype=np.uint16), len(values))
    tail_size = len(values) % BLOCK_IDS
    remaining[len(values) - tail_size :] = np.arange(tail_size, 0, -1)
    # If a selector is valid, so are all later ones, so counting invalid ones gives the first valid.
    selectors = np.zeros(len(values), np.uint8)
    window_max = values.copy()
    window_size = 1
    for count, width in zip(SELECTOR_COUNTS[-2::-1], SELECTOR_WIDTHS[-2::-1]):
        shift = count - window_size
        window_max[:-shift], window_size = (
            np.maximum(window_max[:-shift], window_max[shift:]),
            count,
        )
        selectors += (
            (remaining < count) | (window_max > min(ESCAPE, (1 << width) - 1))
        ).view(np.uint8)
    return selectors
