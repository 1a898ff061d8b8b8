"""Helpers for processing a task's texts as flat NumPy arrays in size-bounded chunks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

WHITESPACE = " \t\n\x0b\x0c\r"

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on each chunk. It must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, chunk_texts(texts, chunk_bytes))

    return arrow_udf(process_batches, result_type)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls `factory` once per Python worker and caches the result."""
    # Workers retain broadcast values across tasks.
    cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "built" not in cache.value:
            cache.value["built"] = cloudpickle.loads(cache.value["recipe"])()
        return cache.value["built"]

    return get_or_create


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batched(items: Iterable[T], size: int) -> Iterator[list[T]]:
    items = iter(items)
    while batch := list(itertools.islice(items, size)):
        yield batch


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last item, is below `limit`."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    bounds = [*np.flatnonzero(is_run_start(slice_ids)), len(sizes)]
    return itertools.starmap(slice, itertools.pairwise(bounds))


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole texts. A 16-byte overhead per text also bounds the rows per chunk."""
    for chunk_slice in slice_by_size(
        pc.binary_length(texts).to_numpy() + np.int64(16), max_bytes
    ):
        yield texts[chunk_slice]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def offsets_of(sizes: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    run_starts = np.flatnonzero(is_run_start(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)) * np.uint8(32)


def find_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the true runs in `mask`, and each text's offset into them."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(mask & ~continues[:-1])
    ends = np.flatnonzero(mask & ~continues[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_offsets = offsets_of((ends - starts + 7) >> 3)
    span_ids = parent_indices(block_offsets)
    positions = (starts - 8 * block_offsets[:-1])[span_ids] + 8 * np.arange(
        block_offsets[-1]
    )
    remaining = (ends[span_ids] - positions).astype(np.uint64)
    blocks = uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8))
    prefix_sums = np.cumsum(mix64(blocks ^ mix64(remaining)))
    return np.diff(prefix_sums[block_offsets[1:] - 1], prepend=np.uint64(0))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
