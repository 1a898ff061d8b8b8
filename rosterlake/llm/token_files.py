"""Binary shard storage for a tokenized corpus, with sequential and random access for training.

A folder contains `shards/*.s8b` and a Parquet `manifest` that lists each shard with its starting
token offset. The manifest is written last and lists only files from successful task attempts, so
orphaned files from a lost executor are never read.

A shard is little-endian: `MAGIC`, then five int64 (documents, blocks, words, escapes, bytes per
escape), then the int64 arrays of document ids, document offsets, word offsets and escape offsets,
the Simple-8b words, the escaped ids, and one byte per document that is 1 if its id is null.
"""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, get, lit, when

from rosterlake.llm import simple8b
from rosterlake.llm.batches import (
    CHUNK_BYTES,
    Batches,
    chunk_texts,
    to_list_array,
    offsets_of,
    cache_per_worker,
    iter_rows,
    slice_by_size,
)
from rosterlake.llm.rows import uniform, sanitized_text
from rosterlake.llm.token_ids import TextEncoder
from rosterlake.runtime import shuffle_partitions, spooled
from rosterlake.sources.folders import Folder

MAGIC = b"SIMPLE8B"

_SHARD_SCHEMA = (
    "part int, offset bigint, file string, n_documents bigint, n_tokens bigint"
)
_DECODE_BATCH_IDS = 1 << 17


class Shard(NamedTuple):
    """Consecutive documents. Document i spans token positions [`offsets[i]`, `offsets[i + 1]`)."""

    doc_ids: pa.Array
    offsets: np.ndarray
    packed: simple8b.PackedIds

    def to_bytes(self) -> bytes:
        word_offsets, escape_offsets, words, escapes = self.packed
        sizes = [len(self.doc_ids), len(word_offsets) - 1, len(words), len(escapes)]
        metadata = [[*sizes, escapes.itemsize], self.doc_ids.fill_null(0), self.offsets]
        sections = [
            np.concatenate([*metadata, word_offsets, escape_offsets], dtype="<i8"),
            np.asarray(words, "<u8"),
            np.asarray(escapes, f"<u{escapes.itemsize}"),
            np.asarray(self.doc_ids.is_null()),
        ]
        return b"".join([MAGIC, *sections])

    @staticmethod
    def from_bytes(content: bytes | pa.Buffer) -> Shard:
        """Parse a shard as views into `content`, which may be memory-mapped. Raise if malformed."""
        reader = pa.BufferReader(content)

        def read_section(count: int, dtype: str = "<i8") -> np.ndarray:
            return np.frombuffer(
                reader.read_buffer(count * np.dtype(dtype).itemsize), dtype, count
            )

        if reader.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a token shard")
        n_documents, n_blocks, n_words, n_escapes, escape_bytes = read_section(
            5
        ).tolist()
        doc_ids = read_section(n_documents)
        offsets = read_section(n_documents + 1)
        packed = simple8b.PackedIds(
            word_offsets=read_section(n_blocks + 1),
            escape_offsets=read_section(n_blocks + 1),
            words=read_section(n_words, "<u8"),
            escapes=read_section(n_escapes, f"<u{escape_bytes}"),
        )
        return Shard(
            pa.array(doc_ids, mask=read_section(n_documents, "?")), offsets, packed
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> None:
    """Write each document's untruncated token ids, followed by `end_id`, ordered by `doc_id`.

    A shard is closed after the first chunk of whole documents that brings it to `shard_tokens`.
    Null text is treated as empty and produces only `end_id`. Null document ids sort first, ties are
    broken by text hash, and duplicate rows are preserved. Other columns are ignored, and empty
    input produces an empty manifest. `folder` must be accessible to PyArrow and must not already
    contain a corpus.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    (target / "shards").create()
    shards_uri = (target / "shards").uri
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    get_encoder = cache_per_worker(spark, lambda: TextEncoder(tokenizer_json))

    def write_partition(batches: Batches) -> Batches:
        fs, path = _resolve_filesystem(shards_uri)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        offset = 0
        for shard_index, shard in enumerate(
            _iter_shards(batches, get_encoder(), end_id, shard_tokens)
        ):
            filename = f"{partition_id:07d}-{shard_index:05d}-{attempt_id}.s8b"
            n_tokens = int(shard.offsets[-1])
            with fs.open_output_stream(f"{path}/{filename}") as file:
                file.write(shard.to_bytes())
            row = [
                pa.array([partition_id], pa.int32()),
                [offset],
                [filename],
                [len(shard.doc_ids)],
                [n_tokens],
            ]
            yield pa.record_batch(
                row, names=["part", "offset", "file", "n_documents", "n_tokens"]
            )
            offset += n_tokens

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    shard_metadata = _range_partition_by_id(texts).mapInArrow(
        write_partition, _SHARD_SCHEMA
    )
    with spooled(shard_metadata) as shards, target.staging() as staging_dir:
        _with_start_offsets(shards).write.parquet(staging_dir.path)
        staging_dir.publish_as(target / "manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, with one row per shard: `file`, `start`, `n_documents` and `n_tokens`."""
    return spark.read.parquet((Folder(spark, folder) / "manifest").pattern)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""

    def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return to_list_array(ids.astype(np.int64), offsets)

    return _read_shards(spark, folder, "ids", "array<bigint>", to_id_lists)


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_token_files`, but return `ids_crc32`, the ids' CRC-32 as little-endian uint32."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = np.asarray(ids, "<u4")
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in itertools.pairwise(offsets)],
            pa.int64(),
        )

    return _read_shards(spark, folder, "ids_crc32", "bigint", compute_checksums)


def _range_partition_by_id(texts: DataFrame) -> DataFrame:
    """Range-partition by `doc_id` quantiles. Spark's own sampling would read the texts twice."""
    n_partitions = shuffle_partitions(texts.sparkSession)
    key = coalesce("doc_id", lit(-(2**63)))
    probabilities = [i / n_partitions for i in range(1, n_partitions)]
    quantiles = texts.select(key.alias("key")).approxQuantile(
        "key", probabilities, 0.05 / n_partitions
    )
    bounds = lit(
        np.array([min(int(bound), 2**63 - 1) for bound in quantiles], np.int64)
    )

    # Binary search for the first and last partition that can contain each row's id.
    df = texts.withColumns({"first": lit(0), "last": lit(0)})
    for step in (1 << bit for bit in reversed(range(n_partitions.bit_length()))):
        first_bound, last_bound = (
            get(bounds, col(side) + step - 1) for side in ("first", "last")
        )
        df = df.withColumns(
            {
                "first": col("first") + when(first_bound < key, step).otherwise(0),
                "last": col("last") + when(last_bound <= key, step).otherwise(0),
            }
        )
    # Salt by text hash to distribute a skewed id across the partitions it spans.
    salt = uniform("text", seed=3)
    span = col("last") - col("first") + 1
    partition_id = col("first") + when(span > 1, floor(salt * span)).otherwise(0)
    partitioned = df.repartitionById(n_partitions, partition_id.cast("int")).select(
        *texts.columns
    )
    return partitioned.sortWithinPartitions("doc_id", salt)


def _iter_shards(
    batches: Batches, encoder: TextEncoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    def encode_chunks() -> Iterator[tuple[pa.Array, pa.ListArray]]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in chunk_texts(batch["text"], min(CHUNK_BYTES, shard_tokens)):
                yield doc_ids[: len(texts)], encoder.encode(texts)
                doc_ids = doc_ids[len(texts) :]

    chunks = encode_chunks()
    for first_chunk in chunks:
        yield _next_shard(itertools.chain([first_chunk], chunks), end_id, shard_tokens)


def _next_shard(chunks: Iterator[tuple], end_id: int, shard_tokens: int) -> Shard:
    """Build the next shard, packing blocks as they fill so that it stays compressed in memory."""
    doc_ids = []
    sizes = []
    parts = []
    buffer = np.zeros(0, np.uint32)
    n_tokens = 0
    for chunk_doc_ids, id_lists in chunks:
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy().view(np.uint32), offsets[1:], end_id)
        buffer = np.concatenate([buffer, ids])
        n_tokens = n_tokens + len(ids)
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % simple8b.BLOCK_IDS]
        )
        parts.append(simple8b.pack(full_blocks))
        doc_ids += chunk_doc_ids.to_pylist()
        sizes += (np.diff(offsets) + 1).tolist()
        if n_tokens >= shard_tokens:
            break
    packed = simple8b.concatenate([*parts, simple8b.pack(buffer)])
    return Shard(pa.array(doc_ids, pa.int64()), offsets_of(sizes), packed)


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    # The unpartitioned window has only one row per task that wrote shards.
    window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offsets = totals.select(
        "part", F.sum("total").over(window).alias("before")
    ).fillna(0)
    start = (col("before") + col("offset")).alias("start")
    return shards.join(partition_offsets, "part").select(
        "file", start, "n_documents", "n_tokens"
    )


def _read_shards(
    spark: SparkSession,
    folder: str,
    column_name: str,
    column_type: str,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    shards_uri = (Folder(spark, folder) / "shards").uri

    def read_partition(batches: Batches) -> Batches:
        fs, path = _resolve_filesystem(shards_uri)
        for filename, start in iter_rows(batches):
            with fs.open_input_file(f"{path}/{filename}") as source:
                shard = Shard.from_bytes(source.read_buffer())
            for row_slice in slice_by_size(np.diff(shard.offsets), _DECODE_BATCH_IDS):
                offsets = shard.offsets[row_slice.start : row_slice.stop + 1]
                ids = simple8b.unpack(shard.packed, offsets[0], offsets[-1])
                columns = [
                    shard.doc_ids[row_slice],
                    start + offsets[:-1],
                    np.diff(offsets),
                ]
                columns.append(build_column(ids, offsets - offsets[0]))
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", column_name]
                )

    files = read_manifest(spark, folder).select("file", "start")
    schema = (
        f"doc_id bigint, start bigint, n_tokens bigint, {column_name} {column_type}"
    )
    return files.repartition(shuffle_partitions(spark), "start").mapInArrow(
        read_partition, schema
    )


def _resolve_filesystem(hadoop_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(hadoop_uri.replace("s3a://", "s3://", 1), safe=":/@")
    )
