"""SentencePiece encoding and decoding of whole documents. Neither needs a shuffle."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from rosterlake.llm.batches import (
    flatten_to_bytes,
    cache_per_worker,
    slice_by_size,
    make_text_udf,
)
from rosterlake.llm.piece_model import SPACE_MARKER, UNKNOWN, PieceModel
from rosterlake.llm.rows import pack_row, unpack_row, sanitized_text
from rosterlake.llm.viterbi import Segmenter
from rosterlake.llm.word_memo import WordCache

# Large enough to vectorize segmentation over many uncached words of each length.
_CHUNK_BYTES = 1 << 19
_DECODE_BATCH_IDS = 1 << 17


def encode_pieces(
    documents: DataFrame, model_file: str | Path, memo_bits: int = 20
) -> DataFrame:
    """Add `ids` (piece ids of the full text) and `round_trip` (whether they decode back to it).

    The ids match the SentencePiece library's, although only its normalizer is used. The round trip
    fails where the model is lossy, e.g. a literal "▁" decodes as a space. Null text is treated
    as empty and has no ids. Rows are encoded independently, so document ids and duplicates have no
    effect. Each worker caches up to 2 ** `memo_bits` words, at about 55 bytes each.
    """
    model = PieceModel.parse(Path(model_file).read_bytes())
    segmenter = Segmenter(model)
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: _Encoder(model, segmenter, memo_bits)
    )
    schema = "ids array<int>, round_trip boolean"
    encode_udf = make_text_udf(
        lambda texts: get_encoder().encode(texts), schema, _CHUNK_BYTES
    )
    encoded = pack_row(documents, encoded=encode_udf(sanitized_text()))
    return unpack_row(
        encoded, ids=col("encoded.ids"), round_trip=col("encoded.round_trip")
    )


def decode_pieces(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's `ids` into a `text` column.

    A null `ids` array decodes to an empty string. Control ids produce no output, null and
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes become replacement
    characters.
    """
    model = PieceModel.parse(Path(model_file).read_bytes())
    get_decoder = cache_per_worker(encoded.sparkSession, lambda: _Decoder(model))

    def decode(ids: pa.Array) -> pa.Array:
        return get_decoder().decode(ids)

    return encoded.withColumn(
        "text", arrow_udf(decode, "string")(coalesce("ids", array()))
    )


class _Decoder:
    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces(), pa.large_binary())
        self.unknown = model.kinds.index(UNKNOWN)
        self.sheds_space = np.array(
            [
                model.adds_space and piece.startswith(SPACE_MARKER)
                for piece in model.pieces
            ]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        row_slices = slice_by_size(
            id_lists.value_lengths().to_numpy(), _DECODE_BATCH_IDS
        )
        texts = [
            text
            for row_slice in row_slices
            for text in self._spell(id_lists[row_slice])
        ]
        return pa.array(texts, pa.string())

    def _spell(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        data, piece_offsets = flatten_to_bytes(self.surfaces.take(ids))
        list_offsets = id_lists.offsets.to_numpy()
        text_offsets = piece_offsets[list_offsets - list_offsets[0]]
        # Strip the prefix space added by encoding if the text's first non-empty piece has one.
        first_pieces = np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        starts = (
            text_offsets[:-1]
            + self.sheds_space[np.append(ids, self.unknown)[first_pieces]]
        )
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(starts, text_offsets[1:])
        ]


class _Encoder:
    def __init__(self, model: PieceModel, segmenter: Segmenter, memo_bits: int):
        self.normalize = SentencePieceProcessor(model_proto=model.content).normalize
        self.segmenter = segmenter
        self.memo = WordCache(segmenter.encode, memo_bits)
        self.decoder = _Decoder(model)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(
            pa.array(map(self.normalize, texts.to_pylist()), pa.string())
        )
        ids = self.memo.encode(data, offsets, self.segmenter.word_starts(data))
        round_trip = pc.equal(self.decoder.decode(ids), texts)
        return pa.record_batch({"ids": ids, "round_trip": round_trip}).to_struct_array()
