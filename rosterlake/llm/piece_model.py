"""Parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_ADD_DUMMY_PREFIX = 3
_UNIGRAM, _BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A parsed model with the text, score and type of each token id, plus the raw file bytes."""

    content: bytes
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    adds_space: bool

    @staticmethod
    def parse(content: bytes) -> PieceModel:
        """Accepts unigram and BPE models with byte fallback and without user-defined pieces."""
        fields = list(_fields(content))
        entries = [
            dict(_fields(value)) for field_num, value in fields if field_num == _PIECES
        ]
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value for field_num, value in fields if field_num == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
        if kinds.count(BYTE) != 256 or not {NORMAL, UNKNOWN, CONTROL, BYTE}.issuperset(
            kinds
        ):
            raise ValueError(
                "the model must have byte fallback and no user-defined pieces"
            )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "the model must be unigram or BPE, with spaces before words"
            )
        return PieceModel(
            content=content,
            pieces=tuple(entry[_TEXT].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            kinds=kinds,
            is_bpe=model_type == _BPE,
            adds_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
        )

    def ids_of_kind(self, target_kind: int) -> dict[str, int]:
        entries = enumerate(zip(self.pieces, self.kinds))
        return {
            piece: token_id
            for token_id, (piece, kind) in entries
            if kind == target_kind
        }

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        decoders = {
            NORMAL: lambda piece: piece.replace(SPACE_MARKER, " ").encode(),
            BYTE: lambda piece: bytes.fromhex(piece[3:5]),
            UNKNOWN: lambda _: " ⁇ ".encode(),
            CONTROL: lambda _: b"",
        }
        return [decoders[kind](piece) for piece, kind in zip(self.pieces, self.kinds)]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size = {1: 8, 5: 4}.get(tag & 7)
            if size is None:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
        if message[offset - 1] < 0x80:
            return value, offset
