from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from rosterlake.llm import queries, sentence_pieces
from rosterlake.llm.piece_model import NORMAL, PieceModel
from rosterlake.llm.viterbi import Segmenter
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df

MODEL_FILE = queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_FILE))


def make_random_texts(count: int) -> list[str]:
    """Generate texts mixing vocabulary pieces, whitespace, repeats and out-of-vocabulary characters."""
    rng = random.Random(3)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    pieces += [*" \n\t\0=-*a1é𝔘", "  ", "\U0010ffff"] * 2000
    return ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(count)]


def as_unigram_model() -> bytes:
    """Serialize the reference vocabulary as a unigram model with synthetic scores."""
    model = PieceModel.parse(MODEL_FILE.read_bytes())
    rng = random.Random(5)

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, piece_type: int) -> bytes:
        score = -rng.randrange(16, 200) / 16 if piece_type == NORMAL else 0
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    unigram_byte_fallback_spec = bytes([0x18, 1, 0x98, 2, 1])
    keep_whitespace_spec = bytes([0x20, 0])
    pieces = b"".join(map(encode_piece, model.pieces, model.kinds))
    return (
        pieces
        + encode_field(2, unigram_byte_fallback_spec)
        + encode_field(3, keep_whitespace_spec)
    )


@pytest.mark.parametrize("read_model", [MODEL_FILE.read_bytes, as_unigram_model])
def test_segmenter_matches_reference_for_bpe_and_unigram_models(read_model):
    model = PieceModel.parse(read_model())
    texts = make_random_texts(20_000) + [
        character * size for character in " =a" for size in range(1, 170)
    ]
    texts += [
        generate_text(random.Random(size), size).replace(" ", "")
        for size in (40, 900, 5000)
    ]

    encoded = sentence_pieces._Encoder(model, Segmenter(model), 16).encode(
        pa.array(texts)
    )

    reference_tokenizer = SentencePieceProcessor(model_proto=model.content)
    assert encoded.field("ids").to_pylist() == reference_tokenizer.encode(
        texts, num_threads=1
    )
    assert encoded.field("round_trip").false_count == 0


def test_encodes_and_decodes_edge_case_rows():
    texts = [None, "", " ", "a▁b", "twice", "twice"]
    texts += ["ab" * 300_000, generate_text(random.Random(0), 200_000)]
    docs_df = with_clashing_columns(documents((None, text) for text in texts))

    encoded_df = sentence_pieces.encode_pieces(docs_df, MODEL_FILE)
    decoded_df = sentence_pieces.decode_pieces(
        encoded_df.withColumnRenamed("text", "sent"), MODEL_FILE
    )

    actual = decoded_df.collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert row.ids == REFERENCE_TOKENIZER.encode(row.sent or "")
        assert row.text == (row.sent or "").replace("▁", " ")
        assert row.round_trip == (row.sent != "a▁b")
    assert_extra_columns_unchanged(encoded_df, "ids")


def test_decoding_matches_reference_and_handles_invalid_ids():
    the_id, space_byte_id, invalid_utf8_id = REFERENCE_TOKENIZER.piece_to_id(
        ["▁the", "<0x20>", "<0xFF>"]
    )
    valid_id_lists = [
        [],
        [1, the_id, the_id, 2],
        [0, the_id],
        [space_byte_id, the_id],
        [the_id, invalid_utf8_id],
        [2],
    ]
    id_lists = [*valid_id_lists, None, [the_id, None], [the_id, -5], [the_id, 32_000]]
    ids_df = create_df("number int, ids array<int>", enumerate(id_lists))

    decoded_df = sentence_pieces.decode_pieces(ids_df, MODEL_FILE).orderBy("number")

    expected_ids = [*valid_id_lists, [], *[[the_id, 0]] * 3]
    assert [row.text for row in decoded_df.collect()] == list(
        map(REFERENCE_TOKENIZER.decode, expected_ids)
    )


def test_empty_input_returns_no_rows():
    assert sentence_pieces.encode_pieces(documents([]), MODEL_FILE).collect() == []


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.parse(b"")


def test_corpus_token_ids_match_reference(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )

    actual = queries.sentence_piece_ids(spark, sample_dir).collect()

    assert {row.doc_id: row.ids for row in actual} == {
        doc_id: REFERENCE_TOKENIZER.encode(text) for doc_id, text in rows
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in actual)
