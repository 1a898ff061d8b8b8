from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm import queries, simple8b, token_files
from rosterlake.llm.token_ids import TextEncoder
from tests import support
from tests.llm.support import documents, generate_text, with_clashing_columns

VOCABULARY_FILE = queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(VOCABULARY_FILE))


def expected_rows(rows: list[tuple], end_id: int) -> list[tuple]:
    offset, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [
            *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8), st.data()
)
def test_simple8b_round_trips_arbitrary_slices(runs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [rng.integers(1 << bits, size=size) for bits, size in [(0, 0), *runs]]
    )
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))

    packed = simple8b.pack(ids)

    assert simple8b.unpack(packed, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.unpack(packed, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("selector", range(13))
def test_simple8b_packs_word_to_capacity(selector):
    count = simple8b.SELECTOR_COUNTS[selector]
    width = simple8b.SELECTOR_WIDTHS[selector]

    packed = simple8b.pack(np.full(count, (1 << width) - 1))

    assert packed.words.tolist() == [selector << 60 | (1 << count * width) - 1]


def test_simple8b_escapes_large_ids_and_rejects_negative_ids():
    packed = simple8b.pack(np.array([1, 2**32 - 1, 2, 3]))

    assert packed.words.tolist() == [
        12 << 60 | 3 << 45 | 2 << 30 | simple8b.ESCAPE << 15 | 1
    ]
    assert packed.escapes.tolist() == [2**32 - 1]
    with pytest.raises(ValueError, match="unsigned"):
        simple8b.pack(np.array([-1]))


@pytest.mark.parametrize("name", [queries.BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference(name):
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　\0'.<|=1aeIéß梦😀",
        "  ",
        "'s",
        "ll",
        "<|endoftext|>",
    ]
    rng = random.Random(7)
    tokenizer_json = queries.resolve_tokenizer_path(name).read_text("utf-8")
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(20_000)
    ]

    actual = TextEncoder(tokenizer_json).encode(pa.array(texts))

    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert actual.to_pylist() == expected


def test_shards_contain_all_documents_in_order(spark, tmp_path):
    rng = random.Random(1)
    output_dir = tmp_path / "a corpus [100%]"
    rows = [(i * 7 % 300 - 9, generate_text(rng, i)) for i in range(300)]
    rows += [
        (None, "no id"),
        (500, None),
        (501, ""),
        (502, generate_text(rng, 50_000)),
        rows[5],
    ]

    with support.settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs_df = with_clashing_columns(documents(rows))
        token_files.write_token_files(
            docs_df, str(output_dir), VOCABULARY_FILE, 50_256, shard_tokens=5000
        )
    # Simulate a partially written file left by a failed task attempt.
    (output_dir / "shards" / "0000000-00000-lost.s8b").write_bytes(token_files.MAGIC)

    actual_df = token_files.read_token_files(spark, str(output_dir)).orderBy("start")
    assert actual_df.collect() == expected_rows(rows, 50_256)
    assert token_files.read_manifest(spark, str(output_dir)).count() > 16
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs_df, str(output_dir), VOCABULARY_FILE, 0)


def test_rejects_corrupt_shard():
    packed = simple8b.pack(np.arange(9))
    shard_bytes = token_files.Shard(pa.array([1]), np.array([0, 9]), packed).to_bytes()

    for corrupt_bytes in (b"x" + shard_bytes[1:], shard_bytes[:-1], shard_bytes[:20]):
        with pytest.raises(ValueError):
            token_files.Shard.from_bytes(corrupt_bytes)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    token_files.write_token_files(documents([]), str(tmp_path), VOCABULARY_FILE, 0)

    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []


def test_corpus_checksums_match_reference(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )

    actual = queries.packed_token_files(spark, sample_dir).orderBy("start").collect()

    assert actual == [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in expected_rows(rows, end_id=0)
    ]
