"""Text encoding with a `tokenizers` vocabulary, caching words to avoid repeated library calls."""

from __future__ import annotations

import itertools
import json
import re
import string
from codecs import charmap_decode
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rosterlake.llm.batches import flatten_to_bytes, is_whitespace
from rosterlake.llm.word_memo import WordCache

# UTF-8 lead bytes of all Unicode whitespace characters, plus the ASCII separators.
_WHITESPACE_LEAD_BYTES = b" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")

# A byte-level vocabulary maps these bytes to code points from 256 up, and all others to themselves.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_NON_PRINTABLE_TO_CODE_POINT = {
    byte: 256 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_TO_UNICODE = "".join(map(chr, range(256))).translate(_NON_PRINTABLE_TO_CODE_POINT)


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Standard byte-level BPE pre-tokenizes with a regex before merging, so text can safely be split
    wherever that regex guarantees a boundary. Other tokenizer types encode whole texts instead.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode, add_special_tokens=False)
        self._merge = tokenizer.model.tokenize
        config = json.loads(tokenizer_json)
        self._memo = (
            WordCache(self._encode_words) if _uses_regex_pretokenizer(config) else None
        )

        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._is_solid = np.ones(256, bool)
        self._is_solid[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        self._ends_word = np.zeros((256, 256), bool)
        letters = string.ascii_letters.encode()
        punctuation = string.punctuation.encode()
        self._ends_word[np.ix_(list(letters), list(punctuation))] = True
        for byte_pair in itertools.chain.from_iterable(
            map(itertools.pairwise, added_tokens)
        ):
            self._ends_word[byte_pair] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._memo is None:
            id_lists = [self._encode(text).ids for text in texts.to_pylist()]
            return pa.array(id_lists, pa.list_(pa.int32()))
        data, offsets = flatten_to_bytes(texts)
        return self._memo.encode(data, offsets, self._word_starts(data, offsets))

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mark splits between a letter and punctuation, and at the last whitespace before words."""
        is_word_byte = np.append(self._is_solid.take(data), False)
        is_word_byte[offsets] = False
        is_last_whitespace = is_whitespace(data) & is_word_byte[1:]
        # Only a space attaches to the next word, so also split after any other whitespace.
        follows_whitespace = np.roll(is_last_whitespace & (data != ord(" ")), 1)
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        return (
            is_last_whitespace | follows_whitespace | self._ends_word.take(byte_pairs)
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words. A plain word is a single regex match, so it can skip pre-tokenization."""
        id_lists = [
            (
                [
                    token.id
                    for token in self._merge(
                        charmap_decode(word.encode(), None, _BYTE_TO_UNICODE)[0]
                    )
                ]
                if _PLAIN_WORD.fullmatch(word)
                else self._encode(word).ids
            )
            for word in words
        ]
        return pa.array(id_lists, pa.list_(pa.int32()))


def _uses_regex_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(map(_is_whitespace_sensitive, config["added_tokens"]))
    )


def _is_whitespace_sensitive(added_token: dict) -> bool:
    has_whitespace = any(map(str.isspace, added_token["content"]))
    return has_whitespace or any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
