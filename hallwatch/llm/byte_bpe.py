"""Tokenization with the `tokenizers` library, caching ids per distinct word when that gives identical results."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hallwatch.llm.batches import (
    SPACE_BYTE,
    CachedWordEncoder,
    flatten_texts,
    is_whitespace,
    lengths_to_offsets,
    split_before,
)

_WORDS_PER_CALL = 256


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.greatest_id = max(vocabulary.values())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.greatest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = (
            CachedWordEncoder(self._encode_words)
            if _supports_per_word_encoding(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        if self._memo:
            return self._memo.encode(split_before(texts, _mark_word_boundaries))
        encodings = (
            self._tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode the words in batches, then split the token ids per word using byte offsets."""
        strings = words.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            [strings[start : start + _WORDS_PER_CALL]]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        batch_ids = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(batch_ids), np.int32)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        word_offsets = flatten_texts(words)[1]
        if token_offsets[-1] != word_offsets[-1]:
            raise ValueError("the tokenizer lacks a token for some byte")
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets).astype(np.int32), ids
        )


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag the positions where byte-level pre-tokenization always splits and handles both sides independently."""
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    may_follow_whitespace = (np.roll(data, 2) == 0xC2) | np.roll(
        (data >= 0xE1) & (data <= 0xE3), 3
    )
    return (
        is_whitespace(data) & (np.roll(data, 1) > SPACE_BYTE) & ~may_follow_whitespace
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens_are_plain = all(
        not (token.lstrip or token.rstrip)
        and token.content.isascii()
        and token.content.split() == [token.content]
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and tokenizer.normalizer is None
        and added_tokens_are_plain
    )
