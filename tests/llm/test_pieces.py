import struct
from collections import Counter
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hallwatch.llm.batches import iter_text_chunks
from hallwatch.llm.jobs import piece_ids, tokenizer_path
from hallwatch.llm.piece_model import BPE, NORMAL, UNIGRAM, UNKNOWN, USER_DEFINED
from hallwatch.llm.pieces import SentencePieceCodec, SentencePiece
from hallwatch.llm.suffix_array import find_occurrences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus_dir,
    documents,
    prose,
    read_corpus_table,
)

FRAGMENTS = [*"a \n=-0é梦😀\U0010ffff\x00▁", "aa", "the", "      ", "<s>", "<0x41>"]
PATTERNS = st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=4), min_size=1)


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return SentencePieceCodec(Path(model_path).read_bytes())


def encoded(codec, texts):
    return [
        ids
        for chunk in iter_text_chunks([pa.array(texts)])
        for ids in codec.encode(chunk).to_pylist()
    ]


def build_small_model(algorithm, scores, piece_type=NORMAL):
    """Serialize a SentencePiece model with the given synthetic pieces and default settings."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([3 << 3, piece_type]),
        )

    entries = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(piece, score, piece_type) for piece, score in scores.items()),
    ]
    return b"".join(entries) + encode_field(2, bytes([3 << 3, algorithm]))


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 3), min_size=1), PATTERNS)
def test_suffix_array_search_matches_linear_scan(text, patterns):
    text, patterns = text * 30, [
        *patterns,
        *([(text * 40)[:40]] if 0 not in text else []),
    ]
    padded_patterns = np.array(
        [pattern + [0] * (40 - len(pattern)) for pattern in patterns]
    )
    candidates = product(range(len(text)), enumerate(patterns))
    expected = [
        (start, pattern_id)
        for start, (pattern_id, pattern) in candidates
        if text[start : start + len(pattern)] == pattern
    ]
    assert (
        sorted(zip(*find_occurrences(np.array(text), padded_patterns), strict=True))
        == expected
    )


@settings(deadline=None, derandomize=True, max_examples=40)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=50).map("".join) | st.text(),
        min_size=10,
    )
)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert encoded(codec, texts) == library.encode(texts)


def test_words_exceeding_index_size_are_encoded_without_splitting(codec, library):
    texts = ["a" * 270_001, prose(1, 300).replace(" ", ""), " " * 99 + "x"]
    assert encoded(codec, texts) == library.encode(texts)


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.integers(0, 265)
            | st.integers(0, 31_999)
            | st.sampled_from([1, 2, 28705])
        )
    )
)
@example([[197, 1, 131], [197, 131]])
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, id_lists):
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) for ids in id_lists]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("seed", range(6))
def test_encode_matches_sentencepiece_for_random_models(algorithm, seed):
    rng = Random(seed)
    alphabet = "abc▁" if seed % 2 else "abc"
    pieces = {
        *"abc▁",
        *("".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(50)),
    }
    scores = {
        piece: -rng.randint(1, 6) if algorithm == BPE else -rng.uniform(1, 9)
        for piece in sorted(pieces)
    }
    texts = [
        "".join(rng.choices("aaabbbcc  x", k=rng.randrange(90))) for _ in range(200)
    ]
    model = build_small_model(algorithm, scores)
    actual = encoded(SentencePieceCodec(model), texts)
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    # Ignore order for unigram: permutations of the same pieces tie, and rounding error decides which SentencePiece picks.
    assert (
        actual == expected
        if algorithm == BPE
        else list(map(Counter, actual)) == list(map(Counter, expected))
    )


def test_rejects_unsupported_model():
    with pytest.raises(ValueError, match="user-defined"):
        SentencePieceCodec(build_small_model(BPE, {"a": -1}, USER_DEFINED))


def test_column_encode_and_decode_handle_edge_cases(spark, model_path, library):
    tokenizer = SentencePiece(spark, model_path)
    texts = [*EDGE_CASE_TEXTS, "one", prose(1, 100_000)]
    encoded_df = documents(spark, [(None, text) for text in texts]).select(
        tokenizer.encode("text").alias("ids")
    )
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert rows == [(library.encode(text or ""), text or "") for text in texts]

    edge_case_ids_df = spark.createDataFrame(
        pa.table({"ids": [None, [], [1, 264, None], [-1, 32_000]]})
    )
    assert [
        text for (text,) in edge_case_ids_df.select(tokenizer.decode("ids")).collect()
    ] == ["", "", "a ⁇ ", " ⁇  ⁇ "]
    assert (
        documents(spark, []).select(tokenizer.encode_and_check("text")).collect() == []
    )


def test_job_matches_sentencepiece(spark, library):
    expected = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_corpus_table("documents")
    }
    rows = sorted(piece_ids(spark, corpus_dir()).collect())
    assert rows == [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(expected.items())
    ]
