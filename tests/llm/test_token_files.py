import math
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from hallwatch.llm.batches import iter_text_chunks
from hallwatch.llm.byte_bpe import TextEncoder
from hallwatch.llm.elias_fano import EliasFano
from hallwatch.llm.files import open_file
from hallwatch.llm.jobs import stored_tokens, tokenizer_path
from hallwatch.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus_dir,
    documents,
    nulls_last,
    prose,
    read_corpus_table,
)

FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    "1",
    ".",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "é",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


def expected_rows(tokenizer, rows, end_id=2):
    rows = sorted(
        rows,
        key=lambda row: (
            nulls_last(row[0]),
            xxh64_intdigest((row[1] or "").encode(), 42) ^ 1 << 63,
        ),
    )
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, ids, offset in zip(rows, encoded, offsets)
    ]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)))
@example([0] * 2000 + [10**12] * 2000)
def test_elias_fano_round_trips_uint64_values(values):
    values = sorted(values)
    restored = EliasFano.from_bytes(
        EliasFano.of(np.array(values, np.uint64)).to_bytes()
    )
    assert restored.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    bits_per_value = 8 * len(EliasFano.of(boundaries).to_bytes()) / len(boundaries)
    assert bits_per_value < math.log2(boundaries[-1] / len(boundaries)) + 2.2


def test_elias_fano_rejects_unsorted_input_and_out_of_range_index():
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of([1, 2]).select([2])


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text(),
        min_size=1,
    )
)
@example(["a\n\n", "b\n\n<|endoftext|>", "c\xa0 \xa0 \xa0"])
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    [chunk] = iter_text_chunks([pa.array(texts)])
    assert encoder.encode(chunk).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, tokenizer, tokenizer_file):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (2**63 - 1, prose(1, 50_000)),
        (-(2**63), "first"),
        (4, "b"),
        (4, "b"),
        (None, "z"),
    ]
    rows += [(i * 1000, prose(i, 20)) for i in range(60, 0, -1)] + [(None, "y")]
    manifest = sorted(
        write_token_files(
            documents(spark, rows), f"{tmp_path}/ids", tokenizer_file, 2
        ).collect()
    )
    expected = expected_rows(tokenizer, rows)
    assert (
        read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
        == expected
    )

    assert len(manifest) > 2
    with open_file(f"file:{tmp_path}/ids/{manifest[1].file}") as file:
        shard = TokenShard(file)
        assert (
            shard[len(shard) - 1].tolist()
            == expected[manifest[0].documents + len(shard) - 1][-1]
        )
        assert file.size() < 2 * manifest[1].tokens + 256
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), f"{tmp_path}/ids", tokenizer_file, 2)


def test_supports_word_bpe_tokenizer_and_ids_above_uint16(spark, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    rows = list(enumerate(EDGE_CASE_TEXTS))
    write_token_files(documents(spark, rows), f"{tmp_path}/ids", path, end_id=70_000)
    expected = expected_rows(Tokenizer.from_file(path), rows, end_id=70_000)
    assert sorted(read_token_files(spark, f"{tmp_path}/ids").collect()) == expected


def test_rejects_truncated_shard():
    with pytest.raises(ValueError, match="whole"):
        TokenShard(pa.BufferReader(bytes(100)))


def test_empty_input_writes_no_shards(spark, tmp_path, tokenizer_file):
    assert write_token_files(
        documents(spark, []), f"{tmp_path}/ids", tokenizer_file, 2
    ).isEmpty()
    assert read_token_files(spark, f"{tmp_path}/ids").isEmpty()


def test_job_matches_reference_tokenizer(spark, tokenizer):
    rows = expected_rows(
        tokenizer,
        [(row["doc_id"], row["text"]) for row in read_corpus_table("documents")],
    )
    expected = [(*row[:3], crc32(np.array(row[3], "<u4"))) for row in rows]
    assert sorted(stored_tokens(spark, corpus_dir()).collect()) == expected
