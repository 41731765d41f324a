"""Tests for the helpers shared by the corpus operators."""

import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hallwatch.llm import batches
from hallwatch.llm.__main__ import main
from hallwatch.llm.batches import (
    CachedWordEncoder,
    spans,
    split_words,
    iter_text_chunks,
    rebatch_by_key,
)
from hallwatch.llm.frames import (
    RollingCheckpoint,
    read_corpus,
    row_ref,
    stash,
    join_documents,
    with_group_min,
)
from hallwatch.storage import SharedPath
from tests.comparing import get_query_plan
from tests.llm.corpora import count_rows_by, corpus_dir, read_corpus_table


@settings(deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text("a é\t\n\x0b\x0c\r\x1c\xa0"), min_size=2))
def test_words_are_split_on_ascii_whitespace_only(texts):
    [chunk] = iter_text_chunks([pa.array(texts, pa.string())[1:]])
    words, offsets = split_words(chunk)
    actual = [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [
        [word + b" " for word in (text or "").encode().split()] for text in texts[1:]
    ]


def test_oversized_item_gets_its_own_span():
    assert list(spans(np.array([2, 3, 9, 0, 1, 4]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
    ]


def test_rebatching_keeps_equal_keys_in_one_batch():
    record_batches = pa.table({"key": [1, 1, 2, 2, 2, 2, 2, 3, 4]}).to_batches(2)
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(record_batches, ["key"], 3)
    ] == [[1, 1], [2] * 5, [3, 4]]


def test_cached_encoder_reencodes_words_only_after_cache_is_full(monkeypatch):
    encode_counts = Counter()

    def encode(words):
        encode_counts.update(words.to_pylist())
        return pa.array(
            [list(word.strip()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    encoder = CachedWordEncoder(encode)
    tokenized = split_words(pa.array([b"ab c ab", b"", b"c"], pa.large_binary()))
    for cache_bytes, expected_count in ((1 << 20, 1), (1 << 20, 1), (0, 2)):
        monkeypatch.setattr(batches, "_MEMO_BYTES", cache_bytes)
        assert encoder.encode(tokenized).to_pylist() == [list(b"abcab"), [], list(b"c")]
        assert encode_counts == {b"ab ": expected_count, b"c ": expected_count}


def test_group_min_spreads_hot_key_across_partitions(new_session):
    spark = new_session()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = with_group_min(
        spark.range(3000).selectExpr("if(id % 3 = 1, -1, id) AS key", "id"), "key", "id"
    )
    hot_key_counts = count_rows_by(
        df.withColumn("task", F.spark_partition_id()).filter("key < 0"), "least", "task"
    )
    assert (
        {group_min for group_min, _ in hot_key_counts} == {1}
        and hot_key_counts.total() == 1000
        and max(hot_key_counts.values()) < 300
    )


def test_join_documents_shuffles_each_side_once(new_session):
    spark = new_session()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = read_corpus(spark, corpus_dir("sf0.001"))
    assert (
        get_query_plan(
            join_documents(stash(docs.select(row_ref(docs)), "refs"), docs)
        ).count("hashpartitioning")
        == 2
    )


def test_rolling_checkpoint_deletes_previous_table_only_after_successful_write(spark):
    checkpoint = RollingCheckpoint("numbers")
    first_df = checkpoint.stash(spark.range(5))
    first_file = SharedPath(spark, first_df.inputFiles()[0])
    with pytest.raises(Exception, match="made-up failure"):
        checkpoint.stash(
            first_df.select(F.raise_error("made-up failure").cast("int").alias("id"))
        )
    assert first_file.exists()
    second_df = checkpoint.stash(first_df.filter("id > 2"))
    assert not first_file.exists() and count_rows_by(second_df, "id") == Counter(
        [(3,), (4,)]
    )


def test_stash_cleans_up_shuffle_files_and_preserves_session_config(spark):
    def get_shuffle_blocks():
        blocks = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllBlocks()
        )
        return {
            name for name in blocks.mkString(" ").split() if name.startswith("shuffle")
        }

    blocks_before = get_shuffle_blocks()
    conf_before = spark.conf.getAll
    stash(spark.range(1000).repartition(3, "id"), "numbers")
    deadline = time.monotonic() + 5
    while get_shuffle_blocks() - blocks_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert get_shuffle_blocks() <= blocks_before and spark.conf.getAll == conf_before


def test_job_runs_from_command_line(spark, tmp_path):
    main(
        [
            "license_scan",
            "--data",
            corpus_dir("sf0.001"),
            "--output",
            f"{tmp_path}/found",
        ],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/found").count() == len(
        read_corpus_table("documents", "sf0.001")
    )
