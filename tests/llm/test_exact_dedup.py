import re
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from hallwatch.catalog import expected_sql
from hallwatch.llm import exact_dedup
from hallwatch.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from hallwatch.llm.frames import read_corpus
from hallwatch.llm.jobs import exact_copies
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    corpus_dir,
    documents,
    nulls_last,
    prose,
    read_corpus_table,
)

LONG_TEXT = prose(1, 60_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    *(
        (doc_id, "a  flood" if doc_id % 2 else "a\tflood")
        for doc_id in range(400, 200, -1)
    ),
    *((doc_id, prose(doc_id % 40, 5)) for doc_id in range(500, 600)),
    *[
        (1, LONG_TEXT),
        (2, LONG_TEXT + " more"),
        (3, LONG_TEXT.replace(" ", "\r\n")),
        (4, "Case"),
        (5, "case"),
        (6, "case "),
    ],
    *[
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
        (None, "twice"),
        (None, "nameless"),
        (None, "nameless"),
        (-1, "one"),
    ],
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            min(ids, key=nulls_last),
            len(ids),
            rank == 0,
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, key=nulls_last))
    )


@pytest.mark.parametrize(("partitions", "fan_in"), [(11, 2), (11, 3), (1, 8)])
def test_matches_brute_force_across_partition_counts_and_fan_ins(
    spark, partitions, fan_in
):
    result_df = find_exact_duplicates(
        documents(spark, ROWS).repartition(partitions), fan_in
    )
    assert count_rows_by(
        result_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == brute_force_dedup(ROWS)


def test_drop_duplicates_keeps_one_unmodified_row_per_text(spark):
    docs = documents(
        spark, [(2, "a b"), (1, "a \n b"), (1, "a \n b"), (1, "c"), (None, None)]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert count_rows_by(deduped_df, "doc_id", "text") == Counter(
        [(1, "a \n b"), (1, "c"), (None, None)]
    )


def test_sha256_collision_alone_does_not_merge_texts(spark, monkeypatch):
    def colliding_digest(text, original_digest=exact_dedup._digest):
        return original_digest(text).withField("sha256", F.lit(b"0")).alias("digest")

    monkeypatch.setattr(exact_dedup, "_digest", colliding_digest)
    result_df = find_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "cd"), (3, "ab")])
    )
    assert count_rows_by(result_df, "doc_id", "keep_id") == Counter(
        [(1, 1), (2, 2), (3, 1)]
    )


def test_full_digest_collision_raises(spark, monkeypatch):
    original_digest = exact_dedup._digest
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: original_digest(F.substring(text, 1, 1))
    )
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(documents(spark, [(1, "ab"), (2, "ac")]))
    deduped_df = drop_exact_duplicates(documents(spark, [(1, "ab"), (2, "ac")]))
    for action in (deduped_df.collect, deduped_df.count):
        with pytest.raises(
            SparkRuntimeException, match="different texts have the digest"
        ):
            action()


def test_dedup_and_collision_check_share_one_text_shuffle(new_session):
    spark = new_session()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = drop_exact_duplicates(read_corpus(spark, corpus_dir()))
    assert len(deduped_df.collect()) == len(
        {
            re.sub(r"[\x20\x09-\x0D]+", " ", row["text"])
            for row in read_corpus_table("documents")
        }
    )
    executed_plan = (
        deduped_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*\btext#", executed_plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark):
    expected = run_sql(
        "",
        expected_sql("exact_copies"),
        documents=pa.Table.from_pylist(read_corpus_table("documents")),
    )
    assert_same_rows(exact_copies(spark, corpus_dir()).toArrow(), expected)
