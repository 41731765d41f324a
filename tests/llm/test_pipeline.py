import re
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from hallwatch.llm.frames import stash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    corpus_dir,
    documents,
    read_corpus_table,
)


def test_each_stage_processes_previous_stage_output(spark):
    labels = {row["doc_id"]: row["quality"] for row in read_corpus_table("labels")}
    good_texts, bad_texts = (
        {
            row["text"]
            for row in read_corpus_table("documents")
            if labels.get(row["doc_id"]) == label
        }
        for label in (1, 0)
    )
    null_id_text, *texts = sorted(
        text for text in good_texts if 1000 < len(text) < 2000
    )[::4]
    long_text = "\n".join(sorted(good_texts))
    rows = [(doc_id, text, "large") for doc_id, text in enumerate(texts)]
    rows += [
        (100, max(bad_texts, key=len), "large"),
        (101, texts[0].replace(" ", "  "), "large"),
        rows[1],
    ]
    rows += [
        (102, long_text, "a"),
        (103, long_text + " One more line.", "a"),
        (None, null_id_text, None),
    ]
    rows += [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS[:4], 200)
    ]

    docs = documents(spark, rows)
    input_dtypes = docs.dtypes
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for _, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = stash(stage(spark, docs, corpus_dir()), "stage")
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())
        )
    original, filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    assert original - filtered == Counter([100])
    assert filtered - exact_deduped == Counter([1, 101, 201, 203])
    assert exact_deduped - near_deduped == Counter([103, 202])
    assert mixed == Counter({**dict.fromkeys(near_deduped, 3), 102: 1})
    assert encoded == mixed and count_rows_by(docs, "round_trip").keys() == {(True,)}


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, name, stage):
    assert stage(spark, documents(spark, []), corpus_dir("sf0.001")).collect() == []


def test_pipeline_removes_low_quality_and_duplicate_documents(spark):
    output_ids = {
        doc_id for (doc_id,) in run(spark, corpus_dir()).select("doc_id").collect()
    }
    texts = [
        re.sub(r"\s+", " ", row["text"])
        for row in read_corpus_table("documents")
        if row["doc_id"] in output_ids
    ]
    assert len(set(texts)) == len(output_ids) > 400
    assert (
        sum(
            row["doc_id"] in output_ids
            for row in read_corpus_table("labels")
            if row["quality"] == 0
        )
        <= 2
    )
