from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hallwatch.llm.jobs import train_quality_model, quality_scores
from hallwatch.llm.quality import (
    QualityModel,
    fit_quality_model,
    filter_by_quality_score,
    quality_score,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    corpus_dir,
    documents,
    prose,
    read_corpus_table,
    table,
)


def junk(seed, words):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, words).upper().replace(" ", "?! ")


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def scores(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        quality_score(spark, model, "text")
    )
    return [score for (score,) in scored_df.collect()]


@pytest.fixture(scope="module")
def examples(spark):
    docs = documents(
        spark,
        [(doc_id, (prose if doc_id % 4 else junk)(doc_id, 60)) for doc_id in range(80)],
    )
    return docs, labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)])


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples)


def test_blockwise_knn_vote_matches_brute_force():
    rng = np.random.default_rng(0)
    raw_vectors = rng.normal(size=(2, 1500, 6))
    train_vectors, query_vectors = raw_vectors / np.linalg.norm(
        raw_vectors, axis=2, keepdims=True
    )
    train_labels = rng.integers(0, 2, len(train_vectors)).astype(float)
    nearest = np.argsort(query_vectors @ train_vectors.T, axis=1)[:, -7:]
    expected = [
        np.average(
            train_labels[indices], weights=(train_vectors[indices] @ query) ** 48
        )
        for query, indices in zip(query_vectors, nearest)
    ]
    assert QualityModel(np.eye(6), train_vectors, train_labels).vote(
        query_vectors, 7
    ) == pytest.approx(expected, abs=1e-8)


def test_vote_includes_all_tied_neighbours():
    model = QualityModel(
        np.eye(2), np.array([[1.0, 0]] * 4 + [[0.6, 0.8]]), np.array([1.0, 0, 0, 0, 1])
    )
    assert model.vote(np.array([[1.0, 0], [-1.0, 0]]), 2).tolist() == [0.25, 0.4]


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    *edge_case_scores, clean_score, corrupted_score = scores(
        spark,
        model,
        [*EDGE_CASE_TEXTS, prose(99, 200_000), prose(99, 2000) + junk(99, 200_000)],
    )
    assert edge_case_scores[:4] == [0.75] * 4 and all(
        0 <= score <= 1 for score in edge_case_scores
    )
    assert (clean_score, corrupted_score) == (1, 0)


def test_filter_keeps_high_quality_rows_unchanged(spark, model):
    rows = [(1, prose(200, 50)), (1, prose(200, 50)), (None, prose(201, 50)), (2, None)]
    docs = documents(spark, [*rows, (1, junk(202, 50))])
    filtered_df = filter_by_quality_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes and count_rows_by(
        filtered_df, "doc_id", "text"
    ) == Counter(rows)
    assert filter_by_quality_score(documents(spark, []), model).isEmpty()


def test_max_examples_limits_training_set_size(examples):
    assert len(fit_quality_model(*examples, max_examples=9).labels) == 9


def test_averages_conflicting_labels_and_ignores_invalid_labels(spark):
    docs = documents(spark, [(1, "a b"), (1, "c"), (2, None), (3, "d"), (None, "e")])
    model = fit_quality_model(
        docs,
        labels(spark, [(1, 1), (1, 0), (2, 1), (3, None), (3, 7), (None, 1), (4, 0)]),
    )
    assert model.labels.tolist() == [0.5, 1]


def test_model_without_labels_returns_neutral_scores(spark, examples):
    assert scores(
        spark, fit_quality_model(examples[0], labels(spark, [])), ["text", None]
    ) == [0.5, 0.5]


def test_job_is_accurate_on_held_out_labels(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_corpus_table("labels", "sf0.1")
    }
    rows = quality_scores(spark, corpus_dir("sf0.1")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    )
    assert confusion_matrix[1, 1] >= 0.99 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 0.9 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )


def test_job_excludes_held_out_labels_from_training(spark, tmp_path):
    ids = list(range(50))
    quality_labels = [int(crc32(str(doc_id).encode()) % 5 != 0) for doc_id in ids]
    pq.write_table(
        pa.table({"doc_id": ids, "text": [prose(n, 9) for n in ids]}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality_labels}),
        tmp_path / "labels.parquet",
    )
    assert train_quality_model(spark, str(tmp_path)).labels.tolist() == [1] * sum(
        quality_labels
    )
