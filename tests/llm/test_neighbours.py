from itertools import product
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from hallwatch.llm import neighbours
from hallwatch.llm.hilbert import hilbert_keys
from hallwatch.llm.jobs import similar_vectors
from hallwatch.llm.neighbours import find_nearest_neighbours
from tests.llm.corpora import corpus_dir, read_corpus_table, table


def embeddings(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def compute_recall(rows, vectors, query_stride):
    """Return recall@5 for `rows`, asserting that ranks and scores are correct. IDs are indices into `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = range(0, len(vectors), query_stride)
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in rows if row.query_id == query_id), strict=True
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / (5 * len(query_ids))


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2), (10, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_reach_high_recall_with_narrow_window_across_slabs(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_POINTS_PER_SLAB", 128)
    monkeypatch.setattr(neighbours, "_SLABS_PER_BAND", 2)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 24))[rng.integers(0, 60, 3000)] + rng.normal(
        0, 0.2, (3000, 24)
    )
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), curves=8, trial_queries=300
    )
    assert result.window < 40
    assert (
        compute_recall(result.neighbours.collect(), vectors, 10)
        == pytest.approx(result.recall)
        and result.recall > 0.95
    )


def test_result_is_independent_of_pass_count(spark):
    vectors_df = embeddings(
        spark, enumerate(np.random.default_rng(1).normal(size=(400, 16)).tolist())
    )
    single_pass, multi_pass = (
        sorted(
            find_nearest_neighbours(
                vectors_df,
                vectors_df,
                curves=5,
                target_recall=0.5,
                curves_per_pass=count,
            ).neighbours.collect()
        )
        for count in (5, 2)
    )
    assert single_pass == multi_pass and len(single_pass) == 5 * 400


def test_handles_invalid_vectors_ties_and_out_of_corpus_queries(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0, -0.0]),
        (4, [1, None]),
        (5, [nan, 1]),
        (6, [inf, 1]),
        (None, [1, 0]),
    ]
    tied_rows = [(vec_id, [2, 0]) for vec_id in range(900, 99, -1)]
    edge_case_rows = [
        (7, [1e300, 1e300]),
        (8, [-1e-300]),
        (9, [0, 1]),
        (9, [0, 1]),
        (9, [0, -1]),
        (50, [3, 0, 0]),
    ]
    queries_df = embeddings(
        spark,
        [*invalid_rows, (100, [2, 0]), (800, [2, 0]), (800, [2, 0]), (-1, [-1, 1])],
    )
    neighbours_df = find_nearest_neighbours(
        embeddings(spark, invalid_rows + tied_rows + edge_case_rows), queries_df, k=3
    ).neighbours
    cos_45 = pytest.approx(0.5**0.5)
    assert sorted(neighbours_df.collect()) == [
        *[(-1, 1, 8, cos_45), (-1, 2, 9, cos_45), (-1, 3, 7, 0)],
        *[(100, 1, 50, 1), (100, 2, 101, 1), (100, 3, 102, 1)],
        *[(800, 1, 50, 1), (800, 2, 100, 1), (800, 3, 101, 1)],
    ]


@pytest.mark.parametrize(
    ("size", "expected"), [(0, []), (1, []), (2, [(0, 1, 1, -1), (1, 1, 0, -1)])]
)
def test_fewer_than_k_vectors_returns_available_neighbours(spark, size, expected):
    vectors_df = embeddings(spark, [(0, [1]), (1, [-1])][:size])
    neighbours_df = find_nearest_neighbours(vectors_df, vectors_df).neighbours
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(neighbours_df.collect()) == expected


def test_job_meets_target_recall(spark):
    ids, vectors = zip(
        *sorted(
            (row["vec_id"], row["embedding"])
            for row in read_corpus_table("embeddings", "sf0.1")
        ),
        strict=True
    )
    assert ids == tuple(range(len(ids)))
    assert (
        compute_recall(
            similar_vectors(spark, corpus_dir("sf0.1")).collect(), np.array(vectors), 50
        )
        >= 0.9
    )
