from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from hallwatch.llm.bit_planes import find_pairs_within_radius
from hallwatch.llm.jobs import near_copies
from hallwatch.llm.linking import find_connected_components
from hallwatch.llm.simhash import (
    find_near_duplicates,
    build_fingerprint_edges,
    compute_table_masks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    corpus_dir,
    documents,
    nulls_last,
    prose,
    read_corpus_table,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = min_labels
    return labels


def generate_nearby_fingerprints(rng, centre, size, max_flips):
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size))
    return [centre ^ sum(1 << bit for bit in bits) for bits in flips]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
@pytest.mark.parametrize("bits", [range(64), range(3, 64, 2)])
def test_bit_plane_search_matches_brute_force_hamming_distance(radius, bits):
    rng = Random(radius)
    values = np.array(
        generate_nearby_fingerprints(rng, rng.getrandbits(64), 333, 7), np.uint64
    )
    starts, stops = (
        np.array([rng.randint(0, len(values)) for _ in values]) for _ in range(2)
    )
    actual = [
        pair
        for pairs in find_pairs_within_radius(values, starts, stops, bits, radius)
        for pair in zip(*pairs, strict=True)
    ]
    distances = np.bitwise_count(
        (values[:, None] ^ values) & np.uint64(sum(1 << bit for bit in bits))
    )
    assert actual == [
        (i, j) for i, j in np.argwhere(distances <= radius) if starts[i] <= j < stops[i]
    ]


@pytest.mark.parametrize(
    ("fingerprint_count", "tables"), [(10, 5), (10**9, 15), (10**11, 35)]
)
def test_fingerprints_within_radius_share_a_bucket_at_any_corpus_size(
    fingerprint_count, tables
):
    masks = compute_table_masks(fingerprint_count, 4, 4096)
    assert len(masks) == tables
    for flipped_bits in combinations(range(48, 64), 4):
        assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    rng = Random(5)
    clusters = [
        generate_nearby_fingerprints(rng, rng.getrandbits(64), size, 6)
        for size in (400, 30, 30, 2, 1)
    ]
    signed_fingerprints = np.unique(
        np.array([value for cluster in clusters for value in cluster], np.uint64).view(
            np.int64
        )
    )
    edges = build_fingerprint_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})),
        radius=4,
        tile_rows=16,
    )
    roots = signed_fingerprints[
        reference_components(signed_fingerprints.view(np.uint64), 4)
    ]
    assert dict(find_connected_components(edges).collect()) == {
        a: b for a, b in zip(signed_fingerprints, roots, strict=True) if a != b
    }


def test_long_chain_across_partitions_forms_one_component(new_session):
    spark = new_session()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = np.random.default_rng(1).permutation(120)
    edges = pa.table(
        {
            "node": np.maximum(chain[1:], chain[:-1]),
            "peer": np.minimum(chain[1:], chain[:-1]),
        }
    )
    assert dict(
        find_connected_components(spark.createDataFrame(edges)).collect()
    ) == dict.fromkeys(range(1, 120), 0)


def test_edge_case_rows_match_brute_force(spark):
    long_text = prose(1, 300_000)
    base_text = prose(2, 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (1, long_text),
        (2, long_text + " end"),
        (3, "a b c d e"),
        (4, "A B  C\nD E"),
        (5, "é"),
    ]
    rows += [
        (None, base_text),
        (None, "alone"),
        (6, base_text + " x"),
        (6, base_text + " x"),
        (6, "other"),
        (7, "É"),
    ]
    rows.sort(key=lambda row: nulls_last(row[0]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
    roots = reference_components(fingerprints, 4)
    expected = [
        (rows[index][0], signed_fingerprints[index], rows[root][0], index == root)
        for index, root in enumerate(roots)
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert count_rows_by(
        result_df, "doc_id", "fingerprint", "component_id", "kept"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark):
    ids, fingerprints = zip(
        *sorted(
            (row["doc_id"], reference_fingerprint(row["text"]))
            for row in read_corpus_table("documents")
        )
    )
    component_ids = [ids[root] for root in reference_components(fingerprints, 4)]
    expected = zip(
        ids, (f"{value:016x}" for value in fingerprints), component_ids, strict=True
    )
    assert count_rows_by(near_copies(spark, corpus_dir()), "*") == Counter(expected)
