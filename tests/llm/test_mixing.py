from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, product
from math import comb, prod

import pytest
from pyspark.sql import functions as F

from hallwatch.llm.hypergeometric import (
    hypergeometric,
    multivariate_hypergeometric,
    permute_index,
)
from hallwatch.llm.jobs import source_mix
from hallwatch.llm.mixing import cycling_weights, plan_source_mix, weights_by_source
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    corpus_dir,
    documents,
    prose,
    read_corpus_table,
)

ROWS = [
    *((doc_id, prose(doc_id, 5 + doc_id % 30), "hot") for doc_id in range(300)),
    *(
        (doc_id, prose(doc_id, 20), ["B", "a", "é", None][doc_id % 4])
        for doc_id in range(300, 500)
    ),
    *((doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 500)),
    *[
        (600, None, "wordless"),
        (601, "said twice", "a"),
        (601, "said twice", "a"),
        (None, "no id", "odd"),
    ],
    (602, prose(0, 2000), "hot"),
]


def words(text):
    return len((text or "").encode().split())


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    capped = {}
    while True:
        remaining_budget, total_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            source: Fraction(remaining_budget * weights[source], total_weight)
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(report, rows):
    assert Counter((row.doc_id, row.size) for row in report) == Counter(
        (row[0], words(row[1])) for row in rows
    )
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        copy_counts = {
            Fraction(row.taken, row.size) for row in source_rows if row.size
        } or {0}
        assert copy_counts <= {0, 1, 2, 3} and max(copy_counts) - min(copy_counts) <= 1


@pytest.fixture(scope="module")
def mix(spark):
    return plan_source_mix(
        documents(spark, ROWS), cycling_weights(1, 2, 3), block_words=50, shards=13
    )


@pytest.fixture(scope="module")
def report(mix):
    return mix.report().collect()


def test_each_source_is_within_half_a_document_of_target(report):
    assert_meets_targets(report, ROWS)


def test_source_with_varied_document_sizes_meets_target_exactly(spark):
    docs = documents(
        spark, [(doc_id, prose(doc_id, 1 + doc_id % 20)) for doc_id in range(400)]
    )
    report = plan_source_mix(docs, cycling_weights(1), budget=1.37, shards=2).report()
    assert report.agg(F.sum("taken")).first()[0] == 5754


def test_each_quota_block_is_sampled_once_and_shards_are_balanced(mix):
    blocks = mix.blocks.collect()
    quotas = (
        mix.tape.select("source_no", F.ceil(F.col("quota_words") / 50))
        .distinct()
        .collect()
    )
    sample_counts = Counter((row.source_no, row.block) for row in blocks)
    assert sample_counts == Counter(
        (source, block) for source, quota in quotas for block in range(quota)
    )
    blocks_per_shard = Counter(row.shard for row in blocks)
    assert (
        set(blocks_per_shard) == set(range(13))
        and max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1
    )


def test_documents_match_plan_and_are_shuffled_within_shards(mix, report):
    mixed_df = mix.documents(shard_column="part")
    assert mixed_df.dtypes == [*mix.docs.dtypes, ("part", "bigint")]
    rows = mixed_df.select("doc_id", "text", "source", "part").collect()
    assert {tuple(row[:3]) for row in rows} <= set(ROWS)
    assert Counter((row.doc_id, row.part) for row in rows) == Counter(
        (r.doc_id, s) for r in report for s in r.shards
    )
    sources = [row.source for row in rows if row.part == 0]
    assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 2


def test_plan_is_independent_of_row_order_and_partitioning(new_session, mix):
    spark = new_session()
    spark.conf.set("spark.sql.shuffle.partitions", "19")
    reordered_df = documents(spark, ROWS[::-1]).repartition(3)
    rerun_mix = plan_source_mix(
        reordered_df, cycling_weights(1, 2, 3), block_words=50, shards=13
    )
    assert count_rows_by(
        rerun_mix.placements, "ref", "shard", "shuffle_key"
    ) == count_rows_by(mix.placements, "ref", "shard", "shuffle_key")


def test_oversized_budget_fills_epoch_caps_and_skips_unweighted_sources(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", None), (3, "d e f", "unnamed")])
    plan = plan_source_mix(
        docs, weights_by_source({"x": 0.1, None: 0.7}), budget=9, max_epochs=2, shards=1
    )
    assert count_rows_by(plan.report(), "doc_id", "target", "taken") == Counter(
        [(1, 4, 4), (2, 2, 2), (3, 0, 0)]
    )


def test_empty_input_returns_empty_mix(spark):
    assert (
        plan_source_mix(documents(spark, []), cycling_weights(1), shards=2)
        .report()
        .isEmpty()
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    category_sizes, trials = (5, 3, 0, 2), 20_000
    sample_col = multivariate_hypergeometric(
        F.lit(list(category_sizes)).cast("array<bigint>"), F.lit(4), F.col("id")
    )
    observed_counts = {
        tuple(sample): count
        for sample, count in spark.range(trials).groupBy(sample_col).count().collect()
    }
    support = (
        sample
        for sample in product(*(range(count + 1) for count in category_sizes))
        if sum(sample) == 4
    )
    expected_counts = {
        sample: trials * prod(map(comb, category_sizes, sample)) / comb(10, 4)
        for sample in support
    }
    assert observed_counts.keys() == expected_counts.keys()
    assert all(
        abs(observed_counts[sample] - expected) < 4 * expected**0.5
        for sample, expected in expected_counts.items()
    )


def test_large_hypergeometric_draws_have_expected_mean_and_stddev(spark):
    population, successes, draws = (
        F.lit(value).cast("bigint") for value in (10**10, 40_000, 5 * 10**9)
    )
    samples_df = spark.range(400).select(
        hypergeometric(population, successes, draws, F.col("id")).alias("drawn")
    )
    assert samples_df.agg(F.avg("drawn"), F.std("drawn")).first() == pytest.approx(
        (20_000, 100), abs=15
    )


@pytest.mark.parametrize("size", [1, 64, 101])
def test_permute_index_returns_a_permutation(spark, size):
    indices = [
        index
        for (index,) in spark.range(size)
        .select(permute_index(F.col("id"), F.lit(size), F.lit(3)))
        .collect()
    ]
    assert sorted(indices) == list(range(size)) and (
        size == 1 or indices != sorted(indices)
    )


def test_job_meets_source_targets(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_corpus_table("documents")
    ]
    assert_meets_targets(source_mix(spark, corpus_dir()).collect(), rows)
