"""Mix sources to target weights with a hypergeometric splitting tree, using only DataFrame functions.

Each source's documents are concatenated in random order into a sequence (the `tape`), which repeats until it reaches
the source's target. Dividing it into blocks of equal word count gives the source an exact block quota. A binary tree
splits all quotas across the output shards, as if the blocks had been shuffled globally. Each shard then takes its own
range of a permutation of each source's blocks and shuffles their documents.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hallwatch.llm.frames import (
    get_salt_count,
    let,
    row_ref,
    stash,
    text_or_empty,
    join_documents,
)
from hallwatch.llm.hypergeometric import (
    multivariate_hypergeometric,
    permute_index,
    array_sum,
)

_SHARD_WORDS = 1 << 24
_MIN_SHARDS = 256
_LEVELS_PER_SHUFFLE = 5
# Targets are computed in a single task and the tree's root is a single row; both hold one entry per source.
_MAX_SOURCES = 100_000
_COPY_COLUMNS = ("source_no", "serial", "ref", "size", "tape_key")


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Return a column that looks up weights by source name, defaulting to 0 for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cycling_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources, sorted in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Planning does not shuffle document text; only `documents` does."""

    docs: DataFrame
    # One row per input row, with its `size` and its source's `source_size` and `target`.
    tape: DataFrame
    # One row per block in each source's quota: `shard`, `source_no` and `block`.
    blocks: DataFrame
    # One row per selected document copy, with its `shard` and its `shuffle_key` within the shard.
    placements: DataFrame

    def documents(self, shard_column: str | None = None) -> DataFrame:
        """Return one input row per selected copy, partitioned by shard and shuffled within each shard."""
        joined = join_documents(
            self.placements.select("ref", "shard", "shuffle_key"), self.docs
        )
        ordered = joined.repartition("shard").sortWithinPartitions(
            "shard", "shuffle_key"
        )
        if shard_column:
            ordered = ordered.withColumn(
                "document", F.col("document").withField(shard_column, F.col("shard"))
            )
        return ordered.select("document.*")

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken`, `source` and `shards` per input row."""
        doc_usage = self.placements.groupBy("serial").agg(
            F.sum("size").alias("words"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        return self.tape.join(doc_usage, "serial", "left").select(
            "ref.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("words").alias("taken"),
            "source",
            F.coalesce("shards", F.array()).alias("shards"),
        )


def plan_source_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shards: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus word count, allocated across `source` values by `weight`.

    `weight` is evaluated on a DataFrame with one row per `source`, including its `source_size`. Targets are capped at
    `max_epochs` times the source size, and any excess is redistributed by weight. Whole documents are selected while
    they fit the target, followed by the one that best fills the remaining gap. A source therefore misses its target
    by at most half a document, and no document is selected more than `max_epochs` times. Shard sizes differ by at
    most one block; the default shard count aims for about 16 million words each. The result depends on the rows and
    `seed`, not on partitioning.

    Words are delimited by ASCII whitespace. Null and empty texts have size 0 and are selected along with their
    neighbours in the source's sequence; a source with no words or no weight contributes nothing. Null is treated as
    a regular source. A text longer than a block is assigned whole to the block containing its middle word. Rows with
    null or duplicate IDs are separate documents, with ID ties broken by content. Extra columns are preserved, and
    empty input produces an empty mix.
    """
    if (
        budget < 0
        or min(max_epochs, block_words) < 1
        or (shards is not None and shards < 1)
    ):
        raise ValueError(
            "budget must not be negative; max_epochs, block_words and shards must be positive"
        )
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("bigint")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    doc_sizes = stash(
        docs.select(row_ref(docs), F.col("source").cast("string"), word_count, row_id),
        "sizes",
    )
    quotas = stash(
        _compute_quotas(doc_sizes, weight, budget, max_epochs, block_words), "quotas"
    )
    if shards is None:
        (total_words,) = quotas.agg(F.zeroifnull(F.sum("quota_words"))).first()
        shards = max(math.ceil(total_words / _SHARD_WORDS), _MIN_SHARDS)

    doc_offsets = stash(_assign_word_offsets(doc_sizes, quotas, seed), "tape")
    blocks = _sample_blocks(split_quotas(quotas, shards, seed), seed)
    copies = _select_copies_within_quota(doc_offsets).unionByName(
        _select_top_up_copies(doc_offsets)
    )
    copies = copies.withColumn("block", F.expr(f"position DIV {block_words:d}"))
    placements = copies.join(blocks.hint("merge"), ["source_no", "block"]).select(
        "serial",
        "ref",
        "size",
        "shard",
        F.xxhash64("tape_key", "epoch").alias("shuffle_key"),
    )
    return MixPlan(docs, doc_offsets, blocks, placements)


def _compute_quotas(
    doc_sizes: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Return one row per source, with its `target` in words and its `quota` in blocks.

    Uses water-filling: sources reach their cap in order of size per unit weight. Assuming that a prefix of them is
    capped gives a lower bound on the words per unit weight for the rest, and the largest bound is the true level.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if sources.count() > _MAX_SOURCES:
        raise ValueError(
            f"there are over {_MAX_SOURCES} sources; group them before weighing them"
        )
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    fill_order = Window.orderBy(
        F.try_divide("source_size", "weight").asc_nulls_last(), "source"
    )
    all_rows = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_rows = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * max_epochs
    remaining_words = F.sum("source_size").over(all_rows) * float(
        budget
    ) - F.zeroifnull(F.sum(cap).over(prior_rows))
    remaining_weight = F.sum("weight").over(all_rows) - F.zeroifnull(
        F.sum("weight").over(prior_rows)
    )
    return (
        sources.withColumn(
            "level",
            F.when(
                F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)
            ),
        )
        .withColumn(
            "target",
            F.least(cap, F.zeroifnull(F.max("level").over(all_rows)) * F.col("weight")),
        )
        .withColumn("quota_words", F.round("target").cast("bigint"))
        .withColumn("quota", F.ceil(F.col("quota_words") / block_words))
        .withColumn("source_no", F.row_number().over(fill_order))
        .drop("level", "weight")
    )


def _assign_word_offsets(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Add `start`, the offset of each document's first word in its source's shuffled sequence.

    The prefix sum is computed within hash-range buckets and then across the bucket totals, so a skewed source is
    spread over all tasks.
    """
    bucket_bits = get_salt_count(doc_sizes.sparkSession).bit_length()
    keyed = doc_sizes.withColumn(
        "tape_key", F.xxhash64(F.lit(seed), F.coalesce("ref.doc_id", "ref.content"))
    )
    keyed = keyed.withColumn(
        "stretch",
        F.struct("source", F.shiftright("tape_key", 64 - bucket_bits).alias("lane")),
    )

    def count_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_sizes = keyed.groupBy("stretch").agg(F.sum("size").alias("size"))
    start = count_preceding_words(
        Window.partitionBy("stretch.source").orderBy("stretch.lane")
    ).alias("start")
    buckets = bucket_sizes.select("stretch", start).join(
        quotas, F.col("stretch.source").eqNullSafe(F.col("source"))
    )
    offset_in_bucket = count_preceding_words(
        Window.partitionBy("stretch").orderBy("tape_key", "ref", "serial")
    )
    joined = keyed.drop("source").join(buckets, "stretch")
    return joined.withColumn("start", F.col("start") + offset_in_bucket).drop(
        "stretch", "quota"
    )


def _select_copies_within_quota(doc_offsets: DataFrame) -> DataFrame:
    """Emit each document once per `epoch` in which it ends within the quota, with its middle word's `position`."""
    slack = "quota_words - start - greatest(size, 1)"
    copies = doc_offsets.filter(f"{slack} >= 0").selectExpr(
        "*", f"explode(sequence(0, ({slack}) DIV source_size)) AS epoch"
    )
    return copies.selectExpr(
        *_COPY_COLUMNS, "epoch", "epoch * source_size + start + size DIV 2 AS position"
    )


def _select_top_up_copies(doc_offsets: DataFrame) -> DataFrame:
    """For each source, select the document omitted from its last epoch that brings it closest to its quota, if any."""
    omitted = doc_offsets.withColumn(
        "cut", F.try_mod("quota_words", "source_size")
    ).filter("start + size > cut")
    # At most one document per source straddles the cutoff, which bounds the broadcast size.
    gaps = omitted.filter("start < cut").selectExpr("source_no", "cut - start AS gap")
    candidates = omitted.join(F.broadcast(gaps), "source_no").withColumn(
        "miss", F.expr("abs(size - gap)")
    )
    placement_columns = F.expr("quota_words DIV source_size AS epoch"), F.expr(
        "quota_words - 1 AS position"
    )
    best_fit = F.min(
        F.struct("miss", "start", *_COPY_COLUMNS, *placement_columns)
    ).alias("best")
    return (
        candidates.filter("miss < gap")
        .groupBy("source_no")
        .agg(best_fit)
        .select("best.*")
        .drop("miss", "start")
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each `source_no`'s `quota` across the shards, giving each `shard` `count` draws starting at `first`.

    Each tree node covers the shard range [`low`, `high`) and stores its allocation of each source's draws in `shares`.
    """
    root_share = F.struct(
        "source_no",
        "quota",
        F.lit(0).cast("bigint").alias("first"),
        F.col("quota").alias("count"),
    )
    nodes = quotas.filter("quota > 0").agg(
        F.lit(0).cast("bigint").alias("low"),
        F.lit(shards).cast("bigint").alias("high"),
        F.sort_array(F.collect_list(root_share)).alias("shares"),
    )
    children = F.inline(_split_node(seed))
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.select(children)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                min(1 << level, get_salt_count(quotas.sparkSession)), "low"
            )
    return nodes.select(F.col("low").alias("shard"), F.inline("shares"))


def _split_node(seed: int) -> Column:
    """Return a node's non-empty children. The left child samples its blocks from the parent without replacement."""
    low = F.col("low")
    high = F.col("high")
    shares = F.col("shares")
    mid = F.shiftright(low + high, 1)
    left_size = F.call_function(
        "div", array_sum(shares["count"]) * (mid - low), high - low
    )

    def build_node(start: Column, stop: Column, node_shares: Column) -> Column:
        non_empty = F.filter(node_shares, lambda share: share["count"] > 0)
        return F.struct(
            start.alias("low"), stop.alias("high"), non_empty.alias("shares")
        )

    def subtract_draws(share: Column, count: Column) -> Column:
        return share.withField("first", share["first"] + count).withField(
            "count", share["count"] - count
        )

    def build_children(left_counts: Column) -> Column:
        left = build_node(
            low,
            mid,
            F.zip_with(
                shares, left_counts, lambda share, n: share.withField("count", n)
            ),
        )
        right = build_node(mid, high, F.zip_with(shares, left_counts, subtract_draws))
        return F.filter(F.array(left, right), lambda child: F.size(child["shares"]) > 0)

    return let(
        multivariate_hypergeometric(
            shares["count"], left_size, F.xxhash64(F.lit(seed), low, high)
        ),
        build_children,
    )


def _sample_blocks(shard_quotas: DataFrame, seed: int) -> DataFrame:
    """Map draws to blocks through one permutation per source, so disjoint draw ranges yield disjoint blocks."""
    draws = shard_quotas.withColumn(
        "draw", F.explode(F.expr("sequence(first, first + count - 1)"))
    )
    block = permute_index(
        F.col("draw"), F.col("quota"), F.xxhash64(F.lit(seed), "source_no")
    )
    return draws.select(
        "shard", "source_no", F.coalesce(block, F.lit(0)).alias("block")
    )
