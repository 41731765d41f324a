"""Near-duplicate detection using SimHash fingerprints and bit-sliced comparison.

Identical fingerprints are deduplicated first. The 64 bits are split into more than `radius` bands, so fingerprints
within the radius differ in at most `radius` bands and match on the rest. Each combination of that many matching
bands keys one hash table, so every such pair shares a bucket in at least one table. Within a bucket, fingerprints
are compared 64 at a time as bit planes. Large buckets are split into tiles that together cover all their pairs, and
each task emits a spanning forest of its matches rather than every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hallwatch.llm.batches import (
    flatten_texts,
    find_group_starts,
    concat_ranges,
    split_words,
    iter_text_chunks,
    rebatch_by_key,
)
from hallwatch.llm.bit_planes import find_pairs_within_radius
from hallwatch.llm.frames import (
    row_ref,
    stash,
    text_or_empty,
    join_documents,
    with_salt,
    with_group_min,
)
from hallwatch.llm.linking import EDGE_SCHEMA, UnionFind, find_connected_components
from hallwatch.session import get_shuffle_partitions

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 18
_ROWS_PER_BATCH = 1 << 16
_TILE_KEYS = ("table", "bucket", "low", "high")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a BIGINT.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Each shingle of `shingle_words` words, or
    the whole text if it has fewer, is joined with spaces and hashed with XXH64. A bit is set if it is set in more
    than half of the hashes, so a tie gives 0. Null texts and texts without words have fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(_compute_fingerprints(texts, shingle_words))

    return fingerprint(text_or_empty(text))


def _compute_fingerprints(texts: pa.LargeBinaryArray, shingle_words: int) -> np.ndarray:
    words, bounds = split_words(texts)
    data, offsets = flatten_texts(words)
    lowercased = data.tobytes().lower()
    shingle_sizes = np.minimum(np.diff(bounds), shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, np.diff(bounds) - shingle_sizes + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(bounds[:-1], shingle_counts)

    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(text_indices), _SHINGLES_PER_BATCH):
        text_index, first_word = (
            column[batch_start : batch_start + _SHINGLES_PER_BATCH]
            for column in (text_indices, first_words)
        )
        byte_ranges = zip(
            offsets[first_word].tolist(),
            (offsets[first_word + shingle_sizes[text_index]] - 1).tolist(),
            strict=True,
        )
        hashes = np.array(
            [
                xxh64_intdigest(lowercased[start:stop], _SEED)
                for start, stop in byte_ranges
            ],
            "<u8",
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                text_index * 256 + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ _BYTE_TO_BITS
    majority_bits = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tile_rows: int = 4096
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `kept` and `ref` for each row of `docs`.

    Fingerprints are connected if their Hamming distance is at most `radius`. `component_id` is the smallest `doc_id`
    in the row's connected component, and exactly one row per component is `kept`, even if ids tie. Null and empty
    texts have fingerprint zero and are matched like any other. Null ids sort last, and rows with the same id are
    each matched on their own text. Extra columns only break ties, and empty input gives empty output.
    `tile_rows` controls how the work is partitioned and never changes the result.
    """
    row_key = F.struct("ref", F.monotonically_increasing_id().alias("serial")).alias(
        "place"
    )
    fingerprinted = docs.select(
        row_ref(docs), simhash("text", shingle_words).alias("fingerprint")
    )
    salted = stash(
        with_salt(fingerprinted.select(row_key, "fingerprint"), "place"), "fingerprints"
    )
    deduplicated = salted.groupBy("fingerprint").agg(
        F.min("place").alias("first"), F.collect_set("lane").alias("lanes")
    )
    deduplicated = stash(deduplicated, "distinct-fingerprints")

    components = find_connected_components(
        build_fingerprint_edges(deduplicated.select("fingerprint"), radius, tile_rows)
    )
    with_roots = deduplicated.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = with_group_min(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")),
        "root",
        "first",
    )
    salted_labels = labelled.select(
        "fingerprint", "least", F.explode("lanes").alias("lane")
    )
    return salted.join(salted_labels, ["fingerprint", "lane"]).select(
        "place.ref.doc_id",
        "fingerprint",
        F.col("least.ref.doc_id").alias("component_id"),
        (F.col("least.serial") == F.col("place.serial")).alias("kept"),
        "place.ref",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return the one row per component that `find_near_duplicates` marks as `kept`, with all columns unchanged."""
    kept_refs = (
        find_near_duplicates(docs, shingle_words, radius).filter("kept").select("ref")
    )
    return join_documents(kept_refs, docs).select("document.*")


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return (`node`, `peer`) edges with the same connected components as all `fingerprint` pairs within `radius`."""
    if not 0 <= radius < 16:
        raise ValueError("radius must be between 0 and 15")
    masks = compute_table_masks(distinct_fingerprints.count(), radius, tile_rows)
    bucket_keys = F.array(
        *(
            F.col("fingerprint").bitwiseAND(
                F.lit(np.uint64(mask).view(np.int64).item())
            )
            for mask in masks
        )
    )
    entries = distinct_fingerprints.select(
        "fingerprint", F.posexplode(bucket_keys).alias("table", "bucket")
    )
    stripe_counts = entries.groupBy("table", "bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("stripes")
    )
    entries = entries.join(
        stash(stripe_counts.filter("stripes > 1"), "large-buckets"),
        ["table", "bucket"],
        "left",
    )

    # Buckets are hash-partitioned into stripes, and a tile is a (`low`, `high`) pair of stripes.
    # Most buckets have a single stripe and therefore a single tile.
    num_stripes = F.coalesce("stripes", F.lit(1))
    tiles = (
        entries.withColumn("stripe", F.pmod(F.xxhash64("fingerprint"), num_stripes))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_stripes - 1)))
        .withColumns(
            {"low": F.least("stripe", "other"), "high": F.greatest("stripe", "other")}
        )
        .select(*_TILE_KEYS, "stripe", "fingerprint")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, _TILE_KEYS, _ROWS_PER_BATCH):
            yield _build_tile_edges(rows, masks, radius)

    partitioned = tiles.repartition(
        get_shuffle_partitions(distinct_fingerprints.sparkSession), *_TILE_KEYS
    )
    return partitioned.sortWithinPartitions(*_TILE_KEYS, "stripe").mapInArrow(
        compare_tiles, EDGE_SCHEMA
    )


def compute_table_masks(
    fingerprint_count: int, radius: int, tile_rows: int
) -> list[int]:
    """Return each hash table's key bitmask. Larger inputs get longer keys and more tables, so a bucket fits in a tile."""
    for bands_per_key in count(1):
        band_count = radius + bands_per_key
        if fingerprint_count <= tile_rows * 2 ** (64 * bands_per_key / band_count):
            band_masks = [
                sum(1 << bit for bit in range(band, 64, band_count))
                for band in range(band_count)
            ]
            return [
                sum(key_bands) for key_bands in combinations(band_masks, bands_per_key)
            ]


def _build_tile_edges(rows: pa.Table, masks: list[int], radius: int) -> pa.RecordBatch:
    """Build edges by comparing each row with the later rows in its tile, or with the later stripe in a two-stripe tile."""

    def find_group_ends(keys: tuple[str, ...]) -> np.ndarray:
        bounds = np.append(find_group_starts(rows, keys), len(rows))
        return np.repeat(bounds[1:], np.diff(bounds))

    fingerprints = rows["fingerprint"].to_numpy()
    table_ids = rows["table"].to_numpy()
    is_single_stripe = rows["low"].to_numpy() == rows["high"].to_numpy()
    starts = np.where(
        is_single_stripe,
        np.arange(len(rows)) + 1,
        find_group_ends((*_TILE_KEYS, "stripe")),
    )
    stops = find_group_ends(_TILE_KEYS)
    union_find = UnionFind(fingerprints)
    for table_id, offset, size in zip(
        *np.unique(table_ids, return_index=True, return_counts=True), strict=True
    ):
        table_rows = slice(offset, offset + size)
        non_key_bits = [bit for bit in range(64) if not masks[table_id] >> bit & 1]
        for pairs in find_pairs_within_radius(
            fingerprints[table_rows],
            starts[table_rows] - offset,
            stops[table_rows] - offset,
            non_key_bits,
            radius,
        ):
            union_find.unite(*(indices + offset for indices in pairs))
    return union_find.links()
