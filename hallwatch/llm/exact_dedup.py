"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition sorts the digests of its texts into runs. The runs are then merged up a binomial tree,
and each merge keeps one entry per digest: the one with the smallest id. There is one tree per digest range,
and the number of ranges scales with the row count, so run size does not grow with the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.llm.frames import (
    SERIAL_BITS,
    get_salt_count,
    let,
    row_ref,
    stash,
    text_or_empty,
    join_documents,
)

_RUN_ENTRIES = 8192


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same SHA-256, length and XXH64."""


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `ref` for each row of `docs`.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. In each
    group, the row with the smallest `doc_id` is kept. Null texts are treated as empty and null ids sort last.
    Repeated rows all count towards `group_size`, and exactly one row per group is kept even if ids tie. Texts are
    never truncated, other columns are used only to break ties, and empty input returns no rows.

    Each shuffle merges `fan_in` runs: 2 gives the plain binomial tree, and 8 merges three of its levels at once.
    Every merge verifies a SHA-256 match against the length and a second hash. With `compare_texts`, the texts in
    each group are also compared byte for byte, which costs a second scan and raises `DigestCollisionError` rather
    than dropping a text that is not a duplicate.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    digests_df = _select_normalised_texts(docs).select(
        _digest(F.col("text")), "ref", F.monotonically_increasing_id().alias("serial")
    )
    rows_df = stash(digests_df, "digests").withColumn(
        "holder", F.shiftright("serial", SERIAL_BITS)
    )
    row_count, max_partition_id = rows_df.agg(
        F.count("*"), F.zeroifnull(F.max("holder"))
    ).first()

    leaves_df = rows_df.groupBy("holder", "digest").agg(
        F.min(F.struct("ref", "serial")).alias("keeper"), F.count("*").alias("copies")
    )
    runs_df = _build_initial_runs(
        leaves_df, max(row_count // _RUN_ENTRIES, get_salt_count(docs.sparkSession))
    )
    while max_partition_id:
        runs_df = _merge_runs(runs_df, fan_in)
        max_partition_id = max_partition_id // fan_in
    groups_df = stash(
        runs_df.select(F.inline_outer("run")).filter("copies > 1"), "copies"
    )

    # Join each group to its source partitions (`holder`) first and then to the rows, to avoid skew from a huge group.
    partition_groups_df = leaves_df.select("holder", "digest").join(groups_df, "digest")
    canonical = F.coalesce("keeper", F.struct("ref", "serial"))
    result_df = rows_df.join(partition_groups_df, ["holder", "digest"], "left").select(
        "ref.doc_id",
        canonical["ref"]["doc_id"].alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (canonical["serial"] == F.col("serial")).alias("kept"),
        F.lower(F.hex("digest.sha256")).alias("text_sha256"),
        "ref",
    )
    if compare_texts:
        result_df = stash(result_df, "verdicts")
        _assert_no_collisions(docs, result_df.filter("group_size > 1").select("ref"))
    return result_df


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns unchanged.

    The shuffle that joins the texts to their deduplication flags is reused for `compare_texts`. A collision
    therefore fails the job that reads the result, not this call.
    """
    flags_df = find_exact_duplicates(docs, fan_in, compare_texts=False).select(
        "ref", "kept", "group_size"
    )
    flagged_docs_df = join_documents(stash(flags_df.distinct(), "verdicts"), docs)
    deduplicated_df = flagged_docs_df.filter("kept").select("document")
    if compare_texts:
        groups_df = _detect_collisions(
            flagged_docs_df.filter("group_size > 1").select(
                text_or_empty("document.text").alias("raw")
            )
        )
        # `assert_true` returns null when it passes, so this adds no rows.
        collisions_df = groups_df.filter(
            F.assert_true(F.isnull("clash"), F.col("clash")).isNotNull()
        )
        deduplicated_df = deduplicated_df.unionByName(
            collisions_df.select(), allowMissingColumns=True
        )
    return deduplicated_df.select("document.*")


def _normalised(text: Column) -> Column:
    """Collapse ASCII whitespace. The regex skips single spaces, as those no-op replacements would dominate the cost."""
    return F.regexp_replace(
        text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
    ).alias("text")


def _select_normalised_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_ref(docs), _normalised(text_or_empty()))


def _digest(text: Column) -> Column:
    sha256 = F.unhex(F.sha2(text, 256)).alias("sha256")
    return F.struct(
        sha256, F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("xxh64")
    ).alias("digest")


def _build_initial_runs(leaves_df: DataFrame, range_count: int) -> DataFrame:
    """Build one sorted `run` per source partition (`holder`) and `digest_range`."""
    prefix_fraction = (
        F.conv(F.hex(F.substring("digest.sha256", 1, 6)), 16, 10).cast("double") / 2**48
    )
    return leaves_df.groupBy(
        F.floor(prefix_fraction * range_count).alias("digest_range"), "holder"
    ).agg(
        F.sort_array(F.collect_list(F.struct("digest", "keeper", "copies"))).alias(
            "run"
        )
    )


def _merge_runs(runs_df: DataFrame, fan_in: int) -> DataFrame:
    """Merge the runs of every `fan_in` adjacent partitions into one deduplicated run per digest range.

    Spark sorts arrays of structs with TimSort, which detects the presorted runs and merges them.
    """
    parent_id = F.floor(F.col("holder") / fan_in).alias("holder")
    merged = F.sort_array(F.flatten(F.collect_list("run")))
    return runs_df.groupBy("digest_range", parent_id).agg(
        let(merged, _deduplicate_run).alias("run")
    )


def _deduplicate_run(run: Column) -> Column:
    """Keep the first entry per digest in a sorted run, which has the smallest id, and sum the group's `copies`."""

    def is_boundary(index: Column) -> Column:
        return ~F.get(run, index)["digest"].eqNullSafe(F.get(run, index - 1)["digest"])

    def merge_group(start: Column, stop: Column) -> Column:
        copies = F.aggregate(
            F.sequence(start, stop - 1),
            F.lit(0).cast("bigint"),
            lambda acc, i: acc + run[i]["copies"],
        )
        return run[start].withField("copies", copies)

    return let(
        F.filter(F.sequence(F.lit(0), F.size(run)), is_boundary),
        lambda bounds: F.transform(
            F.sequence(F.lit(1), F.size(bounds) - 1),
            lambda i: merge_group(bounds[i - 1], bounds[i]),
        ),
    )


def _assert_no_collisions(docs: DataFrame, duplicate_refs_df: DataFrame) -> None:
    texts_df = docs.select(row_ref(docs), text_or_empty().alias("raw")).join(
        duplicate_refs_df, "ref", "left_semi"
    )
    if collision := _detect_collisions(texts_df).filter("clash IS NOT NULL").first():
        raise DigestCollisionError(collision["clash"])


def _detect_collisions(texts_df: DataFrame) -> DataFrame:
    """Group the `raw` texts by digest and set `clash` to an error message if they differ, or null otherwise.

    A group's texts are all equal if the min equals the max, and both are partially aggregated before the shuffle.
    """
    by_digest = texts_df.select(_normalised(F.col("raw"))).groupBy(
        _digest(F.col("text"))
    )
    message = F.concat(
        F.lit("different texts have the digest "), F.sha2(F.min("text"), 256)
    )
    return by_digest.agg(F.when(F.min("text") != F.max("text"), message).alias("clash"))
