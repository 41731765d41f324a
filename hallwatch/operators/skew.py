"""Hot key detection and skew-aware joins against a smaller table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from hallwatch.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    SORT_ROWS,
    get_shuffle_partitions,
)

# Enough samples to estimate the smallest hot key's row count with a relative error of about 1/8.
_SAMPLES_PER_HOT_KEY = 64
_SPLITS_PER_TASK = 8
_BYTES_PER_FIELD = 16


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def hash_sample_filter(rate: int, hash_columns: Sequence[Column | str]) -> Column:
    """Return a predicate matching about one in `rate` rows. It hashes row content, so task retries are deterministic."""
    return F.pmod(F.xxhash64(*hash_columns), F.lit(max(rate, 1))) == 0


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than one task's fair share. There are fewer hot keys than tasks.

    `sizes` maps each `key_hash` to its estimated row count. Hot keys are divided into splits of `piece_rows` rows,
    a fraction of the fair share. `table_rows` is the estimated row count of the whole table.
    """

    keys: Sequence[str]
    sizes: Mapping[int, int] = field(default_factory=dict)
    piece_rows: int = 1
    table_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def piece_count(self) -> int:
        """The total number of splits across all hot keys."""
        return sum(self.sizes.values()) // self.piece_rows + 1

    def scaled(self, factor: int) -> HotKeys:
        """Return the estimates after each hot-key row is expanded into `factor` rows."""
        sizes = {key: size * factor for key, size in self.sizes.items()}
        added_rows = sum(self.sizes.values()) * (factor - 1)
        return HotKeys(
            self.keys, sizes, self.piece_rows * factor, self.table_rows + added_rows
        )

    def holds_row(self) -> Column:
        return key_hash(self.keys).isin(*self.sizes)

    def pieces_of_row(self) -> Column:
        """Return the number of splits for the row's key, or 1 if the key is not hot."""
        split_counts = [size // self.piece_rows + 1 for size in self.sizes.values()]
        splits_by_hash = F.map_from_arrays(
            F.lit(list(self.sizes)).cast("ARRAY<BIGINT>"), F.lit(split_counts)
        )
        return F.when(self.holds_row(), splits_by_hash[key_hash(self.keys)]).otherwise(
            1
        )


def get_sampling_rate(spark: SparkSession) -> int:
    """Return the number of input rows represented by each row from `sample_rows`."""
    return max(HOT_KEY_ROWS.of(spark) // _SAMPLES_PER_HOT_KEY, 1)


def sample_rows(
    df: DataFrame, keys: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return a deterministic sample with only `keys` and `id_columns`, which identify a row within its key."""
    columns = list(dict.fromkeys([*keys, *id_columns]))
    return df.select(*columns).filter(
        hash_sample_filter(get_sampling_rate(df.sparkSession), columns)
    )


def _get_target_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum average rows per task: half the limit, as headroom for uneven hash partitioning."""
    return ceil(SORT_ROWS.of(spark) / 2)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], id_columns: Sequence[str]
) -> HotKeys:
    return estimate_hot_keys(sample_rows(df, keys, id_columns), keys)


def estimate_hot_keys(sample_df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate hot keys from the output of `sample_rows`. The estimate affects only partitioning, never results."""
    spark = sample_df.sparkSession
    min_hot_rows = HOT_KEY_ROWS.of(spark)
    num_partitions = get_shuffle_partitions(spark)
    rate = get_sampling_rate(spark)
    # The rollup adds a grand total row, which has the largest size and a null hash.
    sizes_df = (
        sample_df.select(key_hash(keys).alias("hash"))
        .rollup("hash")
        .agg((F.count("*") * rate).alias("size"))
    )
    rows_per_task = F.least(
        F.ceil(F.max("size") / num_partitions), F.lit(_get_target_rows_per_task(spark))
    )
    hot_threshold = sizes_df.agg(
        F.greatest(rows_per_task, F.lit(min_hot_rows))
    ).scalar()
    size_rows = (
        sizes_df.withColumn("share", hot_threshold)
        .filter("size > share OR hash IS NULL")
        .collect()
    )
    if not size_rows:
        return HotKeys(keys)
    sizes_by_hash = {row["hash"]: row["size"] for row in size_rows}
    table_rows = sizes_by_hash.pop(None)
    return HotKeys(
        keys,
        sizes_by_hash,
        max(size_rows[0]["share"] // _SPLITS_PER_TASK, 1),
        table_rows,
    )


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Repartition by `keys` into enough partitions to keep each task within `spark.hallwatch.sortRows`.

    By default, Spark never exceeds the session's shuffle partition count and coalesces by compressed size. Readings
    compress so well that a task would sort many millions of rows. The default is used only if the table fits one task.
    """
    spark = df.sparkSession
    if estimated_rows <= SORT_ROWS.of(spark):
        return df.repartition(*keys)
    return df.repartition(
        max(
            ceil(estimated_rows / _get_target_rows_per_task(spark)),
            get_shuffle_partitions(spark),
        ),
        *keys,
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's size, including strings and nested values, is within `spark.hallwatch.broadcastBytes`."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(table.columns)).cast("bigint")
    for column in table.schema:
        if isinstance(
            column.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            row_bytes += F.zeroifnull(F.octet_length(F.col(column.name).cast("string")))
    (total_bytes,) = table.agg(F.zeroifnull(F.sum(row_bytes))).collect()[0]
    return total_bytes <= BROADCAST_BYTES.of(table.sparkSession)


def join_on_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on `keys` and an optional extra `condition`, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        F.equal_null(key, alias) if null_safe else F.col(key) == F.col(alias)
        for key, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), reduce(and_, predicates), how
    ).drop(*right_aliases.values())


class SkewAwareLookup:
    """A lookup table to join on `keys` with a larger, possibly skewed DataFrame.

    The table is broadcast if it is small enough. Otherwise a salted sort-merge join is used: the rows of each
    hot key are spread across multiple salts, and only that key's lookup rows are replicated for each salt.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table = table
        self._keys = list(keys)
        self.is_small = fits_broadcast(table)

    def refreshed(self, table: DataFrame) -> SkewAwareLookup:
        """Return a copy for a table with the same keys and updated values, without repeating the size check."""
        lookup = copy(self)
        lookup._table = table
        return lookup

    def join(
        self, df: DataFrame, condition: Column | None = None, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join. Salts are hashed from row content, so `df` should include its ID."""
        if self.is_small:
            return join_on_keys(
                df, F.broadcast(self._table), self._keys, condition, how
            )
        table, keys = self._table, self._keys
        hot_keys = (
            HotKeys(keys) if df.isStreaming else find_hot_keys(df, keys, df.columns)
        )
        if hot_keys:
            num_salts = hot_keys.pieces_of_row()
            df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
            table = table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            keys = [*keys, "_salt"]
        return join_on_keys(df, table.hint("merge"), keys, condition, how).drop("_salt")
