"""Atomic, idempotent writes to partitioned Parquet tables.

Overwriting a directory that the same job reads loses data if the job fails midway. Each write therefore goes to new
directories and then adds a small commit file listing the active directories and the loads applied so far. Concurrent
writers are not supported.

Daily loads can afford `upsert`, which rewrites the affected partitions (copy-on-write). Streams instead append only
the rows changed by each batch and rely on the table's `merge` to reduce them to one row per key (merge-on-read).
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from functools import reduce
from operator import or_
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.session import RETAINED_COMMITS
from hallwatch.sinks.folders import LoadId
from hallwatch.sources.tables import create_empty_df
from hallwatch.storage import SharedPath, materialize

MergeFunction = Callable[[DataFrame], DataFrame]

# When an append leaves a partition with more directories than this, the smaller ones are compacted.
MAX_FOLDERS = 8
_MAX_TIME_RANGES = 32
_PARTITION_COLUMN = "part"


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the hash bucket of `key` for partitioning. `num_buckets` must stay fixed for the life of the table."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, commit_path: SharedPath) -> _Commit:
        return cls(**json.loads(commit_path.read_text()))

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        selected = (
            folders
            for name, folders in self.folders.items()
            if partitions is None or name in partitions
        )
        return [folder for folders in selected for folder in folders]


class Table:
    """A Parquet table at `path`, partitioned by `partition_by`, which must be non-null and constant for each key.

    `merge` must return the same result regardless of how the appended rows are grouped or ordered.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
        merge: MergeFunction | None = None,
    ):
        self._spark, self._merge = spark, merge
        self._data = SharedPath(spark, path) / "data"
        self._commits = SharedPath(spark, path) / "commits"
        self._empty = create_empty_df(spark, schema)
        self._partition = (
            (F.lit(0) if partition_by is None else partition_by)
            .cast("string")
            .alias(_PARTITION_COLUMN)
        )
        self._known = _Commit()
        self._retention = _RetentionPolicy(self._data, RETAINED_COMMITS.of(spark))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows of the given partitions, or of all partitions by default."""
        head = self._head()
        selected = (
            head.folders.keys()
            if partitions is None
            else head.folders.keys() & partitions
        )
        to_merge = {
            name for name in selected if self._merge and len(head.folders[name]) > 1
        }
        df = self._scan(head.folders_of(selected - to_merge))
        return (
            df.unionByName(self._merged(head.folders_of(to_merge))) if to_merge else df
        )

    def read_unmerged(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the rows without applying `merge`, so that filters on any column are pushed down to the files."""
        return self._scan(self._head().folders_of(partitions))

    def read_near(
        self, df: DataFrame, time_col: str, margin_seconds: int = 0
    ) -> DataFrame:
        """Read the partitions `df` maps to, filtered to its `time_col` range plus the margin. May return extra rows."""
        if not self._head().folders:
            return self._empty
        seconds = F.unix_seconds(time_col)
        bound_aggs = (F.min(seconds) - margin_seconds).alias("first"), (
            F.max(seconds) + margin_seconds + 1
        ).alias("last")
        partition_bounds = sorted(
            df.groupBy(self._partition).agg(*bound_aggs).collect(),
            key=lambda row: row["first"],
        )
        # With many partitions, combine adjacent time ranges to keep the predicate small.
        group_size = len(partition_bounds) // _MAX_TIME_RANGES + 1
        groups = (
            partition_bounds[start : start + group_size]
            for start in range(0, len(partition_bounds), group_size)
        )
        ranges = (
            (F.lit(group[0]["first"]), F.lit(max(row["last"] for row in group)))
            for group in groups
        )
        predicates = (
            F.col(time_col).between(*map(F.timestamp_seconds, bounds))
            for bounds in ranges
        )
        return self.read({row[_PARTITION_COLUMN] for row in partition_bounds}).filter(
            reduce(or_, predicates, F.lit(False))
        )

    def has_applied(self, load_id: LoadId) -> bool:
        return self._head().loads.get(load_id.origin, -1) >= load_id.number

    def overwrite(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with `df`."""
        self._commit(df, self._head().folders_of(partitions), None)

    def append(self, df: DataFrame, load_id: LoadId) -> None:
        """Append `df` unless the load was already applied. If the table has a `merge`, `df` must be unique by key."""
        if not self.has_applied(load_id):
            self._commit(df, (), load_id)
            fragmented = (
                folders
                for folders in self._head().folders.values()
                if len(folders) > MAX_FOLDERS
            )
            self._rewrite(
                [
                    folder
                    for folders in fragmented
                    for folder in self._worth_compacting(folders)
                ]
            )

    def upsert(
        self, changes_df: DataFrame, merge: MergeFunction, load_id: LoadId | None = None
    ) -> None:
        """Upsert `changes_df`, which must be unique by key, unless `load_id` was already applied.

        `merge` receives the union of the changes and the existing rows of the affected partitions, and must return
        one row per key. Changes for new partitions are written without merging.
        """
        if load_id and self.has_applied(load_id):
            return
        if not self._head().folders:
            self._commit(changes_df, (), load_id)
            return
        changes_df = materialize(changes_df.select(*self._empty.columns))
        affected = self.partitions_of(changes_df) & self._head().folders.keys()
        in_existing_partition = self._partition.isin(*affected)
        merged_df = merge(
            self.read(affected).union(changes_df.filter(in_existing_partition))
        )
        self._commit(
            changes_df.filter(~in_existing_partition).unionByName(merged_df),
            self._head().folders_of(affected),
            load_id,
        )

    def compact(self) -> None:
        """Compact each partition that spans multiple directories into a single directory."""
        self._rewrite(
            [
                folder
                for folders in self._head().folders.values()
                if len(folders) > 1
                for folder in folders
            ]
        )

    def stale_folders(self) -> list[str]:
        """List superseded or orphaned directories. A retention job may delete them while no writer is active."""
        active_folders = set(self._head().folders_of(None))
        all_folders = (
            f"{write_id}/{name}"
            for write_id in self._data.names()
            for name in (self._data / write_id).names()
        )
        return [
            f"{self._data.location}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def partitions_of(self, df: DataFrame) -> set[str]:
        return {
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        }

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = [f"{self._data.location}/{folder}" for folder in folders]
        return (
            self._spark.read.schema(self._empty.schema).parquet(*paths)
            if paths
            else self._empty
        )

    def _merged(self, folders: list[str]) -> DataFrame:
        return self._merge(self._scan(folders)) if self._merge else self._scan(folders)

    def _rewrite(self, folders: list[str]) -> None:
        if folders:
            self._commit(self._merged(folders), folders, None)

    def _worth_compacting(self, folders: list[str]) -> list[str]:
        """Select the newest directories for compaction.

        To limit write amplification, an older one is included only once the newer ones together exceed its size.
        """
        sizes = [(self._data / folder).size() for folder in folders]
        start_indices = (
            index for index, size in enumerate(sizes) if size < sum(sizes[index + 1 :])
        )
        return folders[next(start_indices, -2) :]

    def _head(self) -> _Commit:
        """Return the latest commit, using exponential search from the cached version to avoid listing the log."""
        version, step = self._known.version, 1
        while step:
            if (self._commits / _commit_file_name(version + step)).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > self._known.version:
            self._known = _Commit.read(self._commits / _commit_file_name(version))
        return self._known

    def _commit(
        self, df: DataFrame, superseded: Collection[str], load_id: LoadId | None
    ) -> None:
        head, write_id, superseded = self._head(), uuid4().hex, set(superseded)
        output_dir = self._data / write_id
        df.select(*self._empty.columns, self._partition).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(output_dir.location)

        retained = {
            name: [folder for folder in paths if folder not in superseded]
            for name, paths in head.folders.items()
        }
        folders = {name: paths for name, paths in retained.items() if paths}
        for name in output_dir.names():
            folders.setdefault(
                unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")), []
            ).append(f"{write_id}/{name}")
        commit = _Commit(
            head.version + 1,
            folders,
            head.loads | ({load_id.origin: load_id.number} if load_id else {}),
        )
        self._commits.add_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )
        self._retention.after_commit(write_id, superseded)


class _RetentionPolicy:
    """Deletes directories `retained_commits` commits after they are superseded, but only if this writer created them."""

    def __init__(self, data: SharedPath, retained_commits: int):
        self._data = data
        self._kept_commits = retained_commits
        self._own: dict[str, set[str]] = {}
        self._recent: deque[set[str]] = deque()

    def after_commit(self, write_id: str, superseded: set[str]) -> None:
        if not self._kept_commits:
            return
        self._own[write_id] = {
            f"{write_id}/{name}" for name in (self._data / write_id).names()
        }
        self._recent.append(superseded)
        expired = (
            self._recent.popleft() if len(self._recent) > self._kept_commits else set()
        )
        for tracked_write_id, folders in list(self._own.items()):
            for folder in folders & expired:
                (self._data / folder).remove()
                folders.remove(folder)
            if not folders:
                (self._data / tracked_write_id).remove()
                del self._own[tracked_write_id]
