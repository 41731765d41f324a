"""SparkSession creation, and the session settings that tune jobs for data size and skew."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_MIN_TASKS = 8
_conf_override_lock = RLock()


def build_session(
    app_name: str = "hallwatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to spark-submit; jobs also accept any existing session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting. These settings tune how a job executes and never change its result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size, in bytes, of a table that can be broadcast.
BROADCAST_BYTES = IntSetting("spark.hallwatch.broadcastBytes", 64 << 20)
# Minimum row count for a hot key. Smaller keys are never split, regardless of their share of the data.
HOT_KEY_ROWS = IntSetting("spark.hallwatch.hotKeyRows", 16_384)
# Approximate maximum rows sorted per task. Larger tables get more tasks, even if the session is configured for fewer.
SORT_ROWS = IntSetting("spark.hallwatch.sortRows", 1_000_000)
# Rows per side in each tile of a many-to-many join.
TILE_ROWS = IntSetting("spark.hallwatch.tileRows", 512)
# Number of tasks to repartition messages across before parsing, for topics with fewer partitions or files than cores.
PARSE_TASKS = IntSetting("spark.hallwatch.parseTasks", 0)
# Number of commits for which a table writer retains its own superseded directories; 0 retains them indefinitely.
RETAINED_COMMITS = IntSetting("spark.hallwatch.keptCommits", 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or 0
        ),
        spark.sparkContext.defaultParallelism,
        _MIN_TASKS,
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a `with` block. A lock keeps threads from undoing each other's overrides."""
    with _conf_override_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def limit_file_split_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Cap the file split size at `max_bytes` within a `with` block, keeping the session's value if it is smaller."""
    key = "spark.sql.files.maxPartitionBytes"
    current_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
    return overridden(spark, {key: min(current_bytes, max_bytes)})
