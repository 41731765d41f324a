"""Shared storage utilities: Hadoop file system paths, scratch directories and DataFrame checkpointing."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class SharedPath:
    """A Hadoop path accessible to all executors, with the file system operations that sources and sinks need."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.location = location.rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path uses the `file` scheme, i.e. is on a local disk or a network mount."""
        return self._system.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of the file, or of the directory's contents, recursively."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order, excluding those that Spark treats as hidden."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def publish_as(self, target: SharedPath) -> None:
        """Publish completed output by renaming it to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {self.location} as {target.location}"
            )

    def set_modified(self, mtime_millis: int) -> None:
        self._system.setTimes(self._path, mtime_millis, -1)

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths created by the running job."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. Use only on paths created by the running job."""
        self._system.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        temp_path = self / f"_{uuid4().hex}"
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.publish_as(self / name)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory configured in `spark.checkpoint.dir`.

    If none is configured, a local session falls back to a temporary directory. On a cluster that directory
    would not be shared between nodes, so a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="hallwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, for output with no caller-specified location."""
    return f"{get_shared_root(spark)}/hallwatch/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it is not recomputed on reuse or after executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()
