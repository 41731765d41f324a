"""Binary file I/O on shared storage for Spark tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

_BUFFER_BYTES = 1 << 20


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return `location` as a URI qualified the way Spark would, so that tasks resolve it to the same filesystem."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return (
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `uri` on success.

    A failed task leaves no visible partial file, and a retried task overwrites its own output with identical content.
    """
    fs, path = _resolve_filesystem(uri)
    parent_dir, _, filename = path.rpartition("/")
    temp_path = f"{parent_dir}/.{filename}.{uuid4().hex}.draft"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)
