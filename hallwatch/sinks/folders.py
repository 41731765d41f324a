"""Idempotent append-only output that skips loads that have already been written."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hallwatch.sources.tables import create_empty_df
from hallwatch.storage import SharedPath


class LoadId(NamedTuple):
    """Idempotency key for one load: an `origin` and a sequence `number`, such as a stream id and its batch id."""

    origin: str
    number: int = 0


def append_idempotent(
    df: DataFrame, path: str, load_id: LoadId, file_format: str = "parquet"
) -> None:
    """Write `df` to the load's subdirectory unless it exists. The subdirectory appears only once fully written."""
    base_dir = SharedPath(df.sparkSession, path)
    target_dir = base_dir / f"{load_id.origin}-{load_id.number:010d}"
    if not target_dir.exists():
        staging_dir = base_dir / f"_draft-{uuid4().hex}"
        df.write.format(file_format).save(staging_dir.location)
        staging_dir.publish_as(target_dir)


def read_appended(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all rows written to `path` by `append_idempotent`."""
    if not SharedPath(spark, path).exists():
        return create_empty_df(spark, schema)
    return (
        spark.read.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
        .load(path)
    )
