"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.session import get_shuffle_partitions
from hallwatch.sources.tables import table_path
from hallwatch.storage import SharedPath, new_scratch_path

# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID above them.
SERIAL_BITS = 33
_SALTS_PER_TASK = 4
# Fields are nullable to match refs read back from Parquet. Mismatched join key types would add a shuffle.
_REF_TYPE = "STRUCT<unnamed: BOOLEAN, doc_id: BIGINT, content: BIGINT>"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, name))


def stash(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as Parquet on shared storage to avoid recomputation on reuse or executor loss.

    Unlike a Spark checkpoint, the table is compressed, supports column pruning and gives the planner size statistics.
    It is deleted when the application exits.
    """
    return RollingCheckpoint(label).stash(df)


class RollingCheckpoint:
    """A Parquet checkpoint in which each write replaces the previous one, so at most two tables are on disk."""

    def __init__(self, label: str):
        self._label = label
        self._folder: SharedPath | None = None

    def stash(self, df: DataFrame) -> DataFrame:
        """Materialise `df`, then delete the previous checkpoint. `df` may be derived from that checkpoint."""
        spark = df.sparkSession
        checkpoint_dir = SharedPath(spark, new_scratch_path(spark, self._label))
        with _eager_shuffle_cleanup(spark):
            df.write.parquet(checkpoint_dir.location)
        checkpoint_dir.remove_at_exit()
        if self._folder:
            self._folder.remove()
        self._folder = checkpoint_dir
        return spark.read.schema(df.schema).parquet(checkpoint_dir.location)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query finishes instead of waiting for garbage collection.

    Does nothing if the session already sets this option.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if lambdas in `body` reference it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def row_ref(docs: DataFrame) -> Column:
    """Build a compact row key, `ref`. Refs sort by `doc_id`, nulls last, and only identical rows share one."""
    doc_id = F.col("doc_id").cast("bigint")
    cols = [F.col("`{}`".format(name.replace("`", "``"))) for name in docs.columns]
    row_hash = F.xxhash64(
        *(part for col in cols for part in (col.isNull(), col.cast("string")))
    )
    return F.struct(doc_id.isNull(), doc_id, row_hash).cast(_REF_TYPE).alias("ref")


def join_documents(refs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `refs` to `docs` on `ref`, adding the referenced row as the struct column `document`."""
    keyed_docs = docs.select(row_ref(docs), F.struct("*").alias("document"))
    return (
        keyed_docs.groupBy("ref")
        .agg(F.first("document").alias("document"))
        .join(refs, "ref")
    )


def bounded_sample(df: DataFrame, id_col: str, row_count: int, size: int) -> DataFrame:
    """Sample at most `size` of `row_count` rows by hashing `id_col`. Only a small multiple of `size` is shuffled."""
    id_hash = F.xxhash64(id_col)
    return (
        df.filter(F.pmod(id_hash, F.lit(max(row_count // (2 * size + 64), 1))) == 0)
        .orderBy(id_hash)
        .limit(size)
    )


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt values per key, enough to spread a hot key evenly across all tasks."""
    return _SALTS_PER_TASK * get_shuffle_partitions(spark)


def with_salt(df: DataFrame, id_col: str) -> DataFrame:
    """Add `lane`, a deterministic salt derived from the hash of `id_col`."""
    return df.withColumn(
        "lane", F.pmod(F.hash(id_col), F.lit(get_salt_count(df.sparkSession)))
    )


def with_group_min(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add `least`, the minimum `value` for each non-null `key`, using a salted join to handle skew.

    The minimum is partially aggregated before the shuffle and replicated only to the salts its key occurs with:
    once for a single-row key, and to every task for a hot key.
    """
    df = with_salt(df, value)
    group_mins = df.groupBy(key).agg(
        F.min(value).alias("least"), F.collect_set("lane").alias("lanes")
    )
    return df.join(
        group_mins.select(key, "least", F.explode("lanes").alias("lane")), [key, "lane"]
    ).drop("lane")
