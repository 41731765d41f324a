"""Small test corpora. All words and texts are synthetic."""

import os
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.sources.tables import table_path

_SYLLABLES = ("ka", "lo", "mi", "ter", "an", "su", "ré", "ing", "ol", "pha")
# Column names that the operators use internally, plus one that needs quoting.
_CONFLICTING_COLUMN_NAMES = (
    "ref",
    "serial",
    "document",
    "digest",
    "lane",
    "fingerprint",
    "size",
    "score",
    "kept",
    "shard",
    "a.`b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "one",
    " two\x0b\x0cwords\r\n",
    "no break space",
    "😀 梦 \x00 É",
    "a" * 3001,
]


def prose(seed: int, words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from `rows`, with extra columns whose names conflict with the operators' own."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))
    extra_columns = (
        F.create_map(F.lit("made up"), F.lit(i)).alias(name)
        for i, name in enumerate(_CONFLICTING_COLUMN_NAMES)
    )
    return df.select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, source]) rows. The source defaults to "web"."""
    rows_with_source = ((*row, "web")[:3] for row in rows)
    return table(
        spark, rows_with_source, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in `columns`."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def corpus_dir(scale: str = "sf0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_corpus_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(table_path(corpus_dir(scale), name)).to_pylist()


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
