"""Corpus pipeline from raw documents to shuffled token ids: filter, exact and near deduplication, mix and encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables. All but the last return
rows of `docs` unmodified, including any extra columns. Null text is treated as empty, null ids sort last and a null
source forms its own group. Texts are never truncated, ties go to the smallest id, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from hallwatch.llm import jobs
from hallwatch.llm.exact_dedup import drop_exact_duplicates
from hallwatch.llm.frames import RollingCheckpoint, read_corpus
from hallwatch.llm.quality import filter_by_quality_score
from hallwatch.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in `sf_dir`."""
    return filter_by_quality_score(
        docs, jobs.train_quality_model(spark, sf_dir), jobs.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, which also removes fully duplicated rows."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.SIMHASH_RADIUS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count, then shuffle the documents."""
    return jobs.build_training_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix, including repeats, into `doc_id`, `ids`, `n_tokens` and `round_trip`."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality classifier", filter_by_quality),
    ("exact dedup", remove_exact_copies),
    ("SimHash near-dedup", remove_near_copies),
    ("source mixing", mix_to_weights),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed to shared storage as Parquet and read back. A checkpoint is deleted once the
    next one is complete, so at most two copies of the corpus are stored at a time.
    """
    docs = read_corpus(spark, sf_dir)
    checkpoint = RollingCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.stash(stage(spark, docs, sf_dir))
    return docs
